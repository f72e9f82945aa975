"""Sampling a corpus so that its tokens meet target shares of source, language and topic at once.

Documents are summed into *cells*, one for each combination of values. Iterative proportional
fitting (Deming and Stephan, 1940) scales the cells' sampling rates to one dimension's targets after
another until they settle. Each document is then drawn at its cell's rate. Built-in functions only.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    ceil,
    coalesce,
    col,
    crc32,
    explode,
    get,
    greatest,
    least,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from clearway.llm.columns import let, places
from clearway.llm.skew import salted_lookup
from clearway.llm.texts import text_or_empty
from clearway.llm.workspace import Workspace, keep
from clearway.operators.sizing import broadcast_if_small

log = logging.getLogger(__name__)

# A word long enough to be about something, which function words seldom are.
CONTENT_WORD_PATTERN = r"\p{L}{7,}"
RANDOM_BITS = 53


@dataclass(frozen=True)
class PowerSmoothing:
    """Each value's tokens to this power as its weight: 1 keeps the shares, 0 makes them equal."""

    exponent: float


# Either a rule, or weights by value in any unit, with None for null and 0 for what is not listed.
Target = PowerSmoothing | Mapping[object, float]


def keyword_topic(n_topics: int) -> Column:
    """A coarse topic for a corpus that has none: the hash bucket of a text's commonest long word.

    Ties go to the last word in code-point order. A text without a long word has a null topic.
    """

    def commonest(ordered: Column) -> Column:
        def longest_run(ends: Column) -> Column:
            def run(end: Column, place: Column) -> Column:
                length = end - coalesce(get(ends, place - 1), lit(-1))
                return struct(length.alias("length"), end.alias("end"))

            return get(ordered, array_max(transform(ends, run))["end"])

        def ends_run(place: Column) -> Column:
            return ~ordered[place].eqNullSafe(get(ordered, place + 1))

        return let(F.filter(places(size(ordered)), ends_run), longest_run)

    content_words = regexp_extract_all(text_or_empty(), lit(CONTENT_WORD_PATTERN), 0)
    keyword = lower(let(sort_array(content_words), commonest))
    return pmod(crc32(keyword), lit(n_topics)).cast("int")


@dataclass(frozen=True)
class Mixture:
    """Target shares of ``n_tokens`` by column, for a sample of ``token_share`` of the corpus.

    No document is drawn more than ``max_copies`` times on average; with 1, rates are plain
    probabilities. A value with too few tokens for its target is taken whole, which leaves the
    sample that much smaller. Targets that contradict each other are met in favour of the last.
    Fitting ends when a sweep moves no more than ``tolerance`` of the sample between cells.
    """

    targets: Mapping[str, Target]
    token_share: float = 0.6
    max_copies: float = 1.0
    seed: int = 0
    tolerance: float = 1e-3
    max_sweeps: int = 50

    def calibrate(self, docs: DataFrame) -> DataFrame:
        """Add each document's ``sampling_rate``, and ``n_copies``, how often it is drawn.

        Null is a value like any other in the targets' columns. A null or negative ``n_tokens``
        counts as 0. The draw is a hash of seed and doc_id, so it survives a retry, and rows with
        the same id share their luck. A row without an id is drawn by its ``text``, or in a table
        without texts by its ``n_tokens``. No rows give no rows. The documents are read twice.
        """
        content = col("text" if "text" in docs.columns else "n_tokens")
        document = struct("doc_id", when(col("doc_id").isNull(), content))
        cell = struct(*self.targets)
        n_tokens = F.sum(greatest("n_tokens", lit(0)).cast("double")).alias("n_tokens")
        with Workspace() as work:
            cells = work.store("cells", docs.groupBy(cell.alias("cell")).agg(n_tokens))
            rates = keep(self._rake(cells, work).select("cell", "rate"))

        def draw(fitted: Column) -> dict[str, Column]:
            bits = shiftrightunsigned(
                xxhash64(lit(self.seed), document), 64 - RANDOM_BITS
            )
            n_copies = ceil(fitted["rate"] - bits / 2**RANDOM_BITS)
            return {"sampling_rate": fitted["rate"], "n_copies": n_copies.cast("int")}

        return salted_lookup(docs, cell, rates, document, draw, may_broadcast=True)

    def sample(self, docs: DataFrame) -> DataFrame:
        """The mixture itself: a row for each draw of a document, with ``copy_no`` from 0."""
        return self.calibrate(docs).withColumn(
            "copy_no", explode(places(col("n_copies")))
        )

    def _rake(self, cells: DataFrame, work: Workspace) -> DataFrame:
        budget = self.token_share * (cells.agg(F.sum("n_tokens")).first()[0] or 0.0)
        cells = cells.withColumn(
            "rate", lit(min(float(self.token_share), self.max_copies))
        )
        goals = {name: self._goal(cells, name, budget) for name in self.targets}
        for _ in range(self.max_sweeps):
            cells = cells.withColumn("last_rate", col("rate"))
            for name, goal in goals.items():
                cells = self._scaled(cells, name, goal)
            cells = work.store("cells", cells)
            moved = F.sum(col("n_tokens") * F.abs(col("rate") - col("last_rate")))
            if (cells.agg(moved).first()[0] or 0.0) <= self.tolerance * budget:
                return cells
        log.warning("The sampling rates still moved after %d sweeps", self.max_sweeps)
        return cells

    def _goal(self, cells: DataFrame, name: str, budget: float) -> Column:
        """The tokens wanted of a ``value``, of which some are ``available``."""
        target = self.targets[name]
        if isinstance(target, PowerSmoothing):
            weight = F.pow("available", target.exponent)
        else:
            listed = [
                when(col("value").eqNullSafe(v), float(w)) for v, w in target.items()
            ]
            weight = coalesce(*listed, lit(0.0))
        present = _marginal_token_counts(cells, name).filter(col("available") > 0)
        all_weights = present.agg(F.sum(weight)).first()[0] or 1.0
        return least(
            weight * (budget / all_weights), col("available") * self.max_copies
        )

    def _scaled(self, cells: DataFrame, name: str, goal: Column) -> DataFrame:
        factor = coalesce(try_divide(goal, "drawn"), lit(1.0))
        factors = _marginal_token_counts(cells, name).select(
            "value", factor.alias("factor")
        )
        has_value = col("cell")[name].eqNullSafe(col("value"))
        joined = cells.join(broadcast_if_small(factors), has_value)
        rate = least(col("rate") * col("factor"), lit(self.max_copies))
        return joined.withColumn("rate", rate).drop("value", "factor")


def _marginal_token_counts(cells: DataFrame, name: str) -> DataFrame:
    """For each value of a dimension, its tokens in the corpus and those drawn at present rates."""
    return cells.groupBy(col("cell")[name].alias("value")).agg(
        F.sum("n_tokens").alias("available"),
        F.sum(col("n_tokens") * col("rate")).alias("drawn"),
    )
