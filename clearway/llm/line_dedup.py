"""Corpus-wide deduplication of repeated runs of lines, keeping the first occurrence.

In the line-level suffix array, the occurrences of a run form an interval in which the longest
common prefix (LCP) of adjacent suffixes covers at least that run. Every suffix in the interval
except the earliest starts a duplicate. A suffix's longest duplicate run is given by the deepest
LCP interval in which it is not the earliest.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    exists,
    flatten,
    length,
    lit,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from clearway.llm.columns import let, places, total
from clearway.llm.line_suffixes import POSITION_BITS, build_line_suffix_array
from clearway.llm.texts import WORD_PATTERN, sortable_id
from clearway.llm.workspace import Workspace, keep, ship_package
from clearway.operators.joins import unique_column_name
from clearway.operators.keys import first_per_key

# LCP intervals are resolved over progressively wider ranges. Each pass groups ranks that differ
# only in this many low bits. The last covers the whole array, but only open intervals remain.
RANGE_BITS = (16, POSITION_BITS + 6, 63)


def remove_repeated_lines(
    docs: DataFrame, min_chars: int = 0, min_lines: int = 1
) -> DataFrame:
    """Remove from ``text`` every run of whole lines that also starts earlier in the corpus.

    By default any duplicate run containing a word is removed, however short; blank lines are only
    removed as part of such a run. To preserve short runs, set ``min_lines`` and ``min_chars``
    (excluding newlines). Lines are split on ``\\n`` and compared verbatim by 128-bit hashes.
    Occurrences are ordered by document id, then line number, in the original input. Adds
    ``n_removed_lines`` and ``removed_runs``, the maximal runs as zero-based, end-exclusive line
    ranges, which may overlap.

    Null text stays null, and texts are never truncated. Null ids sort last. Rows with the same id
    and text are treated as one document and get the same result; different texts with the same id
    are ordered by their hash. Empty input gives empty output.
    """
    with Workspace() as work:
        suffixes = build_line_suffix_array(
            work.store("lines", _explode_hashed_lines(docs)), work
        )
        runs = keep(_maximal_runs(_find_longest_duplicates(suffixes, work)))
    match_col = unique_column_name(docs, "found")
    # Force a sort-merge join: runs grow with the corpus and compress too well for size estimates.
    runs = runs.select(struct("doc", "runs").alias(match_col)).hint("merge")
    joined = docs.join(runs, _doc_key() == col(match_col)["doc"], "left")
    return joined.withColumns(
        _line_removal_columns(col(match_col), min_chars, min_lines)
    ).drop(match_col)


def _doc_key() -> Column:
    return struct(sortable_id().alias("id"), xxhash64("text").alias("variant"))


def _explode_hashed_lines(docs: DataFrame) -> DataFrame:
    def hash_line(line: Column) -> Column:
        return struct(xxhash64(line).alias("high"), xxhash64(lit(1), line).alias("low"))

    lines = transform(split("text", "\n"), hash_line)
    deduplicated = first_per_key(
        docs.select(_doc_key().alias("doc"), lines.alias("lines")), "doc"
    )
    return deduplicated.select("doc", posexplode("lines").alias("line_no", "line"))


def _find_longest_duplicates(suffixes: DataFrame, work: Workspace) -> DataFrame:
    """Return suffixes that start a duplicate run, with the longest run's length as ``n_copied``."""
    ship_package(suffixes.sparkSession)
    unresolved = suffixes.withColumns(
        {"n_copied": lit(0).cast("long"), "is_open": lit(True)}
    )
    resolved = []
    for bits in RANGE_BITS:
        by_range = unresolved.withColumn("range", shiftright("rank", bits)).groupBy(
            "range"
        )
        pass_result = by_range.applyInArrow(
            _close_intervals, unresolved.schema.toNullable()
        )
        pass_result = work.store(f"ranges of {bits} bits", pass_result)
        resolved.append(pass_result.filter(~col("is_open")))
        unresolved = pass_result.filter("is_open")
    return reduce(DataFrame.union, resolved, unresolved).filter(col("n_copied") > 0)


def _close_intervals(suffixes: pa.Table) -> pa.Table:
    """Find each suffix's longest match with an earlier suffix within one suffix array range.

    A suffix stays open if it is the earliest in an interval that touches a range boundary, since
    an earlier one may exist outside the range. At most one per depth stays open at each boundary,
    regardless of the number of duplicates. The open suffixes of all ranges form a shorter array
    for the next pass.
    """
    suffixes = suffixes.sort_by("rank")
    doc_id, variant = (
        pc.struct_field(suffixes["doc"], name) for name in ("id", "variant")
    )
    corpus_order = np.lexsort(
        [column.to_numpy() for column in (suffixes["line_no"], variant, doc_id)]
    )
    positions = np.argsort(corpus_order).tolist()
    lcp = suffixes["lcp"].to_numpy().copy()
    match_lengths = suffixes["n_copied"].to_pylist()

    # Monotonic stack of (suffix, LCP with the entry below), in increasing corpus position.
    stack: list[tuple[int, int]] = []
    for suffix, current_lcp in enumerate(lcp.tolist()):
        while stack and positions[stack[-1][0]] > positions[suffix]:
            later_suffix, lcp_below = stack.pop()
            match_lengths[later_suffix] = max(match_lengths[later_suffix], current_lcp)
            current_lcp = min(current_lcp, lcp_below)
        if stack:
            match_lengths[suffix] = max(match_lengths[suffix], current_lcp)
        stack.append((suffix, current_lcp))

    lcp_to_start = np.minimum.accumulate(lcp)
    lcp_to_end = np.minimum.accumulate(
        np.append(lcp[1:], np.iinfo(np.int64).max)[::-1]
    )[::-1]
    is_open = np.maximum(lcp_to_start, lcp_to_end) > match_lengths
    open_idx = np.flatnonzero(is_open)
    lcp[open_idx] = np.minimum.reduceat(lcp, np.append(0, open_idx[:-1] + 1))
    passthrough = {name: suffixes[name] for name in ("doc", "line_no", "rank")}
    result = pa.table(
        {**passthrough, "lcp": lcp, "n_copied": match_lengths, "is_open": is_open}
    )
    return result.filter(is_open | (np.array(match_lengths) > 0))


def _maximal_runs(duplicates: DataFrame) -> DataFrame:
    """Collect each document's duplicate runs, excluding those that are a suffix of a longer run."""
    end = (col("line_no") + col("n_copied")).cast("int").alias("end")
    runs = (
        duplicates.repartition("doc")
        .groupBy("doc", end)
        .agg(F.min("line_no").alias("start"))
    )
    sorted_runs = sort_array(collect_list(struct("start", "end")))
    return runs.groupBy("doc").agg(sorted_runs.alias("runs"))


def _line_removal_columns(
    match: Column, min_chars: int, min_lines: int
) -> dict[str, Column]:
    def line_numbers(run: Column) -> Column:
        return sequence(run["start"], run["end"] - 1)

    def get_removable_runs(lines: Column) -> Column:
        def is_removable(run: Column) -> Column:
            has_word = exists(
                line_numbers(run), lambda line_no: lines[line_no].rlike(WORD_PATTERN)
            )
            n_chars = total(line_numbers(run), lambda line_no: length(lines[line_no]))
            return (
                has_word
                & (run["end"] - run["start"] >= min_lines)
                & (n_chars >= min_chars)
            )

        return F.filter(coalesce(match["runs"], array()), is_removable)

    def get_removed_line_numbers(lines: Column) -> Column:
        return array_distinct(
            flatten(transform(get_removable_runs(lines), line_numbers))
        )

    def rebuild_text(lines: Column) -> Column:
        retained_idx = array_except(
            places(size(lines)), get_removed_line_numbers(lines)
        )
        return array_join(transform(retained_idx, lambda line_no: lines[line_no]), "\n")

    lines = when(match.isNotNull(), split("text", "\n"))
    return {
        "removed_runs": let(lines, get_removable_runs),
        "n_removed_lines": size(let(lines, get_removed_line_numbers)).cast("long"),
        "text": when(match.isNull(), col("text")).otherwise(let(lines, rebuild_text)),
    }
