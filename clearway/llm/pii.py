"""Masking personal identifiers, and the words that would give them away.

Masking an address helps little if the rare surname beside it occurs nowhere else. Following the
C-sanitised model (Sánchez and Batet, 2016), a term t discloses a protected entity c if

    PMI(c; t) = log p(c, t) / (p(c) p(t))   reaches   IC(c) / alpha = -log p(c) / alpha.

The probabilities are shares of the corpus's distinct texts, and c and t occur together where they
stand close in one. A disclosing term is generalised to its first letters if those are common
enough to disclose nothing, and is removed otherwise. Built-in functions only.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    exp,
    explode,
    least,
    left,
    length,
    lit,
    log,
    lower,
    octet_length,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from clearway.llm.columns import let
from clearway.llm.identifiers import PII_PATTERNS, entity, contains_pii, locate
from clearway.llm.skew import salted_lookup
from clearway.llm.texts import bytes_between, distinct_texts, text_digest, text_or_empty
from clearway.llm.workspace import Workspace, keep
from clearway.operators.joins import split_by_bloom_filter

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
REDACTION_PLACEHOLDER = "[REMOVED]"
# Lets a disclosure that equals its threshold reach it in spite of rounding.
ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class PiiSanitiser:
    """Protects every e-mail address, IP address, card number and phone number of a corpus.

    With ``alpha`` 1, only terms that never occur without an entity are masked; more masks more.
    A term counts as close if it starts within ``context_chars`` of the entity's start. One such
    text is evidence enough, as a word found only there points to it; ``min_texts`` asks for more.
    Terms are masked in all texts, or without ``everywhere`` only in those that hold an identifier.
    A generalised term keeps ``stem_chars`` letters.
    """

    alpha: float = 1.05
    context_chars: int = 100
    min_texts: int = 1
    stem_chars: int = 3
    everywhere: bool = True

    def sanitise(self, docs: DataFrame) -> DataFrame:
        """Add ``sanitised_text`` and ``pii_spans``: start, end, kind and replacement, by start.

        Offsets are code points of the input, with an exclusive end. The kinds are email, ip, card
        and phone, which may overlap each other, and term. A null text has no spans and stays null.
        Texts of any length are searched whole. Ids play no part: rows with one text count once
        and get the same result. No rows give no rows.
        """
        with Workspace() as work:
            texts = work.store("texts", _deduplicate_texts(docs, work))
            matches = work.store(
                "matches", self._matches_in_context(texts.filter(contains_pii()))
            )
            mentions = matches.filter(col("entity").isNotNull())
            terms = matches.filter(col("kind") == "term").withColumn(
                "value", lower("value")
            )
            contexts = work.store("contexts", _entity_contexts(terms))
            limits = work.store("forms", self._limits(texts, mentions, contexts))
            disclosing = work.store("forms", self._disclosing_forms(texts, limits))
            if self.everywhere:
                elsewhere = _locate_terms_in_non_pii_texts(
                    texts, mentions, disclosing, work
                )
                terms = terms.unionByName(elsewhere, allowMissingColumns=True)
            replacements = work.store(
                "forms", self._replacements(disclosing.select("form"))
            )
            masked = salted_lookup(
                terms, col("value"), replacements, "digest", may_broadcast=True
            )
            label = concat(lit("["), upper("kind"), lit("]"))
            spans = mentions.withColumn("replacement", label).unionByName(masked)
            spans = keep(_collect_spans(spans.filter(col("replacement").isNotNull())))
        return salted_lookup(docs, text_digest(), spans, "doc_id", _redaction_columns)

    def _matches_in_context(self, texts: DataFrame) -> DataFrame:
        """All identifiers and terms, each with the ``close_entities`` that start near its start."""
        patterns = {kind: rule.pattern for kind, rule in PII_PATTERNS.items()} | {
            "term": TERM_PATTERN
        }
        along_text = Window.partitionBy("digest").orderBy("start")
        context = along_text.rangeBetween(-self.context_chars, self.context_chars)
        matches = locate(texts, patterns).withColumn("entity", entity())
        return matches.withColumn(
            "close_entities", collect_list("entity").over(context)
        )

    def _stem(self, term: Column) -> Column:
        return concat(left(term, lit(self.stem_chars)), lit("*"))

    def _each_form(self, terms: Column) -> Column:
        """A row for each distinct ``form`` among some terms and their stems."""
        forms = let(
            terms, lambda terms: array_union(terms, transform(terms, self._stem))
        )
        return explode(forms).alias("form")

    def _joint_counts(self, mentions: DataFrame, contexts: DataFrame) -> DataFrame:
        """In how many texts an entity occurs, ``n_entity``, and close to a ``form``, ``n_both``.

        Both are 1 for every entity of a single text, so all of those share one row for a form.
        """
        entities = mentions.groupBy("entity").agg(
            count_distinct("digest").alias("n_entity")
        )
        contexts = salted_lookup(contexts, col("entity"), entities, "digest")
        recurring = when(col("n_entity") > 1, col("entity")).alias("recurring")
        close = contexts.select(recurring, "n_entity", self._each_form(col("terms")))
        n_both = least(count("*"), "n_entity").alias("n_both")
        return close.groupBy("recurring", "n_entity", "form").agg(n_both)

    def _limits(
        self, texts: DataFrame, mentions: DataFrame, contexts: DataFrame
    ) -> DataFrame:
        """The forms close to an entity, with the ``max_texts`` up to which they disclose one."""
        together = self._joint_counts(mentions, contexts).filter(
            col("n_both") >= self.min_texts
        )

        # The condition solved for the term's count, so that each form needs only its best entity.
        information = log(lit(texts.count()) / col("n_entity"))
        commonest = col("n_both") * exp(
            information * (1 - 1 / self.alpha) + ROUNDING_TOLERANCE
        )
        return together.groupBy("form").agg(F.max(commonest).alias("max_texts"))

    def _disclosing_forms(self, texts: DataFrame, limits: DataFrame) -> DataFrame:
        """The terms and stems that reach the threshold for some entity, with their ``count``."""
        counted = self._form_counts(texts, limits).join(limits, "form")
        return counted.filter(col("count") <= col("max_texts")).select("form", "count")

    def _form_counts(self, texts: DataFrame, wanted: DataFrame) -> DataFrame:
        """In how many texts each wanted term and stem occurs. Some others are counted as well."""
        forms, _ = split_by_bloom_filter(
            texts.select(self._each_form(_extract_terms())), wanted, ["form"]
        )
        return forms.groupBy("form").count()

    def _replacements(self, disclosing: DataFrame) -> DataFrame:
        term = col("form")
        stem = self._stem(col("form"))
        stems = disclosing.filter(term.endswith("*")).withColumn("discloses", lit(True))

        def choose(found: Column) -> dict[str, Column]:
            is_safe = found.isNull() & (length(term) > self.stem_chars)
            return {"replacement": when(is_safe, stem).otherwise(REDACTION_PLACEHOLDER)}

        return salted_lookup(
            disclosing.filter(~term.endswith("*")), stem, stems, "form", choose
        )


def _deduplicate_texts(docs: DataFrame, work: Workspace) -> DataFrame:
    """The ``digest`` and ``text`` of each distinct text.

    A text whose hash occurs once has no copy to meet, so it need not be shuffled.
    """
    hashed = docs.select("doc_id", "text", xxhash64(text_or_empty()).alias("hash"))
    repeated = hashed.groupBy("hash").count().filter(col("count") > 1)
    doubtful, unique = split_by_bloom_filter(
        hashed, work.store("repeated", repeated), ["hash"]
    )
    unique = unique.select(text_digest().alias("digest"), text_or_empty().alias("text"))
    return unique.unionByName(distinct_texts(doubtful).drop("doc_id"))


def _extract_terms() -> Column:
    """The terms of ``text`` in lower case, once for each spelling."""
    spellings = array_distinct(regexp_extract_all("text", lit(TERM_PATTERN), 0))
    return transform(spellings, lambda term: lower(term))


def _entity_contexts(terms: DataFrame) -> DataFrame:
    """One row for each ``entity`` of each text, with the ``terms`` that stand close to it there."""
    close = terms.withColumn("entity", explode("close_entities"))
    return close.groupBy("digest", "entity").agg(collect_set("value").alias("terms"))


def _locate_terms_in_non_pii_texts(
    texts: DataFrame, mentions: DataFrame, disclosing: DataFrame, work: Workspace
) -> DataFrame:
    """The located terms of the texts that hold a disclosing term but no identifier.

    Offsets are costly, so these texts are picked first. A term that occurs in just one text is
    not sought, as that text is the one with its identifier.
    """
    sought = disclosing.filter(~col("form").endswith("*") & (col("count") > 1))
    sought = work.store("sought", sought)
    held = texts.select("digest", explode(_extract_terms()).alias("term"))
    held = salted_lookup(held, col("term"), sought, "digest", may_broadcast=True)
    holders = held.filter(col("count").isNotNull()).select("digest").distinct()
    holders = holders.join(mentions.select("digest").distinct(), "digest", "anti")
    holders = work.store("holders", holders)
    candidates, _ = split_by_bloom_filter(texts, holders, ["digest"])
    picked = work.store("picked", candidates.join(holders, "digest", "semi"))
    return locate(picked, {"term": TERM_PATTERN}).withColumn("value", lower("value"))


def _collect_spans(spans: DataFrame) -> DataFrame:
    """Each text's spans in order, each with the byte up to which earlier ones have ``masked``.

    Terms that lie inside an identifier are masked with it, and need no span of their own.
    """
    is_term = col("kind") == "term"
    along_text = Window.partitionBy("digest").orderBy("start", is_term, "end", "kind")
    reach = F.max("end_byte").over(
        along_text.rowsBetween(Window.unboundedPreceding, -1)
    )
    placed = spans.withColumn("masked", coalesce(reach, lit(0)))
    visible = placed.filter(~is_term | (col("end_byte") > col("masked")))
    order = "start", is_term.alias("is_term"), "end", "kind"
    span = struct(*order, "replacement", "masked", "first_byte", "end_byte")
    return visible.groupBy("digest").agg(sort_array(collect_list(span)).alias("spans"))


def _redaction_columns(found: Column) -> dict[str, Column]:
    spans = coalesce(found["spans"], array())

    def rewritten(content: Column) -> Column:
        def up_to_end(span: Column) -> Column:
            shown = bytes_between(content, span["masked"], span["first_byte"])
            return when(
                span["end_byte"] > span["masked"], concat(shown, span["replacement"])
            )

        masked = coalesce(array_max(spans["end_byte"]), lit(0))
        rest = bytes_between(content, masked, octet_length(content))
        return concat(array_join(transform(spans, up_to_end), ""), rest)

    def published(span: Column) -> Column:
        return span.dropFields("is_term", "masked", "first_byte", "end_byte")

    return {
        "pii_spans": transform(spans, published),
        "sanitised_text": let(col("text").cast("binary"), rewritten),
    }
