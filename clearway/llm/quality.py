"""Rule-based document quality checks using thresholds on simple text metrics.

The metrics and rules compile to a single ``select`` of built-in functions, so there is no shuffle
and no Python runs on the executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    concat_ws,
    explode,
    get,
    least,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from clearway.llm.columns import count_where, let, places, total
from clearway.llm.texts import WORD_PATTERN, text_or_empty, words
from clearway.operators.joins import unique_column_name

SYMBOL_PATTERN = r"[#*$%&|<>]"
BULLET_LINE_PATTERN = r"^\s*[-*•‣▪]\s"
ELLIPSIS_LINE_PATTERN = r"(\.\.\.|…)\s*$"
REPEAT_WINDOW = 8

# The most frequent function words in each language supported by the stop-word rule.
STOP_WORDS = {
    "de": "als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "en": "a and are as at be by for from have in is it of on that the this to was with",
    "es": "al con de del el en es la las lo los no para por que se su un una y",
    "fr": "au avec dans de des du en est et la le les par pas pour que qui sur un une",
}


@dataclass(frozen=True)
class QualityRule:
    """Requires a metric to be between ``low`` and ``high``, inclusive. None means unbounded.

    The rule always passes if the text has fewer than ``from_words`` words or the metric is null.
    """

    measure: str
    low: float | None = None
    high: float | None = None
    from_words: int = 0


MIN_WORDS_RULE = QualityRule("n_words", low=20)
MAX_REPETITION_RULE = QualityRule("repeat_word_ratio", high=0.3)
DEFAULT_RULES = (
    MIN_WORDS_RULE,
    MAX_REPETITION_RULE,
    QualityRule("mean_word_length", low=3, high=10),
    QualityRule("symbol_ratio", high=0.1),
    QualityRule("letterless_word_ratio", high=0.3),
    QualityRule("upper_case_ratio", high=0.4),
    QualityRule("stop_word_ratio", low=0.04, from_words=50),
    QualityRule("doubled_word_ratio", high=0.3),
    QualityRule("duplicate_line_ratio", high=0.5),
    QualityRule("bullet_line_ratio", high=0.9),
    QualityRule("ellipsis_line_ratio", high=0.5, from_words=50),
    QualityRule("mean_line_words", low=3),
)


def apply_quality_rules(
    docs: DataFrame, rules: Sequence[QualityRule] = DEFAULT_RULES
) -> DataFrame:
    """Add ``quality`` (a struct of all metrics), ``failed_rules`` (metric names) and ``kept``.

    The counts are n_words, word_chars (code points in words), n_symbols, n_upper_case (letters),
    n_letterless_words, n_stop_words, n_doubled_words (same as the previous word), n_repeat_words
    (inside any repeated 8-gram), n_lines (lines containing a word), n_dup_lines (duplicates of an
    earlier line), n_bullet_lines and n_ellipsis_lines. ``_ratios`` derives the other metrics.

    Stop words from all supported languages are counted, since language labels may be wrong. The
    stop-word ratio is null if a ``lang`` column exists and its value is null or unsupported. Null
    text is treated as empty: counts are 0 and ratios are null. Rows are evaluated independently
    and texts are never truncated.
    """
    is_known_language = (
        col("lang").isin(*STOP_WORDS) if "lang" in docs.columns else lit(True)
    )

    def evaluate_rules(counts: Column) -> Column:
        metrics = {name: counts[name] for name in COUNT_EXPRESSIONS} | _ratios(
            counts, is_known_language
        )
        if unknown := {rule.measure for rule in rules} - set(metrics):
            raise ValueError(f"No such measure: {', '.join(sorted(unknown))}")
        failed = [when(_violates_rule(rule, metrics), rule.measure) for rule in rules]
        failed = array_compact(array(*failed).cast("array<string>"))
        return _struct({"quality": _struct(metrics), "failed_rules": failed})

    text = text_or_empty()
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    parsed = _struct({"text": text, "words": words(text), "lines": lines})
    counts = let(
        parsed,
        lambda doc: _struct(
            {name: fn(doc).cast("long") for name, fn in COUNT_EXPRESSIONS.items()}
        ),
    )
    # Emit the result from a generator so it is evaluated once, however later steps reference it.
    result_col = unique_column_name(docs, "verdict")
    evaluated = docs.select(
        "*", explode(array(let(counts, evaluate_rules))).alias(result_col)
    )
    quality = col(result_col)["quality"]
    failed = col(result_col)["failed_rules"]
    output_columns = {
        "quality": quality,
        "failed_rules": failed,
        "kept": size(failed) == 0,
    }
    return evaluated.withColumns(output_columns).drop(result_col)


def _struct(fields: dict[str, Column]) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def _violates_rule(rule: QualityRule, metrics: dict[str, Column]) -> Column:
    value = metrics[rule.measure]
    is_out_of_range = (value < lit(rule.low)) | (value > lit(rule.high))
    return is_out_of_range & (metrics["n_words"] >= rule.from_words)


def _ratios(counts: Column, is_known_language: Column) -> dict[str, Column]:
    def ratio(numerator: str, denominator: str) -> Column:
        return try_divide(counts[numerator], counts[denominator])

    return {
        "mean_word_length": ratio("word_chars", "n_words"),
        "mean_line_words": ratio("n_words", "n_lines"),
        "symbol_ratio": ratio("n_symbols", "n_words"),
        "upper_case_ratio": ratio("n_upper_case", "word_chars"),
        "letterless_word_ratio": ratio("n_letterless_words", "n_words"),
        "stop_word_ratio": when(is_known_language, ratio("n_stop_words", "n_words")),
        "doubled_word_ratio": ratio("n_doubled_words", "n_words"),
        "repeat_word_ratio": ratio("n_repeat_words", "n_words"),
        "duplicate_line_ratio": ratio("n_dup_lines", "n_lines"),
        "bullet_line_ratio": ratio("n_bullet_lines", "n_lines"),
        "ellipsis_line_ratio": ratio("n_ellipsis_lines", "n_lines"),
    }


def _count_stop_words(tokens: Column) -> Column:
    stop_words = {
        word for word_list in STOP_WORDS.values() for word in word_list.split()
    }
    case_variants = sorted(stop_words | {word.capitalize() for word in stop_words})
    return count_where(tokens, lambda word: word.isin(case_variants))


def _count_doubled_words(tokens: Column) -> Column:
    return count_where(tokens, lambda word, index: word == get(tokens, index - 1))


def _count_repeat_words(tokens: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting makes duplicate n-grams adjacent. Most texts have no duplicates and skip the sort.
    """

    def ngram_at(start: Column) -> Column:
        return concat_ws(
            " ", *(tokens[start + offset] for offset in range(REPEAT_WINDOW))
        )

    def with_start(ngram: Column, start: Column) -> Column:
        return _struct({"words": ngram, "start": start})

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def has_duplicate(ngram: Column, index: Column) -> Column:
            before, after = (
                get(sorted_ngrams, index + offset)["words"] for offset in (-1, 1)
            )
            return (ngram["words"] == before) | (ngram["words"] == after)

        return sort_array(F.filter(sorted_ngrams, has_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, index: get(starts, index + 1) - start)
        return total(gaps, lambda gap: least(gap, lit(REPEAT_WINDOW)))

    def count_from_ngrams(ngrams: Column) -> Column:
        starts = let(sort_array(transform(ngrams, with_start)), find_duplicate_starts)
        return when(
            _count_repeats(ngrams) > 0, let(starts, count_covered_words)
        ).otherwise(0)

    return let(
        transform(places(size(tokens) - REPEAT_WINDOW + 1), ngram_at), count_from_ngrams
    )


def _count_repeats(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


# Each function builds a count from a struct of a document's text, words and non-blank lines.
COUNT_EXPRESSIONS = {
    "n_words": lambda doc: size(doc["words"]),
    "word_chars": lambda doc: length(concat_ws("", doc["words"])),
    "n_symbols": lambda doc: regexp_count(doc["text"], lit(SYMBOL_PATTERN)),
    "n_upper_case": lambda doc: regexp_count(doc["text"], lit(r"\p{Lu}")),
    "n_letterless_words": lambda doc: count_where(
        doc["words"], lambda word: ~word.rlike(r"\p{L}")
    ),
    "n_stop_words": lambda doc: _count_stop_words(doc["words"]),
    "n_doubled_words": lambda doc: _count_doubled_words(doc["words"]),
    "n_repeat_words": lambda doc: _count_repeat_words(doc["words"]),
    "n_lines": lambda doc: size(doc["lines"]),
    "n_dup_lines": lambda doc: _count_repeats(doc["lines"]),
    "n_bullet_lines": lambda doc: count_where(
        doc["lines"], lambda line: line.rlike(BULLET_LINE_PATTERN)
    ),
    "n_ellipsis_lines": lambda doc: count_where(
        doc["lines"], lambda line: line.rlike(ELLIPSIS_LINE_PATTERN)
    ),
}
