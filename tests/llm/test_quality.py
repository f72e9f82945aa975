import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col

from clearway.llm import queries
from clearway.llm.quality import QualityRule, apply_quality_rules
from clearway.sources.tables import read_table
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    PYTHON_OPERATOR_PATTERN,
    WORD_PATTERN,
    assert_conflicting_columns_preserved,
    documents,
    random_text,
)

CLEAN_TEXT = " of the ".join(random_text(random.Random(seed), 6) for seed in range(12))
WORDS = CLEAN_TEXT.split()
LINES = [" ".join(WORDS[start : start + 8]) for start in range(0, len(WORDS), 8)]
# Synthetic low-quality texts, each keyed by the only rule it fails.
FAILING_TEXT_BY_RULE = {
    "n_words": " ".join(WORDS[:19]),
    "repeat_word_ratio": f"{CLEAN_TEXT} {CLEAN_TEXT}",
    "mean_word_length": re.sub(r"\w{4,}", r"\g<0>\g<0>\g<0>", CLEAN_TEXT),
    "symbol_ratio": CLEAN_TEXT.replace("a", "a#"),
    "letterless_word_ratio": " ".join(
        f"{word} {1000 + i}" for i, word in enumerate(WORDS)
    ),
    "upper_case_ratio": re.sub(r"\w{4,}", lambda match: match[0].upper(), CLEAN_TEXT),
    "stop_word_ratio": random_text(random.Random(0), 60),
    "doubled_word_ratio": " ".join(f"{word} {word}" for word in WORDS),
    "duplicate_line_ratio": CLEAN_TEXT + "\nsame line" * 4,
    "bullet_line_ratio": "\n".join(f"- {line}" for line in LINES),
    "ellipsis_line_ratio": "...\n".join(LINES),
    "mean_line_words": "\n".join(f"{a} {b}" for a, b in zip(WORDS[1::2], WORDS[2::2])),
}


def base_counts(text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[pos : pos + 8]) for pos in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        pos + n
        for pos, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(8)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_each_rule_rejects_only_its_failing_text(spark):
    docs = documents(spark, [CLEAN_TEXT, *FAILING_TEXT_BY_RULE.values()])
    rows = apply_quality_rules(docs).orderBy("doc_id").collect()
    assert [row.failed_rules for row in rows] == [
        [],
        *([name] for name in FAILING_TEXT_BY_RULE),
    ]
    assert [row.kept for row in rows] == [True] + [False] * len(FAILING_TEXT_BY_RULE)


def test_query_counts_match_brute_force(spark, tmp_path):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a ", "b\t", "\n", "😀#", "\xa0", "\r\n", "\x0b", " \n"]
    texts = ["".join(rng.choices(fragments, k=n)) for n in range(200)]
    texts += [
        None,
        "a " * 8,
        "a " * 9,
        CLEAN_TEXT,
        f"{random_text(rng, 100_000)} {CLEAN_TEXT} x {CLEAN_TEXT}",
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    for row in queries.quality_verdicts(spark, str(tmp_path)).collect():
        assert row[1:6] == base_counts(texts[row.doc_id])
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert not (row.base_failed and row.kept)


@pytest.mark.parametrize(("lang", "kept"), [("en", False), ("fi", True), (None, True)])
def test_stop_word_rule_applies_only_to_supported_languages(spark, lang, kept):
    docs = documents(spark, [FAILING_TEXT_BY_RULE["stop_word_ratio"]], lang=lang)
    assert apply_quality_rules(docs).first().kept == kept


def test_custom_rules_use_inclusive_bounds_and_reject_unknown_measures(spark):
    docs = documents(spark, ["a", "a b", "a b c", "a b c d"])
    result_df = apply_quality_rules(docs, [QualityRule("n_words", 2, 3)]).orderBy(
        "doc_id"
    )
    assert [row.kept for row in result_df.collect()] == [False, True, True, False]
    with pytest.raises(ValueError, match="No such measure: beauty"):
        apply_quality_rules(docs, [QualityRule("beauty", low=1)])


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    result_df = apply_quality_rules(
        documents(spark, [(None, CLEAN_TEXT)] * 2, kept="old", **CONFLICTING_COLUMNS)
    )
    assert [row.kept for row in result_df.collect()] == [True, True]
    assert_conflicting_columns_preserved(result_df)
    assert apply_quality_rules(documents(spark, [])).count() == 0


def test_plan_splits_each_text_once_without_shuffle_or_python(spark, sample_dir):
    valid_df = apply_quality_rules(read_table(spark, sample_dir, "documents")).filter(
        "kept"
    )
    plan = valid_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("split(") == 1
    assert "Exchange" not in plan and not PYTHON_OPERATOR_PATTERN.search(plan)


def test_verdicts_match_quality_labels(spark, sample_dir):
    verdicts = queries.quality_verdicts(spark, sample_dir).filter("n_words >= 20")
    labelled = verdicts.join(read_table(spark, sample_dir, "labels"), "doc_id")
    pass_rates = dict(
        labelled.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.02
