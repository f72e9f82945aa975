import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from clearway.llm import queries
from clearway.llm.mixing import PowerSmoothing, Mixture, keyword_topic
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    assert_conflicting_columns_preserved,
    documents,
)

SCHEMA = "doc_id long, source string, lang string, topic int, n_tokens long"
TARGETS = {
    "source": {"web": 0.5, "books": 0.3, None: 0.2},
    "lang": {"en": 2, "de": 1},
    "topic": {0: 1, 1: 1},
}


@pytest.fixture(scope="module")
def corpus(spark):
    """Corpus skewed to one source, where language depends on source and topic on language."""
    rng, rows = random.Random(1), []
    for doc_id in range(20_000):
        source = rng.choices(["web", "books", None], (7, 2, 1))[0]
        lang = "en" if rng.random() < (0.9 if source == "web" else 0.5) else "de"
        topic = int(rng.random() < (0.3 if lang == "en" else 0.6))
        rows.append((doc_id, source, lang, topic, rng.randint(1, 200)))
    return spark.createDataFrame(rows, SCHEMA)


def shares(docs, column, weight):
    totals = dict(docs.groupBy(column).agg(F.sum(weight)).collect())
    return {value: tokens / sum(totals.values()) for value, tokens in totals.items()}


def rates_by_source(spark, token_counts, mixture):
    rows = [
        (i, source, None, None, n) for i, (source, n) in enumerate(token_counts.items())
    ]
    calibrated = mixture.calibrate(spark.createDataFrame(rows, SCHEMA))
    return {row.source: row.sampling_rate for row in calibrated.collect()}


def test_rates_match_reference_raking_and_sample_meets_targets(corpus):
    calibrated = Mixture(TARGETS, token_share=0.2, tolerance=1e-5).calibrate(corpus)
    cells = calibrated.groupBy(*TARGETS, "sampling_rate").sum("n_tokens").collect()
    table = np.zeros((3, 2, 2))
    rates = np.zeros((3, 2, 2))
    for *values, rate, n_tokens in cells:
        index = tuple(
            list(target).index(value) for target, value in zip(TARGETS.values(), values)
        )
        table[index], rates[index] = n_tokens, rate
    fitted = table.copy()
    for _ in range(200):
        for axis, target in enumerate(TARGETS.values()):
            expected = (
                0.2 * table.sum() * np.array([*target.values()]) / sum(target.values())
            )
            axis_view = np.moveaxis(fitted, axis, -1)
            axis_view *= expected / axis_view.sum(axis=(0, 1))
    assert rates == pytest.approx(fitted / table, rel=1e-4)
    for column, target in TARGETS.items():
        expected = {
            value: weight / sum(target.values()) for value, weight in target.items()
        }
        actual = shares(calibrated, column, col("n_tokens") * col("n_copies"))
        assert actual == pytest.approx(expected, abs=0.025)


def test_sample_is_independent_of_partitioning(corpus):
    mixture = Mixture({"source": PowerSmoothing(0.5)})
    samples = [
        mixture.sample(corpus.repartition(n)).select("doc_id").collect() for n in (1, 7)
    ]
    assert sorted(samples[0]) == sorted(samples[1])


@pytest.mark.parametrize(
    "content", [["string(id) text", "1 n_tokens"], ["id n_tokens"]]
)
def test_documents_with_null_ids_are_sampled_independently(spark, content):
    docs = spark.range(4000).selectExpr("bigint(null) doc_id", "'web' source", *content)
    sample = Mixture({"source": PowerSmoothing(1)}, token_share=0.25).sample(docs)
    assert sample.count() == pytest.approx(1000, rel=0.1)


def test_underrepresented_value_is_fully_sampled_or_oversampled(spark):
    token_counts = {"web": 900, "books": 100}
    uniform = {"source": PowerSmoothing(0)}
    capped_rates = rates_by_source(spark, token_counts, Mixture(uniform))
    assert capped_rates == pytest.approx({"web": 1 / 3, "books": 1})
    docs = spark.createDataFrame(
        [(0, "web", "", 0, 700), (1, "books", "", 0, 100)], SCHEMA
    )
    oversampled = (
        Mixture(uniform, token_share=0.75, max_copies=4)
        .sample(docs)
        .filter("source = 'books'")
    )
    assert sorted(row.copy_no for row in oversampled.collect()) == [0, 1, 2]


def test_drops_unlisted_values_and_redistributes_share_of_missing_values(spark):
    mixture = Mixture({"source": {"web": 1, "absent": 5}}, token_share=0.25)
    rates = rates_by_source(spark, {"web": 100, "spam": 100, "blank": None}, mixture)
    assert rates == pytest.approx({"web": 0.5, "spam": 0, "blank": 0.25})


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs = documents(
        spark,
        [(None, None), (1, ""), (1, "")],
        source=None,
        lang=None,
        **CONFLICTING_COLUMNS,
    )
    calibrated = queries.BALANCED_MIXTURE.calibrate(queries.with_mixing_columns(docs))
    assert [row.sampling_rate for row in calibrated.collect()] == [0.6] * 3
    assert_conflicting_columns_preserved(calibrated)
    assert (
        queries.BALANCED_MIXTURE.sample(
            queries.with_mixing_columns(docs.limit(0))
        ).count()
        == 0
    )


def test_topic_uses_most_frequent_long_word_in_full_text(spark):
    texts = [
        "volcano",
        "harvest " + "of " * 100_000 + "Volcano, Volcano",
        "harvest volcano",
    ]
    texts += ["harvest", "of it", None]
    topics = (
        documents(spark, texts).orderBy("doc_id").select(keyword_topic(1000)).collect()
    )
    volcano, late_keyword, tied, harvest, *no_keyword = (topic for (topic,) in topics)
    assert volcano == late_keyword == tied != harvest
    assert no_keyword == [None, None]


def test_query_downsamples_dominant_language(spark, sample_dir):
    draws = queries.mixture_draws(spark, sample_dir)
    before = shares(draws, "lang", "n_tokens")
    scale = sum(share**0.7 for share in before.values())
    after = shares(draws, "lang", col("n_tokens") * col("sampling_rate"))
    assert after == pytest.approx(
        {lang: s**0.7 / scale for lang, s in before.items()}, abs=0.005
    )
    assert {row.n_copies for row in draws.collect()} == {0, 1}
