import math
import random

import pytest
from pyspark.sql.functions import col, lit

from clearway.llm import queries, queries_sql
from clearway.llm.top_k import MAX_SCORE, TopKSearch, quantize
from tests.support import assert_matches_sql


def search(spark, rows, searcher=TopKSearch()):
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    conflicting_df = vectors.withColumns(
        {"row": lit(0), "score": lit(0), "is_query": lit(0)}
    )
    return sorted(
        map(tuple, searcher.search(conflicting_df, col("vec_id") % 5 == 0).collect())
    )


def brute_force(rows, k):
    results = []
    for index, (query_id, query) in enumerate(rows):
        candidates = rows[:index] + rows[index + 1 :] if query_id % 5 == 0 else []
        scored = sorted(
            (-sum(map(math.prod, zip(query, v))), vec_id) for vec_id, v in candidates
        )
        results += [
            (query_id, i + 1, vec_id, -s) for i, (s, vec_id) in enumerate(scored[:k])
        ]
    return sorted(results)


@pytest.mark.parametrize(
    "searcher",
    [
        TopKSearch(),
        TopKSearch(k=7, block_rows=16, shard_rows=10, fan_in=4, rows_per_product=5),
    ],
)
def test_top_k_matches_brute_force_with_ties_and_duplicates(spark, searcher):
    rng = random.Random(1)
    rows = [(vec_id, rng.choices(range(-1, 2), k=4)) for vec_id in range(-20, 200)]
    rows += [rows[20], (5, [9]), (10, [])]
    assert search(spark, rows, searcher) == brute_force(rows, searcher.k)


def test_scores_are_exact_beyond_double_precision_and_clamped_to_long_range(spark):
    big = 2**31 + 1
    rows = [
        (0, [big, 1]),
        (1, [big, 0]),
        (2, [big, 1]),
        (3, [2**62, 0]),
        (4, [-(2**62), 0]),
    ]
    scores = [score for *_, score in search(spark, rows)]
    assert scores == [MAX_SCORE, big**2 + 1, big**2, -MAX_SCORE]


def test_ignores_rows_with_nulls(spark):
    rows = [(0, [1]), (1, [2]), (2, None), (5, [None]), (None, [3])]
    assert search(spark, rows) == [(0, 1, 1, 2)]


@pytest.mark.parametrize("rows", [[], [(0, [1])], [(1, [1]), (2, [1])]])
def test_returns_empty_result_without_queries_or_candidates(spark, rows):
    assert search(spark, rows) == []


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    vector = lit([0.02, -0.001, math.nan, math.inf, -math.inf])
    assert spark.range(1).select(quantize(vector, 64)).first()[0] == [
        1,
        -1,
        None,
        None,
        None,
    ]


def test_query_matches_sql(spark, sample_dir):
    nearest = queries.nearest_embeddings(spark, sample_dir)
    assert_matches_sql(nearest, queries_sql.NEAREST_EMBEDDINGS, sample_dir)
