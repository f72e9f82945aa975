"""Test skew-handling operators against brute-force results, using unusually small blocks."""

import random
from collections import Counter
from itertools import accumulate, product

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from clearway.operators.intervals import summarize_overlaps
from clearway.operators.keys import deduplicate_stream
from clearway.operators.keys import first_per_key
from clearway.operators.metrics import compute_classification_metrics
from clearway.operators.regions import GRID_SIDE, TILE_SIDES, label_regions
from clearway.operators.running import balanced_block_id, with_running_totals
from clearway.operators.sizing import collect_at_most
from clearway.plans.preparation import split_train_test
from clearway.sources.tables import table_from_rows
from tests import odd_tables
from tests.support import (
    assert_same_rows,
    index_by_key,
    collect_rows,
    run_sql,
    settings,
)


def test_running_totals_continue_across_blocks(spark):
    rng = random.Random(1)
    rows = [
        {"key": rng.choice(["a", None]), "at": n, "n": rng.randint(-9, 9)}
        for n in range(3000)
    ]
    df = table_from_rows(
        spark, rng.sample(rows, len(rows)), "key string, at int, n int"
    )
    block_id = balanced_block_id(df, "at")
    measures = {"sum": (F.sum, col("n")), "max": (F.max, col("n"))}
    actual = index_by_key(
        collect_rows(with_running_totals(df, ["key"], ["at"], block_id, **measures)),
        "at",
    )
    for key in ("a", None):
        group = [actual[row["at"]] for row in rows if row["key"] == key]
        values = [row["n"] for row in group]
        assert [row["running_sum"] for row in group] == list(accumulate(values))
        assert [row["running_max"] for row in group] == list(accumulate(values, max))
        assert {row["total_sum"] for row in group} == {sum(values)}


def test_blocks_stay_small_for_skewed_values(spark):
    skewed_df = spark.range(30_000).select(F.pow(col("id") / 30_000, 20).alias("value"))
    block_sizes = skewed_df.groupBy(balanced_block_id(skewed_df, "value")).count()
    assert block_sizes.agg(F.max("count")).first()[0] < 30_000 / 4


@pytest.mark.parametrize("block_seconds", [1, 7, 1000])
def test_overlaps_match_brute_force_per_second_counts(spark, block_seconds):
    rng = random.Random(2)
    rows = []
    for key in range(30):
        for start in rng.choices(range(-60, 60), k=key + 1):
            rows.append(
                {
                    "key": key,
                    "start": start,
                    "end": start + rng.choice([1, 1, 2, 7, 30]),
                }
            )
    invalid_rows = [{"key": 0, "start": 5, "end": end} for end in (5, 4, None)]
    df = table_from_rows(spark, rows + invalid_rows, "key int, start long, end long")
    expected = []
    for key in range(30):
        open_counts = Counter(
            s for r in rows if r["key"] == key for s in range(r["start"], r["end"])
        )
        peak_second = max(sorted(open_counts), key=open_counts.get)
        expected.append(
            (key, key + 1, open_counts[peak_second], peak_second, len(open_counts))
        )
    result_df = summarize_overlaps(df, ["key"], col("start"), col("end"), block_seconds)
    assert sorted(map(tuple, result_df.collect())) == expected


@pytest.mark.parametrize("block_seconds", [10, 1000])
def test_overlaps_handle_adjacent_duplicate_and_invalid_intervals(spark, block_seconds):
    adjacent = [(1, 0, 5), (1, 5, 10), (1, 10, 12), (1, 12, 25), (1, 25, 26)]
    duplicates = [(None, 2, 4), (None, 4, 6), (None, 4, 30)] * 2
    invalid = [(2, None, 3), (2, 3, None), (2, 3, 3)]
    rows = [
        dict(zip(("key", "start", "end"), row))
        for row in adjacent + duplicates + invalid
    ]
    df = table_from_rows(spark, rows, "key int, start long, end long")
    result_df = summarize_overlaps(df, ["key"], col("start"), col("end"), block_seconds)
    assert set(map(tuple, result_df.collect())) == {
        (1, 5, 1, 0, 26),
        (None, 6, 4, 4, 28),
    }


def get_shuffle_row_counts(plan) -> list[int]:
    """Return the number of rows written by each shuffle in an executed plan, upstream first."""
    children = (plan.children().apply(i) for i in range(plan.children().size()))
    upstream_counts = [
        n_rows for child in children for n_rows in get_shuffle_row_counts(child)
    ]
    metric = plan.metrics().get("shuffleRecordsWritten")
    return (
        [*upstream_counts, metric.get().value()]
        if metric.isDefined()
        else upstream_counts
    )


def test_each_interval_is_shuffled_once_as_a_single_row(spark):
    start = col("id")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        df = spark.range(1000).withColumn("key", start % 3)
        result_df = summarize_overlaps(df, ["key"], start, start + 10_000)
        assert sum(row.n_intervals for row in result_df.collect()) == 1000
        assert get_shuffle_row_counts(
            result_df._jdf.queryExecution().executedPlan()
        ) == [1000, 3]


def test_dense_block_is_preaggregated_per_second_before_shuffle(spark):
    start = col("id") % 100
    end = 100 + col("id") % 101
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        df = spark.range(0, 30_000, numPartitions=1).withColumn("key", lit(1))
        result_df = summarize_overlaps(df, ["key"], start, end)
        assert list(map(tuple, result_df.collect())) == [(1, 30_000, 30_000, 99, 200)]
        assert get_shuffle_row_counts(
            result_df._jdf.queryExecution().executedPlan()
        ) == [201, 201, 1]


@pytest.mark.parametrize("tile_sides", [TILE_SIDES, (4, 16, GRID_SIDE)])
def test_regions_match_a_flood_fill(spark, tile_sides):
    rng = random.Random(3)
    cells = {cell for cell in product(range(-30, 30), repeat=2) if rng.random() < 0.38}
    cells |= {(100 + step, 5000 - step) for step in range(6000)} | {
        (9000, 18000),
        (9000, -18000),
    }
    expected = {}
    for seed_cell in sorted(cells):
        frontier = [seed_cell]
        while frontier:
            lat, lng = cell = frontier.pop()
            if cell in cells and cell not in expected:
                expected[cell] = seed_cell
                frontier += product((lat - 1, lat, lat + 1), (lng - 1, lng, lng + 1))
    rows = [{"cell_lat": lat, "cell_lng": lng} for lat, lng in cells]
    df = table_from_rows(spark, rows, "cell_lat int, cell_lng int")
    assert {
        row[:2]: row[2:] for row in label_regions(df, tile_sides).collect()
    } == expected


def test_deduplicates_before_shuffle_without_python_udfs(spark):
    keys = [0 if n % 3 == 0 else n % 50 for n in range(400)] + [0] * 40
    df = table_from_rows(
        spark, [{"key": key, "n": -key} for key in keys], "key long, n long"
    )
    result_df = deduplicate_stream(df.repartition(2), "key")
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "partial_first" in plan and "Arrow" not in plan
    assert sorted(result_df.collect()) == [(key, -key) for key in range(50)]


def test_classification_metrics_match_spark_ml(spark):
    rng = random.Random(4)
    rows = [
        {"label": rng.randint(0, 3), "prediction": rng.randint(1, 4)}
        for _ in range(500)
    ]
    predictions_df = table_from_rows(
        spark, rows, "model string, label double, prediction double"
    )
    actual = compute_classification_metrics(predictions_df, ["model"]).first()
    metric_names = {
        "accuracy": "accuracy",
        "weighted_precision": "weightedPrecision",
        "weighted_recall": "weightedRecall",
        "weighted_f1": "f1",
    }
    for column, ml_metric in metric_names.items():
        expected = MulticlassClassificationEvaluator(metricName=ml_metric).evaluate(
            predictions_df
        )
        assert actual[column] == pytest.approx(expected, abs=1e-12)


def test_split_holds_out_20_percent_of_each_severity_and_year(spark, sample_dir):
    splits = index_by_key(
        collect_rows(split_train_test(spark, sample_dir)), "accident_id"
    )
    sql = "SELECT accident_id, severity, year(start_time) AS year FROM accident_history"
    accidents = run_sql(sql, sample_dir)
    assert len(splits) == len(accidents)
    group_sizes, test_counts = Counter(), Counter()
    for accident in accidents:
        groups = ["all", accident["severity"], accident["year"]]
        group_sizes.update(groups)
        if splits[accident["accident_id"]]["split_name"] == "test":
            test_counts.update(groups)
    assert all(
        abs(test_counts[group] - n / 5) <= 2 * n**0.5
        for group, n in group_sizes.items()
    )


def test_split_is_independent_of_row_order_and_file_layout(spark, odd_dir, tmp_path):
    history = odd_tables.generate_tables()["accident_history"][::-1]
    for part_no in range(3):
        odd_tables.append_part_file(tmp_path, "accident_history", history[part_no::3])
    splits = [
        collect_rows(split_train_test(spark, path)) for path in (odd_dir, str(tmp_path))
    ]
    assert_same_rows(*splits)


def test_collect_at_most_raises_when_row_limit_is_exceeded(spark):
    assert len(collect_at_most(spark.range(5), 5, "The table")) == 5
    with pytest.raises(ValueError, match="The table has more than"):
        collect_at_most(spark.range(6), 5, "The table")


def test_first_per_key_handles_helper_column_name_collision(spark):
    df = spark.createDataFrame(
        [(1, "b"), (1, "a"), (None, "c")], "key int, _place string"
    )
    assert dict(first_per_key(df, "key", col("_place")).collect()) == {
        1: "a",
        None: "c",
    }
