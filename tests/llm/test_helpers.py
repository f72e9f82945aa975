from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from clearway.llm import queries, skew, workspace
from clearway.llm.arrays import mix64
from clearway.llm.shards import Shards
from clearway.llm.url_filter import BLOCK, UrlFilter
from clearway.llm.workspace import SHUFFLE_CLEANUP_CONF, Workspace, keep
from clearway.sources.tables import read_table
from tests.llm.support import PYTHON_OPERATOR_PATTERN
from tests.support import settings

NO_AQE_OR_BROADCAST_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_workspace_deletes_replaced_tables_immediately_and_others_on_exit(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    with Workspace() as ws:
        original = ws.store("numbers", spark.range(3))
        replacement = ws.store("numbers", original.filter("id > 0"))
        assert not get_first_input_file(original).exists()
        result = keep(replacement)
    assert not get_first_input_file(replacement).exists()
    assert result.count() == 2
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == "false"


@pytest.mark.parametrize("may_broadcast", [False, True])
def test_salted_lookup_spreads_hot_key_across_partitions_without_broadcast(
    spark, monkeypatch, may_broadcast
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 1)
    lookup_df = keep(spark.range(2).withColumn("value", lit(7)))
    join_key = (col("id") > 10).cast("long")
    with settings(spark, NO_AQE_OR_BROADCAST_SETTINGS):
        joined = skew.salted_lookup(
            spark.range(8000), join_key, lookup_df, "id", None, may_broadcast
        )
        assert "Broadcast" not in get_executed_plan(joined)
        rows = joined.withColumn("task", spark_partition_id()).collect()
    assert [row.value for row in rows] == [7] * 8000
    assert max(Counter(row.task for row in rows).values()) < 4000


def test_url_filter_spreads_hot_url_across_partitions_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    pages = spark.range(8000).selectExpr(
        "id page_id", "'http://casino.test/' url", "'' html"
    )
    with settings(spark, NO_AQE_OR_BROADCAST_SETTINGS):
        classified_pages = UrlFilter(blocked_words=["casino"], n_steps=1).judge_pages(
            keep(pages)
        )
        rows = classified_pages.withColumn("task", spark_partition_id()).collect()
    assert [row.verdict for row in rows] == [BLOCK] * 8000
    assert max(Counter(row.task for row in rows).values()) < 4000


def test_shards_receive_global_counts(spark):
    df = spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 2000) word", "1 n_bytes"
    )

    def hash_words(shard):
        return mix64(shard["word"].to_numpy().astype(np.uint64))

    def attach_counts(shard, lookup_counts):
        return pa.table({"word": shard["word"], "n": lookup_counts(hash_words(shard))})

    shards = Shards(df, ["id"], shard_bytes=100)
    rows = shards.apply_with_counts(
        hash_words, attach_counts, "word long, n long"
    ).collect()
    assert shards.count > 20 and len(rows) == 3000
    assert set(rows) == set(Counter(row.word for row in rows).items())


@pytest.mark.parametrize(
    "query",
    [
        queries.mixture_draws,
        queries.personal_data_spans,
        lambda spark, data_dir: queries.url_verdicts(
            read_table(spark, data_dir, "pages")
        ),
    ],
    ids=["mixing", "personal data", "urls"],
)
def test_physical_plans_contain_no_python_operators(
    spark, small_sample_dir, monkeypatch, query
):
    plans, original_write = [], workspace._write

    def record_plan_and_write(df, folder):
        plans.append(get_executed_plan(df))
        return original_write(df, folder)

    monkeypatch.setattr(workspace, "_write", record_plan_and_write)
    plans.append(get_executed_plan(query(spark, small_sample_dir)))
    assert len(plans) > 1 and not any(map(PYTHON_OPERATOR_PATTERN.search, plans))
