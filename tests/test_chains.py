"""Test accident linking on synthetic data against a brute-force pairwise comparison."""

import random
from datetime import datetime, timedelta

import pytest

from clearway.operators import chains
from clearway.plans import hotspots, hotspots_sql
from clearway.sources.tables import materialize
from tests import odd_tables
from tests.support import assert_matches_sql


@pytest.fixture
def town_dir(tmp_path):
    """Write a spatially skewed accident history with a dense centre and sparse surroundings."""
    rng = random.Random(1)
    noon = datetime(2024, 3, 1, 12)
    history = []
    for accident_id in range(600):
        spread_degrees = 0.04 if accident_id % 2 else 0.4
        start = noon + timedelta(seconds=rng.randrange(2000))
        history.append(
            {
                "accident_id": accident_id,
                "start_lat": round(
                    40 + rng.uniform(-spread_degrees, spread_degrees), 2
                ),
                "start_lng": round(
                    -90 + rng.uniform(-spread_degrees, spread_degrees), 2
                ),
                "start_time": start,
                "end_time": start
                + timedelta(seconds=rng.choice([1, 2, 32, 33, 34, 900])),
            }
        )
    return odd_tables.write(tmp_path, {"accident_history": history})


def get_broadcast_columns(plan) -> set[str]:
    if plan.nodeName() == "BroadcastExchange":
        return set(plan.schema().fieldNames())
    if plan.nodeName() == "AdaptiveSparkPlan":
        return get_broadcast_columns(plan.executedPlan())
    children = plan.children()
    return set().union(
        *(get_broadcast_columns(children.apply(n)) for n in range(children.size()))
    )


def test_links_dense_and_sparse_cells_without_broadcasting_accidents(
    spark, town_dir, monkeypatch
):
    broadcast_columns = set()

    def spy_materialize(df):
        broadcast_columns.update(
            get_broadcast_columns(df._jdf.queryExecution().executedPlan())
        )
        return materialize(df)

    monkeypatch.setattr(chains, "materialize", spy_materialize)
    monkeypatch.setattr(chains, "CROWDED_CELL", 20, raising=False)
    linked_df = hotspots.link_secondary_accidents(spark, town_dir)
    assert_matches_sql(linked_df, hotspots_sql.ACCIDENT_CHAINS, town_dir)
    assert broadcast_columns <= {"cell"}
