"""Choose execution strategies based on DataFrame size."""

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, explode, lit, sequence, spark_partition_id

from clearway.sources.tables import materialize

BROADCAST_BYTES = 16 * 1024**2
STREAM_SALTS = 64


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the files or cached data that a DataFrame reads.

    Spark's estimate of the output size can be far too low once most columns are pruned.
    """
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize a filtered or aggregated join side unless its input is already small.

    The result may be much smaller than its input. Materializing lets its actual size determine
    the join strategy before the other side is shuffled unnecessarily.
    """
    return rows if estimate_input_bytes(rows) <= BROADCAST_BYTES else materialize(rows)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to a join side only if it is small.

    A larger side falls back to a shuffle join, where adaptive query execution handles skew.
    """
    return broadcast(rows) if estimate_input_bytes(rows) <= BROADCAST_BYTES else rows


def join_lookup(rows: DataFrame, table: DataFrame, on: str | list[str]) -> DataFrame:
    """Left join a lookup table with unique join keys; unmatched rows get nulls."""
    if not rows.isStreaming or estimate_input_bytes(table) <= BROADCAST_BYTES:
        return rows.join(broadcast_if_small(table), on, "left")
    # Stateful streams run without adaptive query execution, so skewed keys must be salted.
    join_keys = [on] if isinstance(on, str) else on
    salted_df = rows.withColumn("_salt", spark_partition_id() % STREAM_SALTS)
    replicated_df = table.withColumn(
        "_salt", explode(sequence(lit(0), lit(STREAM_SALTS - 1)))
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], "left").drop("_salt")


def collect_at_most(rows: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver, raising ``ValueError`` if it exceeds ``max_rows``."""
    collected = rows.take(max_rows + 1)
    if len(collected) > max_rows:
        raise ValueError(f"{description} has more than the supported {max_rows} rows")
    return collected
