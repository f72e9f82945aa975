"""Batch jobs over the stored prediction topic: data quality checks and map views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from clearway.functions import severity
from clearway.functions.coordinates import is_valid_coordinate, map_tile
from clearway.functions.display import marker_colour, place_text, severity_text
from clearway.functions.times import HOUR, seconds_between
from clearway.functions.values import as_bit
from clearway.operators.markers import (
    LOCATION_KEYS,
    duration_text,
    to_marker_updates,
    merge_markers,
    take_latest_entries,
)
from clearway.operators.messages import (
    dead_letters,
    message_dedup_key,
    parse_messages,
    parse_valid_messages,
)
from clearway.operators.running import balanced_block_id, with_running_totals
from clearway.operators.sizing import broadcast_if_small, join_lookup
from clearway.sources.buckets import KeyedTable
from clearway.sources.folders import create_scratch_folder
from clearway.sources.tables import (
    materialize,
    read_table,
    save_table,
    stored,
    table_path,
)

# Map zoom levels, from continent scale down to town scale.
CLUSTER_ZOOMS = (4, 6, 8, 10, 12)
# Size in degrees of the grid cells used to bucket the marker table.
MARKER_SQUARE_DEGREES = 5


def _read_messages_with_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    records = read_table(spark, data_dir, "topic_messages")
    return parse_valid_messages(records).filter(isnotnull("level"))


def dead_letter_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write invalid messages to the dead-letter table with their rejection reason."""
    parsed = parse_messages(read_table(spark, data_dir, "topic_messages"))
    return save_table(dead_letters(parsed), output_dir, "dead_letters")


def message_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate and out-of-order messages per day."""
    records = read_table(spark, data_dir, "topic_messages")
    sent_at = col("sent_at")
    sent_date = sent_at.cast("date").alias("sent_date")
    duplicate_counts = records.groupBy(sent_date).agg(
        count("*").alias("n_messages"),
        (count("*") - count_distinct(message_dedup_key())).alias("n_resent"),
    )
    block_id = balanced_block_id(records, "msg_offset")
    lag = col("lag_seconds")
    lag_stats = (
        with_running_totals(
            records, [], ["msg_offset"], block_id, newest=(F.max, sent_at)
        )
        .withColumn("lag_seconds", seconds_between(sent_at, col("running_newest")))
        .groupBy(sent_date)
        .agg(
            count_if(lag > 0).alias("n_out_of_order"),
            count_if(lag > HOUR).alias("n_over_an_hour"),
            floor(F.max(lag) * 1000).cast("long").alias("max_lag_ms"),
        )
    )
    return duplicate_counts.join(lag_stats, "sent_date")


def upsert_map_markers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the topic's messages into a stored copy of the marker table.

    Only the buckets of grid cells with a message are read and rewritten.
    """
    seed = read_table(spark, data_dir, "map_markers")
    keys = list(LOCATION_KEYS)
    grid_cell = struct(*(floor(col(name) / MARKER_SQUARE_DEGREES) for name in keys))
    path = table_path(output_dir or create_scratch_folder(spark), "map_markers")
    markers = KeyedTable(spark, path, seed.schema, keys, grid_cell, seed)
    messages = parse_valid_messages(read_table(spark, data_dir, "topic_messages"))
    colour = coalesce(
        severity.severity_colour(col("level")),
        "colour",
        lit(severity.UNKNOWN_SEVERITY_COLOUR),
    )
    action = when(isnull("colour"), "inserted").otherwise("updated")
    with stored(merge_markers(to_marker_updates(messages))) as updates:
        joined = updates.join(
            markers.near(updates).select(*keys, "colour"), keys, "left"
        )
        changes = materialize(
            joined.withColumns({"merge_action": action, "colour": colour})
        )
    markers.upsert(changes)
    merged = join_lookup(markers.read(), changes.select(*keys, "merge_action"), keys)
    return merged.fillna({"merge_action": "kept"})


def compact_message_topic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the topic to the messages a new consumer needs to rebuild the same map and log.

    Retains each location's latest valid message and latest message with a severity, plus the
    messages in the log. The output topic_messages table is replaced atomically, so an interrupted
    run loses no data.
    """
    records = read_table(spark, data_dir, "topic_messages")
    with stored(
        parse_valid_messages(records).select("msg_offset", *LOCATION_KEYS, "level")
    ) as messages:
        has_severity = isnotnull("level")
        offset = col("msg_offset")
        latest_offsets = messages.groupBy(*LOCATION_KEYS).agg(
            F.max(offset).alias("sets_radius"),
            F.max(when(has_severity, offset)).alias("sets_colour"),
        )
        log_offsets = take_latest_entries(messages.filter(has_severity)).select(
            lit("in_log"), offset
        )
        roles = latest_offsets.unpivot(
            [], ["sets_radius", "sets_colour"], "role", "msg_offset"
        )
        role_flags = (
            bool_or(col("role") == role).alias(role)
            for role in ("sets_radius", "sets_colour", "in_log")
        )
        with stored(
            roles.dropna().union(log_offsets).groupBy(offset).agg(*role_flags)
        ) as retained_offsets:
            compacted = records.join(broadcast_if_small(retained_offsets), "msg_offset")
            return save_table(compacted, output_dir, "topic_messages", kept_versions=1)


def marker_popups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each marker's popup from its latest message with a severity."""
    popup = struct(
        "msg_offset",
        severity_text(col("level")).alias("severity_text"),
        duration_text().alias("duration_text"),
        place_text(col("city"), col("street")).alias("place_text"),
        "weather",
        "temperature",
        "time_text",
    )
    return (
        _read_messages_with_severity(spark, data_dir)
        .groupBy(*LOCATION_KEYS)
        .agg(max_by(popup, "msg_offset").alias("popup"))
        .select(*LOCATION_KEYS, "popup.*")
    )


def cluster_map_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster markers by map tile, for zoom levels too coarse to show them individually.

    A cluster takes its markers' centroid, maximum radius and highest-severity colour. Markers
    with invalid coordinates are excluded. Coarser zoom levels are rolled up from the finest level
    rather than recomputed from the markers.
    """
    messages = parse_valid_messages(read_table(spark, data_dir, "topic_messages"))
    lat = col("lat")
    lng = col("lng")
    max_zoom = max(CLUSTER_ZOOMS)
    x, y = map_tile(lat, lng, max_zoom)
    agg_exprs = (
        *(F.sum(name).alias(name) for name in ("lat", "lng", "n_markers", "n_severe")),
        *(F.max(name).alias(name) for name in ("radius", "level")),
    )
    return (
        merge_markers(to_marker_updates(messages.filter(is_valid_coordinate(lat, lng))))
        .withColumns(
            {"n_markers": lit(1), "n_severe": as_bit(severity.is_severe("level"))}
        )
        .groupBy(x.alias("x"), y.alias("y"))
        .agg(*agg_exprs)
        .withColumn("zoom", explode(lit(list(CLUSTER_ZOOMS))))
        .groupBy(
            "zoom",
            *(expr(f"{axis} >> ({max_zoom} - zoom) AS tile_{axis}") for axis in "xy"),
        )
        .agg(*agg_exprs)
        .withColumns({name: col(name) / col("n_markers") for name in LOCATION_KEYS})
        .withColumn("colour", marker_colour(col("level")))
        .drop("level")
    )


def marker_severity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each marker's severity history (SCD Type 2), to replay map colours at any offset.

    A run of equal severity is identified by the latest preceding message with a different
    severity, which also ends the previous run. That message is found with running maxima, so a
    hot location key is spread across many tasks.
    """
    offset = col("msg_offset")
    level = col("level")
    messages = materialize(
        _read_messages_with_severity(spark, data_dir).select(
            *LOCATION_KEYS, offset, level
        )
    )
    with_last_offsets = with_running_totals(
        messages,
        LOCATION_KEYS,
        [offset],
        balanced_block_id(messages, offset),
        **{f"last_{n}": (F.max, when(level == n, offset)) for n in severity.NAMES},
    )
    boundary_candidates = [
        when(
            (level != n) & isnotnull(f"running_last_{n}"),
            struct(col(f"running_last_{n}").alias("offset"), lit(n).alias("level")),
        )
        for n in severity.NAMES
    ]
    runs = materialize(
        with_last_offsets.groupBy(
            *LOCATION_KEYS, level, greatest(*boundary_candidates).alias("before")
        ).agg(
            F.min(offset).alias("from_offset"),
            F.max(offset).alias("last_offset"),
            count("*").alias("n_messages"),
        )
    )
    next_runs = runs.select(
        col("before.offset").alias("last_offset"), col("from_offset").alias("to_offset")
    )
    return runs.join(next_runs, "last_offset", "left").select(
        "from_offset",
        *LOCATION_KEYS,
        "to_offset",
        level.alias("severity"),
        col("before.level").alias("previous_severity"),
        "n_messages",
    )
