"""Spatial clustering of accidents: hotspots and secondary accidents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, log2

from clearway.functions.coordinates import grid_index, is_valid_coordinate
from clearway.functions.severity import is_severe
from clearway.functions.times import epoch_seconds
from clearway.operators.chains import with_primary_accidents, with_roots
from clearway.operators.cleaning import remove_duration_outliers
from clearway.operators.regions import label_regions
from clearway.operators.running import with_running_totals
from clearway.operators.sizing import join_lookup, materialize_if_large
from clearway.operators.vocabulary import most_frequent_value
from clearway.sources.tables import materialize, read_table

DENSE_CELL_MIN_ACCIDENTS = 3
SECONDARY_RADIUS_MILES = 2


def _read_accidents_with_grid_cell(
    spark: SparkSession, data_dir: str, decimals: int
) -> DataFrame:
    lat, lng = col("start_lat"), col("start_lng")
    accidents = read_table(spark, data_dir, "accident_history").filter(
        is_valid_coordinate(lat, lng)
    )
    return accidents.withColumns(
        {"cell_lat": grid_index(lat, decimals), "cell_lng": grid_index(lng, decimals)}
    )


def hotspot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models' 0.1-degree grid cells by accident count and find each cell's top street."""
    street_stats = (
        _read_accidents_with_grid_cell(spark, data_dir, decimals=1)
        .withColumnsRenamed({"cell_lat": "lat_tenths", "cell_lng": "lng_tenths"})
        .groupBy("lat_tenths", "lng_tenths", "street")
        .agg(
            count("*").alias("accidents"),
            count_if(is_severe()).alias("severe"),
            F.sum("severity").alias("severity_sum"),
        )
    )
    cells = materialize(
        street_stats.groupBy("lat_tenths", "lng_tenths").agg(
            F.sum("accidents").alias("n_accidents"),
            F.sum("severe").alias("n_severe"),
            (F.sum("severity_sum") / F.sum("accidents")).alias("mean_severity"),
            most_frequent_value(col("street"), col("accidents")).alias("top_street"),
        )
    )
    # Rank depends only on the count, and n accidents yield at most sqrt(2n) distinct counts.
    counts = cells.groupBy("n_accidents").count()
    block = floor(log2("n_accidents"))
    totals = with_running_totals(
        counts, [], ["n_accidents"], block, cells=(F.sum, col("count"))
    )
    cell_rank = col("total_cells") - col("running_cells") + 1
    ranks = materialize_if_large(
        totals.select("n_accidents", cell_rank.alias("cell_rank"))
    )
    return join_lookup(cells, ranks, "n_accidents").select(*cells.columns, "cell_rank")


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent dense 0.01-degree grid cells into connected regions and corridors."""
    dense_cells = (
        _read_accidents_with_grid_cell(spark, data_dir, decimals=2)
        .groupBy("cell_lat", "cell_lng")
        .agg(count("*").alias("n_accidents"))
        .filter(col("n_accidents") >= DENSE_CELL_MIN_ACCIDENTS)
    )
    cells = label_regions(dense_cells)
    region_keys = ["region_lat", "region_lng"]
    totals = cells.groupBy(region_keys).agg(
        count("*").alias("region_cells"), F.sum("n_accidents").alias("region_accidents")
    )
    with_totals = join_lookup(cells, materialize_if_large(totals), region_keys)
    return with_totals.select(*cells.columns, "region_cells", "region_accidents")


def link_secondary_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link accidents to an earlier, still open accident nearby and find each chain's root."""
    trimmed, _ = remove_duration_outliers(
        read_table(spark, data_dir, "accident_history")
    )
    accidents = trimmed.filter(
        is_valid_coordinate(col("start_lat"), col("start_lng"))
    ).select(
        "accident_id",
        col("start_lat").alias("lat"),
        col("start_lng").alias("lng"),
        epoch_seconds(col("start_time")).alias("second"),
        epoch_seconds(col("end_time")).alias("end_second"),
    )
    links = with_primary_accidents(
        materialize(accidents), SECONDARY_RADIUS_MILES
    ).select(
        "accident_id",
        col("primary.accident_id").alias("primary_id"),
        "primary.gap_seconds",
        "primary.gap_miles",
    )
    return with_roots(links)
