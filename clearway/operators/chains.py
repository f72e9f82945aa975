"""Link possible secondary accidents to their primary accident and resolve the resulting chains.

Joins between accidents use a merge hint. Spark estimates size from compressed files and ignores
exploded rows, so it would otherwise collect millions of rows on the driver to broadcast them.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    cos,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    radians,
    sequence,
    sin,
    struct,
    xxhash64,
    zeroifnull,
)

from clearway.functions.coordinates import EARTH_RADIUS_MILES, haversine_miles
from clearway.operators.joins import salted_join
from clearway.sources.tables import materialize

# Growth factor of the lookback window between search passes.
LOOK_BACK_FACTOR = 32
# Spatiotemporal cells with more accidents than this skip the all-pairs comparison.
CROWDED_CELL = 512
_START_COLUMNS = ("second", "lat", "lng")


@dataclass(frozen=True)
class _Grid:
    """A grid with time buckets of ``seconds`` and cubes of side ``reaches * max_miles``.

    Using 3D cubes avoids special cases at the poles and the antimeridian.
    """

    max_miles: float
    reaches: int
    seconds: int

    def locate(self, starts: DataFrame) -> DataFrame:
        """Add the ``cell`` that contains each accident's start time and location."""
        cube = map(floor, self._axes().values())
        return starts.withColumn("cell", xxhash64(self._slot(col("second")), *cube))

    def spread(self, candidates: DataFrame, min_gap: int, max_gap: int) -> DataFrame:
        """Replicate each accident as ``other`` to every ``cell`` it affects in the gap range."""
        first = col("second") + min_gap
        last = least(col("second") + max_gap, col("end_second") - 1)
        axes, radius = self._axes(), 1 / self.reaches
        ranges = {"slot": (self._slot(first), self._slot(last))}
        for name in axes:
            ranges[f"cube_{name}"] = floor(col(name) - radius), floor(
                col(name) + radius
            )
        df = candidates.filter(first <= last).withColumns(axes)
        for name, bounds in ranges.items():
            df = df.withColumn(name, explode(sequence(*bounds)))
        other = struct(*candidates.columns).alias("other")
        return df.select(xxhash64(*ranges).alias("cell"), other)

    def _slot(self, second: Column) -> Column:
        return floor(second / self.seconds)

    def _axes(self) -> dict[str, Column]:
        lat, lng = radians("lat"), radians("lng")
        radius = EARTH_RADIUS_MILES / (self.reaches * self.max_miles)
        xy_radius = radius * cos(lat)
        return {
            "x": xy_radius * cos(lng),
            "y": xy_radius * sin(lng),
            "z": radius * sin(lat),
        }


def with_primary_accidents(accidents: DataFrame, max_miles: float) -> DataFrame:
    """Add ``primary``, the most recent earlier accident within ``max_miles`` that is still open.

    ``accidents`` must be materialized, with accident_id, lat, lng, ``second`` and ``end_second``.
    The primary is a struct of gap_seconds, accident_id (lowest on a tie) and gap_miles, or null.

    Candidates are matched with a single join on grid cell. Dense cells are searched separately.
    """
    duration = greatest(col("end_second") - col("second"), lit(1))
    max_duration, mean_duration = (
        n or 1 for n in accidents.agg(F.max(duration), avg(duration)).first()
    )
    candidates = accidents.groupBy(*_START_COLUMNS, "end_second").agg(
        F.min("accident_id").alias("id")
    )
    candidates = materialize(candidates)

    # On average an accident maps to three of these cells, including the one it starts in.
    grid = _Grid(max_miles, reaches=8, seconds=math.ceil(2 * mean_duration))
    starts = grid.locate(candidates.select(*_START_COLUMNS))
    exploded = grid.spread(candidates, 0, max_duration)
    cell_counts = exploded.groupBy("cell").count()
    dense_cells = materialize(
        cell_counts.filter(col("count") > CROWDED_CELL).select("cell")
    )
    sparse_starts, sparse_candidates = (
        df.join(dense_cells, "cell", "anti") for df in (starts, exploded)
    )
    pairs = sparse_starts.hint("merge").join(sparse_candidates, "cell")
    matches = [_find_latest_open_primary(pairs, max_miles, 1, max_duration)]
    if not dense_cells.isEmpty():
        dense_starts = (
            starts.join(dense_cells, "cell", "semi").select(*_START_COLUMNS).distinct()
        )
        dense_candidates = (
            exploded.join(dense_cells, "cell", "semi").select("other.*").distinct()
        )
        matches += _search_primaries(
            dense_starts, materialize(dense_candidates), max_miles, max_duration
        )
    primaries = reduce(DataFrame.union, matches)
    return salted_join(
        accidents.hint("merge"), primaries, [*_START_COLUMNS], "accident_id", "left"
    )


def _search_primaries(
    unmatched: DataFrame, candidates: DataFrame, max_miles: float, max_duration: int
) -> list[DataFrame]:
    """Return the matched starts and their ``primary``, as one DataFrame per lookback pass.

    Each pass looks further back, and only for starts that are still unmatched. In dense areas a
    start is therefore compared with the last few seconds of accidents rather than all open ones.
    """
    n_passes = 1 + math.ceil(math.log(max_duration, LOOK_BACK_FACTOR))
    gaps = [0, *(min(LOOK_BACK_FACTOR**i, max_duration) for i in range(n_passes))]
    matches = []
    for prev_gap, max_gap in pairwise(gaps):
        unmatched = materialize(unmatched).hint("merge")
        if unmatched.isEmpty():
            break
        grid = _Grid(max_miles, reaches=2, seconds=max_gap)
        exploded = grid.spread(candidates, prev_gap + 1, max_gap)
        pairs = salted_join(
            grid.locate(unmatched), exploded, ["cell"], struct(*_START_COLUMNS)
        )
        matches.append(
            materialize(
                _find_latest_open_primary(pairs, max_miles, prev_gap + 1, max_gap)
            )
        )
        unmatched = unmatched.join(matches[-1], [*_START_COLUMNS], "anti")
    return matches


def _find_latest_open_primary(
    pairs: DataFrame, max_miles: float, min_gap: int, max_gap: int
) -> DataFrame:
    """Return each start's latest open ``primary`` in the gap range, omitting unmatched starts."""
    second, other = col("second"), col("other")
    gap = second - other["second"]
    miles = haversine_miles(col("lat"), col("lng"), other["lat"], other["lng"])
    is_candidate = gap.between(min_gap, max_gap) & (other["end_second"] > second)
    primary = struct(
        gap.alias("gap_seconds"),
        other["id"].alias("accident_id"),
        miles.alias("gap_miles"),
    )
    candidates = pairs.filter(is_candidate & (miles <= max_miles)).withColumn(
        "primary", primary
    )
    return candidates.groupBy(*_START_COLUMNS).agg(F.min("primary").alias("primary"))


def with_roots(links: DataFrame) -> DataFrame:
    """Add ``root_id`` and ``chain_depth`` by following ``primary_id`` to the root of each chain.

    Pointer jumping doubles the distance covered in each pass, so even long chains need few passes.
    Roots are excluded from the loop. The join is salted because many accidents can share a root.
    """
    initial_columns = {
        "root_id": coalesce("primary_id", "accident_id"),
        "chain_depth": isnotnull("primary_id").cast("long"),
        "is_final": isnull("primary_id"),
    }
    updated_columns = {
        "root_id": coalesce("ahead.root_id", "root_id"),
        "chain_depth": col("chain_depth") + zeroifnull("ahead.chain_depth"),
        "is_final": coalesce("ahead.is_final", lit(True)),
    }
    links = materialize(links.withColumns(initial_columns))
    roots = links.filter("is_final")
    chains = links.filter(~col("is_final"))
    while not (unresolved := chains.filter(~col("is_final"))).isEmpty():
        ancestors = chains.select("accident_id", struct(*initial_columns)).toDF(
            "root_id", "ahead"
        )
        updated = salted_join(
            unresolved.hint("merge"), ancestors, ["root_id"], "accident_id", "left"
        )
        updated = updated.withColumns(updated_columns).drop("ahead")
        chains = materialize(chains.filter("is_final").unionByName(updated))
    return roots.unionByName(chains).drop("is_final")
