"""Line-level suffix array and longest common prefix (LCP) array, built by prefix doubling.

A unique line cannot be part of a repeat, so it only splits its document into *stretches* of
consecutive repeated lines. A suffix runs from a repeated line to the end of its stretch. Each pass
doubles the prefix length used for ranking, by combining the ranks of the two halves. A stretch is
finished once the prefix length covers it, so later passes process only the few long stretches.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    dense_rank,
    element_at,
    explode,
    lag,
    last,
    lead,
    lit,
    row_number,
    shiftleft,
    sort_array,
    struct,
    when,
    zip_with,
)

from clearway.llm.columns import count_where
from clearway.llm.skew import with_range_blocks
from clearway.llm.workspace import Workspace
from clearway.operators.joins import salt

# A rank stores the position within a range block in this many low bits, and the block id above.
POSITION_BITS = 32
# Sentinel rank for positions past the end of a stretch; sorts before every line.
END = -1


def build_line_suffix_array(lines: DataFrame, work: Workspace) -> DataFrame:
    """Build the suffix array of materialised rows of ``doc``, ``line_no`` and ``line``.

    ``doc`` can be any sortable key. Returns ``doc``, ``line_no``, ``rank`` (increasing in suffix
    order, with gaps) and ``lcp``, the number of leading lines shared with the previous suffix.
    """
    ranked = work.store("width 1", _initial_ranks(lines))
    stretches = _collect_stretch_line_ids(ranked)
    finished, width = [], 1
    max_length = ranked.agg(F.max("stretch_lines")).first()[0] or 0
    while width < max_length:
        is_finished = col("stretch_lines") <= width
        finished.append(ranked.filter(is_finished))
        width *= 2
        ranked = work.store(
            f"width {width}", _prefix_doubling_step(ranked.filter(~is_finished), width)
        )
    suffixes = reduce(DataFrame.union, finished, ranked)
    return _with_lcp_lengths(
        work.store("neighbours", _with_previous_suffix(suffixes)), stretches
    )


def _stretch_window() -> Window:
    return Window.partitionBy("doc", "stretch").orderBy("line_no")


def _global_rank(local_rank: Column) -> Column:
    return shiftleft(col("block").cast("long"), POSITION_BITS) + local_rank


def _with_rank(df: DataFrame, key: Column) -> DataFrame:
    """Add a global ``rank`` by key (equal keys tie) and flag possible duplicates as ``may_repeat``.

    A block's boundary key always ranks first in it, whatever the partition, so its rows are salted.
    """
    blocked = with_range_blocks(df.withColumn("key", key), "key")
    blocked = blocked.withColumn(
        "salt", when(col("on_border"), salt(df, "doc", "line_no"))
    )
    window = Window.partitionBy("block", "salt").orderBy("key")
    rank = when(col("on_border"), 0).otherwise(dense_rank().over(window))
    has_duplicate = col("key").isin(lag("key").over(window), lead("key").over(window))
    return blocked.withColumns(
        {"rank": _global_rank(rank), "may_repeat": col("on_border") | has_duplicate}
    )


def _initial_ranks(lines: DataFrame) -> DataFrame:
    """Rank the suffixes by their first line. This rank also serves as the line's id."""
    repeated = (
        _with_rank(lines, col("line"))
        .filter("may_repeat")
        .select("doc", "line_no", "rank")
    )
    doc_window = Window.partitionBy("doc").orderBy("line_no")
    segmented = repeated.withColumn(
        "stretch", col("line_no") - row_number().over(doc_window)
    )
    stretch_window = _stretch_window()
    full_window = stretch_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return segmented.select(
        "doc",
        "line_no",
        "stretch",
        count("*").over(full_window).alias("stretch_lines"),
        lag("rank").over(stretch_window).alias("line_before"),
        array("rank").alias("ranks"),
        lead("rank", 1, END).over(stretch_window).alias("second_half"),
    )


def _prefix_doubling_step(suffixes: DataFrame, width: int) -> DataFrame:
    """Append the ``width``-line prefix rank to ``ranks`` and get the rank ``width`` lines ahead."""
    rank_pair = struct(element_at("ranks", -1).alias("first_half"), "second_half")
    updated_columns = {
        "ranks": array_append("ranks", col("rank")),
        "second_half": lead("rank", width, END).over(_stretch_window()),
    }
    return (
        _with_rank(suffixes, rank_pair)
        .withColumns(updated_columns)
        .select(*suffixes.columns)
    )


def _with_previous_suffix(suffixes: DataFrame) -> DataFrame:
    """Sort the suffixes by their rank arrays and add each one's predecessor as ``before``."""
    sort_keys = ("ranks", "doc", "line_no")
    blocked = with_range_blocks(
        suffixes.drop("stretch_lines", "second_half"), *sort_keys
    )
    # Duplicate each boundary suffix: one row ends the previous block, one seeds lag() in its own.
    lead_in_flags = when(col("on_border"), lit([False, True])).otherwise(lit([False]))
    exploded = blocked.withColumn("is_lead_in", explode(lead_in_flags))
    ends_block = col("on_border") & ~col("is_lead_in")
    exploded = exploded.withColumn("block", col("block") - ends_block.cast("int"))

    block_window = Window.partitionBy("block").orderBy(*sort_keys)
    suffix = struct("doc", "stretch", "line_no")
    paired = exploded.select(
        "is_lead_in",
        "ranks",
        _global_rank(row_number().over(block_window)).alias("rank"),
        suffix.alias("suffix"),
        lag(suffix).over(block_window).alias("before"),
        lag("ranks").over(block_window).alias("ranks_before"),
        (lag("line_before").over(block_window) == col("line_before")).alias(
            "extends_left"
        ),
    )
    rank_matches = zip_with(
        "ranks", coalesce("ranks_before", array()), lambda a, b: a == b
    )
    paired = paired.withColumn(
        "equal_ranks", count_where(rank_matches, lambda is_equal: is_equal)
    )
    extends_left = coalesce("extends_left", lit(False)) & (col("equal_ranks") > 0)
    return paired.filter(~col("is_lead_in")).select(
        "rank", "suffix", "before", "equal_ranks", extends_left.alias("extends_left")
    )


def _collect_stretch_line_ids(initial_ranks: DataFrame) -> DataFrame:
    """Collect the line ids of each multi-line stretch. Array size is bounded by document length."""
    line = struct("line_no", col("ranks")[0].alias("id"))
    stretches = initial_ranks.filter(col("stretch_lines") > 1).groupBy("doc", "stretch")
    return stretches.agg(
        F.min("line_no").alias("first_line"),
        sort_array(collect_list(line))["id"].alias("ids"),
    )


def _with_lcp_lengths(neighbours: DataFrame, stretches: DataFrame) -> DataFrame:
    """Compute the LCP of adjacent suffixes, comparing lines directly for only a few pairs.

    With n equal ranks, the LCP is less than 2 ** n lines and at least half of that. If the
    preceding lines also match, the suffixes starting there are adjacent too, and their LCP is
    exactly one line longer.
    """
    needs_comparison = ~col("extends_left") & (col("equal_ranks") > 1)
    pairs = neighbours.filter(needs_comparison)
    max_lcp = (F.pow(lit(2), "equal_ranks") - 1).cast("int")
    for side in ("before", "suffix"):
        join_condition = [col(side)[name] == col(name) for name in ("doc", "stretch")]
        line_ids = F.slice("ids", col(side)["line_no"] - col("first_line") + 1, max_lcp)
        pairs = pairs.join(stretches, join_condition).withColumn(
            f"{side}_ids", line_ids
        )
        pairs = pairs.drop(*stretches.columns)
    line_matches = zip_with("suffix_ids", "before_ids", lambda a, b: a.eqNullSafe(b))
    computed_lcp = array_position(array_append(line_matches, False), False) - 1
    trivial_lcp = when(~col("extends_left"), col("equal_ranks"))

    lcps = neighbours.filter(~needs_comparison).select(
        "suffix.*", "rank", trivial_lcp.alias("lcp")
    )
    lcps = lcps.union(pairs.select("suffix.*", "rank", computed_lcp))
    match_end = last(col("line_no") + col("lcp"), ignorenulls=True).over(
        _stretch_window()
    )
    return lcps.select(
        "doc", "line_no", "rank", (match_end - col("line_no")).alias("lcp")
    )
