"""The graph of links between hosts, and personalised PageRank over it. Built-in functions only."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    concat,
    count,
    explode,
    lit,
    regexp_extract_all,
)

from clearway.llm.urls import extract_host
from clearway.llm.workspace import Workspace
from clearway.operators.joins import salt

# The target of an anchor that names a host, from its two slashes on.
ANCHOR_HREF_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?(//[^\s"'<>/?#]+)"""
)
CHECKPOINT_INTERVAL = 5


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Each ``source`` host with each other ``target`` host that the ``html`` of its pages names."""
    targets = array_distinct(regexp_extract_all("html", lit(ANCHOR_HREF_PATTERN), 1))
    links = pages.select(
        extract_host(col("url")).alias("source"), explode(targets).alias("target")
    )
    links = links.withColumn("target", extract_host(concat(lit(":"), "target")))
    return links.filter(
        (col("source") != "") & (col("source") != col("target"))
    ).distinct()


def personalised_pagerank(
    edges: DataFrame, seeds: DataFrame, damping: float, n_steps: int, work: Workspace
) -> DataFrame:
    """Run several walks at once, and return ``walk``, ``host`` and ``score`` where it is above 0.

    ``edges`` has distinct rows of ``walk``, ``source`` and ``target``, and ``seeds`` of ``walk``
    and ``host``. Each seed gets ``1 - damping`` at every step, times its ``weight`` if there is
    such a column, and each host hands ``damping`` of its score on, evenly over its edges. Scores
    are not scaled to the size of the graph. What reaches a host without edges ends there.

    Edges are salted by their target, so a host with very many is joined in many tasks.
    """
    edges = edges.select("walk", col("source").alias("host"), "target")
    edges = work.store("edges", edges.withColumn("salt", salt(edges, "target")))
    exits = edges.groupBy("walk", "host").agg(
        count("*").alias("n_edges"), collect_set("salt").alias("salts")
    )
    exits = work.store("exits", exits)
    weight = col("weight") if "weight" in seeds.columns else lit(1)
    restart = ((1 - damping) * weight).alias("score")
    restarts = work.store("restarts", seeds.select("walk", "host", restart))

    scores = restarts
    for step in range(1, n_steps + 1):
        share = (damping * col("score") / col("n_edges")).alias("share")
        leaving = scores.join(exits, ["walk", "host"])
        leaving = leaving.select("walk", "host", share, explode("salts").alias("salt"))
        arriving = edges.join(leaving, ["walk", "host", "salt"]).select(
            "walk", "target", "share"
        )
        scores = (
            restarts.union(arriving)
            .groupBy("walk", "host")
            .agg(F.sum("score").alias("score"))
        )
        if step % CHECKPOINT_INTERVAL == 0:
            scores = work.store("scores", scores)
    return scores
