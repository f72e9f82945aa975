"""Allowing or blocking pages by rules on their URL and by the company that their host keeps.

Trust flows from trusted hosts along their links (Gyöngyi et al., 2004). Distrust flows from
blocked hosts against the links, to those that point at them (Krishnan and Raj, 2006), so that a
bad host can't harm a good one by linking to it. Built-in functions only.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    explode,
    lit,
    struct,
    when,
)

from clearway.llm.link_graph import extract_host_links, personalised_pagerank
from clearway.llm.skew import salted_lookup
from clearway.llm.urls import extract_host, lower_ascii, extract_path
from clearway.llm.workspace import Workspace, keep
from clearway.operators.joins import salted_join

ALLOW, BLOCK = "allow", "block"
# Scores count to this many digits, as the order of a sum changes its last ones.
SCORE_DIGITS = 9


class UrlRule(NamedTuple):
    """A verdict for the paths that start with ``path``, on a host and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits_host(self, host: Column) -> Column:
        return (host == self.host) | host.endswith(f".{self.host}")


@dataclass(frozen=True)
class UrlFilter:
    """The longest rule that fits a URL decides, the first of a tie; failing that, its host does.

    The blocked seeds are the hosts with one of ``blocked_words`` in their name, between dots or
    hyphens. Any other host that a rule for the path ``/`` fits is a seed with that rule's verdict.
    Seeds keep their verdict. A blocked seed weighs as much as the number of hosts that link to it,
    so each of them gets the same distrust however many they are.

    Another host is blocked if its distrust is above its trust and it links to a blocked host, seed
    or not. If it links only to allowed hosts, its distrust must also reach ``min_distrust``. After
    ``n_steps`` steps, a share of at most ``damping ** n_steps`` is still under way.

    Rules become one expression, so they must be few. Long allow and block lists are passed as the
    table ``listed``, whose ``host`` and ``verdict`` name further seeds, without their subdomains.
    Rows without a host or a known verdict are ignored; a host seeded both ways is a blocked seed.
    """

    rules: Sequence[UrlRule] = ()
    blocked_words: Sequence[str] = ()
    min_distrust: float = 0.01
    damping: float = 0.85
    n_steps: int = 20

    def judge_pages(
        self, pages: DataFrame, listed: DataFrame | None = None
    ) -> DataFrame:
        """Add host, path, rule (or null), trust, distrust and verdict to ``url`` and ``html``.

        A URL that is null or has no ``://`` has an empty host and path, and is allowed. Null html
        has no links, and html of any length is searched whole. A link counts once however many
        pages repeat it. Every row gets a result, and no rows give no rows. The rows of a hot host
        are spread over tasks by URL, and those of a hot or null URL by ``page_id``, if present.
        """
        host = extract_host(col("url"))
        path = extract_path(col("url"))
        hosts = self.judge_hosts(pages.select(host), extract_host_links(pages), listed)

        def verdicts(judged: Column) -> dict[str, Column]:
            rule = _longest_matching_rule(self.rules, col("host"), col("path"))
            return {
                "rule": rule["name"],
                "verdict": coalesce(rule["verdict"], judged["verdict"], lit(ALLOW)),
                "trust": coalesce(judged["trust"], lit(0.0)),
                "distrust": coalesce(judged["distrust"], lit(0.0)),
            }

        located = pages.withColumns({"host": host, "path": path})
        page = struct("url", "page_id") if "page_id" in pages.columns else col("url")
        return salted_lookup(
            located, col("host"), hosts, page, verdicts, may_broadcast=True
        )

    def judge_hosts(
        self, hosts: DataFrame, links: DataFrame, listed: DataFrame | None = None
    ) -> DataFrame:
        """``host``, ``trust``, ``distrust`` and ``verdict`` for the seeds and all that they reach.

        Seeds are sought in the one column of ``hosts`` and at both ends of the distinct ``links``.
        """
        with Workspace() as work:
            links = work.store("links", links.select("source", "target"))
            named = links.select(
                explode(array("source", "target")).alias("host")
            ).union(hosts)
            seeds = work.store("seeds", self._seeds(named, listed))
            along = links.select(lit(ALLOW).alias("walk"), "source", "target")
            edges = along.union(links.select(lit(BLOCK), "target", "source"))
            weighted = _with_seed_weights(seeds, links)
            scores = personalised_pagerank(
                edges, weighted, self.damping, self.n_steps, work
            )
            scores = scores.unionByName(
                seeds.toDF("host", "seeded"), allowMissingColumns=True
            )
            return keep(
                _propagate_blocked_hosts(
                    work.store("judged", self._by_scores(scores)), links, work
                )
            )

    def _by_scores(self, scores: DataFrame) -> DataFrame:
        """Each host's scores and verdict, which is null where distrust prevails but is faint."""

        def score_of(walk: str) -> Column:
            return F.sum(when(col("walk") == walk, col("score")).otherwise(0.0))

        trust, distrust = (
            F.round(score_of(walk), SCORE_DIGITS) for walk in (ALLOW, BLOCK)
        )
        # Compared unrounded, as a score that very many hosts share rounds to 0.
        is_suspect = score_of(BLOCK) > score_of(ALLOW) * (1 + 10**-SCORE_DIGITS)
        by_scores = when(~is_suspect, ALLOW).when(distrust >= self.min_distrust, BLOCK)
        verdict = coalesce(F.max("seeded"), by_scores)
        columns = (
            trust.alias("trust"),
            distrust.alias("distrust"),
            verdict.alias("verdict"),
        )
        return scores.groupBy("host").agg(*columns)

    def _seeds(self, hosts: DataFrame, listed: DataFrame | None) -> DataFrame:
        """Each seed's ``host`` once, with its verdict as the ``walk`` that it starts."""
        seeds = hosts.select("host", self._seed_verdict().alias("verdict"))
        if listed is not None:
            seeds = seeds.union(listed.select(lower_ascii(col("host")), "verdict"))
        seeds = seeds.filter((col("host") != "") & col("verdict").isin(ALLOW, BLOCK))
        walk = when(bool_or(col("verdict") == BLOCK), BLOCK).otherwise(ALLOW)
        return seeds.groupBy("host").agg(walk.alias("walk"))

    def _seed_verdict(self) -> Column:
        host = col("host")
        by_rule = _longest_matching_rule(self.rules, host, lit("/"))["verdict"]
        if not self.blocked_words:
            return by_rule
        word = "|".join(map(re.escape, self.blocked_words))
        return when(host.rlike(rf"(^|[.-])({word})($|[.:-])"), BLOCK).otherwise(by_rule)


def _with_seed_weights(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """Add a ``weight``: for a blocked seed the number of hosts that link to it, or else 1."""
    linked = links.groupBy(col("target").alias("host")).count()
    weight = coalesce(when(col("walk") == BLOCK, col("count")), lit(1))
    return seeds.join(linked, "host", "left").select(
        "walk", "host", weight.alias("weight")
    )


def _propagate_blocked_hosts(
    judged: DataFrame, links: DataFrame, work: Workspace
) -> DataFrame:
    """Block hosts without a verdict for as long as some link to a blocked one; allow the rest."""
    host, verdict = col("host"), col("verdict")
    while not (
        undecided := judged.filter(verdict.isNull()).select(host.alias("source"))
    ).isEmpty():
        blocked = judged.filter(verdict == BLOCK).select(host.alias("target"))
        links = work.store(
            "open links", salted_join(links, undecided, ["source"], "target")
        )
        feeding = salted_join(links, blocked, ["target"], "source")
        feeders = feeding.select(
            col("source").alias("host"), lit(BLOCK).alias("by_link")
        )
        feeders = work.store("feeders", feeders.distinct())
        if feeders.isEmpty():
            break
        judged = judged.join(feeders, "host", "left")
        judged = judged.withColumn("verdict", coalesce(verdict, "by_link")).drop(
            "by_link"
        )
        judged = work.store("judged", judged)
    return judged.fillna({"verdict": ALLOW})


def _longest_matching_rule(
    rules: Sequence[UrlRule], host: Column, path: Column
) -> Column:
    """The name and verdict of the rule that decides, or null."""
    fitting = [
        when(
            rule.fits_host(host) & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return coalesce(*fitting, lit(None).cast("struct<name string, verdict string>"))
