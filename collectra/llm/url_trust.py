"""URL verdicts from curated rules and from trust that spreads over the link graph of hosts.

Rules decide the urls they fit. For all others the host decides: trust flows
from hosts with allowed pages along links, distrust flows from hosts with
blocked pages against them, to the hosts that link there. A host to which links
bring more distrust than it has trust, and a notable part of all distrust, is blocked.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from collectra.llm.stored import stored
from collectra.session import checkpointed

ALLOW, BLOCK = "allow", "block"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# The host of every link to another site: absolute or without a scheme.
LINKED_HOST = r"""(?i)\bhref\s*=\s*["']?(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""


@dataclass(frozen=True)
class UrlRule:
    """A verdict for the urls of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, query or fragment, A-Z in lower case; empty without it."""
    return F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """The path up to the query or fragment; empty without a host."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    return F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")


def longest_rule(rules: Sequence[UrlRule], host: Column, path: Column) -> Column:
    """(text, verdict) of the longest rule that fits, else null. Equally long ones: the first given."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(reversed(rules), key=lambda r: len(r.text)):
        found = F.when(rule.fits(host, path), F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict"))
                       ).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """``source``, ``target`` and ``pages``: how many pages of a host link to another host."""
    linked = F.array_distinct(F.regexp_extract_all("html", F.lit(LINKED_HOST), F.lit(1)))
    each = pages.where("host <> '' and html is not null").select(F.col("host").alias("source"), F.explode(linked).alias("target"))
    each = each.select("source", F.translate("target", UPPER, LOWER).alias("target")).where("source <> target")
    return each.groupBy("source", "target").agg(F.count("*").alias("pages"))


def spread(seeds: DataFrame, links: DataFrame, damping: float, tolerance: float) -> DataFrame:
    """Personalised PageRank of every flow at once: ``kind``, ``host``, ``score``.

    ``seeds`` has ``kind``, ``host`` and ``weight`` summing to 1 per kind;
    ``links`` has ``kind``, ``source``, ``target`` and ``pages``. Each round
    passes the damped scores that arrived last on to the linked hosts and
    adds them up; rounds end when what still moves is below ``tolerance``,
    so their number depends on the damping and the logarithm of the tolerance.
    """
    out = links.groupBy("kind", "source").agg(F.sum("pages").alias("all_pages"))
    shares = checkpointed(links.join(out, ["kind", "source"]).select(
        "kind", "source", "target", (damping * F.col("pages") / F.col("all_pages")).alias("share")))
    start = (1 - damping) * F.col("weight")
    state = checkpointed(seeds.select("kind", "host", start.alias("score"), start.alias("moving")))
    while (state.agg(F.sum("moving")).first()[0] or 0.0) > tolerance:
        arriving = state.where("moving > 0").select("kind", F.col("host").alias("source"), "moving").join(
            shares, ["kind", "source"]).groupBy("kind", F.col("target").alias("host")).agg(
            F.sum(F.col("moving") * F.col("share")).alias("moving"))
        state = checkpointed(
            state.select("kind", "host", "score", F.lit(0.0).alias("moving"))
            .unionByName(arriving.select("kind", "host", F.col("moving").alias("score"), "moving"))
            .groupBy("kind", "host").agg(F.sum("score").alias("score"), F.sum("moving").alias("moving")))
    return state.select("kind", "host", "score")


def judge(pages: DataFrame, rules: Sequence[UrlRule], damping: float = 0.7, tolerance: float = 1e-3,
          notable: float = 0.5, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: ``id_col``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust``.

    ``rules`` is a curated list that becomes part of the plan. A host seeds
    trust by the share of its pages that rules allow, and distrust by the share
    that they block. What it seeds itself does not count against it: a blocked
    section says little about the rest of a host. ``notable`` is the distrust
    arriving over links from which a host is blocked, as a multiple of what each host would
    have if all distrust were spread evenly; ``tolerance`` is what may stay
    unspread, in the same unit. ``trust`` and ``distrust`` include what a host seeds, and
    are 0 where there is none. Urls that are null or have no host have an empty host and path
    and are allowed. Repeated rows are judged alike.
    """
    url = F.col(url_col)
    split = pages.select(F.col(id_col).alias("page"), url_host(url).alias("host"), url_path(url).alias("path"),
                         F.col(html_col).alias("html"))
    ruled = split.withColumn("found", longest_rule(rules, F.col("host"), F.col("path")))
    hosts = checkpointed(ruled.where("host <> ''").groupBy("host").agg(
        F.avg((F.coalesce("found.verdict", F.lit("")) == ALLOW).cast("double")).alias("allowed"),
        F.avg((F.coalesce("found.verdict", F.lit("")) == BLOCK).cast("double")).alias("blocked")))
    host_count, all_allowed, all_blocked = hosts.agg(F.count("*"), F.sum("allowed"), F.sum("blocked")).first()
    seeds = hosts.select("host", F.explode(F.create_map(
        F.lit("trust"), F.col("allowed") / F.lit(all_allowed or 1.0), F.lit("distrust"), F.col("blocked") / F.lit(all_blocked or 1.0)
    )).alias("kind", "weight")).where("weight > 0")
    links = host_links(split)
    back = links.select(F.lit("distrust").alias("kind"), F.col("target").alias("source"), F.col("source").alias("target"), "pages")
    even = (1 - damping) / max(1, host_count)
    flows = spread(seeds, links.withColumn("kind", F.lit("trust")).unionByName(back), damping, tolerance * even)
    own = seeds.where("kind = 'distrust'").select("kind", "host", ((1 - damping) * F.col("weight")).alias("seeded"))
    flows = flows.withColumn("seeded", F.lit(0.0)).unionByName(own.withColumn("score", F.lit(0.0)))
    # Scores are joined from a table of their own, because one host can have a large share of all pages.
    scores = stored(flows.groupBy(F.col("host").alias("scored")).agg(
        F.sum(F.when(F.col("kind") == "trust", F.col("score")).otherwise(0.0)).alias("trust"),
        F.sum(F.when(F.col("kind") == "distrust", F.col("score")).otherwise(0.0)).alias("distrust"),
        F.sum("seeded").alias("seeded")), "url-trust")
    judged = ruled.drop("html").join(scores, F.col("host") == F.col("scored"), "left").fillna(0.0, ["trust", "distrust", "seeded"])
    received = F.col("distrust") - F.col("seeded")
    bad = (received > F.col("trust")) & (received >= notable * even)
    return judged.select(
        F.col("page").alias(id_col), "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(bad, BLOCK).otherwise(ALLOW)).alias("verdict"), "trust", "distrust")
