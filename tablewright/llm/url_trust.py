"""URL filters: rules for known places, and link-graph trust for all other hosts.

Rules judge the pages they fit. Hosts inherit trust or distrust over links:
trust spreads from hosts whose pages the rules allow to those they link to, and
distrust from hosts whose pages are blocked back to those that link to them
(personalised PageRank on the links and on the reversed links). A host is blocked
when its distrust exceeds its trust by a threshold.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.session import ensure_checkpoint_dir, read_table

#: Share of a score that passes over links, and number of steps. What is left after them is below 0.85^12, a seventh.
DAMPING, STEPS = 0.85, 12
#: Excess of distrust that blocks a host: that of one where half of the pages are blocked and no link counts.
THRESHOLD = 0.5
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""
#: Domains under which anybody can register a name, such as co.uk, and numeric addresses, whose parts are no domains.
_REGISTRY = r"(^|\.)(ac|co|com|edu|go|gov|mil|ne|net|or|org)\.[a-z][a-z](:\d*)?$"
_ADDRESS = r"^[\d.]+(:\d*)?$|\.\.|^\.|\.$|\["

Rule = tuple[str, str]
#: Verdict and place of each rule.
RULES: tuple[Rule, ...] = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def _lower(host: Column) -> Column:
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty if there is none."""
    return F.coalesce(_lower(F.regexp_extract(url, _URL, 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """Position of the longest rule whose host is ``host`` or a parent of it and whose path begins ``path``; null if none fits."""
    found = F.lit(None).cast("int")
    for i, (_, place) in sorted(enumerate(rules), key=lambda r: len(r[1][1])):
        name, slash, rest = place.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit(slash + rest))
        found = F.when(fits, i).otherwise(found)
    return found


def _kin(hosts: DataFrame) -> DataFrame:
    """(src, dst): every host with its parent domain, that with its own, and so on up to the registered domain."""
    labels = F.split("host", r"\.")
    above = F.size(labels) - F.when(F.rlike("host", F.lit(_REGISTRY)), 3).otherwise(2)
    domain = lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    pairs = F.transform(F.sequence(F.lit(1), F.greatest(above, F.lit(1))), lambda i: F.struct(domain(i).alias("src"), domain(i + 1).alias("dst")))
    return hosts.select(F.inline(F.when((above > 0) & ~F.rlike("host", F.lit(_ADDRESS)), pairs)))


def host_links(pages: DataFrame) -> DataFrame:
    """Distinct links (src, dst) between different hosts.

    Taken from the pages' absolute links. A host and its parent domain (not one under
    which anybody can register) are run by the same people and link both ways. Parent
    domains without pages count too, so that all hosts of one domain are connected.
    """
    linked = pages.select(F.col("host").alias("src"), F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(_LINK), 1))).alias("dst")).withColumn("dst", _lower(F.col("dst")))
    kin = _kin(pages.select("host").distinct())
    return linked.union(kin).union(kin.select("dst", "src")).where("src != dst and src != '' and dst != ''").distinct()


def spread(links: DataFrame, seeds: DataFrame, steps: int = STEPS, damping: float = DAMPING) -> DataFrame:
    """Personalised PageRank of two kinds at once: (host, trust, distrust).

    ``seeds`` (host, trust, distrust) hold weights from 0 to 1. Trust divides over a
    host's outgoing links, distrust over its incoming ones. A lone seed keeps its weight
    times ``1 - damping``; scores are divided by that, so that they compare with the seeds.
    """
    ensure_checkpoint_dir(links.sparkSession)
    both = links.select(F.lit("trust").alias("kind"), "src", "dst").union(links.select(F.lit("distrust"), "dst", "src"))
    degree = both.groupBy("kind", "src").agg(F.count("*").alias("degree"))
    edges = both.join(degree, ["kind", "src"]).select("kind", "src", "dst", (F.lit(damping) / F.col("degree")).alias("share")).checkpoint()
    start = seeds.select("host", F.explode(F.create_map(F.lit("trust"), "trust", F.lit("distrust"), "distrust")).alias("kind", "score")).where("score > 0")
    start = start.withColumn("score", F.col("score") * (1 - damping)).checkpoint()
    scores = start
    edges = edges.select("kind", F.col("src").alias("host"), "dst", "share")
    for step in range(1, steps + 1):
        moved = scores.join(edges, ["kind", "host"]).select(F.col("dst").alias("host"), "kind", (F.col("score") * F.col("share")).alias("score"))
        scores = start.unionByName(moved).groupBy("host", "kind").agg(F.sum("score").alias("score"))
        if step % 3 == 0:
            scores = scores.checkpoint()
    value = lambda kind: (F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0)) / (1 - damping)).alias(kind)
    return scores.groupBy("host").agg(value("trust"), value("distrust"))


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, threshold: float = THRESHOLD) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict``, and the host's ``trust`` and ``distrust``, for every row of ``pages``.

    A page that no rule fits is blocked when its host's distrust exceeds its trust by
    ``threshold``; a host without any evidence is allowed, and so is a page
    without a host. Rows with equal ids are judged one by one. Other columns are ignored.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "html")
    placed = parts.withColumn("rule_no", fitting_rule(F.col("host"), F.col("path"), rules))
    verdicts = F.array(*[F.lit(v) for v, _ in rules]) if rules else F.array(F.lit(""))
    by_rule = F.get(verdicts, F.col("rule_no"))
    slim = placed.select("page_id", "host", "path", "rule_no", by_rule.alias("by_rule"))
    share = lambda verdict: F.avg(F.when(F.col("by_rule") == verdict, 1.0).otherwise(0.0))
    seeds = slim.where("host != ''").groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust"))
    hosts = spread(host_links(parts), seeds)
    judged = slim.join(hosts, "host", "left").fillna(0.0, ["trust", "distrust"])
    excess = F.col("distrust") - F.col("trust") > threshold
    places = F.array(*[F.lit(p) for _, p in rules]) if rules else F.array(F.lit(""))
    return judged.select(
        "page_id", "host", "path", F.get(places, F.col("rule_no")).alias("rule"),
        F.coalesce("by_rule", F.when(excess, "block").otherwise("allow")).alias("verdict"), "trust", "distrust",
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the url of every page."""
    return judge_urls(read_table(spark, folder, "pages"))
