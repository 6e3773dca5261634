"""Judge web addresses by explicit rules and by the reputation of their hosts.

Reputation is the share of good pages behind a host, learned from labelled
pages. Few hosts have many labels, so each estimate is shrunk towards that of
the registered domain, the domain's towards its suffix and the suffix's towards
the whole: every level is the beta prior of the next, as strong as the labels
show its members to be alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moistura.llm.tables import read_corpus
from moistura.session import reliable_checkpoint

#: (verdict, host/path) rules: a rule fits its host, all subdomains, and paths that start like its own.
ADDRESS_RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]
#: Public suffixes of two labels under which names are registered.
TWO_LABEL_SUFFIXES = ["ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.ar", "com.au", "com.br",
                      "com.cn", "com.mx", "com.tr", "gov.uk", "ne.jp", "net.au", "or.jp", "org.au", "org.uk"]
#: A host is blocked when its share of good pages lies below this with the certainty of DEVIATIONS.
LEAST_GOOD_SHARE = 0.5
DEVIATIONS = 1.64

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def address_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def address_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a (verdict, rule) struct; null if none does."""
    found = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def _shrunk(members: DataFrame) -> DataFrame:
    """Add to rows (n, good, prior) the strength of their common beta prior and the posterior ``mean``.

    The strength follows from how much more the members' good counts scatter
    around their priors than chance alone explains.
    """
    expected = F.col("n") * F.col("prior") * (1 - F.col("prior"))
    excess, scale = members.agg(F.sum(F.pow(F.col("good") - F.col("n") * F.col("prior"), 2) - expected),
                                F.sum((F.col("n") - 1) * expected)).first()
    alike = min(max((excess or 0) / scale if scale else 0, 0.001), 0.999)
    strength = (1 - alike) / alike
    return members.withColumn("strength", F.lit(strength)).withColumn(
        "mean", (F.col("good") + strength * F.col("prior")) / (F.col("n") + strength))


def host_reputations(outcomes: DataFrame) -> DataFrame:
    """Return (host, labelled, mean, deviation) of every host in ``outcomes`` (host, good: 0, 1 or null).

    A null ``good`` is an unlabelled page; a host with no labels at all gets its
    domain's estimate. Ports and user names don't tell hosts apart in their
    domain; a numeric address is a domain of its own.
    """
    name = F.regexp_replace("host", r"^.*@|:\d*$|\.$", "")
    labels = F.split(name, r"\.")
    two = F.array_join(F.slice(labels, -2, 2), ".")
    depth = F.when(two.isin(TWO_LABEL_SUFFIXES), 2).otherwise(1)
    tail = lambda n: F.when((F.size(labels) <= n) | name.rlike(r"^[\d.]+$"), name).otherwise(
        F.array_join(F.slice(F.reverse(labels), F.lit(1), n), "."))
    hosts = reliable_checkpoint(
        outcomes.groupBy("host").agg(F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"))
        .withColumn("domain", tail(depth + 1)).withColumn("suffix", tail(depth)))
    n, good = hosts.agg(F.sum("n"), F.sum("good")).first()
    totals = lambda *keys: hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    suffixes = _shrunk(totals("suffix").withColumn("prior", F.lit(((good or 0) + 1) / ((n or 0) + 2))))
    domains = _shrunk(totals("domain", "suffix").join(suffixes.select("suffix", F.col("mean").alias("prior")), "suffix"))
    judged = _shrunk(hosts.join(domains.select("domain", "suffix", F.col("mean").alias("prior")), ["domain", "suffix"]))
    spread = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("n") + F.col("strength") + 1))
    return judged.select("host", F.col("n").alias("labelled"), "mean", spread.alias("deviation"))


def judge_addresses(pages: DataFrame, labels: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """Return (page_id, host, path, rule, verdict, good_share, good_share_bound) for every row of ``pages``.

    ``labels`` (page_id, quality, toxic) are those of the pages' own texts. A page counts as good if its label has quality 1 and isn't toxic. The
    longest fitting rule decides; without one, a page is blocked when even the
    upper posterior bound of its host's good share is under the limit. Pages
    with no host share the reputation of such pages. Repeated labels of a page
    count as one, good if any is. Other columns are ignored.
    """
    outcomes = labels.where("page_id is not null and quality is not null").groupBy("page_id") \
        .agg(F.max(((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("int")).alias("good"))
    addresses = pages.select("page_id", address_host(F.col("url")).alias("host"), address_path(F.col("url")).alias("path"))
    reputations = host_reputations(addresses.select("page_id", "host").join(outcomes, "page_id", "left"))
    bound = F.least(F.lit(1.0), F.col("mean") + DEVIATIONS * F.col("deviation"))
    return addresses.join(reputations, "host", "left") \
        .withColumn("found", longest_rule(F.col("host"), F.col("path"), rules)) \
        .select("page_id", "host", "path", "found.rule",
                F.coalesce("found.verdict", F.when(bound < LEAST_GOOD_SHARE, "block").otherwise("allow")).alias("verdict"),
                F.col("mean").alias("good_share"), bound.alias("good_share_bound"))


def page_labels(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Return (page_id, quality, toxic) of the pages whose document has a label (doc_id, quality, toxic).

    Pages and documents are numbered apart: a page shows the document whose
    number ends its path, as in ``/en/7817``, ``/en/7817/`` or ``/en/7817.html``.
    """
    number = F.regexp_extract(address_path(F.col("url")), r"/(\d+)(?:/|\.html)?$", 1)
    return pages.select("page_id", number.try_cast("long").alias("doc_id")).join(labels, "doc_id").select("page_id", "quality", "toxic")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled page by its address."""
    pages = read_corpus(spark, data_dir, "pages")
    return judge_addresses(pages, page_labels(pages, read_corpus(spark, data_dir, "labels")), ADDRESS_RULES)
