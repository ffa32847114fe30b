"""URL verdicts from a fixed rule list and from mined token combinations.

A rule names a host and a path; it fits that host and its subdomains when the
url's path starts with the rule's, and the longest rule that fits decides.
Urls that no rule fits are judged by association rules: FP-growth mines the
combinations of url tokens that labelled pages share, and combinations that
are frequent enough and nearly always lead to blocked pages block.  Each
mined rule is filed under its rarest token, so a url only meets the rules
that one of its own tokens leads to.

A NULL url, or one without ``://``, has an empty host and path and no tokens,
so it is allowed.  Repeated urls get the same verdict.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Fixed rules: a host, the start of a path, and the verdict.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

#: The item that marks a labelled page as unwanted among its tokens.
BLOCKED = "blocked"


def host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z lower-cased."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), upper, upper.lower())


def path(url: Column) -> Column:
    """What follows the host, up to a query or fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: tuple = RULES) -> Column:
    """The longest fitting rule as a struct of its text and verdict, else NULL."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for name, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        chosen = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def tokens(url: Column) -> Column:
    """The distinct parts of a url's host and path, marked with where they stand."""
    parts = lambda text, at, mark: F.transform(
        F.filter(F.split(text, at), lambda x: x != ""), lambda x: F.concat(F.lit(mark), x))
    return F.array_distinct(F.concat(parts(host(url), r"\.", "host:"), parts(path(url), r"[^\p{L}\p{N}]+", "path:")))


def mine(labelled: DataFrame, pages: int, confidence: float) -> DataFrame:
    """Token combinations that lead to blocked pages: (token, needs), with the
    rarest token of each combination and all of its tokens.  They occur on at
    least ``pages`` blocked pages, which are at least the share ``confidence``
    of all labelled pages that have them.

    ``labelled`` has ``url`` and a boolean ``blocked``.
    """
    baskets = labelled.select(F.concat(
        tokens(F.col("url")), F.when(F.col("blocked"), F.array(F.lit(BLOCKED))).otherwise(F.array().cast("array<string>"))).alias("items"))
    support = min(1.0, pages / max(1, baskets.count()))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets)
    found = model.associationRules.filter(F.col("consequent")[0] == BLOCKED).select("antecedent")
    single = model.freqItemsets.filter(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    each = found.select(F.explode("antecedent").alias("token"), F.col("antecedent").alias("needs"))
    return each.join(single, "token").groupBy("needs").agg(F.min_by("token", F.struct("freq", "token")).alias("token"))


def judge(pages: DataFrame, labelled: DataFrame, rules: tuple = RULES, support: int = 20, confidence: float = 0.6,
          url: str = "url") -> DataFrame:
    """``pages`` with host, path, the fixed rule that fits (else NULL) and the verdict."""
    mined = mine(labelled, support, confidence)
    urls = pages.select(pages[url].alias("judged_url")).distinct()
    each = urls.select("judged_url", tokens(F.col("judged_url")).alias("has")).select("judged_url", "has", F.explode("has").alias("token"))
    meets = (each["token"] == mined["token"]) & (F.size(F.array_except(mined["needs"], each["has"])) == 0)
    blocked = each.join(mined, meets, "left_semi").select("judged_url").distinct().withColumn("mined", F.lit(True))
    rows = pages.select(F.struct(*[pages[c] for c in pages.columns if c not in ("host", "path", "rule", "verdict")]).alias("page"),
                        pages[url].alias("judged_url"), host(pages[url]).alias("host"), path(pages[url]).alias("path"))
    split = rows.join(blocked, "judged_url", "left").withColumn("fits", fitting_rule(F.col("host"), F.col("path"), rules))
    otherwise = F.when(F.col("mined"), "block").otherwise("allow")
    return split.select("page.*", "host", "path", "fits.rule", F.coalesce("fits.verdict", otherwise).alias("verdict"))
