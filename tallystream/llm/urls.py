"""Judge URLs by host and path rules, and by boosted trees on how they are written where no rule fits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystream.session import broadcast_if_small, materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FEATURES = ["length", "host_length", "depth", "labels", "digits", "entropy", "parameters", "hyphens", "suffix_share", "suffix_size"]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, ``A-Z`` lower-cased, and path; both empty for null and for text without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, url.substr(at + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, null where none does; equal rules count in their order.

    A rule is ``(verdict, host/path)``.  It fits its host and all subdomains, if the path starts with its own.
    """
    name = verdict = F.lit(None).cast("string")
    for outcome, rule in sorted(rules, key=lambda r: len(r[1])):
        own_host, slash, own_path = rule.partition("/")
        fits = ((host == own_host) | host.endswith("." + own_host)) & path.startswith(slash + own_path)
        name, verdict = F.when(fits, F.lit(rule)).otherwise(name), F.when(fits, F.lit(outcome)).otherwise(verdict)
    return name, verdict


def _lexical(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """What the boosted trees see of a URL's spelling."""
    length = F.length(url)
    share = lambda c: (length - F.length(F.replace(url, c, F.lit("")))) / length
    entropy = F.aggregate(F.array_distinct(F.split(url, "")), F.lit(0.0),
                          lambda total, c: total - F.when(c != "", share(c) * F.log2(share(c))).otherwise(0.0))
    return {
        "length": length, "host_length": F.length(host), "depth": F.length(path) - F.length(F.replace(path, F.lit("/"), F.lit(""))),
        "labels": F.size(F.split(host, r"\.")), "digits": F.regexp_count(url, F.lit("[0-9]")) / F.greatest(length, F.lit(1)), "entropy": entropy,
        "parameters": F.when(F.instr(url, "?") > 0, F.regexp_count(F.regexp_extract(url, r"\?([^#]*)", 1), F.lit("[^&]+"))).otherwise(0),
        "hyphens": F.regexp_count(host, F.lit("-")),
    }


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], id_col: str = "page_id", url_col: str = "url",
               sample: int = 20_000, trees: int = 12, depth: int = 4, cut: float = 0.5) -> DataFrame:
    """Give every URL a verdict, ``allow`` or ``block``, and say which rule gave it.

    The URLs that a rule decides are the labelled ones.  At most ``sample`` of
    them, those of least hash, train the trees on length, depth, digit share,
    entropy, parameter count and what share of its suffix (the host's last two
    labels) is blocked, counted over all labelled URLs.  The trees judge the URLs without a rule.  Where the
    labels have one value only, that is every verdict; without labels it is
    ``allow``.  Null URLs are judged as empty ones.  Returns a row per input row:
    the id, ``host``, ``path``, ``rule``, ``verdict`` and ``block_score``.
    """
    host, path = url_parts(F.col(url_col))
    rows = pages.select(F.col(id_col), F.coalesce(url_col, F.lit("")).alias("url"), host.alias("host"), path.alias("path"))
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    rows = rows.withColumn("rule", rule).withColumn("ruled", verdict)
    rows = rows.withColumn("suffix", F.substring_index("host", ".", -2))
    chosen = (rows.where("ruled is not null").select("url", "host", "path", "suffix", (F.col("ruled") == "block").cast("double").alias("label"))
              .orderBy(F.xxhash64("url"), "url").limit(sample).persist())
    try:
        kinds = sorted(r[0] for r in chosen.select("label").distinct().collect())
        if len(kinds) < 2:
            only = "block" if kinds == [1.0] else "allow"
            return rows.select(id_col, "host", "path", "rule", F.coalesce("ruled", F.lit(only)).alias("verdict"),
                               F.lit(1.0 if only == "block" else 0.0).alias("block_score"))
        blocked = F.sum((F.col("ruled") == "block").cast("double"))
        known = broadcast_if_small(materialize(rows.where("ruled is not null").groupBy("suffix").agg(
            ((blocked + 1) / (F.count("*") + 2)).alias("suffix_share"), F.log1p(F.count("*")).alias("suffix_size"))))

        def featured(df: DataFrame) -> DataFrame:
            out = df.join(known, "suffix", "left").withColumns(_lexical(F.col("url"), F.col("host"), F.col("path")))
            return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
                out.fillna({"suffix_share": 0.5, "suffix_size": 0.0}).withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in FEATURES}))

        model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=11, cacheNodeIds=False).fit(featured(chosen).select("features", "label").coalesce(4))
        judged = model.transform(featured(rows)).withColumn("block_score", vector_to_array("probability")[1])
        return judged.select(id_col, "host", "path", "rule",
                             F.coalesce("ruled", F.when(F.col("block_score") >= cut, "block").otherwise("allow")).alias("verdict"), "block_score")
    finally:
        chosen.unpersist()
