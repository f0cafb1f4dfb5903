"""URL filters: given host rules first, then rules mined from labelled URLs.

FP-growth finds combinations of URL parts that are frequent among labelled pages.
A combination blocks a URL when enough labelled pages have it and most of them are
bad. Each combination is indexed by its rarest part: a URL is only held against the
combinations whose rarest part it has.

The number of combinations is bounded by the least support, whatever the number of
pages. A null URL, or one without ``://``, has an empty host and path and is allowed.
Repeated rows are judged alike. Without labels there are no mined rules.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlens.session import stored
from coverlens.sources.tables import Tables

# Verdict, host (with all subdomains) and start of the path.
HOST_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
BAD = "="  # stands for the label among a URL's parts, which are never a lone equals sign
SUPPORT, CONFIDENCE = 0.001, 0.6
LEAST_PAGES = 20  # labelled pages with a combination, however few are labelled

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case and the path; both empty where there is no ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, k), F.lit("")) for k in (1, 2))
    return F.translate(host, _UPPER, _LOWER), path


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits a URL, written as host and path, and its verdict; null where none fits."""
    rule = verdict = F.lit(None).cast("string")
    for decision, name, start in sorted(rules, key=lambda r: len(r[1] + r[2])):  # a longer one overrides
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        rule = F.when(fits, name + start).otherwise(rule)
        verdict = F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def url_parts(url: Column) -> Column:
    """The distinct parts that rules combine: host, its labels, words of the path, names in the query."""
    host, path = host_and_path(url)
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host:"), x))
    folders = F.transform(F.regexp_extract_all(path, F.lit(r"[^/.\d]{2,}"), 0), lambda x: F.concat(F.lit("path:"), x))
    names = F.transform(F.regexp_extract_all(query, F.lit(r"(?:^|&)([^=&]+)"), 1), lambda x: F.concat(F.lit("query:"), x))
    found = F.concat(F.array(F.concat(F.lit("site:"), host)), labels, folders, names)
    return F.when(url.isNull(), F.array().cast("array<string>")).otherwise(F.array_distinct(found))


def mined_rules(labelled: DataFrame, support: float = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """``parts`` and ``confidence`` of combinations that mostly mean bad, from columns ``url`` and ``bad``."""
    baskets = labelled.where("url is not null and bad is not null")
    items = F.concat(url_parts(F.col("url")), F.when(F.col("bad"), F.array(F.lit(BAD))).otherwise(F.array().cast("array<string>")))
    baskets = baskets.select(items.alias("items"))
    least = min(1.0, max(support, LEAST_PAGES / max(1, baskets.count())))
    model = FPGrowth(itemsCol="items", minSupport=least, minConfidence=confidence).fit(baskets)
    rules = model.associationRules.where(F.col("consequent") == F.array(F.lit(BAD)))
    return rules.select(F.array_sort("antecedent").alias("parts"), "confidence")


def blocked_urls(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Distinct URLs that hold all parts of some rule, with the highest confidence."""
    seen = urls.select("url").where("url is not null").distinct().withColumn("has", url_parts(F.col("url")))
    by_part = rules.select("parts", "confidence", F.explode("parts").alias("part"))
    used = by_part.select("part").distinct()
    often = seen.select(F.explode("has").alias("part")).join(F.broadcast(used), "part").groupBy("part").count()
    rarest = by_part.join(often, "part").groupBy("parts", "confidence").agg(F.min_by("part", F.struct("count", "part")).alias("part"))
    met = seen.select("url", "has", F.explode("has").alias("part")).join(rarest, "part")
    return met.where(F.size(F.array_except("parts", "has")) == 0).groupBy("url").agg(F.max("confidence").alias("confidence"))


def judged(pages: DataFrame, labelled: DataFrame, rules: Sequence[tuple[str, str, str]] = HOST_RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the ``confidence`` of the mined rule, if one decided."""
    blocked = blocked_urls(pages, stored(mined_rules(labelled), "url_rules")).withColumnRenamed("url", "blocked_url")
    host, path = host_and_path(F.col("url"))
    rows = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    rows = rows.join(blocked, F.col("url") == F.col("blocked_url"), "left")
    mined = F.when(F.col("confidence").isNotNull(), "block").otherwise("allow")
    return rows.select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, mined).alias("verdict"),
        F.when(verdict.isNull(), F.col("confidence")).alias("confidence"),
    )


def labelled_urls(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """``url`` and ``bad`` of pages whose document, numbered in the URL's path, is labelled; bad is poor or toxic."""
    number = F.regexp_extract(host_and_path(F.col("url"))[1], r"/(\d+)(?:[/.]|$)", 1).try_cast("long")
    bad = labels.select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    return pages.select("url", number.alias("doc_id")).join(bad, "doc_id").select("url", "bad")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's URL, with rules mined from the labels of the pages' documents."""
    tables = Tables(spark, folder)
    pages = tables.read("pages")
    return judged(pages, labelled_urls(pages, tables.read("labels")))
