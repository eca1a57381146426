"""Allow or block verdicts for urls, from curated rules and mined associations.

Curated rules name a host and a path prefix. Urls that none of them covers are
judged by association rules: frequent combinations of url tokens that go with
bad pages, mined from labelled pages by FP-growth.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.llm.frames import saved, table

CURATED = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block"))
MIN_SUPPORT = 0.002
MIN_PAGES = 20
MIN_CONFIDENCE = 0.8
BAD = "label=bad"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def with_address(pages: DataFrame) -> DataFrame:
    """``pages`` with ``host`` and ``path``, both empty for null urls and urls without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract("url", parts, i), F.lit("")) for i in (1, 2))
    return pages.withColumns({"host": F.translate(host, _UPPER, _LOWER), "path": path})


def curated_rule(rules: tuple[tuple[str, str, str], ...] = CURATED) -> F.Column:
    """The longest rule that fits ``host`` and ``path`` as ``(length, rule, verdict)``, else null.

    A rule fits its host and all subdomains when the path starts with its path.
    """
    fitting = [
        F.when(
            ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path),
            F.struct(F.lit(len(host + path)).alias("length"), F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for host, path, verdict in rules
    ]
    return F.array_max(F.array(*fitting))


def url_tokens() -> F.Column:
    """The distinct tokens of a url: scheme, host labels, registered name, path words and query keys.

    Digits in a path word are all written 0, so numbered pages share tokens.
    """
    labels = F.split("host", r"\.")
    words = F.filter(F.split("path", "/"), lambda w: w != "")
    keys = F.regexp_extract_all("url", F.lit(r"[?&]([^=&#]+)="), F.lit(1))
    return F.array_distinct(
        F.concat(
            F.array(F.concat(F.lit("scheme="), F.substring_index("url", "://", 1))),
            F.transform(labels, lambda x: F.concat(F.lit("host="), x)),
            F.array(F.concat(F.lit("site="), F.substring_index("host", ".", -2))),
            F.transform(words, lambda x: F.concat(F.lit("path="), F.regexp_replace(x, "[0-9]+", "0"))),
            F.transform(keys, lambda x: F.concat(F.lit("query="), x)),
        )
    )


def mined_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """``(tokens, rarest, confidence)``: token combinations whose pages are mostly bad.

    ``labelled(tokens, bad)`` are the url tokens of labelled pages. A rule needs
    ``min_support`` of them, and ``MIN_PAGES`` at least.
    """
    min_support = min(1.0, max(min_support, MIN_PAGES / max(1, labelled.count())))
    items = F.when(F.col("bad"), F.array_append("tokens", BAD)).otherwise(F.col("tokens"))
    growth = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence)
    model = growth.fit(labelled.select(items.alias("items")))
    rules = model.associationRules.where(F.expr(f"consequent = array('{BAD}')"))
    rules = rules.select(F.col("antecedent").alias("tokens"), "confidence").withColumn("token", F.explode("tokens"))
    counts = model.freqItemsets.where("size(items) = 1").select(F.col("items")[0].alias("token"), "freq")
    return rules.join(counts, "token").groupBy("tokens", "confidence").agg(F.min_by("token", F.struct("freq", "token")).alias("rarest"))


def judged_urls(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """``pages`` with ``host``, ``path``, the curated ``rule`` that decided, if any, and the ``verdict``.

    ``labels(page_id, bad)`` may cover any part of the pages. Mined rules are
    indexed by their rarest token, so a page meets only rules whose rarest token
    it has; it is blocked when it has all tokens of one. Everything else,
    null urls included, is allowed. Other columns are passed on.
    """
    placed = with_address(pages).withColumn("_curated", curated_rule())
    open_urls = placed.where("_curated IS NULL AND url IS NOT NULL")
    known = labels.where("page_id IS NOT NULL AND bad IS NOT NULL")
    rules = mined_rules(saved(open_urls.join(known, "page_id").select(url_tokens().alias("tokens"), "bad"), "labelled_urls"))
    rules = rules.select(F.col("tokens").alias("_needed"), F.col("rarest").alias("_token"))
    urls = open_urls.select("url", "host", "path").distinct().withColumn("_tokens", url_tokens())
    meeting = urls.withColumn("_token", F.explode("_tokens")).join(rules, "_token")
    blocked = meeting.where(F.size(F.array_except("_needed", "_tokens")) == 0).select(F.col("url").alias("_url")).distinct()
    marked = placed.join(blocked, (F.col("url") == F.col("_url")) & F.col("_curated").isNull(), "left")
    mined = F.when(F.col("_url").isNotNull(), "block").otherwise("allow")
    marked = marked.withColumns({"rule": F.col("_curated.rule"), "verdict": F.coalesce("_curated.verdict", mined)})
    return marked.drop("_curated", "_url")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's url verdict; a page counts as bad when the document of the same id has low quality."""
    labels = table(spark, folder, "labels").select(F.col("doc_id").alias("page_id"), (F.col("quality") == 0).alias("bad"))
    return judged_urls(table(spark, folder, "pages").select("page_id", "url"), labels)
