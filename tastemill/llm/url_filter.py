"""Filter URLs with allow and block rules, falling back to character-level models trained on the rule-matched URLs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.llm.frames import ascii_lower, text_or_empty
from tastemill.llm.url_model import (
    UrlModel,
    fit_url_model,
    host_and_path,
    store_with_surrogate_key,
)
from tastemill.operators.skew import lookup
from tastemill.runtime import small_frame

ALLOW, BLOCK = "allow", "block"
THRESHOLD = 0.5


def url_rules(
    spark: SparkSession, allow: Iterable[str] = (), block: Iterable[str] = ()
) -> DataFrame:
    """Build a ``(rule, verdict)`` DataFrame from small allow and block lists. A rule is a host plus a path prefix."""
    rows = [(rule, ALLOW) for rule in allow] + [(rule, BLOCK) for rule in block]
    return small_frame(spark, rows, "rule string, verdict string")


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    model: UrlModel | None = None,
    threshold: float = THRESHOLD,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return each row's id, ``host``, ``path``, matched ``rule`` (if any), ``verdict``, ``log_ratio`` and ``score``.

    ``rules`` has columns ``(rule, verdict)`` and can be any size. A rule matches URLs on its host or any subdomain whose
    path starts with its path prefix. The longest rule takes precedence, with ties resolved in favour of blocking. An
    unmatched URL is blocked if its model score exceeds ``threshold``. The default model is trained on all rule-matched
    URLs; if there are too few or they all have the same verdict, it blocks nothing.

    Null URLs are treated as empty strings, URLs are never truncated, and duplicate rows get the same result.
    """
    page_urls = pages.select(
        F.col(id_column).alias("id"), text_or_empty(url_column).alias("url")
    )
    classified = lookup(
        page_urls, _classify_distinct_urls(page_urls, rules, model, threshold), "url"
    ).withColumns(host_and_path(F.col("url")))
    return classified.select(
        F.col("id").alias(id_column),
        "host",
        "path",
        "rule",
        "verdict",
        "log_ratio",
        "score",
    )


def drop_blocked(
    pages: DataFrame,
    rules: DataFrame,
    model: UrlModel | None = None,
    threshold: float = THRESHOLD,
    url_column: str = "url",
) -> DataFrame:
    """Keep the rows that :func:`classify_urls` allows, preserving all columns."""
    page_urls = pages.select(
        text_or_empty(url_column).alias("url"), F.struct("*").alias("page")
    )
    blocked = _classify_distinct_urls(page_urls, rules, model, threshold).filter(
        F.col("verdict") == BLOCK
    )
    return lookup(page_urls, blocked.select("url"), "url", "left_anti").select("page.*")


def _classify_distinct_urls(
    page_urls: DataFrame, rules: DataFrame, model: UrlModel | None, threshold: float
) -> DataFrame:
    """Return one classified row per distinct ``url``."""
    urls = store_with_surrogate_key(
        _match_longest_rules(page_urls.select("url"), rules)
    )
    scored = (model or fit_url_model(urls)).score(urls)
    is_blocked = F.coalesce("rejected", F.col("score") > threshold)
    return scored.withColumn("verdict", F.when(is_blocked, BLOCK).otherwise(ALLOW))


def _match_longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``(url, rule, rejected)`` for each URL's longest match, equi-joining on its host and parent domains."""
    parsed_rules = rules.dropna(subset=["rule", "verdict"]).select(
        ascii_lower(F.substring_index("rule", "/", 1)).alias("rule_host"),
        F.regexp_extract("rule", "(?s)/.*", 0).alias("rule_path"),
        F.struct(
            F.length("rule"), (F.col("verdict") == BLOCK).alias("rejected"), "rule"
        ).alias("fit"),
        "verdict",
    )
    max_host_labels, invalid_verdict = parsed_rules.selectExpr(
        "coalesce(max(size(split(rule_host, '[.]'))), 1)",
        f"max(verdict) FILTER (WHERE verdict NOT IN ('{ALLOW}', '{BLOCK}'))",
    ).first()
    if invalid_verdict is not None:
        raise ValueError(
            f"a rule's verdict must be {ALLOW!r} or {BLOCK!r}, not {invalid_verdict!r}"
        )
    domains = F.array_distinct(
        F.array(
            *(F.substring_index("host", ".", -n - 1) for n in range(max_host_labels))
        )
    )
    url_domains = urls.withColumns(host_and_path(F.col("url"))).withColumn(
        "domain", F.explode(domains)
    )
    rule_matches = url_domains.join(
        parsed_rules,
        F.expr("domain = rule_host AND startswith(path, rule_path)"),
        "left",
    )
    return (
        rule_matches.groupBy("url")
        .agg(F.max("fit").alias("fit"))
        .select("url", "fit.rule", "fit.rejected")
    )
