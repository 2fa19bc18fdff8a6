"""Allow or block URLs using a list of host and path rules that may be too large to broadcast.

Each URL is expanded into lookup expressions: the (host suffix, path prefix) pairs that could match a rule. These are
joined to the rules on a prefix of their SHA-256 digests, and each match is then verified against the full digest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.operators.joins import materialize_unless_small
from lendscope.sources.base import create_literal_df

ALLOW, BLOCK = "allow", "block"
PREFIX_BYTES = 4

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def create_rules_df(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from (verdict, host, path) tuples."""
    rows = [
        {"verdict": verdict, "host": host, "path": path}
        for verdict, host, path in rules
    ]
    return create_literal_df(spark, rows, "verdict string, host string, path string")


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    prefix_bytes: int = PREFIX_BYTES,
) -> DataFrame:
    """Assign verdicts to ``pages`` (``page_id``, ``url``) using ``rules`` (``verdict``, ``host``, ``path``).

    The host follows the first ``://`` and is ASCII-lowercased; the path ends before ``?`` or ``#``. Both are empty for
    a null URL or one without ``://``. A rule matches its host and all subdomains if its path is a prefix of the URL's.
    The longest rule takes precedence, with ties broken by longer host and then in favour of blocking. If no rule
    matches, the verdict is ``default``.

    Rules without a host or verdict are ignored, and a null rule path matches every path. Pages are deduplicated by id
    and URL, with a null id treated like any other value. Other columns are ignored.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (host and path, or null), ``verdict`` and ``url``.
    """
    rules = (
        rules.filter("host <> '' AND verdict IS NOT NULL")
        .select(
            "verdict",
            _ascii_lower(F.col("host")).alias("host"),
            F.expr("coalesce(path, '') AS path"),
        )
        .groupBy("host", "path")
        .agg(
            F.expr(f"max_by(verdict, struct(verdict = '{BLOCK}', verdict)) AS verdict")
        )
    )
    rules = materialize_unless_small(rules)
    hashed_rules_df = _with_digest(rules, "host", "path", prefix_bytes).selectExpr(
        "prefix",
        "digest AS rule_digest",
        "struct(length(host || path) AS size, length(host) AS host_size, host || path AS rule, verdict) AS rule",
    )
    # A frequent host skews the join key. If the rules are broadcast the join needs no shuffle; otherwise Spark splits
    # the skewed partition.
    best_matches_df = (
        _with_digest(
            _expand_lookup_expressions(pages, rules),
            "host_suffix",
            "path_prefix",
            prefix_bytes,
        )
        .join(hashed_rules_df, "prefix", "left")
        .groupBy("page_id", "url")
        .agg(F.expr("max(rule) FILTER (WHERE digest = rule_digest) AS winner"))
    )
    verdict = F.coalesce("winner.verdict", F.lit(default)).alias("verdict")
    return best_matches_df.select(
        "page_id", *_parse_host_and_path(), "winner.rule", verdict, "url"
    )


def _expand_lookup_expressions(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Explode each page into its candidate host suffixes and path prefixes, or nulls if there are none.

    Only lengths that occur in the rules are generated, which bounds the fan-out regardless of URL length. If all rule
    paths of a given length end in a slash, a prefix of that length must too.
    """
    rule_lengths = rules.selectExpr(
        "collect_set(length(host))",
        "collect_set(length(path))",
        "collect_set(length(path)) FILTER (WHERE NOT endswith(path, '/'))",
    ).first()
    host_lengths, path_lengths, no_slash_lengths = (
        f"cast(array({', '.join(map(str, lengths))}) AS array<int>)"
        for lengths in rule_lengths
    )
    is_label_boundary = "size = length(host) OR (size < length(host) AND substr(host, -size - 1, 1) = '.')"
    is_candidate_prefix = f"size <= length(path) AND (substr(path, size, 1) = '/' OR array_contains({no_slash_lengths}, size))"
    suffixes = f"transform(filter({host_lengths}, size -> {is_label_boundary}), size -> right(host, size))"
    prefixes = f"transform(filter({path_lengths}, size -> {is_candidate_prefix}), size -> left(path, size))"
    return (
        pages.selectExpr("page_id", "string(url) AS url")
        .select("*", *_parse_host_and_path())
        .selectExpr(
            "page_id", "url", f"{suffixes} AS suffixes", f"{prefixes} AS prefixes"
        )
        .withColumn("host_suffix", F.explode_outer("suffixes"))
        .select(
            "page_id",
            "url",
            "host_suffix",
            F.explode_outer("prefixes").alias("path_prefix"),
        )
    )


def _with_digest(
    df: DataFrame, host_col: str, path_col: str, prefix_bytes: int
) -> DataFrame:
    """Add the SHA-256 ``digest`` of host and path, and its ``prefix``.

    The ``?`` separator is unambiguous because a URL's host and path never contain one.
    """
    hashed_df = df.withColumn(
        "digest", F.expr(f"unhex(sha2({host_col} || '?' || {path_col}, 256))")
    )
    return hashed_df.withColumn("prefix", F.substring("digest", 1, prefix_bytes))


def _parse_host_and_path() -> tuple[Column, Column]:
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _URL_PARTS_PATTERN, group)
        for group in (1, 2)
    )
    return _ascii_lower(host).alias("host"), path.alias("path")


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _UPPER, _LOWER)
