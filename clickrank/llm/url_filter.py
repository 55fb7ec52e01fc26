"""Allow or block URLs by host and path, using equi-joins on hashes. Uses only DataFrame functions.

Each URL is expanded into the host-suffix and path-prefix expressions that could match a rule. These are first joined on
a short SHA-256 prefix, which keeps the lookup table small even for very large rule sets. The few remaining candidates
are then joined on the full digest.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat,
    conv,
    explode,
    from_json,
    inline,
    left,
    length,
    lit,
    max_by,
    regexp_count,
    regexp_extract,
    sha2,
    struct,
    substring,
    transform,
    translate,
)

from clickrank.operators.bounded import collect_at_most, lookup_join

ALLOW, BLOCK = "allow", "block"
PREFIX_BYTES = 4

_MAX_RULE_SHAPES = 100_000
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    prefix_bytes: int = PREFIX_BYTES,
) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if its path is a prefix
    of the URL's path. The longest rule takes precedence, then the longer host, then ``block``. If no rule matches,
    ``rule`` is null and the verdict is ``default``. ``prefix_bytes`` (1 to 7) affects only performance.

    A URL that is null or lacks ``://`` has an empty host and path and matches no rule. Rules without a host or verdict
    are ignored, and a null path is treated as empty. Duplicate rows and null IDs are classified like any other, empty
    input produces empty output, and extra columns in either input are ignored. Regardless of its length, a URL expands
    to at most one expression per rule shape (host label count and path length).
    """
    rules = _deduplicate_rules(rules)
    urls = pages.select(
        "page_id",
        "url",
        _extract_url_part(1, lower=True).alias("host"),
        _extract_url_part(2).alias("path"),
    )

    expressions = urls.select(
        "page_id", "url", explode(_url_expression_digests(rules)).alias("digest")
    )
    prefix = (
        conv(substring("digest", 1, 2 * prefix_bytes), 16, 10)
        .cast("long")
        .alias("prefix")
    )
    candidates = lookup_join(
        expressions.select("*", prefix), rules.select(prefix).distinct(), "prefix"
    )
    matches = lookup_join(
        candidates, rules.select("digest", "host", "rule", "verdict"), "digest"
    )

    precedence = struct(
        length("rule").alias("length"),
        length("host").alias("host_length"),
        "rule",
        "verdict",
    )
    best_matches = matches.groupBy(
        col("page_id").alias("won_id"), col("url").alias("won_url")
    ).agg(F.max(precedence).alias("winner"))
    # Include page_id in the join key to avoid skew when many pages share a host or URL.
    join_condition = col("page_id").eqNullSafe(col("won_id")) & (
        col("url") == col("won_url")
    )
    return urls.join(best_matches, join_condition, "left").select(
        *urls.columns,
        "winner.rule",
        coalesce("winner.verdict", lit(default)).alias("verdict"),
    )


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from a short list of ``(host, path, verdict)`` tuples."""
    rule_structs = array(*(struct(*map(lit, rule)) for rule in rules))
    return spark.range(1, numPartitions=1).select(
        inline(
            rule_structs.cast("array<struct<host string, path string, verdict string>>")
        )
    )


def _extract_url_part(group: int, lower: bool = False) -> Column:
    part = regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH, group)
    return _ascii_lower(part) if lower else part


def _ascii_lower(text: Column) -> Column:
    return translate(text, _UPPER, _UPPER.lower())


def _digest(host: Column, path: Column) -> Column:
    """Return the SHA-256 of ``host#path``. The delimiter is unambiguous, as no URL's host or path contains ``#``."""
    return sha2(concat(host, lit("#"), path), 256)


def _count_host_labels(host: Column) -> Column:
    return regexp_count(host, lit(r"\.")) + 1


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    valid_rules = rules.filter((col("host") != "") & col("verdict").isNotNull())
    return (
        valid_rules.groupBy(
            _ascii_lower(col("host")).alias("host"),
            coalesce("path", lit("")).alias("path"),
        )
        .agg(max_by("verdict", col("verdict") == BLOCK).alias("verdict"))
        .withColumns(
            {
                "rule": concat("host", "path"),
                "digest": _digest(col("host"), col("path")),
            }
        )
    )


def _url_expression_digests(rules: DataFrame) -> Column:
    """Return a URL's expression digests, one per applicable rule shape (host label count and path length)."""
    host, path = col("host"), col("path")
    shape_rows = collect_at_most(
        rules.select(_count_host_labels(host), length(path)).distinct(),
        _MAX_RULE_SHAPES,
        "rule shapes",
    )
    shapes = from_json(lit(str(sorted(map(list, shape_rows)))), "array<array<int>>")
    applicable_shapes = F.filter(
        shapes,
        lambda shape: (shape[0] <= _count_host_labels(host))
        & (shape[1] <= length(path)),
    )
    return transform(
        applicable_shapes,
        lambda shape: _digest(
            call_function("substring_index", host, lit("."), -shape[0]),
            left(path, shape[1]),
        ),
    )
