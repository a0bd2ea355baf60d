"""Apply URL allow and block rules with a sort-merge range join, using only DataFrame functions.

With its labels reversed, a domain is a prefix of all its subdomains, and the keys sharing a prefix
form an interval. Rules and URLs are sorted together and matched with a sweep line, so neither side
is broadcast and a blocklist can be as large as the crawl.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    inline,
    last,
    length,
    lit,
    regexp_extract,
    reverse,
    sequence,
    split,
    struct,
    translate,
    try_element_at,
    when,
)

from tripmart.llm.expressions import array_literal
from tripmart.llm.partitioning import KeyRanges
from tripmart.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_OUTPUT_COLUMNS = ("host", "path", "rule", "verdict")


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build the rules DataFrame for `apply_url_rules` from a short list of (action, host, path) tuples."""
    records = [dict(zip(("action", "host", "path"), rule)) for rule in rules]
    return spark.range(1, numPartitions=1).select(
        inline(
            array_literal(records, "struct<action: string, host: string, path: string>")
        )
    )


def apply_url_rules(
    pages_df: DataFrame, rules_df: DataFrame, default_action: str = ALLOW
) -> DataFrame:
    """Add or replace `host`, `path`, `rule` and `verdict` based on each row's `url`. Also requires `page_id`.

    The host runs from the first '://' to the next '/', '?' or '#', with A-Z lowercased. The path continues to
    '?' or '#'. A rule has an `action`, a `host` and a `path`. It matches its host and all subdomains (or every
    host, if empty) when its path is a prefix of the URL's path. The longest rule wins; ties go to the longer
    host, then to the block rule. If no rule matches, `rule` is null and `verdict` is `default_action`.

    A URL that is null or lacks '://' has an empty host and path. URLs are never truncated. Rows with null
    or duplicate ids are all evaluated and returned. Rules with a null host, or an action other than 'allow'
    or 'block', are ignored, and a null path is treated as empty. Either DataFrame may be empty.
    """
    rules_df = materialize(_normalize_rules(rules_df), "url-rules")
    host, path = _parse_host_and_path(col("url"))
    # `mark` is a salt that spreads a hot URL across ranges and tasks. It follows a '#', which no rule path contains.
    salted_url = struct(
        host.alias("host"), path.alias("path"), F.hex(F.hash("page_id")).alias("mark")
    ).alias("place")
    salted_path = concat_ws("#", "place.path", "place.mark")

    urls_df = pages_df.select(salted_url).distinct()
    host_keys_df = urls_df.select(
        "place",
        concat(_host_key(col("place.host")), lit("?"), salted_path).alias("key"),
    )
    host_rules_df = rules_df.select(
        col("host_key").alias("prefix"), col("host_key").alias("value")
    ).distinct()
    host_matches_df = with_matching_prefixes(host_keys_df, host_rules_df).select(
        "place", explode("stack").alias("host_key")
    )

    path_keys_df = host_matches_df.select(
        "place", concat_ws("?", "host_key", salted_path).alias("key")
    )
    path_rules_df = rules_df.select(
        concat_ws("?", "host_key", "path").alias("prefix"), col("rank").alias("value")
    )
    path_matches_df = with_matching_prefixes(path_keys_df, path_rules_df).select(
        "place", try_element_at("stack", lit(-1)).alias("rank")
    )
    best_matches_df = path_matches_df.groupBy("place").agg(
        F.max("rank").alias("winner")
    )

    base_df = pages_df.drop(*_OUTPUT_COLUMNS)
    joined_df = base_df.select(salted_url, struct("*").alias("page")).join(
        best_matches_df, "place", "left"
    )
    verdict = coalesce("winner.action", lit(default_action)).alias("verdict")
    return joined_df.select(
        "page.*", "place.host", "place.path", "winner.rule", verdict
    )


def with_matching_prefixes(points_df: DataFrame, prefixes_df: DataFrame) -> DataFrame:
    """Add a `stack` array with the `value` of each distinct `prefix` matching the row's `key`, shortest first.

    Each prefix defines the interval of all keys that start with it. The keys are partitioned into balanced
    ranges, each interval is replicated to every range it overlaps, and each range is swept in key order.
    """
    points_df = materialize(points_df, "points")
    ranges = KeyRanges.sampled(
        points_df.select("key")
        .union(prefixes_df.select("prefix"))
        .select(_as_binary("key"))
    )
    # 0xFF never occurs in UTF-8, so `end` sorts after every key with the prefix and before all later keys.
    start = _as_binary("prefix")
    end = concat(_as_binary("prefix"), lit(b"\xff"))
    events = [
        struct(bound.alias("at"), lit(delta).alias("step"))
        for bound, delta in ((start, 1), (end, -1))
    ]
    intervals_df = prefixes_df.withColumn(
        "range", explode(sequence(ranges.of(start), ranges.of(end)))
    )
    intervals_df = intervals_df.select("range", "value", inline(array(*events)))
    point_events_df = points_df.withColumns(
        {"range": ranges.of(_as_binary("key")), "at": _as_binary("key"), "step": lit(0)}
    )

    window = (
        Window.partitionBy("range")
        .orderBy("at", desc("step"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    depth = F.sum("step").over(window).cast("int")
    max_depth = (
        intervals_df.withColumn("depth", depth).agg(F.max("depth")).first()[0] or 1
    )
    # Each stack slot holds the last value pushed at its depth; slots above the current depth are stale.
    slots = [
        last(
            when((col("step") == 1) & (col("depth") == slot), col("value")),
            ignorenulls=True,
        ).over(window)
        for slot in range(1, max_depth + 1)
    ]
    events_df = (
        intervals_df.unionByName(point_events_df, allowMissingColumns=True)
        .withColumn("depth", depth)
        .withColumn("stack", F.slice(array(*slots), 1, col("depth")))
    )
    return events_df.filter("step = 0").select(*points_df.columns, "stack")


def _normalize_rules(rules_df: DataFrame) -> DataFrame:
    """Drop invalid rules and deduplicate by `host_key` and `path`. The highest `rank` takes precedence."""
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    rule = concat(host, path)
    rank = struct(
        length(rule).alias("length"),
        length(host).alias("host_length"),
        "action",
        rule.alias("rule"),
    )
    is_valid = (
        col("action").isin(ALLOW, BLOCK) & ~host.rlike("[/?#]") & ~path.rlike("[?#]")
    )
    group_keys = _host_key(host).alias("host_key"), path.alias("path")
    return rules_df.filter(is_valid).groupBy(*group_keys).agg(F.max(rank).alias("rank"))


def _parse_host_and_path(url: Column) -> tuple[Column, Column]:
    host, path = (
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    return _ascii_lower(host), path


def _host_key(host: Column) -> Column:
    """Reverse the labels: 'www.example.org' becomes 'org.example.www.', matching 'org.example.' but not 'org.exam.'."""
    reversed_host = array_join(reverse(split(host, r"\.")), ".")
    return when(host == "", "").otherwise(concat(reversed_host, lit(".")))


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _as_binary(col_name: str) -> Column:
    return col(col_name).cast("binary")
