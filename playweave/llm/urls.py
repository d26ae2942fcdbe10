"""Allow or block URLs using host and path rules and a host blocklist."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_overlap,
    bit_get,
    call_function,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    from_json,
    left,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from playweave.llm.bloom_cascade import BloomCascade, CascadeTooLarge
from playweave.llm.columns import let, coalesce_to_empty, make_temp_column_names
from playweave.operators.joins import union_by_name
from playweave.sources.scratch import materialize

# Each rule is (host, path prefix, verdict).
DEFAULT_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
# Hostname keywords that indicate advertising, gambling, drugs, pornography or piracy.
SPAM_WORDS = tuple(
    "ads adserver bets betting casino pills poker porn viagra warez xxx".split()
)
BLOCKLIST_KIND = "listed"
MAX_BISECTION_STEPS = 24
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = "abcdefghijklmnopqrstuvwxyz"


def split_url(url: Column) -> Column:
    """Parse the text after the first ``://`` into an ASCII-lowercased ``host`` and a ``path``."""
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return struct(translate(host, UPPER, LOWER).alias("host"), path.alias("path"))


def create_rules_df(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Convert a small list of rules to the DataFrame expected by :func:`filter_urls`."""
    rules_array = lit([list(rule) for rule in rules]).cast("array<array<string>>")
    exploded = spark.range(1, numPartitions=1).select(
        explode(rules_array).alias("rule")
    )
    return exploded.selectExpr(
        "rule[0] AS host", "rule[1] AS path", "rule[2] AS verdict"
    )


def find_hosts_with_keywords(
    pages: DataFrame, keywords: Sequence[str] = SPAM_WORDS
) -> DataFrame:
    """Build a blocklist of the distinct hosts that contain any keyword as a whole word."""
    hosts = pages.select(
        _bare(split_url(coalesce_to_empty("url"))["host"]).alias("host")
    )
    return hosts.filter(
        arrays_overlap(split("host", "[^a-z]+"), lit([*keywords]))
    ).distinct()


def filter_urls(
    pages: DataFrame, rules: DataFrame, blocked_hosts: DataFrame
) -> DataFrame:
    """Add the ``host``, ``path``, matching ``rule`` and ``verdict`` for each ``url``.

    A rule (``host``, ``path``, ``verdict``) matches its host and all subdomains when its path is a
    prefix of the URL's path. The longest rule takes precedence, and ties resolve to block. If no
    rule matches, a URL is blocked when its host or a parent domain is a ``host`` in
    ``blocked_hosts``, ignoring port and user info. A null URL or one without ``://`` gets an empty
    host and path and is allowed. Rules and blocklist entries with a null or empty host are ignored,
    and a null rule path is treated as empty. No rows are dropped, empty input returns an empty
    result, and existing columns with the output names are overwritten.

    All lookup keys are known in advance, so a Bloom filter cascade gives exact results without
    joining or shuffling the pages. If a cascade would be too large to broadcast, the pages are
    recursively bisected by host hash and each half gets its own cascade. Lookup keys are generated
    only for the host depths and path lengths that occur in the rules or blocklist.
    """
    rule_keys = materialize(_build_rule_keys(rules, blocked_hosts))
    # Collects at most three rows. Entries totalling n characters have at most ~sqrt(2n) distinct lengths.
    key_shapes = (
        rule_keys.groupBy("kind")
        .agg(*map(collect_set, ("labels", "path_chars")))
        .collect()
    )
    parsed_url = split_url(coalesce_to_empty("url"))
    candidate_keys = let(
        parsed_url, lambda url_parts: _build_candidate_keys(url_parts, key_shapes)
    )
    (matches_col,) = make_temp_column_names(pages, "hits")

    def add_matches(subset: DataFrame, depth: int = 0) -> DataFrame:
        try:
            cascade = BloomCascade.build(
                rule_keys, subset.select(explode(candidate_keys).alias("key"))
            )
        except CascadeTooLarge:
            if depth == MAX_BISECTION_STEPS:
                raise
            hash_bit = bit_get(xxhash64(parsed_url["host"]), lit(depth))
            return union_by_name(
                add_matches(subset.filter(hash_bit == bit), depth + 1) for bit in (0, 1)
            )
        return cascade.with_listed(subset, matches_col, candidate_keys)

    best_match = col(matches_col)
    output_columns = {
        "host": parsed_url["host"],
        "path": parsed_url["path"],
        "rule": when(best_match["is_rule"], best_match["name"]),
        "verdict": when(best_match["blocks"], "block").otherwise("allow"),
    }
    resolved = add_matches(pages).withColumn(
        matches_col, array_max(transform(matches_col, _rule_precedence))
    )
    return resolved.withColumns(output_columns).drop(matches_col)


def _bare(host: Column) -> Column:
    return regexp_replace(substring_index(host, "@", -1), r"\.?(:[0-9]*+)?\z", "")


def _make_lookup_key(kind: Column, host: Column, path: Column) -> Column:
    """Build a ``?``-delimited lookup key. Hosts never contain ``?``, so keys cannot collide."""
    return concat_ws("?", kind, host, path)


def _build_rule_keys(rules: DataFrame, blocked_hosts: DataFrame) -> DataFrame:
    """Return the ``key``, kind, host label count and path length of each rule and blocked host."""
    entries = rules.filter(col("verdict").isin("allow", "block")).select(
        col("verdict").alias("kind"), "host", coalesce_to_empty("path").alias("path")
    )
    entries = entries.union(blocked_hosts.select(lit(BLOCKLIST_KIND), "host", lit("")))
    return entries.filter("host != ''").select(
        _make_lookup_key(
            col("kind"), translate("host", UPPER, LOWER), col("path")
        ).alias("key"),
        "kind",
        size(split("host", r"\.")).alias("labels"),
        length("path").alias("path_chars"),
    )


def _build_candidate_keys(
    parsed_url: Column, key_shapes: Sequence[tuple[str, list[int], list[int]]]
) -> Column:
    """Generate the keys that could match a URL, given each kind's host depths and path lengths."""

    def build_kind_keys(kind: str, depths: list[int], lengths: list[int]) -> Column:
        host = (
            _bare(parsed_url["host"]) if kind == BLOCKLIST_KIND else parsed_url["host"]
        )
        path = parsed_url["path"]

        def build_depth_keys(num_labels: Column) -> Column:
            domain = call_function("substring_index", host, lit("."), -num_labels)
            prefix_lengths = _filter_at_most(lengths, length(path))
            return transform(
                prefix_lengths,
                lambda n: _make_lookup_key(lit(kind), domain, left(path, n)),
            )

        num_dots = length(host) - length(replace(host, lit(".")))
        return flatten(
            transform(_filter_at_most(depths, num_dots + 1), build_depth_keys)
        )

    return concat(
        array().cast("array<string>"),
        *(build_kind_keys(*shape) for shape in sorted(key_shapes))
    )


def _filter_at_most(values: list[int], limit: Column) -> Column:
    values_array = from_json(lit(json.dumps(sorted(values))), "array<int>")
    return let(
        limit, lambda max_value: F.filter(values_array, lambda x: x <= max_value)
    )


def _rule_precedence(key: Column) -> Column:
    kind, host, path = (split(key, r"\?", 3)[i] for i in range(3))
    name = concat(host, path)
    return struct(
        (kind != BLOCKLIST_KIND).alias("is_rule"),
        length(name).alias("length"),
        (kind != "allow").alias("blocks"),
        name.alias("name"),
    )
