"""URL allowlist and blocklist filtering as a sort-merge range join, using only built-in functions.

Reversing a host's labels makes each parent domain a prefix of its key, so a domain maps to a range
of sorted keys, as does a path prefix. Rules and URLs are sorted together and scanned once for hosts
and once for paths. Neither side is broadcast, so the rule lists can be as large as the crawl.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    bit_xor,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    element_at,
    explode,
    floor,
    get,
    getbit,
    lit,
    regexp_extract,
    reverse,
    size,
    spark_partition_id,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
)

from marketloom.operators.joins import join_lookup, union_by_name
from marketloom.sources.workspace import checkpoint

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict string, host string, path string"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_WORD_BITS = 64


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, url: str = "url"
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, its best-matching ``rule``, and the ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?``, ``#`` or the end of the URL, with
    ASCII letters lowercased. The path runs from there to ``?``, ``#`` or the end. ``rules`` must
    follow :data:`RULE_SCHEMA`. A rule matches its host and all subdomains when its path is a prefix
    of the URL's path. The longest rule takes precedence, with ties broken by the longer host. A
    rule listed as both allow and block is treated as block. If no rule matches, ``rule`` is null
    and the verdict is ``default``.

    A URL that is null or has no ``://`` gets an empty host and path. Long URLs are not truncated.
    A null rule path is treated as empty, and rules with no host or an unknown verdict are ignored.
    Duplicate rows are preserved, empty input yields empty output, and other columns pass through
    unless an output column has the same name.
    """

    def extract_group(group: int) -> Column:
        return coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, group), lit(""))

    parsed = pages.withColumns(
        {"host": _ascii_lower(extract_group(1)), "path": extract_group(2)}
    ).drop("rule", "verdict")
    matched_rules = _resolve_matching_rules(
        parsed.select("host", "path").distinct(), _normalize_rules(rules)
    )
    joined = join_lookup(parsed, matched_rules, ["host", "path"], "left")
    return joined.withColumn("verdict", coalesce("verdict", lit(default)))


def with_matching_prefixes(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add a ``stack`` array of the prefixes that match each probe's ``key``, shortest first.

    Both DataFrames need a binary ``key`` column of UTF-8 text. A sweep in key order pushes each
    prefix at its own key and pops it after the last key that starts with it. Every stack entry is a
    prefix of the current key and is identified by its length, so the stack is stored as a bitmask
    with one bit per distinct length. Push and pop both toggle that bit, which makes the sweep a
    running XOR. Each range partition is swept independently, initialised with the stack state
    carried over from the preceding partitions.
    """
    prefixes = prefixes.select("key").distinct()
    length = F.length("key")
    # The number of distinct lengths is bounded by the byte length of the longest prefix.
    lengths = sorted(prefixes.agg(collect_set(length)).first()[0]) or [0]
    bit_index = array_position(lit(lengths), length).cast("int") - 1
    word_cols = [f"word_{index}" for index in range(-(-len(lengths) // _WORD_BITS))]
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index % _WORD_BITS)
    toggle_masks = [
        when(floor(bit_index / _WORD_BITS) == index, bit_mask).alias(word)
        for index, word in enumerate(word_cols)
    ]
    # 0xFF never occurs in UTF-8, so prefix + 0xFF sorts after every key with that prefix.
    boundary_keys = explode(array("key", concat("key", lit(b"\xff")))).alias("key")
    events = union_by_name(
        [
            prefixes.select(boundary_keys, *toggle_masks),
            probes.withColumn("is_probe", lit(True)),
        ]
    )

    sort_cols = ["key", "is_probe"]
    payload_cols = [name for name in probes.columns if name != "key"]
    # Range bounds are sampled, so checkpoint to give both consumers below the same partitioning.
    partitioned = checkpoint(
        events.repartitionByRange(*sort_cols, *payload_cols).withColumn(
            "range", spark_partition_id()
        )
    )
    running_window = (
        Window.partitionBy("range")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    events_with_state = union_by_name(
        [partitioned, _build_initial_stack_events(partitioned, word_cols)]
    ).withColumn(
        "state", array([bit_xor(word).over(running_window) for word in word_cols])
    )

    def is_bit_set(_: Column, pos: Column) -> Column:
        return (
            getbit(get("state", (pos / _WORD_BITS).cast("int")), pos % _WORD_BITS) == 1
        )

    matched_prefixes = transform(
        F.filter(lit(lengths), is_bit_set), lambda n: substring("key", 1, n)
    )
    return events_with_state.filter("is_probe").select(
        *probes.columns, matched_prefixes.alias("stack")
    )


def _build_initial_stack_events(
    partitioned: DataFrame, word_cols: list[str]
) -> DataFrame:
    """Build one event per partition with the carried-over stack state. Its null key sorts first."""
    preceding_window = Window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        partitioned.groupBy("range")
        .agg(*[bit_xor(word).alias(word) for word in word_cols])
        .select(
            "range",
            *[bit_xor(word).over(preceding_window).alias(word) for word in word_cols],
        )
    )


def _resolve_matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``host, path, rule, verdict`` for each distinct host and path that matches a rule."""
    domain_matches = with_matching_prefixes(
        urls.withColumn("key", _host_key(col("host"))),
        rules.select(col("domain").alias("key")),
    ).select("host", "path", explode("stack").alias("domain"))
    path_matches = (
        with_matching_prefixes(domain_matches.withColumn("key", _path_key()), rules)
        .filter(size("stack") > 0)
        .withColumn("key", element_at("stack", -1))
    )
    precedence = struct(F.length(col("key").cast("string")), F.length("domain"), "key")
    best_matches = path_matches.groupBy("host", "path").agg(
        F.max(precedence)["key"].alias("key")
    )
    return join_lookup(best_matches, rules.drop("domain"), "key").drop("key")


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Drop invalid rules and deduplicate the rest, returning ``key, domain, rule, verdict``."""
    return (
        rules.filter((col("host") != "") & col("verdict").isin(ALLOW, BLOCK))
        .select(
            "verdict",
            _ascii_lower(col("host")).alias("host"),
            coalesce("path", lit("")).alias("path"),
        )
        .withColumn("domain", _host_key(col("host")))
        .groupBy(
            _path_key().alias("key"), "domain", concat("host", "path").alias("rule")
        )
        .agg(
            when(bool_or(col("verdict") == BLOCK), BLOCK)
            .otherwise(ALLOW)
            .alias("verdict")
        )
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _host_key(host: Column) -> Column:
    """Map ``www.example.org`` to ``org.example.www.``; the last dot forces whole-label matches."""
    return concat(array_join(reverse(split(host, r"\.")), "."), lit(".")).cast("binary")


def _path_key() -> Column:
    """Concatenate ``domain`` and ``path`` with a separator that cannot occur in a host."""
    return concat("domain", lit(b"/"), col("path").cast("binary"))
