"""Match page captures against the blocklist and allowlist rules in effect at fetch time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    btrim,
    coalesce,
    col,
    explode_outer,
    expr,
    floor,
    lead,
    least,
    length,
    lit,
    lower,
    nullif,
    pmod,
    regexp_extract,
    size,
    split,
    startswith,
    struct,
    substring_index,
    transform,
    unix_seconds,
    when,
    xxhash64,
)

from sluicebox.llm.columns import let

# In ascending order of priority, used to break ties.
ACTIONS = ("remove", "allow", "block")

_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/:?#\s]*)[^/?#]*([^?#]*)"
# The DNS limit on labels per domain name, so no list entry can exceed it.
_MAX_DOMAIN_LABELS = 127
_SECONDS_PER_DAY = 86_400
_SALTED_JOIN_KEYS = ["domain", "day", "salt"]


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert list entries into rules valid over [`valid_from`, `valid_to`). A null `valid_to` is open-ended.

    An entry has `list_name`, `domain`, `path_prefix`, `action`, `effective_at` and `expires_at`. It is valid until it
    expires or is superseded by a later entry for the same list, domain and prefix; `remove` only closes the previous
    interval. A null prefix matches all paths. Ties on `effective_at` are broken by action priority, then by latest
    expiry. Entries missing a domain, an effective date or a known action are ignored.
    """
    rule_key = ["list_name", "domain", "path_prefix"]
    expires_at = col("expires_at").cast("timestamp")
    valid_entries = entries.select(
        "list_name",
        btrim(lower("domain"), lit(" .")).alias("domain"),
        coalesce("path_prefix", lit("")).alias("path_prefix"),
        col("effective_at").cast("timestamp").alias("valid_from"),
        struct(
            _action_priority(), expires_at.isNull(), expires_at.alias("until"), "action"
        ).alias("entry"),
    ).filter(
        (col("domain") != "")
        & col("valid_from").isNotNull()
        & col("entry.action").isin(*ACTIONS)
    )
    next_valid_from = lead("valid_from").over(
        Window.partitionBy(rule_key).orderBy("valid_from")
    )
    return (
        valid_entries.groupBy(*rule_key, "valid_from")
        .agg(F.max("entry").alias("entry"))
        .select(
            *rule_key,
            "entry.action",
            "valid_from",
            least(next_valid_from, "entry.until").alias("valid_to"),
        )
        .filter("action != 'remove' AND (valid_to IS NULL OR valid_to > valid_from)")
    )


def apply_url_rules(
    captures: DataFrame, entries: DataFrame, salt_buckets: int = 8
) -> DataFrame:
    """Return each distinct capture (`page_id`, `url`, `fetched_at`) with its `host`, `blocked` flag and matching rule.

    A rule matches its domain and all subdomains. Among the rules in effect at fetch time, the longest domain takes
    precedence, then the longest prefix, then `block` over `allow`. That rule's `list_name`, `domain`, `path_prefix`,
    `action`, `valid_from` and `valid_to` are returned, and are null if no rule matches.

    The lists may be of any size. To mitigate skew from hot hosts, the join key includes the day and a salt with
    `salt_buckets` values, and captures join only to that day's rules. A capture is not blocked if its URL or timestamp
    is unusable or the lists are empty. Other columns are ignored, and empty input returns an empty result.
    """
    capture_columns = ["page_id", "url", "fetched_at", "host"]
    host = nullif(
        btrim(lower(regexp_extract("url", _URL_PATTERN, 1)), lit(".")), lit("")
    )
    with_host = captures.select(
        "page_id", "url", col("fetched_at").cast("timestamp"), host.alias("host")
    )
    lookups = with_host.select(
        *capture_columns,
        coalesce(
            nullif(regexp_extract("url", _URL_PATTERN, 2), lit("")), lit("/")
        ).alias("path"),
        explode_outer(_parent_domains(col("host"))).alias("domain"),
        _epoch_day("fetched_at").alias("day"),
        pmod(xxhash64("page_id", "url"), lit(salt_buckets)).alias("salt"),
    )

    is_valid_on_day = col("day").between(
        _epoch_day("valid_from"), coalesce(_epoch_day("valid_to"), col("day"))
    )
    rule = struct(
        "list_name", "domain", "path_prefix", "action", "valid_from", "valid_to"
    )
    precedence = struct(
        length("domain"), length("path_prefix"), _action_priority(), rule.alias("rule")
    )
    rules = (
        lookups.select(_SALTED_JOIN_KEYS)
        .distinct()
        .join(build_validity_intervals(entries), "domain")
        .filter(is_valid_on_day)
    )

    is_valid_at_fetch = expr(
        "valid_from <= fetched_at AND (valid_to IS NULL OR fetched_at < valid_to)"
    )
    is_match = is_valid_at_fetch & startswith("path", col("path_prefix"))
    return (
        lookups.join(rules, _SALTED_JOIN_KEYS, "left")
        .groupBy(capture_columns)
        .agg(F.max(when(is_match, precedence))["rule"].alias("rule"))
        .select(
            *capture_columns,
            col("rule.action").eqNullSafe("block").alias("blocked"),
            "rule.*",
        )
    )


def _action_priority() -> Column:
    return array_position(lit(list(ACTIONS)), col("action"))


def _epoch_day(column: str) -> Column:
    return floor(unix_seconds(column) / _SECONDS_PER_DAY)


def _parent_domains(host: Column) -> Column:
    """Return an array of the host and all its parent domains."""

    def build_suffixes(labels: Column) -> Column:
        return transform(
            labels, lambda _, i: array_join(F.slice(labels, i + 1, size(labels)), ".")
        )

    return let(
        split(substring_index(host, ".", -_MAX_DOMAIN_LABELS), r"\."), build_suffixes
    )
