"""Tests that captures are classified by the URL rules in effect at fetch time. All sites and list entries are fictional."""

import random
from collections import Counter
from urllib.parse import urlsplit

from pyspark.sql.functions import col, lit, timestamp_seconds

from sluicebox.llm.url_lists import ACTIONS, apply_url_rules
from tests.llm.corpus import collect_multiset

HOUR = 3600


def classify_captures(spark, captures, entries):
    """Apply the URL list entries to the captures. Timestamps are given in hours since the epoch."""
    captures = spark.createDataFrame(
        captures, "page_id long, url string, fetched_at long"
    )
    entry_schema = "list_name string, domain string, path_prefix string, action string, effective_at long, expires_at long"
    entries = spark.createDataFrame(entries, entry_schema)
    timestamp_columns = {
        name: timestamp_seconds(col(name) * HOUR)
        for name in ("effective_at", "expires_at")
    }
    capture_columns = {
        "fetched_at": timestamp_seconds(col("fetched_at") * HOUR),
        "host": lit(1),
        "domain": lit(2),
    }
    return apply_url_rules(
        captures.withColumns(capture_columns),
        entries.withColumns(timestamp_columns | {"entry": lit(3)}),
    )


def compute_expected_verdict(url, hour, entries):
    host = urlsplit(url).hostname
    path = urlsplit(url).path or "/"
    latest_actions = {}
    sorted_entries = sorted(
        entries,
        key=lambda entry: (
            entry[4],
            ACTIONS.index(entry[3]),
            entry[5] is None,
            entry[5],
        ),
    )
    for list_name, domain, prefix, action, effective_at, expires_at in sorted_entries:
        if effective_at <= hour:
            latest_actions[list_name, domain, prefix] = (
                action if expires_at is None or hour < expires_at else "remove"
            )
    matching_rules = [
        (len(domain), len(prefix), action == "block")
        for (_, domain, prefix), action in latest_actions.items()
        if action != "remove"
        and f".{host}".endswith(f".{domain}")
        and path.startswith(prefix)
    ]
    return max(matching_rules, default=[False])[-1]


def test_matches_reference_on_random_rule_histories_with_skewed_host(spark):
    rng = random.Random(0)
    hosts = ["a.test", "www.a.test", "x.www.a.test", "ba.test", "b.test"]
    entries = [
        (
            rng.choice("pq"),
            rng.choice(hosts),
            rng.choice(["", "", "/d", "/d/e"]),
            rng.choice(ACTIONS),
            effective_at,
            expires_at,
        )
        for effective_at in rng.choices(range(-24, 120, 6), k=80)
        for expires_at in [
            rng.choice([None, effective_at, effective_at + 5, effective_at + 40])
        ]
    ]
    captures = [
        (
            page_id,
            f"https://{rng.choice(hosts + hosts[1:2] * 3)}{rng.choice(['', '/d/e/f', '/d?x=/e'])}",
            hour,
        )
        for page_id, hour in enumerate(rng.choices(range(-30, 150), k=1500))
    ]
    expected = Counter(
        (page_id, compute_expected_verdict(url, hour, entries))
        for page_id, url, hour in captures
    )
    assert (
        collect_multiset(
            classify_captures(spark, captures, entries * 2), "page_id", "blocked"
        )
        == expected
    )


def test_interval_boundaries_url_normalization_and_edge_cases(spark):
    entries = [
        ("abuse", "Bad.Test.", None, "block", 10, None),
        ("abuse", "bad.test", None, "remove", 20, None),
        (None, "[::1]", None, "block", 0, None),
        ("abuse", None, None, "block", 0, None),
        ("abuse", "good.test", None, "block", None, None),
        ("abuse", "good.test", None, None, 0, None),
    ]
    cases = [
        ("http://bad.test/", 9, False),
        ("http://bad.test/", 10, True),
        ("http://bad.test/", 20, False),
        (" HTTPS://me:pw@WWW.BAD.TEST.:8080?q#f", 15, True),
        ("bad.test/page", 15, True),
        ("http://[::1]:80/", 15, True),
        ("http://bad.test@good.test/bad.test", 15, False),
        ("http://bad.test/" + "x" * 100_000, 15, True),
        ("http://" + "x." * 100_000 + "bad.test", 15, True),
        ("http://bad.test/", None, False),
        ("", 15, False),
        (None, 15, False),
    ]
    captures = [
        (page_id or None, url, hour) for page_id, (url, hour, _) in enumerate(cases)
    ]
    expected = Counter(
        (page_id or None, blocked) for page_id, (*_, blocked) in enumerate(cases)
    )
    assert (
        collect_multiset(
            classify_captures(spark, captures * 2, entries), "page_id", "blocked"
        )
        == expected
    )


def test_empty_tables(spark):
    assert (
        classify_captures(
            spark, [], [("abuse", "bad.test", None, "block", 0, None)]
        ).count()
        == 0
    )
    assert collect_multiset(
        classify_captures(spark, [(1, "http://bad.test/", 1)], []), "blocked"
    ) == {(False,): 1}
