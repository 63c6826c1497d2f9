"""Tests for URL filtering. All hosts and filter lists are synthetic."""

import random
from collections import Counter

from logfold.llm.url_filters import ACTIONS, apply_url_filters, build_validity_intervals
from tests.llm.support import preserves_input_columns, add_conflicting_columns
from tests.support import at, collect_multiset, make_dataframe, collect_tuples

CAPTURES_SCHEMA = "url string, fetched_at timestamp"
FILTER_ENTRIES_SCHEMA = (
    "pattern string, action string, listed_at timestamp, expires_at timestamp"
)


def brute_force_match(host, path, time, entries):
    """Replay the entries up to `time` and return the most specific matching pattern and action."""
    action_by_pattern = {}
    for domain, prefix, action, listed_at, expiry in sorted(
        entries,
        key=lambda entry: (entry[3], ACTIONS.index(entry[2]), entry[4] or 10**9),
    ):
        if listed_at <= time:
            action_by_pattern[domain, prefix] = (
                action if time < (expiry or 10**9) else "remove"
            )
    matches = [
        (len(domain), len(prefix), domain + prefix, action)
        for (domain, prefix), action in action_by_pattern.items()
        if action != "remove" and f".{host}".endswith(f".{domain}")
        if f"{path}/".startswith(f"{prefix}/")
    ]
    return max(matches)[2:] if matches else (None, None)


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        *[("a.test", "block", at(1), None)] * 2,
        ("HTTP://A.test./", "allow", at(3), at(9)),
        ("a.test", "remove", at(5), None),
        ("a.test", "allow", at(7), None),
        ("a.test", "block", at(7), at(8)),
        ("b.test//X/", "block", at(2), None),
        ("c.test", "block", at(2), at(2)),
        *(
            (None, "block", at(1), None),
            ("", "block", at(1), None),
            ("d.test", None, at(1), None),
        ),
        *(("d.test", "frown", at(1), None), ("d.test", "block", None, None)),
    ]
    assert sorted(
        collect_tuples(
            build_validity_intervals(
                make_dataframe(spark, entries, FILTER_ENTRIES_SCHEMA)
            )
        )
    ) == [
        ("a.test", "allow", at(3), at(5)),
        ("a.test", "block", at(1), at(3)),
        ("a.test", "block", at(7), at(8)),
        ("b.test/X", "block", at(2), None),
    ]


def test_filter_results_match_brute_force(spark, either_plan):
    rng = random.Random(1)
    hosts = ["hot.test"] * 5 + [
        "w.hot.test",
        "a.w.hot.test",
        "shot.test",
        "test",
        "other.example",
    ]
    paths = ["", "", "", "/a", "/a/b", "/ab", "/a/b/c"]
    entries = [
        (rng.choice(hosts), rng.choice(paths), rng.choice(ACTIONS), listed_at, expiry)
        for listed_at in rng.choices(range(20, 400, 4), k=150)
        for expiry in [rng.choice([None, listed_at + rng.randint(0, 30)])]
    ]
    visits = [(rng.choice(hosts), rng.choice(paths), n % 450) for n in range(3000)]
    entry_rows = [
        (d + p, action, at(t), expiry and at(expiry))
        for d, p, action, t, expiry in entries
    ]
    captures = [(f"https://{host}{path}?q=/a", at(time)) for host, path, time in visits]

    result_df = apply_url_filters(
        make_dataframe(spark, captures, CAPTURES_SCHEMA),
        make_dataframe(spark, entry_rows, FILTER_ENTRIES_SCHEMA),
    )
    assert collect_multiset(result_df.drop("valid_from", "valid_to")) == Counter(
        (*capture, action == "block", pattern, action)
        for capture, visit in zip(captures, visits)
        for pattern, action in [brute_force_match(*visit, entries)]
    )


def test_handles_url_and_timestamp_edge_cases(spark):
    patterns = ("evil.test", "[::1]", "fine.test/Private")
    entries_df = make_dataframe(
        spark,
        [(pattern, "block", at(5), at(9)) for pattern in patterns],
        FILTER_ENTRIES_SCHEMA,
    )
    blocked_urls = [
        *(
            "evil.test",
            "evil.test",
            " HTTPS://EVIL.Test.:8080 ",
            "//fine.test@x.evil.test#y",
        ),
        *("evil.test:80/a", "http://[::1]:80/", "ftp://u:p@fine.test//Private/x"),
        f"http://{'a.' * 50_000}evil.test{'/b' * 50_000}",
    ]
    unblocked_urls = [
        *(
            None,
            "",
            "http://",
            "not a url",
            "http://evil.test@fine.test/",
            "http://devil.test",
        ),
        *(
            "http://fine.test/?u=evil.test",
            "http://evil.test.example",
            "fine.test/private",
        ),
    ]
    cases = [(url, at(5), True) for url in blocked_urls] + [
        (url, at(5), False) for url in unblocked_urls
    ]
    cases += [("evil.test", time, False) for time in (None, at(4.999), at(9))]
    captures_df = make_dataframe(spark, [case[:2] for case in cases], CAPTURES_SCHEMA)
    result_df = apply_url_filters(
        add_conflicting_columns(captures_df, "visit", "pattern"), entries_df
    )

    assert collect_multiset(
        result_df.select("url", "fetched_at", "blocked")
    ) == Counter(cases)
    assert preserves_input_columns(result_df)


def test_handles_empty_inputs(spark):
    captures_df = make_dataframe(spark, [("a.test", at(1))], CAPTURES_SCHEMA)
    entries_df = make_dataframe(
        spark, [("a.test", "block", at(0), None)], FILTER_ENTRIES_SCHEMA
    )
    assert collect_tuples(
        apply_url_filters(captures_df, entries_df.limit(0)).select("blocked")
    ) == [(False,)]
    assert collect_tuples(apply_url_filters(captures_df.limit(0), entries_df)) == []
