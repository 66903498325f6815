"""Compare the URL filter's temporal join with a per-capture changelog replay. Sites are fake."""

import random
from datetime import UTC, date, datetime, timedelta

from parcelpace.llm.url_filter import (
    ACTIONS,
    drop_blocked,
    evaluate_captures,
    build_validity_intervals,
)
from parcelpace.operators.frames import create_summary_df
from tests.compare import assert_same_rows
from tests.depot import TICK
from tests.llm.samples import add_clashing_columns

START = datetime(2024, 1, 1)


def day(offset: int) -> date:
    return (START + timedelta(offset)).date()


def make_captures_df(spark, rows, timestamp_type="timestamp_ntz"):
    schema = f"page_id bigint, url string, fetched_at {timestamp_type}"
    return add_clashing_columns(create_summary_df(spark, rows, schema))


def make_changes_df(spark, rows):
    schema = "list_name string, pattern string, action string, changed_on date"
    return add_clashing_columns(create_summary_df(spark, rows, schema))


def replay_changes(
    changes: list[tuple], host: str, path: str, fetch_date: date
) -> bool:
    ranked = [
        (changed_on, ACTIONS.index(action), name, pattern)
        for name, pattern, action, changed_on in changes
    ]
    effective_changes = sorted(change for change in ranked if change[0] <= fetch_date)
    latest_actions = {
        (name, pattern): ACTIONS[action]
        for _, action, name, pattern in effective_changes
    }
    matching_rules = []
    for (_, pattern), action in latest_actions.items():
        domain, slash, prefix = pattern.partition("/")
        is_match = f".{host}".endswith(f".{domain}") and f"{path}/".startswith(
            f"{slash}{prefix}/"
        )
        if is_match and action != "remove":
            matching_rules.append((len(domain), len(prefix), action == "block"))
    return max(matching_rules, default=[False])[-1]


def test_captures_are_evaluated_as_of_fetch_date(spark):
    rng = random.Random(9)
    hosts = ["a.test", "m.a.test", "x.m.a.test", "ma.test", "b.test"]
    paths = ["", "/p", "/p/q", "/pq"]
    changes = [
        (
            rng.choice("xy"),
            rng.choice(hosts) + rng.choice(paths),
            rng.choice(ACTIONS),
            day(offset),
        )
        for offset in [
            *rng.choices(range(300), k=250),
            *rng.choices(range(100, 106), k=150),
        ]
    ]
    captures = [
        (rng.choice(hosts), rng.choice(paths), rng.randint(-9, 330))
        for _ in range(1500)
    ]
    rows = [
        (n, f"http://{h}{p}", START + timedelta(offset))
        for n, (h, p, offset) in enumerate(captures)
    ]
    result_df = evaluate_captures(
        make_captures_df(spark, rows), make_changes_df(spark, changes)
    )
    expected = [
        (n, replay_changes(changes, h, p, day(offset)))
        for n, (h, p, offset) in enumerate(captures)
    ]
    assert_same_rows(result_df.select("page_id", "blocked"), expected)


def test_changes_are_merged_into_half_open_intervals(spark):
    actions = {0: "remove", 1: "block", 2: "BLOCK", 4: "allow", 6: "remove", 8: "block"}
    rows = [
        (None, "https://*.A.test./p/", action, day(offset))
        for offset, action in actions.items()
    ] * 2
    rows += [("", "a.test/p", "remove", day(8)), ("x", "b.test", "block", None)]
    rows += [("x", pattern, "block", day(1)) for pattern in (None, "")]
    rows += [("x", "b.test", action, day(1)) for action in (None, "ban")]
    expected = [
        ("block", day(1), day(4)),
        ("allow", day(4), day(6)),
        ("block", day(8), None),
    ]
    intervals_df = build_validity_intervals(make_changes_df(spark, rows))
    assert_same_rows(
        intervals_df, [("a.test/p", "", *interval) for interval in expected]
    )


def test_handles_edge_case_urls_and_interval_boundaries(spark):
    patterns = ("a.test", "a.test" + "/long" * 50_001, "2.1", "[::1]")
    block_rules = [("x", pattern, "block", day(0)) for pattern in patterns]
    changes_df = make_changes_df(
        spark, [*block_rules, ("x", "a.test", "remove", day(1))]
    )
    end = START + timedelta(1)
    blocked = [
        (1, " HTTPS://u:p@WWW.A.test.:8080?x#y", START),
        (None, "a.test", end - TICK),
    ]
    blocked += [(2, "//a.test" + "/long" * 50_000, START)] * 2 + [
        (3, "http://[::1]:80/", START)
    ]
    allowed = [
        (4, "a.test", START - TICK),
        (4, "a.test", end),
        (5, "a.test", None),
        (6, None, START),
    ]
    allowed += [
        (7, url, START)
        for url in ("", ":// ?", "http://a.test@b.test/a.test", "192.0.2.1")
    ]
    captures_df = make_captures_df(spark, blocked + allowed)
    result_df = evaluate_captures(captures_df, changes_df).select(
        "page_id", "url", "fetched_at", "blocked"
    )
    assert_same_rows(result_df, [(*row, row in blocked) for row in blocked + allowed])
    filtered_df = drop_blocked(captures_df, changes_df)
    assert filtered_df.columns == captures_df.columns
    assert_same_rows(filtered_df.select("page_id", "url", "fetched_at"), allowed)


def test_timezone_aware_timestamps_use_utc_date(spark):
    timestamps = [START.replace(tzinfo=UTC) - TICK, START.replace(tzinfo=UTC)]
    captures_df = make_captures_df(
        spark, zip(range(2), ["a.test"] * 2, timestamps), "timestamp"
    )
    result_df = evaluate_captures(
        captures_df, make_changes_df(spark, [("x", "a.test", "block", day(0))])
    )
    assert_same_rows(result_df.select("page_id", "blocked"), [(0, False), (1, True)])


def test_empty_tables(spark):
    changes_df = make_changes_df(spark, [("x", "a.test", "block", day(0))])
    assert evaluate_captures(make_captures_df(spark, []), changes_df).collect() == []
    captures_df = make_captures_df(spark, [(1, "a.test", START)])
    assert drop_blocked(captures_df, make_changes_df(spark, [])).count() == 1
