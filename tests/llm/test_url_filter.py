import random
from datetime import UTC, datetime, timedelta

from pyspark.sql.functions import lit

from tests.llm.corpora import CONFLICTING_COLUMNS, collect_and_check_passthrough
from tests.support import collect_rows
from wearwise.llm.url_filter import flag_blocked_captures, build_validity_intervals
from wearwise.sources.tables import create_local_df

ENTRY_SCHEMA = """list_name string, pattern string, action string,
    effective_at timestamp, expires_at timestamp"""


def day_to_timestamp(day):
    return (
        None if day is None else datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=day)
    )


def make_entries_df(spark, rows):
    column_names = [field.split()[0] for field in ENTRY_SCHEMA.split(",")]
    entries = [
        dict(zip(column_names, (*rule, day_to_timestamp(start), day_to_timestamp(end))))
        for *rule, start, end in rows
    ]
    return create_local_df(spark, entries, ENTRY_SCHEMA)


def make_captures_df(spark, rows):
    captures = [{"url": url, "fetched_at": day_to_timestamp(day)} for url, day in rows]
    captures_df = create_local_df(spark, captures, "url string, fetched_at timestamp")
    return captures_df.withColumns(
        {name: lit(name) for name in [*CONFLICTING_COLUMNS, "pattern", "blocked"]}
    )


def test_builds_validity_intervals_from_changelog(spark):
    changelog = [
        ("a", "Bad.test.", "block", 0, None),
        ("a", "bad.test/", "remove", 100, None),
        ("a", "bad.test", "allow", 101, 500),
        ("a", "bad.test", "allow", 200, None),
        ("a", "bad.test", "block", 200, 210),
        ("a", "bad.test", "block", 200, 205),
        (None, "bad.test", "block", 50, None),
        ("a", "void.test", "block", 5, 5),
        ("a", None, "block", 0, None),
        ("a", "bad.test", None, 20, None),
        ("a", "bad.test", "shrug", 30, None),
        ("a", "bad.test", "block", None, None),
    ]
    actual = {
        tuple(row.values())
        for row in collect_rows(
            build_validity_intervals(make_entries_df(spark, changelog * 2))
        )
    }
    assert actual == {
        ("a", "bad.test", "block", day_to_timestamp(0), day_to_timestamp(100)),
        ("a", "bad.test", "allow", day_to_timestamp(101), day_to_timestamp(200)),
        ("a", "bad.test", "block", day_to_timestamp(200), day_to_timestamp(210)),
        ("", "bad.test", "block", day_to_timestamp(50), None),
    }


def test_blocked_flags_match_known_values(spark):
    changelog = [
        ("abuse", "bad.test", "block", 10, 100),
        ("appeals", "bad.test/help", "allow", 20, None),
        ("appeals", "tie.test", "allow", 0, None),
        ("abuse", "tie.test", "block", 0, None),
    ]
    cases = {
        ("http://bad.test", 9.99999): False,
        ("http://bad.test", 10): True,
        ("http://bad.test", 100): False,
        # The username and password are dummy credentials.
        ("HTTPS://me:secret@WWW.Bad.Test.:8080/x?y=/help#z", 50): True,
        ("bad.test/help/more", 15): True,
        ("bad.test/help/more", 25): False,
        ("bad.test/helpless", 25): True,
        ("http://notbad.test/bad.test", 50): False,
        ("http://bad.test@good.test/", 50): False,
        ("http://" + "a." * 20_000 + "bad.test" + "/b" * 20_000, 50): True,
        ("tie.test", 1): True,
        ("bad.test", None): False,
        ("", 50): False,
        (None, 50): False,
    }
    rows = collect_and_check_passthrough(
        flag_blocked_captures(
            make_captures_df(spark, [*cases] * 2), make_entries_df(spark, changelog)
        )
    )
    assert len(rows) == 2 * len(cases)
    actual = {(row["url"], row["fetched_at"], row["blocked"]) for row in rows}
    assert actual == {
        (url, day_to_timestamp(day), blocked) for (url, day), blocked in cases.items()
    }


def test_applied_rules_match_changelog_replay(spark, any_limits):
    rng = random.Random(1)
    actions = ["remove", "allow", "block"]
    patterns = ["test", "a.test", "a.test/x", "a.test/x/y", "b.a.test", "b.a.test/x"]
    changelog = [
        (rng.choice("pq"), rng.choice(patterns), rng.choice(actions), start, end)
        for start in rng.sample(range(-50, 400), 120)
        for end in [rng.choice([None, start + 15])]
    ]
    urls = ["b.a.test/x/y"] * 4 + ["a.test/x", "c.test/x", "elsewhere.example/x"]
    captures = [(rng.choice(urls), rng.randint(-60, 450)) for _ in range(900)]

    def replay_changelog(url, day):
        host, latest_actions = url.split("/")[0], {}
        for list_name, pattern, action, start, end in sorted(
            changelog, key=lambda entry: entry[3]
        ):
            domain, _, path = pattern.partition("/")
            if (
                start <= day
                and f".{host}".endswith(f".{domain}")
                and f"{host}/{path}" in url
            ):
                latest_actions[list_name, pattern] = (
                    action if end is None or day < end else "remove"
                )
        ranked_rules = [
            (patterns.index(p), a, n, p)
            for (n, p), a in latest_actions.items()
            if a != "remove"
        ]
        return url, day_to_timestamp(day), *max(ranked_rules, default=[None] * 4)[1:]

    flagged_df = flag_blocked_captures(
        make_captures_df(spark, captures), make_entries_df(spark, changelog)
    )
    actual = collect_rows(
        flagged_df.select("url", "fetched_at", "action", "list_name", "pattern")
    )
    assert len(actual) == len(captures)
    assert {tuple(row.values()) for row in actual} == {
        replay_changelog(*capture) for capture in captures
    }


def test_handles_empty_inputs(spark):
    entries_df = make_entries_df(spark, [("a", "bad.test", "block", 0, None)])
    assert (
        collect_and_check_passthrough(
            flag_blocked_captures(make_captures_df(spark, []), entries_df)
        )
        == []
    )
    (row,) = collect_and_check_passthrough(
        flag_blocked_captures(
            make_captures_df(spark, [("bad.test", 1)]), make_entries_df(spark, [])
        )
    )
    assert (row["blocked"], row["pattern"]) == (False, None)
