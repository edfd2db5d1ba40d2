"""Log entries, recovery sessions and device moves on small made-up histories."""

from __future__ import annotations

import random

import pytest

from quarry.operators import journeys as J
from quarry.operators.logentries import log_entries


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_entries_do_not_depend_on_blocks(spark, block):
    values = ["left over", "2026-03-01 10:00:00,250 SEVERE  boom", "\tat a.b", "Caused by: first", "", "  Caused by: root\t",
              "2026-02-30 10:00:00,000 INFO", "2026-03-01 10:00:00,000"]
    rows = [("a.log", i, v) for i, v in enumerate(values, 1)] + [("a.log", 3, "\tat a.b"), ("b.log", 7, "Caused by: x")]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, value string")
    got = log_entries(lines, block).orderBy("file_name", "line_no").collect()
    assert [(r["line_no"], str(r["logged_at"]), r["level"], r["n_lines"], r["root_cause"]) for r in got] == [
        (1, "None", None, 1, None), (2, "2026-03-01 10:00:00.250000", "SEVERE", 5, "root"), (7, "None", "INFO", 2, None),
        (7, "None", None, 1, "x")]
    assert "\n".join(r["text"] for r in got[:3]) == "\n".join(values)


def _lines(spark, rows):
    schema = "user_id string, event_millis string, is_success boolean, is_enroll boolean, is_recover boolean, client_info string"
    numbered = [("a.tsv", i, *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(numbered, f"file_name string, line_no long, {schema}")


def test_sessions_match_a_walk_through_each_history(spark):
    rng = random.Random(5)
    rows = [(rng.choice("ab"), str(rng.randrange(0, 400) * 100), rng.random() < 0.2, False, True, "") for _ in range(150)]
    rows += [("", "5", True, False, True, ""), ("a", "5x", True, False, True, ""), ("c", "9" * 18, False, False, True, "")]
    expected = []
    for user in "abc":
        session = []
        for at, ok in sorted((int(r[1]), r[2]) for r in rows if r[0] == user and r[1].isdigit()) + [(None, None)]:
            if session and (at is None or at - session[-1][0] > 300):
                wins = [t for t, won in session if won]
                lost = [t for t, won in session if not won]
                expected.append((user, session[0][0], session[-1][0], len(session), len(lost), bool(wins),
                                 sum(t < min(wins) for t in lost) if wins else None))
                session = []
            session.append((at, ok))
    assert sorted(map(tuple, J.recovery_sessions(_lines(spark, rows), gap=300).collect())) == sorted(expected)


def test_moves_take_the_latest_earlier_enrolment(spark):
    old, new = "<Phone7,1> <OS;1;1> <app>", "<Phone8,2> <OS;1;1> <app>"
    day = J.DAY
    rows = [("u", "0", True, True, False, old), ("u", str(day), True, True, True, new),
            ("u", str(3 * day), True, False, True, "broken"), ("v", "7", True, False, True, new)]
    got = {tuple(r) for r in J.device_moves(_lines(spark, rows)).collect()}
    assert got == {("Phone7", "Phone8", 1, 1, 1.0), ("Phone8", None, 1, 1, 2.0)}
