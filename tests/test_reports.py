"""Reports checked against their SQL statements on the small and the odd table sets."""

from __future__ import annotations

import pytest
from conftest import assert_same

from outpost.plans import reports as R
from outpost.sources.tables import read_table


@pytest.fixture(params=["small", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_gathered_per_player_day(spark, root):
    df = R.gathered_per_player_day_from_extracts(spark, root)
    assert df.columns == ["date", "username", "total"]
    assert_same(df, root, R.GATHERED_PER_PLAYER_DAY_SQL)


def test_gathered_order_is_newest_day_then_total(spark, small):
    rows = R.gathered_per_player_day_from_extracts(spark, small).collect()
    keys = [(r["date"], r["total"]) for r in rows]
    assert keys == sorted(keys, key=lambda k: (k[0], k[1]), reverse=True)


def test_exam_pass_rate(spark, root):
    df = R.exam_pass_rate(read_table(spark, root, "attempts"))
    assert_same(df, root, R.EXAM_PASS_RATE_SQL)


def test_actions_by_weekday(spark, root):
    df = R.actions_by_weekday_from_extracts(spark, root)
    assert_same(df, root, R.ACTIONS_BY_WEEKDAY_SQL)


def test_answer_key(spark, root):
    df = R.answer_key(read_table(spark, root, "exams"))
    assert_same(df, root, R.ANSWER_KEY_SQL)


def test_exam_summary_and_progress(spark, root):
    attempts = read_table(spark, root, "attempts")
    players = read_table(spark, root, "players")
    exams = read_table(spark, root, "exams")
    assert_same(R.exam_summary(attempts), root, R.EXAM_SUMMARY_SQL)
    assert_same(R.exam_progress(players, exams, attempts), root, R.EXAM_PROGRESS_SQL)
    assert_same(R.backfill_exam_slots(players, exams, attempts), root, R.BACKFILL_EXAM_SLOTS_SQL)


def test_census_and_first_per_group(spark, root):
    assert_same(R.table_census_from_extracts(spark, root), root, R.TABLE_CENSUS_SQL)
    assert_same(R.earliest_session_per_name(read_table(spark, root, "game_sessions")), root,
                R.EARLIEST_SESSION_PER_NAME_SQL)
    assert_same(R.first_action_per_session(read_table(spark, root, "player_actions")), root,
                R.FIRST_ACTION_PER_SESSION_SQL)
