"""Test that page paths match whether a session is sorted in one partition or across several."""

from __future__ import annotations

import re
from random import Random

import pytest

from footfall.definitions import load_sql_definition
from footfall.plans import steps
from footfall.plans.navigation import rank_paths, top_page_paths
from footfall.sources.schemas import ACTIONS
from tests.comparing import (
    assert_matches_sql,
    assert_rows,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.rows import make_action, make_table_df, write_source


def make_edge_case_actions() -> list[dict]:
    """Build skewed, multi-hour sessions with timestamp ties, duplicates and missing values."""
    rng = Random(1)
    session_sizes = {"crawler": 400, None: 300, "": 30, "a": 20, "b": 4, "c": 1}
    actions = [
        make_action(
            300 * rng.randint(-40, 40), session_id=session, page_id=rng.randint(0, 3)
        )
        for session, size in session_sizes.items()
        for _ in range(size)
    ]
    # These invalid timestamps are synthetic test data.
    invalid_time_actions = [
        make_action(session_id="a", action_time=time)
        for time in (None, "", "2018-02-30")
    ]
    return actions + actions[::3] + invalid_time_actions


def test_short_sessions_are_shuffled_once(spark, small_shop):
    paths = top_page_paths(spark, small_shop)
    paths.collect()
    plan = get_physical_plan(paths).partition("Initial Plan")[0]
    assert len(re.findall(r"Exchange .*session_id", plan)) == 1


@pytest.mark.parametrize("short_rows, listed", [(0, 10), (30, 10), (30, 1), (1000, 10)])
def test_paths_are_independent_of_short_session_thresholds(
    spark, tmp_path, monkeypatch, short_rows, listed
):
    monkeypatch.setattr(steps, "SHORT_SESSION_ROWS", short_rows)
    monkeypatch.setattr(steps, "MAX_LISTED_SESSIONS", listed)
    source = write_source(tmp_path, user_visit_action=make_edge_case_actions())
    assert_matches_sql(
        top_page_paths(spark, source), source, load_sql_definition("top_page_paths")
    )


def test_null_page_counts_as_step_but_cannot_start_session_or_end_path(spark):
    pages = [None, 1, None, 2, 1, None, 2]
    actions = make_table_df(
        spark, ACTIONS, [make_action(n, page_id=page) for n, page in enumerate(pages)]
    )
    assert_rows(rank_paths(actions, [3]), [(3, 1, "1-2", 1, 2), (3, 2, "2-1", 1, 1)])


def test_find_short_sessions_excludes_long_sessions(spark, monkeypatch):
    monkeypatch.setattr(steps, "SHORT_SESSION_ROWS", 100)
    actions = make_table_df(spark, ACTIONS, make_edge_case_actions())
    is_short, short_row_count = steps.find_short_sessions(actions)
    sessions = [
        session
        for (session,) in collect_sorted_rows(
            actions.where(is_short).select("session_id")
        )
    ]
    assert set(sessions) == {"", "a", "b", "c"}
    assert len(sessions) == short_row_count


def test_page_steps_match_for_session_and_hourly_partitioning(spark):
    actions = make_table_df(
        spark, ACTIONS, make_edge_case_actions() + [make_action(page_id=None)] * 2
    )
    by_hour = steps.build_page_steps(actions, previous=-1, next=1)
    assert_rows(
        steps.build_page_steps(actions, width=3, previous=-1, next=1),
        collect_sorted_rows(by_hour),
    )
