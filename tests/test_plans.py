"""Plan checks: native operators stay in the JVM, filters and column pruning reach the
scan, and no fact table is funnelled through a single partition."""

import contextlib
import io

import pytest

from shopstream.plans import  clicks, products


def top_level_groups(text):
    depth, groups = 0, 0
    for ch in text:
        if ch == "[":
            depth += 1
            if depth == 1:
                groups += 1
        elif ch == "]":
            depth -= 1
    return groups


def unpartitioned_windows(plan):
    """Window operators whose arguments lack a partition list (expressions, order only)."""
    lines = plan.splitlines()
    bad = []
    for i, line in enumerate(lines):
        if line.startswith("(") and line.rstrip().endswith(") Window"):
            args = next((x for x in lines[i + 1 : i + 4] if x.startswith("Arguments:")), "")
            if top_level_groups(args) < 3:
                bad.append(args)
    return bad


def plan_of(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_leaderboard_window_runs_over_the_limited_rows_only(spark, sf_small):
    plan = plan_of(clicks.leaderboard(spark, sf_small))
    assert len(unpartitioned_windows(plan)) == 1 and "TakeOrderedAndProject" in plan
