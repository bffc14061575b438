"""Subtotals, ranks, members over time and visitors of periods against expected-result SQL."""

from __future__ import annotations

import os

import pytest

from tests.conftest import assert_matches_sql, duck
from userprism.plans import memberships, visitors


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_root):
    return os.path.join(data_root, request.param)


def test_peak_members(spark, root):
    assert assert_matches_sql(memberships.peak_concurrent_members(spark, root), root, memberships.PEAK_CONCURRENT_MEMBERS_SQL) > 0


def test_survival(spark, root):
    assert assert_matches_sql(memberships.membership_survival(spark, root), root, memberships.MEMBERSHIP_SURVIVAL_SQL) > 0


def test_visitors_of_periods(spark, root):
    rows = {tuple(r)[:3]: r for r in visitors.visitors_in_any_period(spark, root).collect()}
    _, exact = duck(root, visitors.EXACT_VISITORS_SQL)
    assert len(rows) == len(exact)
    for app, first, last, visits, count in exact:
        got = rows[app, first, last]
        assert got.visits == visits and abs(got.approx_visitors - count) <= (2 if count < 40 else 0.05 * count)
    one = visitors.visitors_in_any_period(spark, root, visitors.PERIODS[-1:]).collect()
    assert all(rows[tuple(r)[:3]] == r for r in one)
