"""Physical-plan checks: filters reach the scan, only needed columns are
read, no Python evaluation and no cartesian products in the query plans."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest

from laborlens.operators.weblog import visit_pages
from laborlens.plans import logs, petitions, postings, wage_skills, wages


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


ALL = [
    petitions.total_rate_by_state, petitions.rate_by_year_industry_employer, petitions.pivot_employer_year_total,
    petitions.petition_profile, petitions.employer_distinct_counts, petitions.top_employers_in_industry,
    wages.wage_rate_join, wages.wage_employer_rate_attach, wages.wage_status_share, wages.wage_pages_ingest,
    postings.skill_demand, postings.language_demand_once_per_employer, postings.posting_fields_from_html,
    wage_skills.wage_stats_by_skill, wage_skills.wage_skill_split, logs.user_ip_lists, logs.account_ip_lists,
    logs.top_requesting_users, logs.device_status_clean,
]


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("fn", ALL, ids=lambda f: f.__name__)
def test_no_python_and_no_cartesian(spark, root, fn):
    text = plan_text(fn(spark, root))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in text, banned


def test_year_filter_reaches_scan(spark, root):
    text = plan_text(petitions.total_rate_by_state(spark, root))
    assert "GreaterThan(fiscal_year,2011)" in text


def test_trend_filter_reaches_scan(spark, root):
    text = plan_text(petitions.approval_trend_state(spark, root))
    assert "EqualTo(state,CA)" in text


def test_only_needed_columns_are_read(spark, root):
    text = plan_text(wages.wage_filings_clean(spark, root))
    assert "ReadSchema: struct<line_id:bigint,line:string>" in text
    text = plan_text(logs.requests_per_user(spark, root))
    assert "ReadSchema: struct<line:string>" in text


def test_demand_join_is_not_many_to_many(spark, root):
    # The profile side is reduced to (employer, label) counts before the join.
    text = plan_text(postings.language_demand(spark, root))
    assert text.count("HashAggregate") >= 4


def test_visit_pages_leave_the_lines_where_they_are_read(spark):
    lines = spark.createDataFrame([], "line_id long, file_name string, line string")
    exchanged = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan_text(visit_pages(lines)))
    assert exchanged and not any(re.search(r"\bline#", columns) for columns in exchanged)
