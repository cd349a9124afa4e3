"""Each query against its DuckDB restatement on the sf0.01 tables."""

import pytest

from laborlens.plans import logs, logs_sql, petitions, petitions_sql, wages, wages_sql
from laborlens.streaming import daily_users

from oracle import assert_same_rows, duckdb_with_tables

CASES = {
    "petitions_clean": (petitions.petitions_clean, petitions_sql.PETITIONS_CLEAN_SQL),
    "petition_profile": (petitions.petition_profile, petitions_sql.PETITION_PROFILE_SQL),
    "employer_distinct_counts": (petitions.employer_distinct_counts, petitions_sql.EMPLOYER_DISTINCT_COUNTS_SQL),
    "wage_profile": (wages.wage_profile, wages_sql.WAGE_PROFILE_SQL),
    "wage_medians": (wages.wage_medians, wages_sql.WAGE_MEDIANS_SQL),
    "wage_rate_stage_counts": (wages.wage_rate_stage_counts, wages_sql.WAGE_RATE_STAGE_COUNTS_SQL),
    "petitions_rejected": (petitions.petitions_rejected, petitions_sql.PETITIONS_REJECTED_SQL),
    "petition_totals": (petitions.petition_totals, petitions_sql.PETITION_TOTALS_SQL),
    "total_rate_by_employer": (petitions.total_rate_by_employer, petitions_sql.TOTAL_RATE_BY_EMPLOYER_SQL),
    "total_rate_by_state": (petitions.total_rate_by_state, petitions_sql.TOTAL_RATE_BY_STATE_SQL),
    "total_rate_by_industry": (petitions.total_rate_by_industry, petitions_sql.TOTAL_RATE_BY_INDUSTRY_SQL),
    "yearly_totals_by_employer": (petitions.yearly_totals_by_employer, petitions_sql.YEARLY_TOTALS_BY_EMPLOYER_SQL),
    "yearly_totals_by_state": (petitions.yearly_totals_by_state, petitions_sql.YEARLY_TOTALS_BY_STATE_SQL),
    "yearly_totals_by_industry": (petitions.yearly_totals_by_industry, petitions_sql.YEARLY_TOTALS_BY_INDUSTRY_SQL),
    "approval_trend_employer": (petitions.approval_trend_employer, petitions_sql.APPROVAL_TREND_EMPLOYER_SQL),
    "approval_trend_state": (petitions.approval_trend_state, petitions_sql.APPROVAL_TREND_STATE_SQL),
    "approval_trend_industry": (petitions.approval_trend_industry, petitions_sql.APPROVAL_TREND_INDUSTRY_SQL),
    "employer_state_year_rates": (petitions.employer_state_year_rates, petitions_sql.EMPLOYER_STATE_YEAR_RATES_SQL),
    "rate_by_year_industry_employer": (
        petitions.rate_by_year_industry_employer, petitions_sql.RATE_BY_YEAR_INDUSTRY_EMPLOYER_SQL),
    "pivot_employer_year": (petitions.pivot_employer_year, petitions_sql.PIVOT_EMPLOYER_YEAR_SQL),
    "pivot_state_year": (petitions.pivot_state_year, petitions_sql.PIVOT_STATE_YEAR_SQL),
    "pivot_industry_year": (petitions.pivot_industry_year, petitions_sql.PIVOT_INDUSTRY_YEAR_SQL),
    "pivot_employer_year_total": (petitions.pivot_employer_year_total, petitions_sql.PIVOT_EMPLOYER_YEAR_TOTAL_SQL),
    "pivot_industry_year_total": (petitions.pivot_industry_year_total, petitions_sql.PIVOT_INDUSTRY_YEAR_TOTAL_SQL),
    "employer_petition_sums": (petitions.employer_petition_sums, petitions_sql.EMPLOYER_PETITION_SUMS_SQL),
    "employer_petition_sums_brands": (
        petitions.employer_petition_sums_brands, petitions_sql.EMPLOYER_PETITION_SUMS_BRANDS_SQL),
    "normalize_employer_join_key": (petitions.normalize_employer_join_key, petitions_sql.NORMALIZE_EMPLOYER_JOIN_KEY_SQL),
    "normalize_employer_report_key": (
        petitions.normalize_employer_report_key, petitions_sql.NORMALIZE_EMPLOYER_REPORT_KEY_SQL),
    "canonicalize_brands": (petitions.canonicalize_brands, petitions_sql.CANONICALIZE_BRANDS_SQL),
    "employer_search": (petitions.employer_search, petitions_sql.EMPLOYER_SEARCH_SQL),
    "name_variant_audit": (petitions.name_variant_audit, petitions_sql.NAME_VARIANT_AUDIT_SQL),
    "top_employers_in_industry": (petitions.top_employers_in_industry, petitions_sql.TOP_EMPLOYERS_IN_INDUSTRY_SQL),
    "wage_filings_clean": (wages.wage_filings_clean, wages_sql.WAGE_FILINGS_CLEAN_SQL),
    "wage_lines_rejected": (wages.wage_lines_rejected, wages_sql.WAGE_LINES_REJECTED_SQL),
    "classify_wage_titles": (wages.classify_wage_titles, wages_sql.CLASSIFY_WAGE_TITLES_SQL),
    "normalize_employer_wage_key": (wages.normalize_employer_wage_key, wages_sql.NORMALIZE_EMPLOYER_WAGE_KEY_SQL),
    "wage_medians_exact": (wages.wage_medians_exact, wages_sql.WAGE_MEDIANS_EXACT_SQL),
    "rates_clean": (wages.rates_clean, wages_sql.RATES_CLEAN_SQL),
    "wage_rate_join": (wages.wage_rate_join, wages_sql.WAGE_RATE_JOIN_SQL),
    "wage_status_share": (wages.wage_status_share, wages_sql.WAGE_STATUS_SHARE_SQL),
    "wage_employer_rate_attach": (wages.wage_employer_rate_attach, wages_sql.WAGE_EMPLOYER_RATE_ATTACH_SQL),
    "weblog_parse": (logs.weblog_parse, logs_sql.WEBLOG_PARSE_SQL),
    "requests_per_user": (logs.requests_per_user, logs_sql.REQUESTS_PER_USER_SQL),
    "visit_frequency": (logs.visit_frequency, logs_sql.VISIT_FREQUENCY_SQL),
    "user_ip_lists": (logs.user_ip_lists, logs_sql.USER_IP_LISTS_SQL),
    "user_distinct_ips": (logs.user_distinct_ips, logs_sql.USER_DISTINCT_IPS_SQL),
    "account_ip_lists": (logs.account_ip_lists, logs_sql.ACCOUNT_IP_LISTS_SQL),
    "top_requesting_users": (logs.top_requesting_users, logs_sql.TOP_REQUESTING_USERS_SQL),
    "daily_users": (daily_users.daily_users_stream, logs_sql.DAILY_USERS_SQL),
    "filing_latest_rate": (wages.filing_latest_rate, wages_sql.FILING_LATEST_RATE_SQL),
    "device_status_clean": (logs.device_status_clean, logs_sql.DEVICE_STATUS_CLEAN_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_root):
    import os
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def con(root):
    return duckdb_with_tables(root)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, root, con, name):
    fn, sql = CASES[name]
    assert_same_rows(fn(spark, root), con, sql)
