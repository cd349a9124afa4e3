"""Regression, medians, profiles and stage counts of the salary study."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from laborlens.operators import wages as W
from laborlens.operators.profiling import status_share
from laborlens.plans import petitions, petitions_sql, wages, wages_sql

from oracle import duckdb_with_tables


def scalar(con, sql):
    return con.execute(sql).fetchall()[0][0]


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def con(root):
    return duckdb_with_tables(root)


def test_regression_example(spark):
    # Made-up pairs for the test, including constant-x, constant-y and two-row years.
    pairs = spark.createDataFrame(
        [(2015, x, y) for x, y in zip([1, 2, 3, 4, 5], [2.0, 4.0, 5.0, 4.0, 5.0])]
        + [(2016, 3, 1.0), (2016, 3, 2.0), (2016, 3, 4.0)]
        + [(2017, 1, 0.5), (2017, 2, 0.5), (2017, 3, 0.5)]
        + [(2018, 1, 0.2), (2018, 2, 0.4)],
        "year INT, salary_median BIGINT, approval_rate DOUBLE",
    )
    got = {r.year: r for r in W.regression_by_year(spark, pairs).collect()}
    r = got[2015]
    assert (r.n, r.slope, r.intercept, r.mse, r.r2) == (5, pytest.approx(0.6), pytest.approx(2.2),
                                                       pytest.approx(0.48), pytest.approx(0.6))
    assert r.p_value == pytest.approx(0.1240270627, abs=1e-9)
    assert r.significant is False
    assert r.sensitivity == pytest.approx(0.06) and r.effect_at_mean == pytest.approx(0.06 * 3)
    constant_x = got[2016]
    assert constant_x.slope is None and constant_x.mse is None and constant_x.r2 is None and constant_x.p_value is None
    constant_y = got[2017]
    assert constant_y.slope == 0.0 and constant_y.r2 is None and constant_y.p_value is None
    two = got[2018]
    assert two.slope == pytest.approx(0.2) and two.p_value is None and two.significant is None


def test_regression_matches_numpy(spark, root):
    pairs = wages.wage_rate_join(spark, root).collect()
    got = {r.year: r for r in wages.wage_rate_regression(spark, root).collect()}
    years = {r.year for r in pairs}
    assert years == set(got)
    for y in years:
        x = np.array([r.salary_median for r in pairs if r.year == y], dtype=float)
        v = np.array([r.approval_rate for r in pairs if r.year == y], dtype=float)
        slope, intercept = np.polyfit(x, v, 1)
        resid = v - (slope * x + intercept)
        assert got[y].n == len(x)
        assert got[y].slope == pytest.approx(slope, rel=1e-6)
        assert got[y].intercept == pytest.approx(intercept, rel=1e-6)
        assert got[y].mse == pytest.approx(np.mean(resid ** 2), rel=1e-6)
        assert got[y].r2 == pytest.approx(1 - np.sum(resid ** 2) / np.sum((v - v.mean()) ** 2), rel=1e-6)


def test_regression_agrees_with_spark_ml(spark, root):
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    pairs = wages.wage_rate_join(spark, root)
    year = pairs.select(F.min("year")).first()[0]
    one = VectorAssembler(inputCols=["salary_median"], outputCol="features").transform(
        pairs.where(F.col("year") == year).withColumn("label", F.col("approval_rate"))
    )
    model = LinearRegression(solver="normal", regParam=0.0, standardization=False).fit(one)
    r = wages.wage_rate_regression(spark, root).where(F.col("year") == year).first()
    assert r.slope == pytest.approx(model.coefficients[0], rel=1e-6)
    assert r.p_value == pytest.approx(model.summary.pValues[0], rel=1e-6, abs=1e-12)


def test_approximate_median_is_within_rank_window(spark, root, con):
    exact = {(r[0], r[1], r[2]): r[3] for r in con.execute(wages_sql.WAGE_MEDIANS_EXACT_SQL).fetchall()}
    got = {(r.year, r.state, r.employer): r.salary_median for r in wages.wage_medians(spark, root).collect()}
    assert got == exact  # groups here are far below 10,000 salaries


def test_lower_median_of_even_group(spark):
    df = spark.createDataFrame([(2015, "CA", "a", s) for s in (1, 2, 3, 10)] + [(2015, "CA", "b", None)],
                               "year INT, state STRING, employer STRING, base_salary BIGINT")
    got = {r.employer: (r.salary_median, r.n_filings) for r in W.median_wage(df, exact=True).collect()}
    assert got == {"a": (2, 4), "b": (None, 1)}
    approx = {r.employer: r.salary_median for r in W.median_wage(df).collect()}
    assert approx == {"a": 2, "b": None}


def test_status_share_rounds_half_up(spark):
    df = spark.createDataFrame([("A",)] * 1 + [("B",)] * 7 + [(None,)] * 0, "case_status STRING")
    got = {r.case_status: (r.records, r.total, r.share) for r in status_share(df).collect()}
    assert got == {"A": (1, 8, 0.13), "B": (7, 8, 0.88)}


def test_wage_profile(spark, root, con):
    got = {r.metric: r.value for r in wages.wage_profile(spark, root).collect()}
    clean = f"({wages_sql.WAGE_FILINGS_CLEAN_SQL})"
    parsed = f"({wages_sql.PARSED_WAGE_LINES_SQL})"
    def q(sql):
        return scalar(con, sql)

    assert got["raw_lines"] == q("SELECT count(*) FROM wage_lines")
    assert got["header_lines"] == q(f"SELECT count(*) FROM {parsed} WHERE is_header")
    assert got["clean_rows"] == q(f"SELECT count(*) FROM {clean}")
    assert got["distinct_raw_employers"] == q(f"SELECT count(DISTINCT f[2]) FROM {parsed} WHERE NOT is_header AND fields = 11")
    assert got["distinct_clean_employers"] == q(f"SELECT count(DISTINCT employer) FROM {clean}")
    assert got["min_salary"] == q(f"SELECT min(base_salary) FROM {clean}")
    assert got["max_salary"] == q(f"SELECT max(base_salary) FROM {clean}")
    assert got["distinct_years"] == q(f"SELECT count(DISTINCT year) FROM {clean}")
    for status in ("certified", "withdrawn", "denied"):
        assert got[status] == q(f"SELECT count(*) FROM {clean} WHERE case_status = '{status.upper()}'")
    assert len(got) == 11


def test_stage_counts(spark, root, con):
    got = {r.stage: r.rows for r in wages.wage_rate_stage_counts(spark, root).collect()}
    def q(sql):
        return scalar(con, f"SELECT count(*) FROM ({sql})")

    assert got["raw_wage_lines"] == q("SELECT * FROM wage_lines")
    assert got["clean_wages"] == q(wages_sql.WAGE_FILINGS_CLEAN_SQL)
    assert got["rejected_wage_lines"] == q(wages_sql.WAGE_LINES_REJECTED_SQL)
    assert got["raw_petitions"] == q("SELECT * FROM petitions")
    assert got["clean_petitions"] == q(petitions_sql.PETITIONS_CLEAN_SQL)
    assert got["rates"] == q(petitions_sql.EMPLOYER_STATE_YEAR_RATES_SQL)
    assert got["clean_rates"] == q(wages_sql.RATES_CLEAN_SQL)
    assert got["medians"] == q(wages_sql.WAGE_MEDIANS_EXACT_SQL)
    assert got["kept"] == q(wages_sql.WAGE_RATE_JOIN_SQL)
    assert got["joined"] >= got["kept"] + got["zero_rate"]
    assert len(got) == 11


def test_petition_profile(spark, root, con):
    got = {r.metric: r.value for r in petitions.petition_profile(spark, root).collect()}
    clean = f"({petitions_sql.PETITIONS_CLEAN_SQL})"
    def q(sql):
        return scalar(con, sql)

    assert got["raw_rows"] == q("SELECT count(*) FROM petitions")
    assert got["nonnull_rows"] == q("SELECT count(*) FROM petitions WHERE COLUMNS(*) IS NOT NULL")
    assert got["distinct_rows"] == q("SELECT count(*) FROM (SELECT DISTINCT * FROM petitions WHERE COLUMNS(*) IS NOT NULL)")
    assert got["clean_rows"] == q(f"SELECT count(*) FROM {clean}")
    assert got["distinct_employers"] == q(f"SELECT count(DISTINCT employer) FROM {clean}")
    assert got["max_initial_approvals"] == q(f"SELECT max(initial_approvals) FROM {clean}")
    assert got["min_continuing_denials"] == q(f"SELECT min(continuing_denials) FROM {clean}")
    assert got["initial_approval_rate"] == pytest.approx(
        q(f"SELECT sum(initial_approvals) / (sum(initial_approvals) + sum(initial_denials)) FROM {clean}"))
    assert len(got) == 18


def test_employer_distinct_counts(spark, root, con):
    got = {r.metric: r.value for r in petitions.employer_distinct_counts(spark, root).collect()}
    def q(sql):
        return scalar(con, f"SELECT count(*) FROM ({sql})")

    assert got["petition_join_key_after_2011"] == q(petitions_sql.EMPLOYER_PETITION_SUMS_SQL)
    assert got["wage_raw"] == q(wages_sql.NORMALIZE_EMPLOYER_WAGE_KEY_SQL)
    clean = f"({petitions_sql.PETITIONS_CLEAN_SQL})"
    assert got["petition_raw"] == con.execute(f"SELECT count(DISTINCT employer) FROM {clean}").fetchall()[0][0]
    assert got["petition_brand_key"] == q(
        f"SELECT DISTINCT {petitions_sql.sql_brand_key(petitions_sql.sql_report_key('employer'))} FROM {clean}")
    assert len(got) == 9
