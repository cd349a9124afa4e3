"""Named queries of the salary study over ``wage_lines``, ``wage_pages`` and
``petitions``.  Each takes ``(spark, root)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlens.functions.names import wage_key
from laborlens.functions.text import all_digits_to_long
from laborlens.functions.titles import classify_wage_title
from laborlens.operators import petitions as P
from laborlens.operators import profiling as R
from laborlens.operators import salary_model as S
from laborlens.operators import wages as W
from laborlens.plans.petitions import employer_state_year_rates, petitions_clean, raw_petitions
from laborlens.session import stored
from laborlens.sources.html import wage_page_filings
from laborlens.sources.tables import WAGE_LINES, WAGE_PAGES, read_table


def wage_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, WAGE_LINES)


def wage_filings_clean(spark: SparkSession, root: str) -> DataFrame:
    return W.clean_wages(wage_lines(spark, root))


def wage_lines_rejected(spark: SparkSession, root: str) -> DataFrame:
    return W.rejected_wage_lines(wage_lines(spark, root))


def classify_wage_titles(spark: SparkSession, root: str) -> DataFrame:
    titles = W.accepted_field(wage_lines(spark, root), "raw_title").where(F.col("raw_title").isNotNull())
    return titles.select(F.col("raw_title").alias("title"), classify_wage_title(F.col("raw_title")).alias("role"))


def normalize_employer_wage_key(spark: SparkSession, root: str) -> DataFrame:
    names = W.accepted_field(wage_lines(spark, root), "raw_employer").where(F.col("raw_employer").isNotNull())
    return names.select(F.col("raw_employer").alias("employer"), wage_key(F.col("raw_employer")).alias("wage_key"))


def wage_medians(spark: SparkSession, root: str) -> DataFrame:
    return W.median_wage(wage_filings_clean(spark, root), exact=False)


def wage_medians_exact(spark: SparkSession, root: str) -> DataFrame:
    return W.median_wage(wage_filings_clean(spark, root), exact=True)


def rates_clean(spark: SparkSession, root: str) -> DataFrame:
    return W.clean_rates(employer_state_year_rates(spark, root))


def _joined(spark: SparkSession, root: str) -> DataFrame:
    return W.join_wage_rate(wage_medians_exact(spark, root), rates_clean(spark, root))


def wage_rate_join(spark: SparkSession, root: str) -> DataFrame:
    return W.drop_zero_rates(_joined(spark, root))


def wage_rate_regression(spark: SparkSession, root: str) -> DataFrame:
    return W.regression_by_year(spark, wage_rate_join(spark, root))


def yearly_wage_summary(spark: SparkSession, root: str) -> DataFrame:
    return W.yearly_wage_summary(wage_rate_join(spark, root))


def wage_rate_stage_counts(spark: SparkSession, root: str) -> DataFrame:
    return W.stage_counts(wage_lines(spark, root), raw_petitions(spark, root))


def wage_rate_stage_counts_by_year(spark: SparkSession, root: str) -> DataFrame:
    return W.stage_counts(wage_lines(spark, root), raw_petitions(spark, root), by_year=True)


def wage_rate_within_regression(spark: SparkSession, root: str) -> DataFrame:
    return W.regression_within(wage_rate_join(spark, root))


def role_wage_trends(spark: SparkSession, root: str) -> DataFrame:
    return W.role_wage_trends(wage_filings_clean(spark, root))


def wage_employer_rate_attach(spark: SparkSession, root: str) -> DataFrame:
    totals = P.total_rate_by(petitions_clean(spark, root), "employer")
    return W.join_wage_employer_rate(wage_filings_clean(spark, root), totals)


def wage_status_share(spark: SparkSession, root: str) -> DataFrame:
    return R.status_share(wage_filings_clean(spark, root))


WAGE_PROFILE_METRICS = (
    "raw_lines", "header_lines", "clean_rows", "distinct_raw_employers", "distinct_clean_employers",
    "min_salary", "max_salary", "distinct_years", "certified", "withdrawn", "denied",
)


def wage_profile(spark: SparkSession, root: str) -> DataFrame:
    """Eleven line, employer, salary and status metrics from one pass over
    the parsed lines."""
    parsed = W.parse_wage_lines(wage_lines(spark, root))
    ok = F.col("accepted")
    salary = all_digits_to_long(F.col("raw_salary"))
    status = F.col("case_status")
    row = parsed.agg(
        F.count(F.lit(1)).alias("raw_lines"),
        F.count_if(F.col("reason") == "header").alias("header_lines"),
        F.count_if(ok).alias("clean_rows"),
        F.count_distinct(F.when(ok, F.col("raw_employer"))).alias("distinct_raw_employers"),
        F.count_distinct(F.when(ok, wage_key(F.col("raw_employer")))).alias("distinct_clean_employers"),
        F.min(F.when(ok, salary)).alias("min_salary"),
        F.max(F.when(ok, salary)).alias("max_salary"),
        F.count_distinct(F.when(ok, F.col("raw_year").try_cast("int"))).alias("distinct_years"),
        F.count_if(ok & (status == "CERTIFIED")).alias("certified"),
        F.count_if(ok & (status == "WITHDRAWN")).alias("withdrawn"),
        F.count_if(ok & (status == "DENIED")).alias("denied"),
    )
    return R.metrics_from_row(row, WAGE_PROFILE_METRICS, "BIGINT")


def wage_pages_ingest(spark: SparkSession, root: str) -> DataFrame:
    return wage_page_filings(read_table(spark, root, WAGE_PAGES))


def filing_latest_rate(spark: SparkSession, root: str) -> DataFrame:
    return W.latest_rate(wage_filings_clean(spark, root), petitions_clean(spark, root))


def wage_rate_slope_interval(spark: SparkSession, root: str) -> DataFrame:
    return W.slope_intervals(wage_rate_join(spark, root))


def estimated_salaries(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Filings of the latest year with their expected salary, and the stored model behind it."""
    filings = W.titled_salaries(wage_lines(spark, root))
    latest = filings.agg(F.max("year")).first()[0]
    model = stored(S.fit_salaries(stored(S.salary_counts(filings), "salary-counts"), latest or 0), "salary-model")
    return S.estimate_salaries(filings.where(F.col("year") == latest), model), model


def salary_estimates(spark: SparkSession, root: str) -> DataFrame:
    return estimated_salaries(spark, root)[0].select("line_id", "salary", "estimate")


def salary_estimate_errors(spark: SparkSession, root: str) -> DataFrame:
    """Mean error of the salary estimates beside that of the median per title."""
    return S.salary_errors(estimated_salaries(spark, root)[0])
