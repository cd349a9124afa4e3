"""Named petition queries over ``<root>/petitions.parquet``.

Each function takes ``(spark, root)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlens.functions.names import brand_key, join_key, report_key, wage_key
from laborlens.operators import petitions as P
from laborlens.operators import profiling as R
from laborlens.operators import wages as W
from laborlens.sources.tables import PETITIONS, WAGE_LINES, read_table

TREND_EMPLOYER = "AMAZONIA RIVER OUTFITTERS INC"
TREND_STATE = "CA"
TREND_NAICS = 54
SEARCH_TEXT = "amazon"


def raw_petitions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, PETITIONS)


def petitions_clean(spark: SparkSession, root: str) -> DataFrame:
    return P.clean_petitions(raw_petitions(spark, root))


def petitions_rejected(spark: SparkSession, root: str) -> DataFrame:
    return P.rejected_petitions(raw_petitions(spark, root))


def petition_profile(spark: SparkSession, root: str) -> DataFrame:
    return R.petition_profile(raw_petitions(spark, root))


def petition_totals(spark: SparkSession, root: str) -> DataFrame:
    return P.petition_totals(petitions_clean(spark, root))


def total_rate_by_employer(spark: SparkSession, root: str) -> DataFrame:
    return P.total_rate_by(petitions_clean(spark, root), "employer")


def total_rate_by_state(spark: SparkSession, root: str) -> DataFrame:
    return P.total_rate_by(petitions_clean(spark, root), "state")


def total_rate_by_industry(spark: SparkSession, root: str) -> DataFrame:
    return P.total_rate_by(petitions_clean(spark, root), "naics")


def yearly_totals_by_employer(spark: SparkSession, root: str) -> DataFrame:
    return P.yearly_totals_by(petitions_clean(spark, root), "employer")


def yearly_totals_by_state(spark: SparkSession, root: str) -> DataFrame:
    return P.yearly_totals_by(petitions_clean(spark, root), "state")


def yearly_totals_by_industry(spark: SparkSession, root: str) -> DataFrame:
    return P.yearly_totals_by(petitions_clean(spark, root), "naics")


def approval_trend_employer(spark: SparkSession, root: str, employer: str = TREND_EMPLOYER) -> DataFrame:
    return P.approval_trend(petitions_clean(spark, root), "employer", employer, "initial")


def approval_trend_state(spark: SparkSession, root: str, state: str = TREND_STATE) -> DataFrame:
    return P.approval_trend(petitions_clean(spark, root), "state", state, "initial")


def approval_trend_industry(spark: SparkSession, root: str, naics: int = TREND_NAICS) -> DataFrame:
    return P.approval_trend(petitions_clean(spark, root), "naics", naics, "total")


def top_employers_in_industry(spark: SparkSession, root: str, naics: int = TREND_NAICS, k: int = 20) -> DataFrame:
    return P.top_employers_in_industry(petitions_clean(spark, root), naics, k)


def employer_search(spark: SparkSession, root: str, text: str = SEARCH_TEXT) -> DataFrame:
    return P.search_employers(petitions_clean(spark, root), text)


def name_variant_audit(spark: SparkSession, root: str, text: str = SEARCH_TEXT) -> DataFrame:
    return P.name_variant_audit(petitions_clean(spark, root), text)


def rate_by_year_industry_employer(spark: SparkSession, root: str) -> DataFrame:
    return P.rate_by_year_industry_employer(petitions_clean(spark, root))


def employer_state_year_rates(spark: SparkSession, root: str) -> DataFrame:
    return P.rate_by_year_state_employer(petitions_clean(spark, root))


def pivot_employer_year(spark: SparkSession, root: str) -> DataFrame:
    return P.pivot_by_year(petitions_clean(spark, root), "employer", brand_key(report_key(F.col("employer"))))


def pivot_state_year(spark: SparkSession, root: str) -> DataFrame:
    return P.pivot_by_year(petitions_clean(spark, root), "state")


def pivot_industry_year(spark: SparkSession, root: str) -> DataFrame:
    return P.pivot_by_year(petitions_clean(spark, root), "naics")


def pivot_employer_year_total(spark: SparkSession, root: str) -> DataFrame:
    return P.pivot_row_total(pivot_employer_year(spark, root), "employer")


def pivot_industry_year_total(spark: SparkSession, root: str) -> DataFrame:
    return P.pivot_row_total(pivot_industry_year(spark, root), "naics")


def employer_petition_sums(spark: SparkSession, root: str) -> DataFrame:
    return P.employer_petition_sums(petitions_clean(spark, root), join_key)


def employer_petition_sums_brands(spark: SparkSession, root: str) -> DataFrame:
    return P.employer_petition_sums(petitions_clean(spark, root), P.brand_join_key)


def normalize_employer_join_key(spark: SparkSession, root: str) -> DataFrame:
    names = P.employer_names(raw_petitions(spark, root))
    return names.select("employer", join_key(F.col("employer")).alias("join_key"))


def normalize_employer_report_key(spark: SparkSession, root: str) -> DataFrame:
    names = P.employer_names(raw_petitions(spark, root))
    return names.select("employer", report_key(F.col("employer")).alias("report_key"))


def canonicalize_brands(spark: SparkSession, root: str) -> DataFrame:
    names = P.employer_names(raw_petitions(spark, root)).withColumn("report_key", report_key(F.col("employer")))
    return names.select("employer", "report_key", brand_key(F.col("report_key")).alias("brand_key"))


def employer_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    petition_part = R.petition_employer_counts(petitions_clean(spark, root))
    parsed = W.parse_wage_lines(read_table(spark, root, WAGE_LINES)).select(
        "accepted", "raw_employer", wage_key(F.col("raw_employer")).alias("employer")
    )
    return petition_part.unionByName(R.wage_employer_counts(parsed))


def petition_name_variants_top(spark: SparkSession, root: str) -> DataFrame:
    return P.name_variants_top(petitions_clean(spark, root))


def petition_value_counts(spark: SparkSession, root: str) -> DataFrame:
    return P.value_counts(raw_petitions(spark, root))


def employer_near_matches(spark: SparkSession, root: str) -> DataFrame:
    return P.near_matches(petitions_clean(spark, root))


def approval_rate_drivers(spark: SparkSession, root: str) -> DataFrame:
    return P.rate_drivers(petitions_clean(spark, root))
