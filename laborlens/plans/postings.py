"""Named posting queries over ``postings`` and ``posting_pages``, and the
skill-demand queries that join postings with petitions.  Each takes
``(spark, root)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlens.functions.tags import DEGREES, LANGUAGES, SKILLS
from laborlens.operators import demand as D
from laborlens.operators import postings as PO
from laborlens.operators import wages as W
from laborlens.plans import petitions as PP
from laborlens.plans.wages import wage_lines
from laborlens.sources.html import html_posting_fields
from laborlens.sources.tables import POSTING_PAGES, POSTINGS, read_table


def decode_posting_cells(spark: SparkSession, root: str) -> DataFrame:
    return PO.decode_postings(read_table(spark, root, POSTINGS))


def posting_fields_from_html(spark: SparkSession, root: str) -> DataFrame:
    return html_posting_fields(read_table(spark, root, POSTING_PAGES))


def tag_languages(spark: SparkSession, root: str) -> DataFrame:
    return PO.tag_postings(decode_posting_cells(spark, root), LANGUAGES, "language_mask")


def tag_skills(spark: SparkSession, root: str) -> DataFrame:
    return PO.tag_postings(decode_posting_cells(spark, root), SKILLS, "skill_mask")


def tag_degrees(spark: SparkSession, root: str) -> DataFrame:
    return PO.tag_postings(decode_posting_cells(spark, root), DEGREES, "degree_mask")


def posting_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Language, skill and degree masks per (company, role) in one pass."""
    return PO.posting_profiles(decode_posting_cells(spark, root))


def posting_language_profiles(spark: SparkSession, root: str) -> DataFrame:
    return posting_profiles(spark, root).select("company", "role", "language_mask", "degree_mask", "n_postings")


def posting_skill_profiles(spark: SparkSession, root: str) -> DataFrame:
    return posting_profiles(spark, root).select("company", "role", "skill_mask", "degree_mask", "n_postings")


def decode_skill_labels(spark: SparkSession, root: str) -> DataFrame:
    return PO.profile_labels(posting_profiles(spark, root))


def decode_skill_categories(spark: SparkSession, root: str) -> DataFrame:
    return PO.profile_categories(posting_profiles(spark, root))


def classify_posting_titles(spark: SparkSession, root: str) -> DataFrame:
    return PO.distinct_titles(decode_posting_cells(spark, root))


def clean_posting_companies(spark: SparkSession, root: str) -> DataFrame:
    return PO.distinct_companies(decode_posting_cells(spark, root))


def align_titles(spark: SparkSession, root: str) -> DataFrame:
    wage_titles = W.clean_wages(wage_lines(spark, root)).select("job_title").distinct()
    roles = classify_posting_titles(spark, root).select("role").distinct()
    return PO.aligned_titles(wage_titles, roles)


def language_demand(spark: SparkSession, root: str) -> DataFrame:
    return D.language_demand(PP.employer_petition_sums(spark, root), posting_language_profiles(spark, root))


def language_demand_once_per_employer(spark: SparkSession, root: str) -> DataFrame:
    return D.language_demand(
        PP.employer_petition_sums(spark, root), posting_language_profiles(spark, root), once_per_employer=True
    )


def category_demand(spark: SparkSession, root: str) -> DataFrame:
    return D.category_demand(PP.employer_petition_sums_brands(spark, root), posting_skill_profiles(spark, root))


def skill_demand(spark: SparkSession, root: str) -> DataFrame:
    return D.skill_demand(PP.employer_petition_sums_brands(spark, root), posting_skill_profiles(spark, root))


def posting_role_counts(spark: SparkSession, root: str) -> DataFrame:
    """Profiles and postings per role, a check of the title classifier."""
    return posting_profiles(spark, root).groupBy("role").agg(
        F.count(F.lit(1)).alias("profiles"), F.sum("n_postings").alias("postings")
    )


def skill_pairs(spark: SparkSession, root: str) -> DataFrame:
    return PO.label_pairs(decode_posting_cells(spark, root))


def skill_sets_frequent(spark: SparkSession, root: str) -> DataFrame:
    return PO.frequent_label_sets(decode_posting_cells(spark, root))


def role_distinctive_terms(spark: SparkSession, root: str) -> DataFrame:
    return PO.distinctive_words(decode_posting_cells(spark, root))
