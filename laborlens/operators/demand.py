"""Yearly visa approvals per language, skill category and skill, through the
employers whose postings ask for them.

The join of petition sums (one row per employer key) with posting profiles
(several per company) would repeat an employer's approvals once per matching
profile, and the report keeps that count.  Instead of materializing the
many-to-many join and exploding it, the profile side is first reduced to
``(key, label) -> number of profiles with that bit``; the join is then
one-to-few per key and the sum becomes ``Σ approvals × profiles``, which is
the same number without the blow-up and without a hot key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborlens.functions.names import join_key
from laborlens.functions.text import matchable_key
from laborlens.functions.tags import LANGUAGES, SKILLS, Tag, decode_categories, decode_labels, decode_tag_structs

# Fiscal years 2012 to 2019 are summed, so a yearly figure divides by 8.
N_YEARS = 8


def _profile_keys(profiles: DataFrame, key_fn: Callable[[Column], Column]) -> DataFrame:
    """Profiles keyed by employer; an empty key gets a private value and
    matches nothing."""
    unique = F.concat_ws("\u0000", "company", "role")
    return profiles.withColumn("employer", matchable_key(key_fn(F.col("company")), "profile", unique))


def _weighted_demand(
    sums: DataFrame, per_key: DataFrame, labels: list[str], n_years: int
) -> DataFrame:
    # The sums keep their empty key as a row; it meets no profile key.
    keyed_sums = sums.select(F.coalesce(F.col("employer"), F.lit("\u0000sums")).alias("employer"), "initial_approvals")
    joined = keyed_sums.join(per_key, "employer", "inner")
    total = F.sum(F.col("initial_approvals") * F.col("n_profiles"))
    return joined.groupBy(*labels).agg((total.cast("double") / float(n_years)).alias("approvals_per_year"))


def language_demand(
    sums: DataFrame,
    profiles: DataFrame,
    mask_col: str = "language_mask",
    dictionary: tuple[Tag, ...] = LANGUAGES,
    n_years: int = N_YEARS,
    once_per_employer: bool = False,
    key_fn: Callable[[Column], Column] = join_key,
    label: str = "language",
) -> DataFrame:
    """Σ initial approvals / n_years per label set in the profiles of each
    matching employer.  With ``once_per_employer`` an employer counts once
    per label however many of its profiles set it."""
    exploded = _profile_keys(profiles, key_fn).select(
        "employer", F.explode(decode_labels(F.col(mask_col), dictionary)).alias(label)
    )
    per_key = exploded.groupBy("employer", label).agg(F.count(F.lit(1)).alias("n_profiles"))
    if once_per_employer:
        per_key = per_key.withColumn("n_profiles", F.lit(1))
    return _weighted_demand(sums, per_key, [label], n_years)


def category_demand(
    sums: DataFrame,
    profiles: DataFrame,
    dictionary: tuple[Tag, ...] = SKILLS,
    n_years: int = N_YEARS,
    key_fn: Callable[[Column], Column] = join_key,
) -> DataFrame:
    """As ``language_demand`` per skill category, a category once per profile."""
    exploded = _profile_keys(profiles, key_fn).select(
        "employer", F.explode(decode_categories(F.col("skill_mask"), dictionary)).alias("category")
    )
    per_key = exploded.groupBy("employer", "category").agg(F.count(F.lit(1)).alias("n_profiles"))
    return _weighted_demand(sums, per_key, ["category"], n_years)


def skill_demand(
    sums: DataFrame,
    profiles: DataFrame,
    dictionary: tuple[Tag, ...] = SKILLS,
    n_years: int = N_YEARS,
    key_fn: Callable[[Column], Column] = join_key,
) -> DataFrame:
    """As ``language_demand`` per (category, skill); the rows of one category
    are that category's report."""
    exploded = _profile_keys(profiles, key_fn).select(
        "employer", F.explode(decode_tag_structs(F.col("skill_mask"), dictionary)).alias("t")
    ).select("employer", F.col("t.category").alias("category"), F.col("t.label").alias("skill"))
    per_key = exploded.groupBy("employer", "category", "skill").agg(F.count(F.lit(1)).alias("n_profiles"))
    return _weighted_demand(sums, per_key, ["category", "skill"], n_years)
