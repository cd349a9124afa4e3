"""Salaries of matched postings: the wage-profile join, one pair per tag,
salary statistics per tag, features and the language model.

A clean wage filing matches a posting profile when the join keys of their
employers and their aligned roles are equal.  Profiles are one row per
(company, role), so the profile side is small next to the filings; a hot
employer on the filing side is split by adaptive skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laborlens.functions.names import join_key
from laborlens.functions.text import matchable_key
from laborlens.functions.tags import (
    LANGUAGES,
    SKILLS,
    Tag,
    decode_categories,
    decode_labels,
    decode_tag_structs,
    mask_features,
)
from laborlens.functions.titles import align_title

PAIR_KEYS = ("line_id", "company", "role")


def join_wage_skills(wages: DataFrame, profiles: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per matching (filing, profile) pair with salary, both masks and
    the filing's columns to ``keep``; null or empty employer keys never match."""
    w = wages.select(
        "line_id",
        matchable_key(join_key(F.col("employer")), "w", F.col("line_id")).alias("employer_key"),
        F.coalesce(align_title(F.col("job_title")), F.lit("\u0000")).alias("title_key"),
        F.col("base_salary").alias("salary"),
        *keep,
    )
    p = profiles.select(
        "company",
        "role",
        matchable_key(join_key(F.col("company")), "p", F.concat_ws("\u0000", "company", "role")).alias("employer_key"),
        F.coalesce(align_title(F.col("role")), F.lit("\u0001")).alias("title_key"),
        "language_mask",
        "skill_mask",
    )
    return w.join(p, ["employer_key", "title_key"], "inner").select(
        "line_id", "company", "role", "salary", "language_mask", "skill_mask", *keep
    )


def label_wage_pairs(
    joined: DataFrame, mask_col: str = "language_mask", dictionary: tuple[Tag, ...] = LANGUAGES,
    label: str = "language",
) -> DataFrame:
    """One (label, salary) row per set bit; a zero mask gives no rows.  A
    narrow explode, no shuffle."""
    return joined.select(
        *PAIR_KEYS, F.explode(decode_labels(F.col(mask_col), dictionary)).alias(label), "salary"
    )


def category_wage_pairs(joined: DataFrame, dictionary: tuple[Tag, ...] = SKILLS) -> DataFrame:
    """One (category, salary) row per category present in the skill mask."""
    return joined.select(
        *PAIR_KEYS, F.explode(decode_categories(F.col("skill_mask"), dictionary)).alias("category"), "salary"
    )


def skill_wage_pairs(joined: DataFrame, dictionary: tuple[Tag, ...] = SKILLS) -> DataFrame:
    """One (category, skill, salary) row per set skill bit."""
    return joined.select(
        *PAIR_KEYS, F.explode(decode_tag_structs(F.col("skill_mask"), dictionary)).alias("t"), "salary"
    ).select(*PAIR_KEYS, F.col("t.category").alias("category"), F.col("t.label").alias("skill"), "salary")


def wage_stats_by(joined: DataFrame, mask: str, tags: Column, keys: dict[str, Column]) -> DataFrame:
    """Filings, distinct salaries, median (mean of the two middle values) and
    mean of non-null salaries per tag of a mask.

    ``tags`` decodes ``mask`` to an array, and ``keys`` name the parts of its
    element ``tag``.  Filings are counted per (mask, salary) first, which
    combines on the map side; only those counts are repeated for every tag.
    The exact median is a frequency-weighted percentile, so no group holds
    more than one entry per distinct salary.
    """
    counted = joined.groupBy(mask, "salary").agg(F.count(F.lit(1)).alias("n"))
    tagged = counted.select(F.explode(tags).alias("tag"), "salary", "n")
    named = tagged.select(*(c.alias(k) for k, c in keys.items()), "salary", "n")
    per_salary = named.groupBy(*keys, "salary").agg(F.sum("n").alias("n"))
    s = F.col("salary")
    known = F.when(s.isNotNull(), F.col("n"))
    return per_salary.groupBy(*keys).agg(
        F.sum("n").alias("filings"),
        F.count(s).alias("distinct_salaries"),
        F.percentile(s, 0.5, F.col("n")).cast("double").alias("median_salary"),
        # As doubles: the product of a large salary and its count can exceed BIGINT.
        (F.sum(s.cast("double") * F.col("n")) / F.sum(known)).alias("mean_salary"),
    )


def wage_stats_by_language(joined: DataFrame, dictionary: tuple[Tag, ...] = LANGUAGES) -> DataFrame:
    return wage_stats_by(joined, "language_mask", decode_labels(F.col("language_mask"), dictionary), {"language": F.col("tag")})


def wage_stats_by_category(joined: DataFrame, dictionary: tuple[Tag, ...] = SKILLS) -> DataFrame:
    return wage_stats_by(joined, "skill_mask", decode_categories(F.col("skill_mask"), dictionary), {"category": F.col("tag")})


def wage_stats_by_skill(joined: DataFrame, dictionary: tuple[Tag, ...] = SKILLS) -> DataFrame:
    keys = {"category": F.col("tag.category"), "skill": F.col("tag.label")}
    return wage_stats_by(joined, "skill_mask", decode_tag_structs(F.col("skill_mask"), dictionary), keys)


def language_features(joined: DataFrame, dictionary: tuple[Tag, ...] = LANGUAGES) -> DataFrame:
    """Nine 0/1 doubles per matched row, highest bit first."""
    return joined.select(
        *PAIR_KEYS, "salary", "language_mask", mask_features(F.col("language_mask"), dictionary).alias("features")
    )


# Filings are compared with others of the same role, state and year.
CELL = ("job_title", "state", "year")


def skill_premiums(joined: DataFrame) -> DataFrame:
    """How much more filings with a skill pay than others of the same cell.

    ``joined`` has the columns of a cell beside salary and masks.  Salaries are summed per cell and mask first.  A cell counts for a skill if
    it has filings with and without it, with the weight of those with it.
    """
    cell = list(CELL)
    sums = joined.where(F.col("salary").isNotNull()).groupBy(*cell, "language_mask", "skill_mask").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("salary").cast("decimal(20,0)")).alias("s")
    )
    # The empty label stands for all filings of a cell.
    labels = F.concat(F.array(F.lit("")), decode_labels(F.col("language_mask"), LANGUAGES), decode_labels(F.col("skill_mask"), SKILLS))
    per_label = sums.select(*cell, F.explode(labels).alias("skill"), "n", "s").groupBy(*cell, "skill").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    everyone = F.max(F.when(F.col("skill") == "", F.struct("n", "s"))).over(Window.partitionBy(*cell))
    compared = per_label.withColumn("all", everyone).where((F.col("skill") != "") & (F.col("all.n") > F.col("n")))
    others = (F.col("all.s") - F.col("s")).cast("double") / (F.col("all.n") - F.col("n"))
    return compared.groupBy("skill").agg(
        F.count(F.lit(1)).alias("cells"), F.sum("n").alias("filings"),
        (F.sum(F.col("s").cast("double") - F.col("n") * others) / F.sum("n")).alias("premium"),
    )


def employer_overview(petition_sums: DataFrame, wages: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row per employer join key found among petitions, filings or postings.

    Every source is reduced to one row per key before they are joined, so none
    multiplies another's counts; columns of a source without the key are null.
    """
    approvals = petition_sums.select("employer", "initial_approvals", "initial_denials").withColumn(
        "approval_rate", F.try_divide(F.col("initial_approvals").cast("double"), (F.col("initial_approvals") + F.col("initial_denials")).cast("double"))
    )
    filings = wages.groupBy(join_key(F.col("employer")).alias("employer")).agg(
        F.count(F.lit(1)).alias("filings"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY base_salary)").cast("bigint").alias("salary_median"),
    )
    postings = profiles.groupBy(join_key(F.col("company")).alias("employer")).agg(
        F.sum("n_postings").alias("postings"), F.bit_or("language_mask").alias("language_mask"), F.bit_or("skill_mask").alias("skill_mask")
    )
    sources = [s.where(F.col("employer") != "") for s in (approvals, filings, postings)]
    return sources[0].join(sources[1], "employer", "full").join(sources[2], "employer", "full")
