"""Named queries on salaries of matched postings: the wage-profile join,
tag-salary pairs, statistics per tag, the train/test split and the language
model.  Each takes ``(spark, root)`` and returns a DataFrame.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlens.functions.tags import LANGUAGES, SKILLS
from laborlens.operators import employer_groups as G
from laborlens.operators import models as M
from laborlens.operators import wage_skills as WS
from laborlens.plans.petitions import employer_petition_sums
from laborlens.plans.postings import posting_profiles
from laborlens.plans.wages import wage_filings_clean
from laborlens.session import checkpoint_root, stored
from laborlens.sources.sinks import write_table

SPLIT_SEED = 11


def wage_skill_join(spark: SparkSession, root: str) -> DataFrame:
    return WS.join_wage_skills(wage_filings_clean(spark, root), posting_profiles(spark, root))


def language_wage_pairs(spark: SparkSession, root: str) -> DataFrame:
    return WS.label_wage_pairs(wage_skill_join(spark, root), "language_mask", LANGUAGES, "language")


def category_wage_pairs(spark: SparkSession, root: str) -> DataFrame:
    return WS.category_wage_pairs(wage_skill_join(spark, root), SKILLS)


def skill_wage_pairs(spark: SparkSession, root: str) -> DataFrame:
    return WS.skill_wage_pairs(wage_skill_join(spark, root), SKILLS)


def wage_stats_by_language(spark: SparkSession, root: str) -> DataFrame:
    return WS.wage_stats_by_language(wage_skill_join(spark, root))


def wage_stats_by_category(spark: SparkSession, root: str) -> DataFrame:
    return WS.wage_stats_by_category(wage_skill_join(spark, root))


def wage_stats_by_skill(spark: SparkSession, root: str) -> DataFrame:
    return WS.wage_stats_by_skill(wage_skill_join(spark, root))


def language_mask_features(spark: SparkSession, root: str) -> DataFrame:
    return WS.language_features(wage_skill_join(spark, root), LANGUAGES)


def _split_rows(spark: SparkSession, root: str) -> DataFrame:
    features = language_mask_features(spark, root).where(F.col("salary").isNotNull())
    return M.train_test_split(features, WS.PAIR_KEYS, test_share=0.2, seed=SPLIT_SEED)


def wage_skill_split(spark: SparkSession, root: str) -> DataFrame:
    return _split_rows(spark, root).select(*WS.PAIR_KEYS, "side")


def _fit(spark: SparkSession, root: str):
    """The counts that the model depends on, written once, and the fitted model."""
    counts = M.salary_counts(_split_rows(spark, root))
    path = f"{checkpoint_root(spark)}/salary-counts-{uuid.uuid4().hex}"
    write_table(counts, path, mode="errorifexists")
    counts = spark.read.schema(counts.schema).parquet(path)
    return counts, M.fit_lasso(counts.where(F.col("side") == "train"), weight="n")


def language_importance(spark: SparkSession, root: str) -> DataFrame:
    """Fits the model (a Spark ML job) and returns its terms."""
    _, model = _fit(spark, root)
    return M.model_terms(spark, model)


def language_importance_holdout(spark: SparkSession, root: str) -> DataFrame:
    counts, model = _fit(spark, root)
    weights, intercept = M.model_weights(model)
    return M.holdout_metrics(counts, weights, intercept)


def skill_wage_premium(spark: SparkSession, root: str) -> DataFrame:
    return WS.skill_premiums(WS.join_wage_skills(wage_filings_clean(spark, root), posting_profiles(spark, root), keep=WS.CELL))


def employer_overview(spark: SparkSession, root: str) -> DataFrame:
    return WS.employer_overview(employer_petition_sums(spark, root), wage_filings_clean(spark, root), posting_profiles(spark, root))


def employer_groups(spark: SparkSession, root: str) -> DataFrame:
    """Employer keys of all sources, grouped where spelling slips keep them apart."""
    return G.employer_groups(stored(employer_overview(spark, root).select("employer"), "employer-keys"))
