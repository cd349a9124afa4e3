"""Property tests: mask round trips, order-free merges, pivot totals,
rate bounds and a disjoint, complete split."""

from __future__ import annotations

import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from laborlens.functions.tags import SKILLS, decode_labels
from laborlens.operators import models as M
from laborlens.operators.postings import posting_profiles
from laborlens.plans import petitions


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=(1 << 31) - 1), min_size=1, max_size=20))
def test_skill_mask_decodes_to_its_bits(spark, masks):
    df = spark.createDataFrame([(m,) for m in masks], "m BIGINT")
    got = [r[0] for r in df.select(decode_labels(F.col("m"), SKILLS)).collect()]
    labels = [t.label for t in sorted(SKILLS, key=lambda t: t.bit)]
    assert got == [[labels[b] for b in range(31) if m >> b & 1] for m in masks]


WORDS = ["python", "java", "javascript", "sql", "aws", "spark", "MS", "BS", "PhD", "scala", "c++", "go", "text"]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["Acme, Inc.", "Beta LLC", ""]),
                          st.sampled_from(["Data Analyst", "Software Engineer", "Clerk"]),
                          st.lists(st.sampled_from(WORDS), max_size=6).map(" ".join)), min_size=1, max_size=12),
       st.integers(min_value=1, max_value=4))
def test_profiles_ignore_order_partitioning_and_repeats(spark, rows, parts):
    schema = "company STRING, title STRING, description STRING"
    df = spark.createDataFrame(rows, schema)
    shuffled = spark.createDataFrame(list(reversed(rows)) + rows, schema).repartition(parts)

    def masks(d):
        return {(r.company, r.role): (r.language_mask, r.skill_mask, r.degree_mask)
                for r in posting_profiles(d).collect()}

    assert masks(df) == masks(shuffled)


def test_pivot_cells_add_up_to_year_totals(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    pivot = petitions.pivot_employer_year(spark, root)
    clean = petitions.petitions_clean(spark, root)
    totals = {r.fiscal_year: r.s for r in clean.groupBy("fiscal_year").agg(F.sum("initial_approvals").alias("s")).collect()}
    sums = pivot.agg(*[F.sum(F.col(f"`{y}`")).alias(str(y)) for y in range(2009, 2020)]).first().asDict()
    assert {int(k): v for k, v in sums.items() if v is not None} == totals


def test_rates_stay_in_unit_interval(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    for df in (petitions.total_rate_by_employer(spark, root), petitions.employer_state_year_rates(spark, root),
               petitions.rate_by_year_industry_employer(spark, root)):
        lo, hi = df.agg(F.min("approval_rate"), F.max("approval_rate")).first()
        assert 0.0 <= lo <= hi <= 1.0


def test_split_is_disjoint_complete_and_repeatable(spark):
    df = spark.range(5000).select(F.col("id").alias("line_id"), F.lit("c").alias("company"), F.lit("r").alias("role"))
    a = M.train_test_split(df, ["line_id", "company", "role"])
    b = M.train_test_split(df.repartition(7), ["line_id", "company", "role"])
    rows_a = {r.line_id: r.side for r in a.collect()}
    rows_b = {r.line_id: r.side for r in b.collect()}
    assert rows_a == rows_b and len(rows_a) == 5000
    share = sum(s == "test" for s in rows_a.values()) / 5000
    assert abs(share - 0.2) <= 3 * (0.16 / 5000) ** 0.5


def test_profiling_helpers(spark):
    from laborlens.operators.profiling import column_ranges, distinct_values, stage_row_counts

    df = spark.createDataFrame([(1, 5), (3, None), (2, 7), (2, 7)], "a INT, b INT")
    ranges = {r.metric: r.value for r in column_ranges(df, ["a", "b"]).collect()}
    assert ranges == {"min_a": 1.0, "max_a": 3.0, "min_b": 5.0, "max_b": 7.0}
    assert sorted(r.a for r in distinct_values(df, "a").collect()) == [1, 2, 3]
    counts = [(r.stage, r.rows) for r in stage_row_counts([("all", df), ("b set", df.where("b IS NOT NULL"))]).collect()]
    assert sorted(counts) == [("all", 4), ("b set", 3)]
