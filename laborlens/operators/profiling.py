"""Data profiles: row counts through cleaning, distinct counts, ranges and
shares, returned as (metric, value) tables.

Each profile is computed from as few passes as possible: one grouped
aggregation whose output row is unpivoted with ``stack`` into metric rows,
and metric tables from different inputs are appended with ``unionByName``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laborlens.functions.names import brand_key, join_key, report_key
from laborlens.operators.petitions import (
    AFTER_YEAR,
    COUNT_COLUMNS,
    VALID_STATES,
    petition_groups,
)


def metrics_from_row(row: DataFrame, names: Sequence[str], value_type: str, metric_col: str = "metric",
                     value_col: str = "value") -> DataFrame:
    """Unpivot a one-row DataFrame into (metric, value) rows, in ``names`` order."""
    pairs = ", ".join(f"'{n}', CAST(`{n}` AS {value_type})" for n in names)
    return row.selectExpr(f"stack({len(names)}, {pairs}) AS (`{metric_col}`, `{value_col}`)")


def _rate(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), F.nullif(den, F.lit(0)).cast("double"))


PETITION_PROFILE_METRICS = (
    "raw_rows", "nonnull_rows", "distinct_rows", "clean_rows",
    "distinct_employers", "distinct_years", "distinct_naics", "distinct_states",
    *[f"{p}_{c}" for c in COUNT_COLUMNS for p in ("min", "max")],
    "initial_approval_rate", "continuing_approval_rate",
)


def petition_profile(raw: DataFrame, valid_states: Sequence[str] = VALID_STATES) -> DataFrame:
    """Row counts through the three cleaning steps and statistics of the
    clean rows, as 18 (metric, DOUBLE) rows.

    One shuffle groups identical rows; every metric is read off the groups
    (a clean row is a null-free group with an allowed state).
    """
    g = petition_groups(raw)
    clean = (~F.col("has_null")) & F.col("state").isin(list(valid_states))

    def over_clean(c: str) -> Column:
        return F.when(clean, F.col(c))

    aggs = [
        F.sum("copies").alias("raw_rows"),
        F.sum(F.when(~F.col("has_null"), F.col("copies"))).alias("nonnull_rows"),
        F.count_if(~F.col("has_null")).alias("distinct_rows"),
        F.count_if(clean).alias("clean_rows"),
        F.count_distinct(over_clean("employer")).alias("distinct_employers"),
        F.count_distinct(over_clean("fiscal_year")).alias("distinct_years"),
        F.count_distinct(over_clean("naics")).alias("distinct_naics"),
        F.count_distinct(over_clean("state")).alias("distinct_states"),
    ]
    for c in COUNT_COLUMNS:
        aggs += [F.min(over_clean(c)).alias(f"min_{c}"), F.max(over_clean(c)).alias(f"max_{c}")]
    sums = {c: F.sum(over_clean(c).cast("bigint")) for c in COUNT_COLUMNS}
    aggs += [
        _rate(sums["initial_approvals"], sums["initial_approvals"] + sums["initial_denials"]).alias(
            "initial_approval_rate"
        ),
        _rate(sums["continuing_approvals"], sums["continuing_approvals"] + sums["continuing_denials"]).alias(
            "continuing_approval_rate"
        ),
    ]
    row = g.agg(*aggs).withColumn("raw_rows", F.coalesce("raw_rows", F.lit(0))).withColumn(
        "nonnull_rows", F.coalesce("nonnull_rows", F.lit(0))
    )
    return metrics_from_row(row, PETITION_PROFILE_METRICS, "DOUBLE")


EMPLOYER_COUNT_METRICS = (
    "petition_raw", "petition_raw_after_2011", "petition_join_key_after_2011",
    "petition_report_key", "petition_brand_key", "naics", "states",
)


def petition_employer_counts(clean: DataFrame, after_year: int = AFTER_YEAR) -> DataFrame:
    """Distinct petition employers before and after each normalization, with
    distinct industries and states.

    Name keys are computed once per distinct (employer, recent?) pair, not
    once per petition row.
    """
    names = clean.select("employer", (F.col("fiscal_year") > after_year).alias("recent")).distinct()
    names = names.withColumns(
        {"jk": join_key(F.col("employer")), "rk": report_key(F.col("employer"))}
    ).withColumn("bk", brand_key(F.col("rk")))
    name_row = names.agg(
        F.count_distinct("employer").alias("petition_raw"),
        F.count_distinct(F.when(F.col("recent"), F.col("employer"))).alias("petition_raw_after_2011"),
        F.count_distinct(F.when(F.col("recent"), F.col("jk"))).alias("petition_join_key_after_2011"),
        F.count_distinct("rk").alias("petition_report_key"),
        F.count_distinct("bk").alias("petition_brand_key"),
    )
    other_row = clean.agg(F.count_distinct("naics").alias("naics"), F.count_distinct("state").alias("states"))
    return metrics_from_row(name_row, EMPLOYER_COUNT_METRICS[:5], "BIGINT").unionByName(
        metrics_from_row(other_row, EMPLOYER_COUNT_METRICS[5:], "BIGINT")
    )


def wage_employer_counts(parsed: DataFrame) -> DataFrame:
    """Distinct raw and normalized employers of accepted wage lines.

    ``parsed`` has ``accepted``, ``raw_employer`` and ``employer`` columns.
    """
    row = parsed.where(F.col("accepted")).agg(
        F.count_distinct("raw_employer").alias("wage_raw"),
        F.count_distinct("employer").alias("wage_key"),
    )
    return metrics_from_row(row, ("wage_raw", "wage_key"), "BIGINT")


def status_share(wages: DataFrame, col: str = "case_status") -> DataFrame:
    """Rows per status with the grand total and the share rounded to two
    places, half away from zero, from the exact integer ratio.

    The total is a window over the per-status counts, which number as many
    rows as there are distinct statuses, so no cross join is needed.
    """
    counts = wages.groupBy(col).agg(F.count(F.lit(1)).alias("records"))
    with_total = counts.withColumn("total", F.sum("records").over(Window.partitionBy()))
    # round(records / total, 2) = floor((200 * records + total) / (2 * total)) / 100
    hundredths = F.floor((F.col("records") * 200 + F.col("total")) / (F.col("total") * 2))
    return with_total.withColumn("share", hundredths.cast("double") / 100.0).select(
        col, "records", "total", "share"
    )


def stage_row_counts(frames: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """(stage, rows) for each named frame, in the given order."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("stage"), "rows") for name, df in frames]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_ranges(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Minimum and maximum of each column, as (metric, value) rows."""
    row = df.agg(*[f(c).alias(f"{p}_{c}") for c in cols for p, f in (("min", F.min), ("max", F.max))])
    return metrics_from_row(row, [f"{p}_{c}" for c in cols for p in ("min", "max")], "DOUBLE")


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    return df.select(col).distinct()
