"""Salary filings: line parsing, medians, approval-rate join and the
per-year regression of approval rate on median salary.

Wage files are comma-separated text with a header line per file.  A line is
accepted when it is not the header and has exactly 11 fields, trailing empty
fields not counted.  Accepted lines keep their ``line_id`` so that rejected
lines can be quarantined and every input line is accounted for.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laborlens.functions.names import join_key, wage_key
from laborlens.functions.stats import slope_p_value
from laborlens.functions.text import all_digits_to_long, field_count, matchable_key
from laborlens.functions.titles import classify_wage_title
from laborlens.operators.petitions import AFTER_YEAR, VALID_STATES, petition_groups

# Header line of every wage file.
WAGE_HEADER = ",employer,job title,base salary,location,submit date,start date,case status,state,year,month"
WAGE_FIELDS = 11

WAGE_COLUMNS = ("line_id", "employer", "job_title", "base_salary", "case_status", "state", "year", "month")


def parse_wage_lines(lines: DataFrame) -> DataFrame:
    """Every wage line with its field count, the rejection reason (null when
    accepted) and the parsed fields.  Lines are split once; the clean table,
    the quarantine and the profiles are projections of this frame."""
    fields = F.split(F.col("line"), ",", -1)
    n = field_count(F.col("line"), ",")
    reason = F.when(F.col("line") == WAGE_HEADER, F.lit("header")).when(n != WAGE_FIELDS, F.lit("field_count"))
    return lines.select(
        "line_id",
        "file_name",
        "line",
        n.alias("fields"),
        reason.alias("reason"),
        F.get(fields, 1).alias("raw_employer"),
        F.get(fields, 2).alias("raw_title"),
        F.get(fields, 3).alias("raw_salary"),
        F.get(fields, 7).alias("case_status"),
        F.get(fields, 8).alias("state"),
        F.get(fields, 9).alias("raw_year"),
        F.get(fields, 10).alias("raw_month"),
    ).withColumn("accepted", F.col("reason").isNull())


def clean_wages(lines: DataFrame) -> DataFrame:
    """Clean typed wage rows: wage employer key, five-role title, salary as
    BIGINT when all digits, year and month as INT."""
    parsed = parse_wage_lines(lines).where(F.col("accepted"))
    return parsed.select(
        "line_id",
        wage_key(F.col("raw_employer")).alias("employer"),
        classify_wage_title(F.col("raw_title")).alias("job_title"),
        all_digits_to_long(F.col("raw_salary")).alias("base_salary"),
        "case_status",
        "state",
        F.col("raw_year").try_cast("int").alias("year"),
        F.col("raw_month").try_cast("int").alias("month"),
    )


def titled_salaries(lines: DataFrame) -> DataFrame:
    """Raw title, year and salary of every accepted line."""
    return parse_wage_lines(lines).where(F.col("accepted")).select(
        "line_id", F.col("raw_title").alias("title"), F.col("raw_year").try_cast("int").alias("year"), all_digits_to_long(F.col("raw_salary")).alias("salary")
    )


def rejected_wage_lines(lines: DataFrame) -> DataFrame:
    """Lines that cleaning rejects, with reason (header or field_count) and
    their field count."""
    return parse_wage_lines(lines).where(~F.col("accepted")).select(
        "line_id", "file_name", "line", "reason", F.col("fields").cast("int").alias("fields")
    )


def accepted_field(lines: DataFrame, field: str) -> DataFrame:
    """Distinct raw texts of one field over accepted lines."""
    return parse_wage_lines(lines).where(F.col("accepted")).select(field).distinct()


def clean_rates(rates: DataFrame) -> DataFrame:
    """Re-key yearly state-employer rates by the wage employer key, without
    aggregating again.  Raw names with a comma are dropped: they do not keep
    six fields in the written rate file."""
    return rates.where(~F.col("employer").contains(",")).select(
        "fiscal_year", "state", wage_key(F.col("employer")).alias("employer"), "approval_rate"
    )


def median_wage(wages: DataFrame, exact: bool = False, accuracy: int = 10000) -> DataFrame:
    """Median base salary per (year, state, employer).

    The approximate median is a mergeable quantile sketch (rank error at
    most n / accuracy); the exact one is the lower median
    ``percentile_disc(0.5)``, whose buffer holds one count per distinct
    salary of a group rather than every row.
    """
    keys = ["year", "state", "employer"]
    if exact:
        med = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY base_salary)").cast("bigint")
        return wages.groupBy(*keys).agg(
            med.alias("salary_median"), F.count(F.lit(1)).alias("n_filings")
        )
    med = F.percentile_approx("base_salary", 0.5, accuracy).cast("bigint")
    return wages.groupBy(*keys).agg(med.alias("salary_median"))


def join_wage_rate(medians: DataFrame, rates: DataFrame) -> DataFrame:
    """All (median, rate) pairs with equal year, state and employer; a null
    or empty employer never matches.  Keys repeat, so a median can pair with
    several rates."""
    m = medians.select(
        "year", "state", matchable_key(F.col("employer"), "m").alias("employer"), "salary_median"
    )
    r = rates.select(
        F.col("fiscal_year").alias("year"), "state", matchable_key(F.col("employer"), "r").alias("employer"),
        "approval_rate",
    )
    return m.join(r, ["year", "state", "employer"], "inner")


def drop_zero_rates(joined: DataFrame) -> DataFrame:
    """Keep pairs with a salary and a non-zero rate; zero rates are outliers."""
    return joined.where(
        F.col("salary_median").isNotNull() & F.col("approval_rate").isNotNull() & (F.col("approval_rate") != 0)
    )


def regression_by_year(
    spark: SparkSession, pairs: DataFrame, x: str = "salary_median", y: str = "approval_rate", by: str = "year",
    delta: float = 0.1, alpha: float = 0.05,
) -> DataFrame:
    """Per ``by`` group, unweighted least squares of y on x with an
    intercept, MSE, R², the two-sided slope p-value and sensitivities.

    One grouped aggregation of second moments replaces a model fit per
    group; Spark's regr_* aggregates are numerically stable and merge on the
    map side.
    """
    xc, yc = F.col(x).cast("double"), F.col(y).cast("double")
    stats = pairs.where(F.col(x).isNotNull() & F.col(y).isNotNull()).groupBy(by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(xc).alias("mean_x"),
        F.avg(yc).alias("mean_y"),
        F.regr_sxx(yc, xc).alias("sxx"),
        F.regr_syy(yc, xc).alias("syy"),
        F.regr_sxy(yc, xc).alias("sxy"),
    )
    x_var = F.col("sxx") > 0
    y_var = F.col("syy") > 0
    slope = F.when(x_var, F.try_divide(F.col("sxy"), F.col("sxx")))
    sse = F.greatest(F.lit(0.0), F.col("syy") - F.try_divide(F.col("sxy") * F.col("sxy"), F.col("sxx")))
    out = stats.select(
        F.col(by).alias(by),
        F.col("n").cast("bigint").alias("n"),
        F.col("mean_x").alias("mean_salary"),
        slope.alias("slope"),
        F.when(x_var, F.col("mean_y") - slope * F.col("mean_x")).alias("intercept"),
        F.when(x_var, F.try_divide(sse, F.col("n"))).alias("mse"),
        F.when(x_var & y_var, F.lit(1.0) - F.try_divide(sse, F.col("syy"))).alias("r2"),
    )
    p = slope_p_value(F.col("n"), F.col("r2"))
    return out.withColumn("p_value", p).select(
        by, "n", "mean_salary", "slope", "intercept", "mse", "r2", "p_value",
        (F.col("p_value") < alpha).alias("significant"),
        (F.col("slope") * delta).alias("sensitivity"),
        (F.col("slope") * delta * F.col("mean_salary")).alias("effect_at_mean"),
    )


def yearly_wage_summary(pairs: DataFrame) -> DataFrame:
    """Per year, the number of (median, rate) pairs and the mean of the
    medians rounded to two places."""
    return pairs.groupBy("year").agg(
        F.count(F.lit(1)).alias("rows"), F.round(F.avg("salary_median"), 2).alias("mean_median")
    )


def join_wage_employer_rate(wages: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach total approvals and rate of every petition employer with the
    same non-empty join key to each filing (many to many).

    The petition side is one row per raw employer; when it fits under the
    broadcast threshold Spark ships it to every task, otherwise both sides
    shuffle on the key and adaptive execution splits a hot key's partition.
    """
    w = wages.select(
        "line_id", matchable_key(join_key(F.col("employer")), "w", F.col("line_id")).alias("employer_key"),
        "base_salary",
    )
    t = totals.select(
        F.col("employer").alias("petition_employer"),
        matchable_key(join_key(F.col("employer")), "t", F.col("employer")).alias("employer_key"),
        "total_approvals",
        "approval_rate",
    )
    return w.join(t, "employer_key", "inner").select(
        "line_id", "petition_employer", "employer_key", "base_salary", "total_approvals", "approval_rate"
    )


def latest_rate(wages: DataFrame, petitions: DataFrame) -> DataFrame:
    """Each filing with its employer's approval rate of the latest year up to its own.

    Decisions are summed per employer key and year, and an employer's years
    become one row, so the join finds one partner at most and keeps the number
    of filings.  Years without a decision do not count, later years never.
    """
    by_name = petitions.groupBy("employer", "fiscal_year").agg(F.sum("initial_approvals").alias("approvals"), F.sum("initial_denials").alias("denials"))
    yearly = by_name.groupBy(join_key(F.col("employer")).alias("employer_key"), F.col("fiscal_year").alias("rate_year")).agg(
        F.sum("approvals").alias("approvals"), F.sum("denials").alias("denials")
    )
    decided = yearly.where("employer_key != '' and approvals + denials > 0")
    known = decided.groupBy("employer_key").agg(F.sort_array(F.collect_list(F.struct("rate_year", "approvals", "denials"))).alias("years"))
    filings = wages.select("line_id", join_key(F.col("employer")).alias("employer_key"), "year")
    filings = filings.withColumn("key", matchable_key(F.col("employer_key"), "w", F.col("line_id")))
    joined = filings.join(known.withColumnRenamed("employer_key", "key"), "key", "left")
    so_far = F.filter("years", lambda y: y["rate_year"] <= F.col("year"))
    found = joined.withColumn("latest", F.try_element_at(so_far, F.lit(-1)))
    approvals, denials = F.col("latest.approvals"), F.col("latest.denials")
    return found.select(
        "line_id", "employer_key", "year", F.col("latest.rate_year").alias("rate_year"), approvals.alias("approvals"), denials.alias("denials"),
        (approvals.cast("double") / (approvals + denials)).alias("approval_rate"),
    )


def role_wage_trends(wages: DataFrame) -> DataFrame:
    """Filings and salary quartiles per role, state and year, and the change
    of the median from the calendar year before."""
    keys = ["job_title", "state", "year"]
    quartiles = [
        F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY base_salary)").cast("bigint").alias(f"salary_{name}")
        for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3"))
    ]
    found = wages.groupBy(*keys).agg(F.count(F.lit(1)).alias("filings"), *quartiles)
    # At most one row per year of a role and state.
    before = F.lag(F.struct("year", "salary_median")).over(Window.partitionBy("job_title", "state").orderBy("year"))
    change = F.try_divide(F.col("salary_median").cast("double"), F.col("_before.salary_median").cast("double")) - 1
    return found.withColumn("_before", before).select(
        *keys, "filings", "salary_q1", "salary_median", "salary_q3",
        F.when(F.col("_before.year") == F.col("year") - 1, change).alias("median_change"),
    )


def regression_within(pairs: DataFrame, x: str = "salary_median", y: str = "approval_rate", by: tuple[str, ...] = ("year", "state")) -> DataFrame:
    """Least squares of y on x with an intercept per group, as one row.

    The slope with group intercepts needs only the second moments around the
    group means, so it is a sum over one aggregated row per group.
    """
    xc, yc = F.col(x).cast("double"), F.col(y).cast("double")
    moments = {"sxx": F.regr_sxx(yc, xc), "syy": F.regr_syy(yc, xc), "sxy": F.regr_sxy(yc, xc)}
    # Equal values can leave a rounding error; they have no variance.
    moments["sxx"] = F.when(F.min(xc) == F.max(xc), 0.0).otherwise(moments["sxx"])
    moments["syy"] = F.when(F.min(yc) == F.max(yc), 0.0).otherwise(moments["syy"])
    groups = pairs.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), *[m.alias(k) for k, m in moments.items()])
    row = groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n"), F.count(F.lit(1)).alias("groups"),
        *[F.sum(k).alias(k) for k in moments],
    )
    sse = F.greatest(F.lit(0.0), F.col("syy") - F.col("sxy") * F.col("sxy") / F.nullif("sxx", F.lit(0.0)))
    row = row.withColumns({"df": F.col("n") - F.col("groups") - 1, "sse": F.when(F.col("sxx") > 0, sse)})
    row = row.withColumn("r2", F.when((F.col("sxx") > 0) & (F.col("syy") > 0), 1 - F.try_divide("sse", "syy")))
    error = F.sqrt(F.try_divide(F.try_divide(F.col("sse"), F.col("df")), F.col("sxx")))
    return row.select(
        "n", "groups", F.when(F.col("sxx") > 0, F.try_divide("sxy", "sxx")).alias("slope"),
        F.when((F.col("sxx") > 0) & (F.col("df") >= 1), error).alias("std_error"),
        "r2", slope_p_value(F.col("df") + 2, F.col("r2")).alias("p_value"),
    )


# Cumulative probabilities of the Poisson distribution with mean 1.
POISSON_STEPS = tuple(sum(math.exp(-1) / math.factorial(j) for j in range(k + 1)) for k in range(16))
MIN_EMPLOYERS = 30


def slope_intervals(pairs: DataFrame, draws: int = 1000, seed: int = 11) -> DataFrame:
    """Per year, the slope of approval rate on median salary with its 95% bootstrap interval.

    Rows of one employer are not independent, so each draw gives all of them one
    Poisson weight.  Weights come from a hash of year, employer and draw, which
    makes them the same on any partitioning.  Rows are first reduced to sums per
    employer, and only those sums are weighted.
    """
    x, y = F.col("salary_median").cast("double"), F.col("approval_rate").cast("double")
    by_employer = pairs.groupBy("year", "employer").agg(
        F.count("*").alias("n"), F.sum(x).alias("x"), F.sum(y).alias("y"), F.sum(x * x).alias("xx"), F.sum(x * y).alias("xy"), F.min(x).alias("low"), F.max(x).alias("high")
    )
    # Draw 0 weighs every employer once: the slope itself.
    drawn = by_employer.withColumn("draw", F.explode(F.sequence(F.lit(0), F.lit(draws))))
    uniform = F.shiftrightunsigned(F.xxhash64("year", "employer", "draw", F.lit(seed)), 11) / F.lit(float(1 << 53))
    weight = F.when(F.col("draw") == 0, 1).otherwise(sum((uniform >= step).cast("int") for step in POISSON_STEPS))
    weighted = drawn.withColumn("w", weight).where("w > 0")
    sums = weighted.groupBy("year", "draw").agg(
        *[F.sum(F.col("w") * F.col(c)).alias(c) for c in ("n", "x", "y", "xx", "xy")], F.min("low").alias("low"), F.max("high").alias("high"), F.count("*").alias("employers")
    )
    slope = F.when(F.col("high") > F.col("low"), F.expr("(xy - x * y / n) / (xx - x * x / n)"))
    slopes = sums.select("year", "draw", "n", "employers", slope.alias("slope"))
    itself = {c: F.max(F.when(F.col("draw") == 0, F.col(c))) for c in ("n", "employers", "slope")}
    bounds = F.percentile(F.when(F.col("draw") > 0, F.col("slope")), F.array(F.lit(0.025), F.lit(0.975)))
    found = slopes.groupBy("year").agg(*[v.alias(k) for k, v in itself.items()], bounds.alias("bounds"))
    known = F.col("slope").isNotNull() & (F.col("employers") >= MIN_EMPLOYERS)
    return found.select(
        "year", F.col("n").cast("bigint").alias("n"), "employers", "slope", *[F.when(known, F.get("bounds", i)).alias(name) for i, name in enumerate(("lower", "upper"))]
    )


STAGES = (
    "raw_wage_lines", "clean_wages", "rejected_wage_lines", "raw_petitions", "clean_petitions",
    "rates", "clean_rates", "medians", "joined", "zero_rate", "kept",
)
ZERO_RATE_STAGES = ("undefined_rate_groups", "zero_rate_groups", "zero_rate_pairs")


def stage_counts(lines: DataFrame, petitions: DataFrame, by_year: bool = False) -> DataFrame:
    """Rows at each stage of the study, of all years or per year.

    Each input is read once.  Both are reduced to one row per year, state and
    employer key that carries the counts of all its stages; a full join of
    the two then tells which medians and rates meet.  ``by_year`` adds the
    groups that leave for an undefined or zero rate.
    """
    parsed = parse_wage_lines(lines)
    ok = F.col("accepted")
    wages = parsed.select(
        "accepted",
        F.when(ok, F.col("raw_year").try_cast("int")).alias("year"),
        F.when(ok, F.col("state")).alias("state"),
        F.when(ok, wage_key(F.col("raw_employer"))).alias("employer"),
        F.when(ok, all_digits_to_long(F.col("raw_salary"))).alias("base_salary"),
    )
    median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY base_salary)")
    medians = wages.groupBy("accepted", "year", "state", "employer").agg(F.count(F.lit(1)).alias("lines"), median.alias("median"))
    medians = medians.withColumn("employer", F.nullif("employer", F.lit("")))

    groups = petition_groups(petitions)
    clean = ~F.col("has_null") & F.col("state").isin(list(VALID_STATES))
    recent = clean & (F.col("fiscal_year") > AFTER_YEAR)
    rates = groups.groupBy("fiscal_year", "state", "employer").agg(
        F.sum("copies").alias("raw"), F.count_if(clean).alias("clean"),
        F.sum(F.when(recent, F.col("initial_approvals"))).alias("approvals"),
        F.sum(F.when(recent, F.col("initial_denials"))).alias("denials"),
    )
    positive = F.col("approvals") > 0
    undefined = F.col("approvals") + F.col("denials") == 0
    zero = (F.col("approvals") == 0) & (F.col("denials") > 0)
    # Rates of names with a comma do not reach the join.
    whole = ~F.col("employer").contains(",")
    keyed = rates.groupBy(
        F.col("fiscal_year").alias("year"), "state", F.nullif(wage_key(F.col("employer")), F.lit("")).alias("employer")
    ).agg(
        F.sum("raw").alias("raw_petitions"), F.sum("clean").alias("clean_petitions"), F.count_if(positive).alias("rates"),
        F.count_if(positive & whole).alias("clean_rates"), F.count_if(undefined).alias("undefined_rate_groups"),
        F.count_if(zero).alias("zero_rate_groups"), F.count_if(zero & whole).alias("zero_pairs"),
    )
    both = medians.join(keyed, ["year", "state", "employer"], "full")
    counts = {
        "raw_wage_lines": F.col("lines"),
        "clean_wages": F.when(ok, F.col("lines")),
        "rejected_wage_lines": F.when(~ok, F.col("lines")),
        **{c: F.col(c) for c in ("raw_petitions", "clean_petitions", "rates", "clean_rates")},
        "medians": ok.cast("int"),
        "joined": F.when(ok, F.col("clean_rates")),
        # Only positive rates get as far as the join.
        "zero_rate": F.lit(0),
        "kept": F.when(ok & F.col("median").isNotNull(), F.col("clean_rates")),
        "undefined_rate_groups": F.col("undefined_rate_groups"),
        "zero_rate_groups": F.col("zero_rate_groups"),
        "zero_rate_pairs": F.when(ok, F.col("zero_pairs")),
    }
    stages = STAGES + ZERO_RATE_STAGES if by_year else STAGES
    keys = ["year"] if by_year else []
    row = both.groupBy(*keys).agg(*[F.coalesce(F.sum(counts[s]), F.lit(0)).cast("bigint").alias(s) for s in stages])
    cells = F.array(*[F.struct(F.lit(s).alias("stage"), F.col(s).alias("rows")) for s in stages])
    return row.select(*keys, F.inline(cells))
