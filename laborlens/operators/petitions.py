"""Visa-petition cleaning and reports.

Input: the yearly petition export, one row per employer record in a fiscal
year, with initial and continuing approval and denial counts, a two-digit
NAICS industry code and a state.  Rows carry no key; the same employer, year
and state can appear several times.

"Initial rate" is a ratio of sums, Σ initial approvals /
(Σ initial approvals + Σ initial denials), never a mean of ratios.  Every
report aggregates with built-in sums, which Spark combines on the map side
before the shuffle, so a few very large employers do not overload one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laborlens.functions.names import brand_key, join_key, report_key

PETITION_COLUMNS = (
    "fiscal_year",
    "employer",
    "initial_approvals",
    "initial_denials",
    "continuing_approvals",
    "continuing_denials",
    "naics",
    "state",
)

COUNT_COLUMNS = ("initial_approvals", "initial_denials", "continuing_approvals", "continuing_denials")

# Allowed state codes: the 50 states, DC, PR, GU, VI, MP and AS.
VALID_STATES = (
    "AL", "AK", "AZ", "AR", "CA", "CO", "CT", "DE", "FL", "GA", "HI", "ID", "IL",
    "IN", "IA", "KS", "KY", "LA", "ME", "MD", "MA", "MI", "MN", "MS", "MO", "MT",
    "NE", "NV", "NH", "NJ", "NM", "NY", "NC", "ND", "OH", "OK", "OR", "PA", "RI",
    "SC", "SD", "TN", "TX", "UT", "VT", "VA", "WA", "WV", "WI", "WY",
    "DC", "PR", "GU", "VI", "MP", "AS",
)

# Fiscal years of the pivots.
PIVOT_YEARS = tuple(range(2009, 2020))

# Reports "after 2011" cover fiscal years 2012 to 2019.
AFTER_YEAR = 2011


def any_null(cols: Sequence[str] = PETITION_COLUMNS) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def drop_null_rows(df: DataFrame, cols: Sequence[str] = PETITION_COLUMNS) -> DataFrame:
    """Drop rows with a null in any of ``cols`` (this also removes 0/0 rates)."""
    return df.na.drop(how="any", subset=list(cols))


def clean_petitions(raw: DataFrame, valid_states: Sequence[str] = VALID_STATES) -> DataFrame:
    """Drop null rows, then exact repeats, then rows whose state is not an
    allowed code (exact text, no trimming)."""
    nonnull = drop_null_rows(raw.select(*PETITION_COLUMNS))
    return nonnull.dropDuplicates(list(PETITION_COLUMNS)).where(F.col("state").isin(list(valid_states)))


def petition_groups(raw: DataFrame) -> DataFrame:
    """Distinct petition rows with their multiplicity ``copies`` and whether
    any column is null.  One shuffle serves cleaning counts and rejections."""
    return (
        raw.select(*PETITION_COLUMNS)
        .groupBy(*PETITION_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .withColumn("has_null", any_null())
    )


def rejected_petitions(raw: DataFrame, valid_states: Sequence[str] = VALID_STATES) -> DataFrame:
    """Every row that cleaning drops, with ``reason`` null, duplicate or
    bad_state.  Together with ``clean_petitions`` it covers the input."""
    nulls = raw.select(*PETITION_COLUMNS).where(any_null()).withColumn("reason", F.lit("null"))
    groups = petition_groups(raw).where(~F.col("has_null"))
    dup = (
        groups.where(F.col("copies") > 1)
        # In two steps, so no array grows with the number of copies beyond its root.
        .withColumn("_step", F.ceil(F.sqrt("copies")).cast("bigint"))
        .withColumn("_from", F.explode(F.sequence(F.lit(2).cast("bigint"), F.col("copies").cast("bigint"), F.col("_step"))))
        .withColumn("_copy", F.explode(F.sequence("_from", F.least(F.col("_from") + F.col("_step") - 1, F.col("copies").cast("bigint")))))
        .select(*PETITION_COLUMNS, F.lit("duplicate").alias("reason"))
    )
    bad = groups.where(~F.col("state").isin(list(valid_states))).select(
        *PETITION_COLUMNS, F.lit("bad_state").alias("reason")
    )
    return nulls.unionByName(dup).unionByName(bad)


def petition_totals(df: DataFrame) -> DataFrame:
    """Add total approvals, total denials and total applications (BIGINT);
    a null operand gives a null total."""
    ta = F.col("initial_approvals").cast("bigint") + F.col("continuing_approvals").cast("bigint")
    td = F.col("initial_denials").cast("bigint") + F.col("continuing_denials").cast("bigint")
    return df.withColumns({"total_approvals": ta, "total_denials": td, "total_applications": ta + td})


def _total_sums() -> list[Column]:
    ta = F.sum(F.col("initial_approvals").cast("bigint") + F.col("continuing_approvals").cast("bigint"))
    td = F.sum(F.col("initial_denials").cast("bigint") + F.col("continuing_denials").cast("bigint"))
    return [ta.alias("total_approvals"), td.alias("total_denials")]


def _with_applications(df: DataFrame) -> DataFrame:
    return df.withColumn("total_applications", F.col("total_approvals") + F.col("total_denials"))


def _rate(num: str, den: Column) -> Column:
    """num / den as DOUBLE, null when den is 0."""
    return F.try_divide(F.col(num).cast("double"), F.nullif(den, F.lit(0)).cast("double"))


def total_rate_by(clean: DataFrame, dimension: str, after_year: int = AFTER_YEAR) -> DataFrame:
    """Total approvals, denials, applications and rate per ``dimension`` for
    fiscal years after ``after_year``; largest totals first."""
    out = _with_applications(
        clean.where(F.col("fiscal_year") > after_year).groupBy(dimension).agg(*_total_sums())
    )
    out = out.withColumn("approval_rate", _rate("total_approvals", F.col("total_applications")))
    return out.orderBy(F.col("total_applications").desc(), F.col(dimension).asc())


def yearly_totals_by(clean: DataFrame, dimension: str) -> DataFrame:
    """Total approvals, denials and applications per fiscal year and
    ``dimension`` over all years; by year, then largest totals."""
    out = _with_applications(clean.groupBy("fiscal_year", dimension).agg(*_total_sums()))
    return out.orderBy(F.col("fiscal_year").asc(), F.col("total_applications").desc(), F.col(dimension).asc())


def approval_trend(clean: DataFrame, dimension: str, value, basis: str = "initial") -> DataFrame:
    """Yearly sums and rate for one employer, state or industry, newest
    year first.  ``basis`` is ``initial`` (initial counts) or ``total``
    (initial plus continuing)."""
    rows = clean.where(F.col(dimension) == F.lit(value))
    if basis == "initial":
        out = rows.groupBy("fiscal_year").agg(
            F.sum("initial_approvals").cast("bigint").alias("approvals"),
            F.sum("initial_denials").cast("bigint").alias("denials"),
        )
        out = out.withColumn("approval_rate", _rate("approvals", F.col("approvals") + F.col("denials")))
    elif basis == "total":
        out = _with_applications(rows.groupBy("fiscal_year").agg(*_total_sums()))
        out = out.withColumn("approval_rate", _rate("total_approvals", F.col("total_applications")))
    else:
        raise ValueError(f"basis must be 'initial' or 'total', not {basis!r}")
    return out.orderBy(F.col("fiscal_year").desc())


def _initial_rate_groups(clean: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    out = clean.groupBy(*keys).agg(
        F.sum("initial_approvals").cast("bigint").alias("approvals"),
        F.sum("initial_denials").cast("bigint").alias("denials"),
    )
    return out.withColumn("approval_rate", _rate("approvals", F.col("approvals") + F.col("denials")))


def rate_by_year_state_employer(clean: DataFrame, after_year: int = AFTER_YEAR) -> DataFrame:
    """Initial rate per fiscal year, state and raw employer after
    ``after_year``; undefined and zero rates give no row."""
    out = _initial_rate_groups(clean.where(F.col("fiscal_year") > after_year), ["fiscal_year", "state", "employer"])
    return out.where(F.col("approval_rate") > 0).select(
        "fiscal_year", "state", "employer", "approvals", "denials", "approval_rate"
    )


def rate_by_year_industry_employer(
    clean: DataFrame, after_year: int = AFTER_YEAR, min_approvals: int = 10
) -> DataFrame:
    """Initial rate per fiscal year, NAICS code and brand-merged report key,
    for groups with more than ``min_approvals`` approvals and a positive rate."""
    keyed = clean.where(F.col("fiscal_year") > after_year).withColumn(
        "employer", brand_key(report_key(F.col("employer")))
    )
    out = _initial_rate_groups(keyed, ["fiscal_year", "naics", "employer"])
    return out.where((F.col("approval_rate") > 0) & (F.col("approvals") > min_approvals)).select(
        "fiscal_year", "naics", "employer", "approvals", "denials", "approval_rate"
    )


def pivot_by_year(
    clean: DataFrame, key: str, key_expr: Column | None = None, years: Sequence[int] = PIVOT_YEARS
) -> DataFrame:
    """Initial approvals per key, one BIGINT column per fiscal year; a cell
    is null when the key has no row that year.

    The pivot is one grouped aggregation of conditional sums (a sum over no
    rows is null), so it needs a single shuffle with map-side combining and
    no job to discover the year values.
    """
    rows = clean if key_expr is None else clean.withColumn(key, key_expr)
    cells = [
        F.sum(F.when(F.col("fiscal_year") == y, F.col("initial_approvals"))).cast("bigint").alias(str(y))
        for y in years
    ]
    wide = rows.groupBy(key).agg(*cells)
    last = str(years[-1])
    return wide.orderBy(F.col(f"`{last}`").desc_nulls_last(), F.col(key).asc())


def pivot_row_total(
    pivot: DataFrame, key: str, years: Sequence[int] = PIVOT_YEARS, null_as_zero: bool = False
) -> DataFrame:
    """Add ``total`` over the year cells; by default one null cell makes the
    total null."""
    cells = [F.col(f"`{y}`") for y in years]
    if null_as_zero:
        cells = [F.coalesce(c, F.lit(0)) for c in cells]
    total = reduce(lambda a, b: a + b, cells)
    return pivot.withColumn("total", total.cast("bigint")).orderBy(
        F.col("total").desc_nulls_last(), F.col(key).asc()
    )


def employer_petition_sums(
    clean: DataFrame,
    key_fn: Callable[[Column], Column] = join_key,
    after_year: int = AFTER_YEAR,
) -> DataFrame:
    """Initial approvals and denials per normalized employer after
    ``after_year``, with their total, largest first."""
    keyed = clean.where(F.col("fiscal_year") > after_year).withColumn("employer", key_fn(F.col("employer")))
    out = keyed.groupBy("employer").agg(
        F.sum("initial_approvals").cast("bigint").alias("initial_approvals"),
        F.sum("initial_denials").cast("bigint").alias("initial_denials"),
    )
    return out.withColumn("total", F.col("initial_approvals") + F.col("initial_denials")).orderBy(
        F.col("total").desc(), F.col("employer").asc()
    )


def brand_join_key(col: Column) -> Column:
    """Join key, then brand merge: the petition side of the skill join."""
    return brand_key(join_key(col))


def search_employers(clean: DataFrame, text: str) -> DataFrame:
    """Rows whose report key contains ``text`` (matched in lower case), with
    the employer replaced by its report key; largest initial approvals first."""
    keyed = clean.withColumn("employer", report_key(F.col("employer")))
    return (
        keyed.where(F.col("employer").contains(text.lower()))
        .select(*PETITION_COLUMNS)
        .orderBy(F.col("initial_approvals").desc())
    )


def employer_names(df: DataFrame) -> DataFrame:
    """Distinct non-null raw employer names.  Name keys are computed on these
    rather than on every petition row."""
    return df.select("employer").where(F.col("employer").isNotNull()).distinct()


def name_variant_audit(clean: DataFrame, text: str) -> DataFrame:
    """Distinct (raw employer, canonical name) pairs whose brand-merged report
    key contains ``text``."""
    names = employer_names(clean).withColumn("canonical", brand_key(report_key(F.col("employer"))))
    return names.where(F.col("canonical").contains(text.lower())).select("employer", "canonical")


def top_employers_in_industry(clean: DataFrame, naics: int = 54, k: int = 20) -> DataFrame:
    """The ``k`` raw employers with the most initial approvals in one
    industry, ties by name, each beside its report key.

    ``orderBy(...).limit(k)`` plans as a top-k (TakeOrderedAndProject): each
    task keeps k rows, so no full sort happens; the rank window then runs
    over at most k rows.
    """
    sums = (
        clean.where(F.col("naics") == naics)
        .groupBy("employer")
        .agg(
            F.sum("initial_approvals").cast("bigint").alias("approvals"),
            F.sum("initial_denials").cast("bigint").alias("denials"),
        )
    )
    top = sums.orderBy(F.col("approvals").desc(), F.col("employer").asc()).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("approvals").desc(), F.col("employer").asc()))
    )
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        "employer",
        report_key(F.col("employer")).alias("report_key"),
        "approvals",
        "denials",
    ).orderBy("rank")


def name_variants(clean: DataFrame) -> DataFrame:
    """Distinct (brand key, raw employer) pairs of the keys that several raw
    spellings share, one row per spelling."""
    names = employer_names(clean).withColumn("brand_key", brand_key(report_key(F.col("employer"))))
    shared = names.groupBy("brand_key").count().where("count > 1").select("brand_key")
    return names.join(shared, "brand_key").select("brand_key", "employer")


def name_variants_top(clean: DataFrame) -> DataFrame:
    """Brand keys with at least two raw spellings, ranked by their number.

    Ranks come from the few distinct numbers of spellings, not from a sort of
    all keys in one task; keys with equally many share a rank.
    """
    names = employer_names(clean).select(brand_key(report_key(F.col("employer"))).alias("brand_key"))
    keys = names.groupBy("brand_key").agg(F.count(F.lit(1)).alias("spellings")).where("spellings > 1")
    before = Window.orderBy(F.col("spellings").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = keys.groupBy("spellings").agg(F.count(F.lit(1)).alias("n")).select(
        "spellings", (F.coalesce(F.sum("n").over(before), F.lit(0)) + 1).alias("rank")
    )
    return keys.join(ranks, "spellings").select("rank", "brand_key", "spellings").orderBy("rank")


def value_counts(raw: DataFrame, cols: Sequence[str] = ("fiscal_year", "employer", "naics", "state")) -> DataFrame:
    """Rows per distinct value of each column, values as text; null is a value of its own."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])
    return raw.select(F.inline(cells)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def near_matches(clean: DataFrame, min_length: int = 8) -> DataFrame:
    """Pairs of brand keys that one inserted, deleted or replaced character tells apart.

    Keys that differ in one character are equal once it is masked, and a key
    with one character more is equal to the other once that is deleted, so
    both kinds are equality joins and no key is compared with all others.
    """
    by_name = clean.where(F.col("employer").isNotNull()).groupBy("employer").agg(F.sum("initial_approvals").alias("approvals"))
    keys = (
        by_name.groupBy(brand_key(report_key(F.col("employer"))).alias("key"))
        .agg(F.sum("approvals").cast("bigint").alias("approvals"))
        .where(F.length("key") >= min_length)
    )
    at = keys.withColumn("at", F.explode(F.sequence(F.lit(1), F.length("key"))))
    head, tail = F.expr("substring(key, 1, at - 1)"), F.expr("substring(key, at + 1)")
    masked = at.select("key", "approvals", "at", F.concat(head, tail).alias("rest"))
    a, b = masked.alias("a"), masked.alias("b")
    replaced = a.join(b, ["at", "rest"]).where("a.key < b.key")
    replaced = replaced.select(F.col("a.key").alias("k"), F.col("a.approvals").alias("m"), F.col("b.key").alias("l"), F.col("b.approvals").alias("n"))
    longer = masked.select(F.col("key").alias("l"), F.col("approvals").alias("n"), F.col("rest").alias("k")).distinct()
    inserted = longer.join(keys.select(F.col("key").alias("k"), F.col("approvals").alias("m")), "k").select("k", "m", "l", "n")
    first = F.col("k") < F.col("l")
    return replaced.union(inserted).select(
        F.least("k", "l").alias("key_a"), F.greatest("k", "l").alias("key_b"),
        F.when(first, F.col("m")).otherwise(F.col("n")).alias("approvals_a"),
        F.when(first, F.col("n")).otherwise(F.col("m")).alias("approvals_b"),
    )


def rate_drivers(clean: DataFrame) -> DataFrame:
    """What moved the overall approval rate from one year to the next.

    For every industry, state and brand-merged employer, ``rate_effect`` is the
    part due to its own approval rate and ``mix_effect`` the part due to its
    share of all decisions.  Over the values of a dimension both add up to the
    change of the overall rate.
    """
    yearly = clean.groupBy("naics", "state", "employer", "fiscal_year").agg(
        F.sum("initial_approvals").alias("a"), F.sum(F.col("initial_approvals") + F.col("initial_denials")).alias("d")
    )
    values = {"naics": F.col("naics").cast("string"), "state": F.col("state"), "employer": brand_key(report_key(F.col("employer"))), "": F.lit("")}
    dimensions = F.array(*[F.struct(F.lit(k).alias("dimension"), v.alias("value")) for k, v in values.items()])
    sums = yearly.select(F.inline(dimensions), "fiscal_year", "a", "d").groupBy("dimension", "value", "fiscal_year").agg(F.sum("a").alias("a"), F.sum("d").alias("d"))
    # Each year's sums are the later side of that year and the earlier side of the next.
    sides = sums.select(
        "dimension", "value", F.explode(F.array(F.struct("fiscal_year", F.lit(1).alias("side")), F.struct((F.col("fiscal_year") + 1).alias("fiscal_year"), F.lit(0).alias("side")))).alias("at"), "a", "d"
    )
    parts = {f"{c}{side}": F.coalesce(F.sum(F.when(F.col("at.side") == side, F.col(c))), F.lit(0)).cast("double") for c in "ad" for side in (0, 1)}
    pairs = sides.groupBy("dimension", "value", F.col("at.fiscal_year").alias("fiscal_year")).agg(*[v.alias(k) for k, v in parts.items()])
    overall = pairs.where("dimension = '' and d0 > 0 and d1 > 0").select("fiscal_year", *[F.col(k).alias(f"all_{k}") for k in parts])
    compared = pairs.where("dimension != '' and d0 + d1 > 0").join(overall, "fiscal_year")
    rates = compared.selectExpr(
        "dimension", "value", "fiscal_year", "coalesce(try_divide(a0, d0), a1 / nullif(d1, 0)) as r0", "coalesce(try_divide(a1, d1), a0 / nullif(d0, 0)) as r1",
        "d0 / all_d0 as s0", "d1 / all_d1 as s1", "all_a0 / all_d0 + all_a1 / all_d1 as both",
    )
    return rates.selectExpr("dimension", "value", "fiscal_year", "(r1 - r0) * (s0 + s1) / 2 as rate_effect", "(s1 - s0) * (r0 + r1 - both) / 2 as mix_effect")
