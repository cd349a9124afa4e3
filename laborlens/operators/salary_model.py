"""Expected salaries of filings, learned from those of earlier years.

The model is one median per raw job title, of salaries brought to the level of
the year to estimate.  Filings are reduced to counts per title, year and salary
first; fitting, validation and medians work on these counts alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def salary_counts(filings: DataFrame) -> DataFrame:
    """Filings per ``title``, ``year`` and ``salary``, where year and salary are known."""
    known = filings.where(F.col("year").isNotNull() & F.col("salary").isNotNull())
    return known.groupBy("title", "year", "salary").agg(F.count(F.lit(1)).alias("n"))


def yearly_growth(counts: DataFrame) -> float:
    """Yearly change of the logarithm of the median salary, each year weighted by its filings."""
    x, y = F.col("year").cast("double"), F.ln(F.greatest(F.percentile("salary", F.lit(0.5), F.col("n")), F.lit(1.0)))
    years = counts.groupBy("year").agg(y.alias("y"), F.sum("n").cast("double").alias("w")).withColumn("x", x)
    mean = years.agg(*[(F.sum(F.col("w") * F.col(c)) / F.sum("w")).alias(c) for c in "xy"]).first()
    if mean["x"] is None:
        return 0.0
    dx, dy = F.col("x") - mean["x"], F.col("y") - mean["y"]
    return years.agg(F.try_divide(F.sum(F.col("w") * dx * dy), F.sum(F.col("w") * dx * dx))).first()[0] or 0.0


def title_medians(counts: DataFrame, year: int, growth: float) -> DataFrame:
    """The model: ``estimate`` for filings of ``year`` per title, from earlier years.

    ``plain_guess`` is the median without growth.  The row with ``any_title``
    serves titles that are new.
    """
    raised = F.round(F.col("salary") * F.exp(F.lit(growth) * (F.lit(year) - F.col("year"))))
    medians = {"estimate": raised, "plain_guess": F.col("salary")}
    return counts.where(F.col("year") < year).rollup("title").agg(
        (F.grouping("title") == 1).alias("any_title"), *[F.percentile(v, F.lit(0.5), F.col("n")).alias(k) for k, v in medians.items()]
    )


def fit_salaries(counts: DataFrame, year: int) -> DataFrame:
    """The model for filings of ``year``.

    Growth is used if it would have brought the estimates of the last year
    before closer to its salaries; otherwise estimates are the plain guess.
    """
    earlier = counts.where(F.col("year") < year)
    last = earlier.agg(F.max("year")).first()[0]
    growth = 0.0
    if last is not None:
        trial = title_medians(earlier, last, yearly_growth(earlier.where(F.col("year") < last)))
        errors = salary_errors(estimate_salaries(earlier.where(F.col("year") == last), trial), weight="n").first()
        if errors["filings"] and errors["mean_error"] < errors["plain_error"]:
            growth = yearly_growth(earlier)
    return title_medians(earlier, year, growth)


def estimate_salaries(filings: DataFrame, model: DataFrame) -> DataFrame:
    """Filings with ``estimate`` and ``plain_guess``; none if the model is empty."""
    values = ["estimate", "plain_guess"]
    rest = model.where("any_title").select(*values).first()
    if rest is None:
        return filings.where(F.lit(False)).withColumns({c: F.lit(0.0) for c in values})
    known = filings.join(model.where("not any_title").select("title", *values), "title", "left")
    return known.withColumns({c: F.coalesce(F.col(c), F.lit(rest[c])) for c in values})


def salary_errors(estimated: DataFrame, weight: str | None = None) -> DataFrame:
    """Filings with a salary, and the mean distance of estimate and plain guess from it."""
    n = F.when(F.col("salary").isNotNull(), F.lit(1) if weight is None else F.col(weight))
    means = {"mean_error": "estimate", "plain_error": "plain_guess"}
    return estimated.agg(
        F.coalesce(F.sum(n), F.lit(0)).alias("filings"),
        *[F.try_divide(F.sum(F.abs(F.col(c) - F.col("salary")) * n), F.sum(n)).alias(k) for k, c in means.items()],
    )
