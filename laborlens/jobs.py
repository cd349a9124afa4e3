"""End-to-end jobs that write the reports and tables of each study.

Every job reads the input tables under ``root`` and writes below
``<output>/run=<run id>``: a new folder per run, so a later run supersedes
an earlier one without deleting it (``latest_run`` finds the newest).  Long
pipelines write their intermediate tables and read them back, which cuts
the lineage: a lost executor then recomputes from the written table, not
from the raw text.

Run one from the command line::

    python -m laborlens.jobs wage_rate_study --input /data/tables --output /data/out
"""

from __future__ import annotations

import argparse
import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from laborlens.functions.names import brand_key, join_key, report_key
from laborlens.operators import demand as D
from laborlens.operators import devices as DV
from laborlens.operators import models as M
from laborlens.operators import petitions as P
from laborlens.operators import postings as PO
from laborlens.operators import profiling as R
from laborlens.operators import salary_model as S
from laborlens.operators import wage_skills as WS
from laborlens.operators import wages as W
from laborlens.operators import weblog as WL
from laborlens.session import build_session
from laborlens.sources.files import scan_text, scan_tuple_text, split_cells, union_batches
from laborlens.sources.sinks import delimited_lines, sink_cells, sink_csv, sink_text, write_table
from laborlens.sources.html import wage_page_filings
from laborlens.sources.raw_files import load_lines, load_petitions, load_postings
from laborlens.sources.tables import (
    ACCOUNTS, DEVICE_STATUS, PETITIONS, POSTINGS, WAGE_LINES, WAGE_PAGES, WEBLOG, read_table, table_path,
)

# Posting text: cells of a line, and the header of every file.
CELL_SEPARATOR = "-+*-"
POSTING_HEADER = ("title", "company", "location", "job description")
PROFILE_LINE = StructType().add("company", "string").add("role", "string").add("mask", "long").add("degree_mask", "long")


def new_run_folder(output: str) -> str:
    stamp = datetime.datetime.now(datetime.UTC).strftime("%Y%m%dT%H%M%S")
    return f"{output.rstrip('/')}/run={stamp}-{uuid.uuid4().hex[:8]}"


def latest_run(spark: SparkSession, output: str) -> str:
    """The newest run folder under ``output``."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(output)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted(s.getPath().getName() for s in fs.listStatus(path) if s.getPath().getName().startswith("run="))
    if not names:
        raise FileNotFoundError(f"no run folder under {output}")
    return f"{output.rstrip('/')}/{names[-1]}"


def _stage(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write an intermediate table and continue from the written copy."""
    write_table(df, path, mode="errorifexists")
    return spark.read.parquet(path)


def petition_reports(spark: SparkSession, root: str, out: str) -> None:
    """Clean petitions (CSV) with quarantine and step counts, then the rate,
    trend and pivot reports, each as one CSV file."""
    raw = read_table(spark, root, PETITIONS)
    clean = _stage(spark, P.clean_petitions(raw), f"{out}/petitions_clean_table")
    write_table(P.rejected_petitions(raw), f"{out}/petitions_quarantine", mode="errorifexists")
    write_table(R.petition_profile(raw), f"{out}/petition_profile", mode="errorifexists")
    sink_csv(clean, f"{out}/petitions_clean")
    sink_csv(P.rate_by_year_state_employer(clean).orderBy(F.col("approvals").desc()), f"{out}/employer_state_year_rates")
    sink_csv(P.rate_by_year_industry_employer(clean).orderBy(F.col("approvals").desc()),
             f"{out}/rate_by_year_industry_employer", single_file=True)
    for dim, name in (("employer", "employer"), ("state", "state"), ("naics", "industry")):
        sink_csv(P.total_rate_by(clean, dim), f"{out}/total_rate_by_{name}", single_file=True)
    # The spellings behind every shared brand key, for review.
    write_table(P.name_variants(clean), f"{out}/petition_name_variants", mode="errorifexists")
    pivots = {
        "pivot_employer_year": P.pivot_by_year(clean, "employer", brand_key(report_key(F.col("employer")))),
        "pivot_state_year": P.pivot_by_year(clean, "state"),
        "pivot_industry_year": P.pivot_by_year(clean, "naics"),
    }
    for name, df in pivots.items():
        sink_csv(df, f"{out}/{name}", single_file=True)


def wage_rate_study(spark: SparkSession, root: str, out: str) -> DataFrame:
    """From raw wage lines and petitions to the per-year regression, writing
    the clean wage table, the clean rate table, the median table and the
    result table."""
    lines = read_table(spark, root, WAGE_LINES)
    wages = _stage(spark, W.clean_wages(lines), f"{out}/wage_filings_clean")
    write_table(W.rejected_wage_lines(lines), f"{out}/wage_lines_quarantine", mode="errorifexists")
    clean = _stage(spark, P.clean_petitions(read_table(spark, root, PETITIONS)), f"{out}/petitions_clean_table")
    rates = P.rate_by_year_state_employer(clean)
    sink_csv(rates.orderBy(F.col("approvals").desc()), f"{out}/employer_state_year_rates")
    rates_clean = _stage(spark, W.clean_rates(rates), f"{out}/rates_clean")
    medians = _stage(spark, W.median_wage(wages, exact=True), f"{out}/wage_medians_exact")
    sink_csv(W.median_wage(wages), f"{out}/wage_medians")
    result = W.regression_by_year(spark, W.drop_zero_rates(W.join_wage_rate(medians, rates_clean)))
    write_table(result, f"{out}/wage_rate_regression", mode="errorifexists")
    totals = P.total_rate_by(clean, "employer")
    attached = W.join_wage_employer_rate(wages, totals)
    sink_text(attached, f"{out}/wage_employer_rate_attach",
              cols=["line_id", "petition_employer", "employer_key", "base_salary", "total_approvals", "approval_rate"])
    return spark.read.parquet(f"{out}/wage_rate_regression")


def posting_reports(spark: SparkSession, root: str, out: str) -> None:
    """Decoded postings as ``-+*-`` text per source file, profiles as tuple
    lines, and the demand reports as CSV (one file per skill category)."""
    decoded = _stage(spark, PO.decode_postings(read_table(spark, root, POSTINGS)), f"{out}/postings_decoded")
    sink_cells(decoded.drop("posting_id"), f"{out}/postings_text", CELL_SEPARATOR, POSTING_HEADER, "file_name")
    profiles = _stage(spark, PO.posting_profiles(decoded), f"{out}/posting_profiles")
    sink_text(profiles, f"{out}/posting_language_profiles", cols=["company", "role", "language_mask", "degree_mask"],
              tuple_style=True)
    sink_text(profiles, f"{out}/posting_skill_profiles", cols=["company", "role", "skill_mask", "degree_mask"],
              tuple_style=True)
    clean = _stage(spark, P.clean_petitions(read_table(spark, root, PETITIONS)), f"{out}/petitions_clean_table")
    sums = P.employer_petition_sums(clean, join_key)
    brand_sums = P.employer_petition_sums(clean, P.brand_join_key)
    sink_csv(D.language_demand(sums, profiles), f"{out}/language_demand", single_file=True)
    sink_csv(D.category_demand(brand_sums, profiles), f"{out}/category_demand", single_file=True)
    # At most one row per skill, so one file per category is cheap.
    skill = D.skill_demand(brand_sums, profiles)
    sink_csv(skill.repartition("category"), f"{out}/skill_demand", partition_by=["category"])


def profiles_from_text(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Start from the posting text that ``posting_reports`` writes: reject
    lines with a wrong number of cells, write the profiles of each kind as
    tuple lines, and return them as read back from those lines."""
    lines = scan_text(spark, f"{root}/postings_text").select("value")
    cells, rejected = split_cells(lines, POSTING_HEADER, CELL_SEPARATOR)
    sink_text(rejected, f"{out}/postings_rejected")
    profiles = _stage(spark, PO.posting_profiles(cells.toDF(*PO.POSTING_TEXT_COLUMNS)), f"{out}/posting_profiles")
    read = []
    for kind in ("language", "skill"):
        sink_text(profiles, f"{out}/posting_{kind}_profiles", cols=["company", "role", f"{kind}_mask", "degree_mask"], tuple_style=True)
        fields = scan_tuple_text(spark, f"{out}/posting_{kind}_profiles", PROFILE_LINE)
        read.append(fields.select(F.lit(kind).alias("kind"), "*"))
    return union_batches(read)


def wage_skill_reports(spark: SparkSession, root: str, out: str) -> None:
    """Matched salary,mask text and the tag-salary pairs for visualization."""
    wages = W.clean_wages(read_table(spark, root, WAGE_LINES))
    profiles = PO.posting_profiles(PO.decode_postings(read_table(spark, root, POSTINGS)))
    joined = _stage(spark, WS.join_wage_skills(wages, profiles), f"{out}/wage_skill_join")
    sink_text(joined, f"{out}/wage_skill_text", cols=["salary", "language_mask", "skill_mask"])
    sink_csv(WS.label_wage_pairs(joined), f"{out}/language_wage_pairs")
    sink_csv(WS.category_wage_pairs(joined), f"{out}/category_wage_pairs")
    # One folder per category; pairs grow with the filings, so each folder
    # is written by many tasks rather than funnelled through one.
    sink_csv(WS.skill_wage_pairs(joined), f"{out}/skill_wage_pairs", partition_by=["category"])


def language_model(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Split the matched wages, fit the lasso on the train side, keep the
    model, and write its terms and its scores on the test side."""
    wages = W.clean_wages(read_table(spark, root, WAGE_LINES))
    profiles = PO.posting_profiles(PO.decode_postings(read_table(spark, root, POSTINGS)))
    features = WS.language_features(WS.join_wage_skills(wages, profiles)).where(F.col("salary").isNotNull())
    split = _stage(spark, M.train_test_split(features, WS.PAIR_KEYS), f"{out}/wage_skill_split")
    counts = _stage(spark, M.salary_counts(split), f"{out}/salary_counts")
    model = M.fit_lasso(counts.where(F.col("side") == "train"), weight="n")
    model.write().save(f"{out}/language_model")
    write_table(M.model_terms(spark, model), f"{out}/language_importance", mode="errorifexists")
    weights, intercept = M.model_weights(model)
    write_table(M.holdout_metrics(counts, weights, intercept), f"{out}/language_importance_holdout",
                mode="errorifexists")
    return spark.read.parquet(f"{out}/language_importance_holdout")


def wage_page_ingest(spark: SparkSession, root: str, out: str) -> None:
    """Filing rows of all stored search pages (every title and year) in one table."""
    sink_csv(wage_page_filings(read_table(spark, root, WAGE_PAGES)), f"{out}/wage_page_filings")


def log_reports(spark: SparkSession, root: str, out: str) -> None:
    """Clean device lines as text with a quarantine, and the web-log reports."""
    device_lines = read_table(spark, root, DEVICE_STATUS)
    sink_text(DV.clean_device_status(device_lines), f"{out}/device_status_clean",
              cols=["date", "manufacturer", "device_id", "latitude", "longitude"])
    write_table(DV.rejected_device_lines(device_lines), f"{out}/device_status_quarantine", mode="errorifexists")
    log = read_table(spark, root, WEBLOG)
    write_table(WL.rejected_weblog_lines(log), f"{out}/weblog_quarantine", mode="errorifexists")
    requests = WL.weblog_requests(log)
    per_user = _stage(spark, WL.requests_per_user(requests), f"{out}/requests_per_user")
    delimited_lines(WL.visit_frequency(per_user), cols=["label"]).write.text(f"{out}/visit_frequency")
    write_table(WL.account_ip_lists(requests, read_table(spark, root, ACCOUNTS)), f"{out}/account_ip_lists",
                mode="errorifexists")


def load_raw_files(spark: SparkSession, root: str, out: str) -> None:
    """Raw text and CSV files in ``<root>/<table>/`` as the input tables of the other jobs.

    The run folder can be given to them as their input.
    """
    loaders = {PETITIONS: load_petitions, POSTINGS: load_postings}
    for table in (PETITIONS, POSTINGS, WAGE_LINES, WEBLOG, ACCOUNTS, DEVICE_STATUS):
        write_table(loaders.get(table, load_lines)(spark, f"{root}/{table}"), table_path(out, table), mode="errorifexists")


def salary_forecast(spark: SparkSession, root: str, out: str) -> None:
    """Expected salaries of the latest year's filings, the model behind them and its mean error.

    The model can be read again and applied to later filings with ``estimate_salaries``.
    """
    filings = W.titled_salaries(read_table(spark, root, WAGE_LINES))
    counts = _stage(spark, S.salary_counts(filings), f"{out}/salary_counts")
    latest = filings.agg(F.max("year")).first()[0]
    model = _stage(spark, S.fit_salaries(counts, latest or 0), f"{out}/model")
    estimated = _stage(spark, S.estimate_salaries(filings.where(F.col("year") == latest), model), f"{out}/estimates")
    sink_csv(S.salary_errors(estimated), f"{out}/errors", single_file=True)


JOBS = {
    "load_raw_files": load_raw_files,
    "petition_reports": petition_reports,
    "wage_rate_study": wage_rate_study,
    "posting_reports": posting_reports,
    "profiles_from_text": profiles_from_text,
    "wage_skill_reports": wage_skill_reports,
    "language_model": language_model,
    "wage_page_ingest": wage_page_ingest,
    "log_reports": log_reports,
    "salary_forecast": salary_forecast,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run a laborlens job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--input", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", required=True, help="folder receiving run=<id> output folders")
    args = parser.parse_args(argv)
    spark = build_session(f"laborlens-{args.job}")
    out = new_run_folder(args.output)
    JOBS[args.job](spark, args.input, out)
    print(out)


if __name__ == "__main__":
    main()
