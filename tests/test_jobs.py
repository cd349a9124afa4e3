"""Every end-to-end job runs on the smallest tables and writes its outputs."""

from __future__ import annotations

import os
import tempfile

import pytest

from laborlens import jobs


def test_wage_rate_study_matches_query(spark, sf_tiny):
    from laborlens.plans import wages

    out = jobs.new_run_folder(tempfile.mkdtemp(prefix="laborlens-test-job-"))
    result = jobs.wage_rate_study(spark, sf_tiny, out)
    want = wages.wage_rate_regression(spark, sf_tiny)
    assert sorted(map(tuple, result.collect())) == sorted(map(tuple, want.collect()))


def test_single_file_reports(spark, sf_tiny):
    out = jobs.new_run_folder(tempfile.mkdtemp(prefix="laborlens-test-job-"))
    jobs.petition_reports(spark, sf_tiny, out)
    for name in ("total_rate_by_employer", "pivot_employer_year", "rate_by_year_industry_employer"):
        assert len([f for f in os.listdir(os.path.join(out, name)) if f.endswith(".csv")]) == 1


def test_language_model_job_keeps_the_model(spark, sf_small):
    from pyspark.ml.regression import LinearRegressionModel

    from laborlens.plans import wage_skills

    out = jobs.new_run_folder(tempfile.mkdtemp(prefix="laborlens-test-job-"))
    metrics = jobs.language_model(spark, sf_small, out).first()
    model = LinearRegressionModel.load(os.path.join(out, "language_model"))
    assert model.coefficients.size == 9
    want = wage_skills.language_importance_holdout(spark, sf_small).first()
    assert (metrics.train_rows, metrics.test_rows) == (want.train_rows, want.test_rows)
    assert metrics.test_mse == pytest.approx(want.test_mse, rel=1e-6)


def test_raw_files_give_the_same_tables(spark, tmp_path):
    # Files made up for the test: headers, an empty line, quotes, a comma and a line break in a cell.
    header = ",employer,job title,base salary,location,submit date,start date,case status,state,year,month"
    files = {
        "wage_lines/data analyst 2015.csv": f"{header}\n0,Alden,ANALYST,10,A CA,x,y,CERTIFIED,CA,2015,1\n\n",
        "wage_lines/b.csv": f"{header}\r\n0,Borel,ANALYST,20,A CA,x,y,DENIED,CA,2016,1\r\n",
        "weblog/2014-03-01.log": "10.0.0.1 - 7 [x]\n",
        "accounts/a.txt": "7,x\n",
        "device_status/d.txt": "short\n",
        "petitions/2015.csv": 'Fiscal Year,Employer,Initial Approvals,Initial Denials,Continuing Approvals,Continuing Denials,NAICS,State\n2015,"Alden, ""A"" \\ Co ",1,2,3,4,54,CA\n2015,"",1,,3,4,54,\n',
        "petitions/2016.csv": "Fiscal Year,Employer,Initial Approvals,Initial Denials,Continuing Approvals,Continuing Denials,NAICS,State\n2016,Borel,1,2,3,4,54,Ca\n",
        "postings/swe.csv": 'title,company,location,job description\nb\'SWE\',b\'Alden\',,"b\'a, b\\n\'"\n',
    }
    for name, text in files.items():
        (tmp_path / "raw" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "raw" / name).write_bytes(text.encode())
    out = str(tmp_path / "tables")
    jobs.load_raw_files(spark, str(tmp_path / "raw"), out)
    lines = spark.read.parquet(f"{out}/wage_lines.parquet").orderBy("line_id").collect()
    assert len({r.line_id for r in lines}) == 5
    first = [r.line for r in lines if r.file_name == "data analyst 2015.csv"]
    assert first == files["wage_lines/data analyst 2015.csv"].split("\n")[:3]
    assert {tuple(r) for r in spark.read.parquet(f"{out}/petitions.parquet").collect()} == {
        (2015, 'Alden, "A" \\ Co ', 1, 2, 3, 4, 54, "CA"), (2015, "", 1, None, 3, 4, 54, None), (2016, "Borel", 1, 2, 3, 4, 54, "Ca")}
    assert tuple(spark.read.parquet(f"{out}/postings.parquet").first())[1:] == ("swe.csv", "b'SWE'", "b'Alden'", "", "b'a, b\\n'")
    from laborlens.plans import wages

    assert {r.base_salary for r in wages.wage_filings_clean(spark, out).collect()} == {10, 20}


def test_posting_text_has_one_header_per_source_file(spark, sf_tiny):
    out = jobs.new_run_folder(tempfile.mkdtemp(prefix="laborlens-test-job-"))
    jobs.posting_reports(spark, sf_tiny, out)
    folders = [d for d in os.listdir(f"{out}/postings_text") if d.startswith("file_name=")]
    assert folders
    for folder in folders:
        assert len([f for f in os.listdir(f"{out}/postings_text/{folder}") if f.endswith(".txt")]) == 1


def test_profiles_start_from_the_written_posting_text(spark, sf_small):
    out = jobs.new_run_folder(tempfile.mkdtemp(prefix="laborlens-test-job-"))
    jobs.posting_reports(spark, sf_small, out)
    # A line made up for the test, with a cell too few.
    os.makedirs(f"{out}/postings_text/file_name=x")
    with open(f"{out}/postings_text/file_name=x/part-0.txt", "w") as f:
        f.write("-+*-".join(jobs.POSTING_HEADER) + "\nSWE-+*-Alden-+*-Here\n")
    found = jobs.profiles_from_text(spark, out, f"{out}/again")
    want = spark.read.parquet(f"{out}/posting_profiles").selectExpr("company", "role", "language_mask", "skill_mask", "degree_mask").collect()
    expected = [(k, r.company, r.role, r[f"{k}_mask"], r.degree_mask) for r in want for k in ("language", "skill")]
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert [r.value for r in spark.read.text(f"{out}/again/postings_rejected").collect()] == ["SWE-+*-Alden-+*-Here"]


def test_salary_model_serves_later_filings(spark, sf_small):
    from laborlens.operators.salary_model import estimate_salaries

    out = jobs.new_run_folder(tempfile.mkdtemp(prefix="laborlens-test-job-"))
    jobs.salary_forecast(spark, sf_small, out)
    model, estimates = spark.read.parquet(f"{out}/model"), spark.read.parquet(f"{out}/estimates")
    later = spark.createDataFrame([(1, "A TITLE MADE UP FOR THE TEST"), (2, estimates.first().title)], "line_id long, title string")
    found = {r.line_id: r.estimate for r in estimate_salaries(later, model).collect()}
    assert found == {1: model.where("any_title").first().estimate, 2: estimates.first().estimate}
    errors = spark.read.option("header", True).csv(f"{out}/errors").first()
    assert float(errors.mean_error) <= float(errors.plain_error)
