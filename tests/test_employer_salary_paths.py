"""Employer groups, salary estimates and page paths against plain versions, on rows made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from datetime import datetime, timedelta, timezone
from itertools import combinations
from statistics import median

import pytest

from laborlens.operators import employer_groups as G
from laborlens.operators import salary_model as S
from laborlens.operators import wages as W
from laborlens.operators import weblog as WL
from laborlens.plans import wage_skills, wages


def one_slip(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_groups(keys: set[str]) -> set[tuple[str, str, int]]:
    group = {k: {k} for k in keys}
    for a, b in combinations([k for k in keys if len(k) >= 8], 2):
        if one_slip(a, b) and group[a] is not group[b]:
            group[a] |= group[b]
            for k in group[b]:
                group[k] = group[a]
    return {(k, min(g, key=str.encode), len(g)) for k, g in group.items()}


def test_employer_groups(spark):
    rng = random.Random(5)
    keys = {"halven arts", "halven  arts", "halven   arts", "ahlven arts", "halven arté", "short", "shorp", "aaaaaaa", "aaaaaaaa", "aaaaaaaaa", "😀" * 8, "😀" * 7 + "é"}
    keys |= {"".join(rng.choices("ab", k=rng.randint(7, 11))) for _ in range(60)} | {f"chained {'x' * n}" for n in range(1, 30)}
    df = spark.createDataFrame([(k,) for k in [*keys, "short", None]], "employer string")
    assert sorted(map(tuple, G.employer_groups(df).collect())) == sorted(plain_groups(keys))
    assert G.employer_groups(df.limit(0)).collect() == []


def test_employer_groups_cover_the_overview(spark, sf_tiny):
    found = {tuple(r) for r in wage_skills.employer_groups(spark, sf_tiny).collect()}
    assert found == plain_groups({r.employer for r in wage_skills.employer_overview(spark, sf_tiny).collect()})


def filings(spark, rows):
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "line_id long, title string, year int, salary long")


def estimated(df, year):
    found = S.estimate_salaries(df.where(f"year = {year}"), S.fit_salaries(S.salary_counts(df), year))
    return {r.line_id: (r.estimate, r.plain_guess) for r in found.collect()}


def test_salary_estimates_follow_growth(spark):
    rows = [(t, y, round(base * 1.1 ** (y - 2010)) + d) for t, base in (("a", 1000), ("b", 5000)) for y in range(2010, 2016) for d in (-9, 0, 9)]
    df = filings(spark, [*rows, ("new", 2015, None), ("a", None, 7), ("a", 2014, None)])
    found = estimated(df, 2015)
    assert len(found) == 7
    plain = median(s for t, y, s in rows if t == "a" and y < 2015)
    of_a = next(i for i, r in enumerate(rows) if r[:2] == ("a", 2015))
    assert found[of_a] == (pytest.approx(1000 * 1.1**5, rel=0.02), plain)
    # Salaries of the year itself have no influence.
    changed = filings(spark, [(t, y, 1 if y == 2015 else s) for t, y, s in rows] + [("new", 2015, 10**9), ("a", None, 7), ("a", 2014, None)])
    assert estimated(changed, 2015) == found


def test_salary_estimates_without_a_trend_are_the_plain_guess(spark):
    rows = [("a", 2010, 100), ("a", 2011, 300), ("a", 2012, 100), ("b", 2012, 50), ("a", 2013, 100), ("c", 2013, 9)]
    found = estimated(filings(spark, rows), 2013)
    assert found == {4: (100.0, 100.0), 5: (100.0, 100.0)}
    assert estimated(filings(spark, rows), 2010) == {}
    assert estimated(filings(spark, [("a", 2010, 100), ("a", 2011, None)]), 2011) == {1: (100.0, 100.0)}


def test_salary_errors(spark):
    df = spark.createDataFrame([(10, 12.0, 15.0), (20, 20.0, 15.0), (None, 1.0, 1.0)], "salary long, estimate double, plain_guess double")
    assert tuple(S.salary_errors(df).first()) == (2, 1.0, 5.0)
    assert tuple(S.salary_errors(df.limit(0)).first()) == (0, None, None)


def test_salary_estimates_beat_the_plain_guess(spark, sf_small):
    lines = W.titled_salaries(wages.wage_lines(spark, sf_small)).toPandas()
    last = lines[lines.year == lines.year.max()]
    earlier = lines[(lines.year < lines.year.max()) & lines.salary.notna()]
    guess = last.title.map(earlier.groupby("title").salary.median()).fillna(earlier.salary.median())
    found = wages.salary_estimates(spark, sf_small).toPandas().set_index("line_id")
    assert set(found.index) == set(last.line_id) and found.estimate.notna().all()
    error = (found.estimate - found.salary).abs().mean()
    report = wages.salary_estimate_errors(spark, sf_small).first()
    assert (report.mean_error, report.plain_error) == pytest.approx((error, (guess - last.salary).abs().mean()))
    assert report.mean_error <= report.plain_error


def log_lines(spark, requests):
    lines = [(i, "f", f'10.0.0.1 - {user} [15/Mar/2014:{time} +0000] {request} 200 1') for i, (user, time, request) in enumerate(requests)]
    return spark.createDataFrame(lines, "line_id long, file_name string, line string")


def test_visit_pages(spark):
    df = log_lines(spark, [
        ("7", "10:20:00", '"GET /b HTTP/1.0"'), ("7", "10:00:00", '"GET /a HTTP/1.0"'), ("7", "10:20:00", '"GET /a HTTP/1.0"'),
        ("7", "10:45:00", '"GET"'), ("7", "11:10:00", '"GET /c HTTP/1.0"'), ("7", "12:00:00", '"GET /d HTTP/1.0"'),
        ("-", "10:00:00", '"GET /a HTTP/1.0"'), ("-", "10:01:00", '"GET /a HTTP/1.0"'), ("8", "10:00:00", "-"), ("8", "10:01:00", '"GET /a HTTP/1.0"'),
    ])
    # A request without a page still holds a visit together; a repeated line counts once.
    again = df.where("line_id = 1").selectExpr("line_id + 100 as line_id", "file_name", "line")
    assert [r.pages for r in WL.visit_pages(df.union(again)).collect()] == [["/a", "/b", "/a", "/c"]]


def test_lines_of_one_user_time_and_page_count_each_unless_equal(spark):
    page = '"GET /a HTTP/1.0"'
    df = log_lines(spark, [("7", "10:00:00", page), ("7", "10:00:00", f"{page} 1"), ("8", "10:00:00", page)])
    again = df.selectExpr("cast(null as long) as line_id", "file_name", "line")
    assert [r.pages for r in WL.visit_pages(df.union(df).union(again)).collect()] == [["/a", "/a"]]


def test_visit_pages_run_across_midnight(spark):
    lines = [(i, "f", f'10.0.0.1 - 7 [{t} +0000] "GET /{i} HTTP/1.0" 200 1') for i, t in enumerate(["16/Mar/2014:00:10:00", "15/Mar/2014:23:50:00", "16/Mar/2014:00:40:01"])]
    df = spark.createDataFrame(lines, "line_id long, file_name string, line string")
    assert [r.pages for r in WL.visit_pages(df).collect()] == [["/1", "/0"]]


def plain_visit_pages(requests):
    visits, last = [], {}
    for user, at, page in sorted(requests):
        if user not in last or at > last[user] + timedelta(minutes=30):
            visits.append([])
        last[user] = at
        visits[-1].append(page)
    return sorted(v for v in visits if len(v) > 1)


def test_only_parts_that_can_make_a_path_are_merged_across_days(spark):
    rng = random.Random(11)
    start = datetime(2014, 3, 15, tzinfo=timezone.utc)
    times = [(user, start + timedelta(minutes=5 * rng.randrange(3 * 288))) for user in "123456" for _ in range(60)]
    # A visit of single pages goes on across two midnights; another ends a gap before one.
    times += [("7", start + timedelta(minutes=30 * n)) for n in range(40, 100)] + [("8", start + timedelta(hours=h)) for h in (23.5, 24, 36, 47.49, 48)]
    requests = [(user, at, f"/{i}") for i, (user, at) in enumerate(sorted(set(times)))]
    lines = [(i, "f", f'10.0.0.1 - {user} [{at:%d/%b/%Y:%H:%M:%S} +0000] "GET {page} HTTP/1.0" 200 1') for i, (user, at, page) in enumerate(requests)]
    found = WL.visit_pages(spark.createDataFrame(lines, "line_id long, file_name string, line string"))
    # Parts are left out below the exchange that brings the days of a user together.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(user_id#\d+, \d+\).*\n.*Project.*\n.*Filter", plan)
    assert sorted(r.pages for r in found.collect()) == plain_visit_pages(requests)


@pytest.mark.parametrize("one_in", [1000, 5])
def test_frequent_paths(spark, one_in):
    rng = random.Random(3)
    visits = [["A", "B", "A"], *(rng.choices("ABCDE", k=rng.randint(2, 7)) for _ in range(40))]
    counts = Counter(p for v in visits for p in {tuple(c) for n in range(2, len(v) + 1) for c in combinations(v, n)})
    least = max(2, -(-len(visits) // one_in))
    found = WL.frequent_paths(spark.createDataFrame([(v,) for v in visits], "pages array<string>"), one_in).collect()
    assert {(tuple(r.path), r.length, r.visits) for r in found} == {(p, len(p), n) for p, n in counts.items() if n >= least}
    assert len(found) == len({tuple(r.path) for r in found})


def test_frequent_paths_of_few_visits(spark):
    df = spark.createDataFrame([(["A", "B"],)], "pages array<string>")
    assert WL.frequent_paths(df).collect() == [] == WL.frequent_paths(df.limit(0)).collect()
