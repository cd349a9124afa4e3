"""Review and comparison queries on small rows made up for the tests."""

from __future__ import annotations

import os
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from laborlens.functions.tags import LANGUAGES, SKILLS, decode_labels, tag_mask
from laborlens.operators import devices as DV
from laborlens.operators import petitions as P
from laborlens.operators import postings as PO
from laborlens.operators import wages as W
from laborlens.operators import weblog as WL
from laborlens.plans import logs, petitions, wage_skills, wages

PETITION = "fiscal_year int, employer string, initial_approvals int, initial_denials int, continuing_approvals int, continuing_denials int, naics int, state string"


def petition_rows(spark, names):
    return spark.createDataFrame([(2015, n, i + 1, 0, 0, 0, 54, "CA") for i, n in enumerate(names)], PETITION)


def rows(df):
    return {tuple(r) for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_yearly_stage_counts_add_up(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    total = dict(map(tuple, wages.wage_rate_stage_counts(spark, root).collect()))
    sums, by_year = {}, {}
    for year, stage, n in wages.wage_rate_stage_counts_by_year(spark, root).collect():
        sums[stage] = sums.get(stage, 0) + n
        by_year.setdefault(year, {})[stage] = n
    assert {s: sums[s] for s in total} == total
    assert all(s["raw_wage_lines"] == s["clean_wages"] + s["rejected_wage_lines"] for s in by_year.values())
    assert all(len(s) == 14 for s in by_year.values())


def test_name_variants_share_ranks(spark):
    df = petition_rows(spark, ["Alden", "ALDEN", "alden ", "Borel", "BOREL", "Corin", "CORIN", "Single", "Dunes", None])
    assert rows(P.name_variants_top(df)) == {(1, "alden", 3), (2, "borel", 2), (2, "corin", 2)}
    assert P.name_variants(df).count() == 7


def test_value_counts_keep_nulls_apart_from_empty_text(spark):
    df = petition_rows(spark, ["a", "a", "", None])
    assert {r for r in rows(P.value_counts(df)) if r[0] == "employer"} == {("employer", "a", 2), ("employer", "", 1), ("employer", None, 1)}


def test_near_matches(spark):
    names = ["halven arts", "halven  arts", "xalven arts", "halven art", "ahlven arts", "halven arté", "short", "shorp", "aaaaaaaa", "aaaaaaaaa"]
    got = {(a, b) for a, b, *_ in P.near_matches(petition_rows(spark, names)).collect()}

    def near(a, b):
        a, b = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    want = {tuple(sorted(p)) for p in combinations([n for n in names if len(n) >= 8], 2) if near(*p)}
    assert got == want
    sums = {(r.key_a, r.key_b): (r.approvals_a, r.approvals_b) for r in P.near_matches(petition_rows(spark, names)).collect()}
    assert sums["halven  arts", "halven arts"] == (2, 1)


def test_user_visits(spark):
    times = ["15/Mar/2014:23:50:00 +0100", "16/Mar/2014:00:20:00 +0100", "16/Mar/2014:00:50:01 +0100", "31/Feb/2014:10:00:00 +0100", "x"]
    lines = [f'10.0.0.1 - {u} [{t}] "GET / HTTP/1.0" 200 1' for u in ("7", "-") for t in times] + ["10.0.0.1 - 7"]
    df = spark.createDataFrame([(i, "f", x) for i, x in enumerate(lines + lines[:1])], "line_id long, file_name string, line string")
    found = WL.user_visits(df).selectExpr("user_id", "unix_timestamp(visit_end) - unix_timestamp(visit_start)", "requests")
    assert rows(found) == {("7", 1800, 3), ("7", 0, 1)}


def test_label_pairs(spark):
    texts = ["python and spark"] * 3 + ["python"] + ["spark"] * 2 + ["nothing"] * 4
    df = spark.createDataFrame([(i, "f", f"t{i}", "c", "l", t) for i, t in enumerate(texts)] + [(99, "g", "t0", "c", "l", texts[0])],
                               "posting_id long, file_name string, title string, company string, location string, description string")
    assert {r for r in rows(PO.label_pairs(df)) if r[:2] == ("Python", "Spark")} == {("Python", "Spark", 3, 1.5)}
    labels = [t.label for t in (*LANGUAGES, *SKILLS)]
    assert len(set(labels)) == len(labels)


def test_regression_within_groups(spark):
    data = [(2015, "CA", 1, 1.0), (2015, "CA", 2, 2.0), (2015, "CA", 3, 2.0), (2016, "NY", 2, 4.0), (2016, "NY", 4, 5.0)]
    df = spark.createDataFrame(data, "year int, state string, salary_median long, approval_rate double")
    assert tuple(W.regression_within(df).first()) == pytest.approx((5, 2, 0.5, 0.1443375673, 0.8571428571, 0.0741799002))
    assert tuple(W.regression_within(df.limit(0)).first()) == (0, 0, None, None, None, None)
    assert tuple(W.regression_within(df.limit(2)).first())[:3] == (2, 1, 1.0)


def test_role_wage_trends(spark):
    data = [("SWE", "CA", 2015, s) for s in (1, 2, 3, 10)] + [("SWE", "CA", 2016, 3), ("SWE", "CA", 2018, 9), ("SWE", "CA", None, 5), ("SWE", "CA", 2019, None)]
    df = spark.createDataFrame(data, "job_title string, state string, year int, base_salary long")
    assert {tuple(r)[2:] for r in W.role_wage_trends(df).collect()} == {
        (2015, 4, 1, 2, 3, None), (2016, 1, 3, 3, 3, 0.5), (2018, 1, 9, 9, 9, None), (None, 1, 5, 5, 5, None), (2019, 1, None, None, None, None)}


def test_skill_premiums(spark):
    from laborlens.operators import wage_skills as WS

    bit = 1 << next(t.bit for t in LANGUAGES if t.label == "Python")
    joined = spark.createDataFrame([(1, 110, bit, 0), (2, 130, bit, 0), (3, 100, 0, 0), (4, 500, bit, 0), (5, None, 0, 0)],
                                   "line_id long, salary long, language_mask long, skill_mask long")
    cells = spark.createDataFrame([(i, "SWE", None if i < 4 else "NY", 2015) for i in range(1, 6)], "line_id long, job_title string, state string, year int")
    assert rows(WS.skill_premiums(joined.join(cells, "line_id"))) == {("Python", 1, 2, 20.0)}


def test_employer_overview_keeps_every_source(spark, sf_tiny):
    found = wage_skills.employer_overview(spark, sf_tiny).collect()
    assert len({r.employer for r in found}) == len(found)
    filings = [r for r in wages.wage_filings_clean(spark, sf_tiny).collect()]
    approvals = petitions.employer_petition_sums(spark, sf_tiny).where("employer != ''").groupBy().sum("initial_approvals").first()[0]
    assert sum(r.initial_approvals or 0 for r in found) == approvals
    assert 0 < sum(r.filings or 0 for r in found) <= len(filings)


def squared_distances(points, centres):
    return sum(n * min((a - x) ** 2 + (b - y) ** 2 for x, y, _ in centres) for a, b, n in points)


def test_location_clusters_are_near_the_best_arrangement(spark, sf_small):
    import numpy as np

    clean = logs.device_status_clean(spark, sf_small)
    points = [tuple(r) for r in DV.reported_points(clean).collect()]
    found = [tuple(r) for r in DV.location_clusters(clean).collect()]
    assert len(found) == 5 and sum(n for *_, n in found) == sum(n for *_, n in points)
    at, weight = np.array([p[:2] for p in points]), np.array([p[2] for p in points], float)
    nearest = ((at[:, None] - np.array([c[:2] for c in found])) ** 2).sum(axis=2).argmin(axis=1)
    for i, centre in enumerate(found):
        assert np.allclose(np.average(at[nearest == i], axis=0, weights=weight[nearest == i]), centre[:2], atol=0.01)
    rng, best = np.random.default_rng(1), np.inf
    for _ in range(60):
        centres = at[rng.choice(len(at), 5, replace=False)]
        for _ in range(60):
            own = ((at[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.array([np.average(at[own == i], axis=0, weights=weight[own == i]) if (own == i).any() else at[rng.integers(len(at))] for i in range(5)])
        best = min(best, squared_distances(points, [(*c, 0) for c in centres]))
    assert squared_distances(points, found) <= 1.05 * best


def test_few_positions_are_their_own_centres(spark):
    # Positions made up for the test: a repeat, unknown, out of range, not a plain decimal.
    texts = [("1.5", "-2"), ("1.50", "-2.0"), ("0", "3"), ("0", "0.0"), ("91", "1"), ("1e1", "1"), ("", "1"), (None, "1")]
    clean = spark.createDataFrame(texts, "latitude string, longitude string")
    assert rows(DV.location_clusters(clean)) == {(1.5, -2.0, 2), (0.0, 3.0, 1)}
    assert rows(DV.location_clusters(clean.limit(0))) == set()


def test_latest_rate_never_looks_ahead(spark):
    petitions = spark.createDataFrame(
        [(2013, "ALDEN INC", 3, 1, 0, 0, 54, "CA"), (2013, "Alden", 0, 0, 0, 0, 54, "TX"), (2016, "ALDEN", 0, 5, 0, 0, 54, "CA"), (2015, "ALDEN", 0, 0, 9, 9, 54, "CA"), (2010, "INC", 1, 1, 0, 0, 54, "CA")], PETITION
    )
    filings = spark.createDataFrame([(1, "alden", 2012), (2, "alden", 2015), (3, "alden", 2016), (4, "alden", 2030), (5, "alden", None), (6, "", 2015)], "line_id long, employer string, year int")
    found = {r.line_id: (r.rate_year, r.approvals, r.denials, r.approval_rate) for r in W.latest_rate(filings, petitions).collect()}
    none = (None,) * 4
    assert found == {1: none, 2: (2013, 3, 1, 0.75), 3: (2016, 0, 5, 0.0), 4: (2016, 0, 5, 0.0), 5: none, 6: none}


def test_frequent_label_sets_equal_counting_all_subsets(spark):
    # Postings made up for the test.
    texts = ["Python and SQL", "Python, SQL, Java", "Java", "Python AWS SQL", "nothing", "AWS docker", "Python", "SQL"]
    decoded = spark.createDataFrame([("t", "c", f"l{i}", t) for i, t in enumerate(texts)] + [("t", "c", "l0", texts[0])], "title string, company string, location string, description string")
    labels = decoded.distinct().select(F.concat(decode_labels(tag_mask(F.col("description"), LANGUAGES), LANGUAGES), decode_labels(tag_mask(F.col("description"), SKILLS), SKILLS)))
    counts = Counter(s for (found,) in labels.collect() for k in range(1, len(found) + 1) for s in combinations(found, k))
    for percent, least in ((1, 2), (25, 2), (26, 3), (38, 4)):
        sets = PO.frequent_label_sets(decoded, percent=percent).collect()
        assert {(tuple(r.skills), r.size, r.postings, r.share) for r in sets} == {(s, len(s), n, n / 8) for s, n in counts.items() if n >= least}
    assert PO.frequent_label_sets(decoded.limit(0)).count() == 0


def test_period_users_from_day_sketches(spark):
    # Users made up for the test: 40 new ones a day, every other one comes back after 8 days.
    days = [(f"2014-03-{d:02d}", f"u{u}") for d in (1, 2, 9, 28) for u in range(40 * d, 40 * d + 40)] + [("2014-03-09", f"u{u}") for u in range(40, 80, 2)] + [("2014-03-05", "-")]
    requests = spark.createDataFrame(days * 2, "day string, user_id string").withColumn("day", F.to_date("day"))
    # Late lines have a sketch of their own.
    late = requests.where("pmod(hash(user_id), 3) = 0")
    stored = WL.day_sketches(requests.where("pmod(hash(user_id), 3) != 0")).union(WL.day_sketches(late))
    found = {str(r.day): (r.users_1, r.users_7, r.users_30) for r in WL.period_users(stored).collect()}
    exact = {"2014-03-01": (40, 40, 40), "2014-03-02": (40, 80, 80), "2014-03-09": (60, 60, 120), "2014-03-28": (40, 40, 160)}
    assert found.keys() == exact.keys()
    for day, numbers in exact.items():
        assert all(abs(a - b) <= max(1, 0.05 * b) for a, b in zip(found[day], numbers)), (day, found[day])


def test_rate_drivers_add_up_to_the_change(spark, sf_small):
    clean = petitions.petitions_clean(spark, sf_small)
    overall = {r.fiscal_year: r.rate for r in clean.groupBy("fiscal_year").agg((F.sum("initial_approvals") / F.sum(F.col("initial_approvals") + F.col("initial_denials"))).alias("rate")).collect()}
    sums = P.rate_drivers(clean).groupBy("dimension", "fiscal_year").agg(F.sum(F.col("rate_effect") + F.col("mix_effect")).alias("change")).collect()
    assert {(r.dimension, r.fiscal_year) for r in sums} == {(d, y) for d in ("naics", "state", "employer") for y in overall if y - 1 in overall}
    for r in sums:
        assert r.change == pytest.approx(overall[r.fiscal_year] - overall[r.fiscal_year - 1], abs=1e-9)


def test_rate_drivers_of_two_states(spark):
    # Made up: CA keeps its rate and loses share, TX is new; 2018 has no year before it.
    data = [(2015, "A", 8, 2, 0, 0, 54, "CA"), (2016, "A", 8, 2, 0, 0, 54, "CA"), (2016, "B", 3, 7, 0, 0, 54, "TX"), (2018, "B", 3, 7, 0, 0, 54, "TX")]
    found = {(r.value, r.fiscal_year): (r.rate_effect, r.mix_effect) for r in P.rate_drivers(spark.createDataFrame(data, PETITION)).where("dimension = 'state'").collect()}
    assert found.keys() == {("CA", 2016), ("TX", 2016)}
    assert found["CA", 2016] == pytest.approx((0, -0.5 * (1.6 - 1.35) / 2))
    assert found["TX", 2016] == pytest.approx((0, 0.5 * (0.6 - 1.35) / 2))


def test_distinctive_words(spark):
    # Postings made up for the test: a word in 10 of 20 postings of one role and in 10 of 80 others.
    texts = [("data scientist", f"C++ is n{i} {'Spark spark' if i < 10 else ''}") for i in range(20)] + [("web", f"c++ is n{i} {'SPARK' if i < 30 else ''}") for i in range(20, 100)]
    decoded = spark.createDataFrame([(t, "c", "l", d) for t, d in texts] * 2, "title string, company string, location string, description string")
    (found,) = PO.distinctive_words(decoded, 5).collect()
    assert tuple(found)[1:4] == ("spark", 10, 10) and found.score == pytest.approx(12.0713717)
    assert PO.distinctive_words(decoded.limit(0)).count() == 0


def test_slope_intervals_cover_the_spread_between_employers(spark):
    import numpy as np

    # Made up: 60 employers with ten equal rows each, so the interval is that of 60 points.
    rng = np.random.default_rng(8)
    salary = rng.integers(50_000, 150_000, 60)
    rate = 0.2 + 4e-6 * salary + 0.1 * rng.standard_normal(60)
    data = [(2015, f"e{i}", int(s), float(r)) for i, (s, r) in enumerate(zip(salary, rate)) for _ in range(10)]
    data += [(2016, f"e{i}", 70_000, 0.5 + i / 100) for i in range(40)] + [(2017, f"e{i}", 70_000 + i, 0.5) for i in range(29)]
    pairs = spark.createDataFrame(data, "year int, employer string, salary_median long, approval_rate double")
    found = {r.year: r for r in W.slope_intervals(pairs).collect()}
    weights = rng.poisson(1, (20_000, 60)).astype(float)
    total = weights.sum(axis=1)
    slopes = (weights @ (salary * rate) - (weights @ salary) * (weights @ rate) / total) / (weights @ (salary.astype(float) ** 2) - (weights @ salary) ** 2 / total)
    low, high = np.quantile(slopes, (0.025, 0.975))
    r = found[2015]
    assert (r.n, r.employers) == (600, 60) and r.slope == pytest.approx(np.polyfit(salary, rate, 1)[0])
    assert abs(r.lower - low) < 0.15 * (high - low) and abs(r.upper - high) < 0.15 * (high - low)
    assert (found[2016].slope, found[2016].lower, found[2017].upper) == (None, None, None) and found[2017].slope == pytest.approx(0)
    again = {r.year: r for r in W.slope_intervals(pairs.repartition(7)).collect()}
    assert again[2015].lower == pytest.approx(r.lower)
