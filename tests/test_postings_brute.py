"""Posting, demand and wage-skill queries against brute-force Python."""

from __future__ import annotations

import os
import statistics
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

import brute
from laborlens.plans import petitions, postings, wage_skills, wages


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def decoded(root):
    rows = pq.read_table(os.path.join(root, "postings.parquet")).to_pylist()
    return [{**r, **{c: brute.decode_cell(r[c]) for c in ("title", "company", "location", "description")}} for r in rows]


@pytest.fixture(scope="module")
def profiles(decoded):
    out = {}
    for r in decoded:
        key = (brute.clean_company(r["company"]), brute.posting_role(r["title"]))
        lm, sm, dm, n = out.get(key, (0, 0, 0, 0))
        d = r["description"]
        out[key] = (lm | brute.language_mask(d), sm | brute.skill_mask(d), dm | brute.degree_mask(d), n + 1)
    return out


def test_decode_posting_cells(spark, root, decoded):
    got = {r.posting_id: r.asDict() for r in postings.decode_posting_cells(spark, root).collect()}
    assert got == {r["posting_id"]: r for r in decoded}


def test_tags(spark, root, decoded):
    want = {r["posting_id"]: (brute.language_mask(r["description"]), brute.skill_mask(r["description"]),
                              brute.degree_mask(r["description"])) for r in decoded}
    lang = {r[0]: r[1] for r in postings.tag_languages(spark, root).collect()}
    skill = {r[0]: r[1] for r in postings.tag_skills(spark, root).collect()}
    deg = {r[0]: r[1] for r in postings.tag_degrees(spark, root).collect()}
    assert {k: (lang[k], skill[k], deg[k]) for k in want} == want
    # Some descriptions carry no skill at all.
    assert any(v[1] == 0 for v in want.values())


def test_profiles(spark, root, profiles):
    got = {(r.company, r.role): (r.language_mask, r.skill_mask, r.degree_mask, r.n_postings)
           for r in postings.posting_profiles(spark, root).collect()}
    assert got == profiles
    lp = postings.posting_language_profiles(spark, root).collect()
    assert {(r.company, r.role): r.language_mask for r in lp} == {k: v[0] for k, v in profiles.items()}


def test_labels_and_categories(spark, root, profiles):
    labels = {(r.company, r.role): (r.skills, r.languages) for r in postings.decode_skill_labels(spark, root).collect()}
    for k, (lm, sm, _, _) in profiles.items():
        assert labels[k] == ([brute.SKILL_LABELS[b] for b in brute.set_bits(sm, 31)],
                             [brute.LANGUAGE_LABELS[b] for b in brute.set_bits(lm, 9)])
    cats = {(r.company, r.role): r.categories for r in postings.decode_skill_categories(spark, root).collect()}
    assert cats == {k: brute.categories(v[1]) for k, v in profiles.items()}


def _sums(spark, root, fn):
    return {r.employer: r.initial_approvals for r in fn(spark, root).collect()}


def _demand(sums, profiles, labels_of, once=False):
    total = defaultdict(int)
    seen = set()
    for (company, _role), masks in profiles.items():
        key = brute.join_key(company)
        if key == "" or key not in sums:
            continue
        for label in labels_of(masks):
            if once:
                if (key, label) in seen:
                    continue
                seen.add((key, label))
            total[label] += sums[key]
    return {k: v / 8 for k, v in total.items()}


def test_language_demand(spark, root, profiles):
    sums = _sums(spark, root, petitions.employer_petition_sums)

    def labels(m):
        return [brute.LANGUAGE_LABELS[b] for b in brute.set_bits(m[0], 9)]

    got = {r.language: r.approvals_per_year for r in postings.language_demand(spark, root).collect()}
    assert got == pytest.approx(_demand(sums, profiles, labels))
    once = {r.language: r.approvals_per_year for r in postings.language_demand_once_per_employer(spark, root).collect()}
    assert once == pytest.approx(_demand(sums, profiles, labels, once=True))
    assert all(once[k] <= got[k] for k in once)


def test_category_and_skill_demand(spark, root, profiles):
    sums = _sums(spark, root, petitions.employer_petition_sums_brands)
    got = {r.category: r.approvals_per_year for r in postings.category_demand(spark, root).collect()}
    assert got == pytest.approx(_demand(sums, profiles, lambda m: brute.categories(m[1])))

    def skills(m):
        out = []
        for name, bits in brute.SKILL_CATEGORY_BITS:
            out += [(name, brute.SKILL_LABELS[b]) for b in bits if m[1] >> b & 1]
        return out

    got = {(r.category, r.skill): r.approvals_per_year for r in postings.skill_demand(spark, root).collect()}
    assert got == pytest.approx(_demand(sums, profiles, skills))


@pytest.fixture(scope="module")
def matched(spark, root, profiles):
    clean = wages.wage_filings_clean(spark, root).collect()
    by_key = defaultdict(list)
    for (company, role), masks in profiles.items():
        k = brute.join_key(company)
        if k:
            by_key[(k, brute.align(role))].append((company, role, masks))
    out = []
    for w in clean:
        if w.employer is None:
            continue
        for company, role, masks in by_key.get((brute.join_key(w.employer), brute.align(w.job_title)), []):
            out.append((w.line_id, company, role, w.base_salary, masks[0], masks[1]))
    return out


def test_wage_skill_join(spark, root, matched):
    got = Counter(tuple(r) for r in wage_skills.wage_skill_join(spark, root).collect())
    assert got == Counter(matched)
    assert matched, "the join should match some filings"


def test_pairs_and_stats(spark, root, matched):
    lang_pairs = Counter((m[0], m[1], m[2], brute.LANGUAGE_LABELS[b], m[3]) for m in matched for b in brute.set_bits(m[4], 9))
    assert Counter(tuple(r) for r in wage_skills.language_wage_pairs(spark, root).collect()) == lang_pairs
    cat_pairs = Counter((m[0], m[1], m[2], c, m[3]) for m in matched for c in brute.categories(m[5]))
    assert Counter(tuple(r) for r in wage_skills.category_wage_pairs(spark, root).collect()) == cat_pairs

    by_lang = defaultdict(list)
    for p in lang_pairs.elements():
        by_lang[p[3]].append(p[4])
    got = {r.language: r for r in wage_skills.wage_stats_by_language(spark, root).collect()}
    assert set(got) == set(by_lang)
    for lang, sal in by_lang.items():
        vals = [s for s in sal if s is not None]
        r = got[lang]
        assert r.filings == len(sal)
        assert r.distinct_salaries == len(set(vals))
        assert r.median_salary == pytest.approx(statistics.median(vals)) if vals else r.median_salary is None
        assert r.mean_salary == pytest.approx(statistics.fmean(vals)) if vals else r.mean_salary is None


def test_features_and_split(spark, root, matched):
    feats = {(r.line_id, r.company, r.role): r.features for r in wage_skills.language_mask_features(spark, root).collect()}
    for m in matched:
        assert feats[(m[0], m[1], m[2])] == [float(m[4] >> b & 1) for b in range(8, -1, -1)]
    split = wage_skills.wage_skill_split(spark, root).collect()
    n = len(split)
    test_share = sum(r.side == "test" for r in split) / n
    assert abs(test_share - 0.2) <= 3 * (0.16 / n) ** 0.5
    again = {(r.line_id, r.company, r.role): r.side for r in wage_skills.wage_skill_split(spark, root).collect()}
    assert again == {(r.line_id, r.company, r.role): r.side for r in split}


def test_very_large_salaries_have_a_mean(spark):
    from laborlens.operators.wage_skills import wage_stats_by_language

    rows = spark.createDataFrame([(1, 5 * 10**18), (1, 5 * 10**18), (1, None)], "language_mask BIGINT, salary BIGINT")
    row = wage_stats_by_language(rows).first()
    assert (row.filings, row.distinct_salaries, row.mean_salary) == (3, 1, 5e18)
