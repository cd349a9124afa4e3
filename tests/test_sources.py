"""Readers and writers: HTML pages, byte literals, entities, round trips."""

from __future__ import annotations

import datetime
import html
import os
import re
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from laborlens.functions.decode import decode_entities, html_text, unwrap_byte_literal
from laborlens.plans import wages
from laborlens.sources.files import  union_batches
from laborlens.sources.html import html_posting_fields, wage_page_filings

from helpers import column_values


def test_byte_literals(spark):
    # Made-up cells for the test; the last one is deliberately invalid UTF-8.
    cells = [
        "b'Data Analyst'",
        'b"Bachelor\'s degree"',
        "b'line\\nnext\\ttab \\\\x41 \\\\\\\\'",
        "b'it\\xe2\\x80\\x99s 100% + more'",
        "b''",
        "plain text",
        "b'bad \\xff byte'",
    ]
    got = column_values(spark, unwrap_byte_literal(F.col("s")), cells)
    assert got == [
        "Data Analyst",
        "Bachelor's degree",
        "line\nnext\ttab \\x41 \\\\",
        "it’s 100% + more",
        "",
        "plain text",
        "bad � byte",
    ]


def test_entities_single_pass(spark):
    got = column_values(
        spark,
        decode_entities(F.col("s")),
        ["a &amp; b", "&amp;lt;", "&#39;x&#x41;&#233;", "&lt;b&gt; &quot;q&quot;", "no entity", "&unknown; &", None],
    )
    assert got == ["a & b", "&lt;", "'xAé", '<b> "q"', "no entity", "&unknown; &", None]
    assert column_values(spark, html_text(F.col("s")), ["a<br>b <i>c</i> &amp;"]) == ["ab c &"]


def _expected_filings(pages):
    latest = {}
    for p in pages:
        cur = latest.get(p["url"])
        if cur is None or (p["fetched_at"], p["page_id"]) > (cur["fetched_at"], cur["page_id"]):
            latest[p["url"]] = p
    out = []
    for p in latest.values():
        h = p["html"]
        labels = [html.unescape(re.sub(r"<[^>]*>", "", t)).strip().lower() for t in re.findall(r"<th>(.*?)</th>", h, re.S)]
        for row in re.findall(r"<tr>(.*?)</tr>", h, re.S):
            if "<td" not in row:
                continue
            cells = [html.unescape(re.sub(r"<[^>]*>", "", c)).replace(",", "").strip()
                     for c in re.findall(r"<td>(.*?)</td>", row, re.S)]
            rec = dict(zip(labels, cells))

            def date(s):
                try:
                    return datetime.datetime.strptime(s, "%m/%d/%Y").date()
                except (TypeError, ValueError):
                    return None

            sub = date(rec.get("submit date"))
            loc = rec.get("location")
            out.append((
                p["page_id"], rec.get("employer"), rec.get("job title"),
                int(rec["base salary"]) if rec.get("base salary", "").isdigit() else None,
                loc, sub, date(rec.get("start date")), rec.get("case status"),
                loc.split()[-1] if loc and loc.split() else None,
                sub.year if sub else None, sub.month if sub else None,
            ))
    return Counter(out)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_wage_pages_ingest(spark, data_root, sf):
    root = os.path.join(data_root, sf)
    pages = pq.read_table(os.path.join(root, "wage_pages.parquet")).to_pylist()
    got = Counter(tuple(r) for r in wages.wage_pages_ingest(spark, root).collect())
    assert got == _expected_filings(pages)
    assert sum(got.values()) > 0


def test_posting_page_fields(spark):
    # A made-up job page for the test.
    page = (
        '<div><h2><a class="jobs-details-top-card__job-title-link t-24" href="/x">Data &amp; AI Lead</a></h2>'
        '<span class="job-card-search__location a">Ostervale, TX</span>'
        '<div id="job-details" class="box"><span>Line one.<br>\nUse &lt;SQL&gt; &#39;daily&#39;</span></div></div>'
    )
    df = spark.createDataFrame([(1, page)], "page_id BIGINT, html STRING")
    r = html_posting_fields(df).first()
    assert r.title == "Data & AI Lead"
    assert r.company is None
    assert r.location == "Ostervale, TX"
    assert r.description == "Line one.\nUse <SQL> 'daily'"


def test_posting_description_with_nested_elements(spark):
    # Made-up fragments for the test.
    pages = {
        '<div id="job-details"><span>one <span>two</span> three</span> four</div>': "one two three",
        '<div id="job-details"><h2>About</h2><span class="x">text</span></div>': "text",
        '<div id="job-details"><p>none</p></div><span>other</span>': None,
        '<p>no details</p>': None,
        '<div id="job-details"><p><span>no</span></p><span>yes</span></div>': "yes",
        '<div id="job-details"><div>x</div><br><img src="a"><span>a<br/>b<i>c</i>&amp;</span><span>d</span></div>': "abc&",
        "<DIV CLASS='x' ID='job-details'><!-- <b> --><SPAN>Loud</SPAN></DIV>": "Loud",
        '<div id="job-details"><span></span></div>': "",
        '<div id="job-details"><span>cut off': "cut off",
    }
    df = spark.createDataFrame(list(enumerate(pages)), "page_id BIGINT, html STRING")
    assert [r.description for r in html_posting_fields(df).orderBy("page_id").collect()] == list(pages.values())
    other = '<a data-class="jobs-details-top-card__job-title-link">x</a><a class="jobs-details-top-card__job-title-link">y</a>'
    assert html_posting_fields(spark.createDataFrame([(1, other)], "page_id BIGINT, html STRING")).first().title == "y"
    nested = '<SPAN class="job-card-search__location x">Oster<span>vale</span>, TX</SPAN> more'
    assert html_posting_fields(spark.createDataFrame([(1, nested)], "page_id BIGINT, html STRING")).first().location == "Ostervale, TX"


def test_wage_pages_in_upper_case_and_fetched_again(spark):
    # Made-up salary tables for the test.
    table = "<TABLE><TR><TH>Employer</TH><TH> Base Salary </TH></TR><TR CLASS='r'><TD>{}</TD><TD><A>105,000</A></TD></TR></TABLE>"
    rows = [(1, "u", datetime.datetime(2020, 4, 1), table.format("Old")), (2, "u", datetime.datetime(2020, 4, 2), table.format("New"))]
    pages = spark.createDataFrame(rows, "page_id BIGINT, url STRING, fetched_at TIMESTAMP_NTZ, html STRING")
    found = wage_page_filings(pages).collect()
    assert [(r.page_id, r.employer, r.base_salary, r.state) for r in found] == [(2, "New", 105000, None)]


def test_character_references(spark):
    texts = ["&#00000065;", "&#x0000041;", "&#55296;", "&#99999999999;", "&eacute;&euro;", "&unknown; &amp;lt;"]
    want = ["A", "A", "\ufffd", "\ufffd", "\u00e9\u20ac", "&unknown; &lt;"]
    assert column_values(spark, decode_entities(F.col("s")), texts) == want


def test_union_batches_keeps_duplicates(spark):
    a = spark.createDataFrame([(1,), (1,)], "x INT")
    assert union_batches([a, a, a]).count() == 6
