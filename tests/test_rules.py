"""Hand-traced cases of the text rules: employer keys, brands, titles, tags."""

import pytest
from pyspark.sql import functions as F

from laborlens.functions.names import brand_key, join_key, report_key, wage_key
from laborlens.functions.tags import (
    DEGREES,
    LANGUAGES,
    SKILLS,
    decode_categories,
    decode_labels,
    mask_features,
    tag_mask,
)
from laborlens.functions.text import field_count, java_trim
from laborlens.functions.titles import (
    align_title,
    classify_posting_title,
    classify_wage_title,
    clean_posting_company,
)

from helpers import column_values

NAME_CASES = [
    # raw, join key, report key, wage key
    ("ACCENTURE LLP", "accenture", "accenture", "accenture l"),
    ("MICROSOFT CORPORATION", "microsoft", "microsoft", "micro"),
    ("AMAZON.COM SERVICES INC", "amazoncom", "amazon", "amazoncom"),
    ("TATA CONSULTANCY SVCS LTD", "tata", "tata", "tata consultancy svcs"),
    ("COGNIZANT TECH SOLNS US CORP", "cognizant", "cognizant", "cognizant tech solnscorp"),
    ("TECH MAHINDRA AMERICAS INC", "mahindra", "mahindra", "tech mahindra"),
    ("Lincoln Labs", "loln", "loln", "loln"),
    ("ACME INCORPORATED", "acme", "acme", "acme"),
    ("ACME INCORPORATION", "acme orporation", "acme orporation", "acme orporation"),
    ("DATA SYSTEMS INC", "", "", ""),
]


@pytest.mark.parametrize("fn,idx", [(join_key, 1), (report_key, 2), (wage_key, 3)])
def test_name_keys(spark, fn, idx):
    got = column_values(spark, fn(F.col("s")), [c[0] for c in NAME_CASES])
    assert got == [c[idx] for c in NAME_CASES]


def test_name_keys_pass_nulls_and_ignore_case(spark):
    got = column_values(spark, join_key(F.col("s")), [None, "accenture llp", "Accenture LLP"])
    assert got == [None, "accenture", "accenture"]


def test_inner_spaces_are_kept(spark):
    assert column_values(spark, report_key(F.col("s")), ["LARSEN & TOUBRO INFOTECH LIMITED"]) == ["larsen  toubro"]


def test_brand_key(spark):
    got = column_values(spark, brand_key(F.col("s")), ["amazonia", "ibm india", "google adobe", "adobe google", None])
    assert got == ["amazon", "ibm india", "google", "google", None]
    twice = column_values(spark, brand_key(brand_key(F.col("s"))), ["amazonia", "ibm india"])
    assert twice == ["amazon", "ibm india"]


def test_wage_titles(spark):
    got = column_values(
        spark,
        classify_wage_title(F.col("s")),
        ["SOFTWARE TESTER", "SENIOR SOFTWARE ENGINEER", "DATA SCIENTIST II", " DATA ANALYST", "data analyst",
         "WEB DEVELOPER 2", "DATA ENGINEER"],
    )
    assert got == ["SOFTWARE ENGINEER", "NONE", "DATA SCIENTIST", "NONE", "NONE", "WEB DEVELOPER", "DATA ENGINEER"]


def test_posting_titles(spark):
    got = column_values(
        spark,
        classify_posting_title(F.col("s")),
        ["Machine Learning Scientist", "Software Analyst", "Data Engineer", "Senior Data Analyst",
         "Front End Developer", "MACHINE learning engineer"],
    )
    assert got == ["Data Scientist", "Software Engineer", "None", "Data Analyst", "Web Developer",
                   "Machine Learning Engineer"]


def test_align_titles(spark):
    got = column_values(spark, align_title(F.col("s")), ["Machine Learning Engineer", "NONE", "None", "DATA ANALYST"])
    assert got == ["data engineer", "none", "none", "data analyst"]


def test_posting_companies(spark):
    got = column_values(spark, clean_posting_company(F.col("s")), ["Acme, Inc.", "ACME INC", "Vincora Labs Inc", "  a\tb \t"])
    # "inc" is deleted anywhere, also inside a word: Vincora loses it too.
    assert got == ["Acme .", "ACME INC", "Vora Labs", "a\tb"]


LANGUAGE_CASES = [
    ("C/C++ and Python", 7),
    ("JavaScript", 16),
    ("Java, JavaScript", 24),
    ("scalable NoSQL", 320),
    ("Golang", 32),
    ("We use Go daily", 0),
    ("c", 0),
    ("we use Go", 0),
    ("we use Go ", 32),
    ("we use Go \n", 32),
    ("c and more", 1),
    ("know c", 1),
    ("C# and SQL", 384),
    ("line one\nc\nline three", 1),
]


def test_language_mask(spark):
    got = column_values(spark, tag_mask(F.col("s"), LANGUAGES), [c[0] for c in LANGUAGE_CASES])
    assert got == [c[1] for c in LANGUAGE_CASES]


SKILL_CASES = [
    ("AWS, Spark, k8s", 545),
    ("labor laws", 1),
    ("React", 0),
    ("Hive", 16384),
    ("HBase", 262144),
    ("Google  Cloud and GCP", 4),
    ("node.js and nodejs, express.js", (1 << 23) | (1 << 24)),
    ("React Native apps", 1 << 27),
    ("ASP.NET", 1 << 19),
    ("PyTorch, TensorFlow and MXNet", (1 << 28) | (1 << 29) | (1 << 30)),
]


def test_skill_mask(spark):
    got = column_values(spark, tag_mask(F.col("s"), SKILLS), [c[0] for c in SKILL_CASES])
    assert got == [c[1] for c in SKILL_CASES]


DEGREE_CASES = [
    ("BS/MS or Ph.D", 7),
    ("MS Excel", 2),
    ("jobs here", 0),
    ("Bachelor's degree", 1),
    ("a master’s degree", 2),
    ("requires a b.s.", 1),
    ("M.Eng preferred", 2),
    ("bs", 0),
    ("PhD", 4),
]


def test_degree_mask(spark):
    got = column_values(spark, tag_mask(F.col("s"), DEGREES), [c[0] for c in DEGREE_CASES])
    assert got == [c[1] for c in DEGREE_CASES]


def test_mask_null_passes_through(spark):
    assert column_values(spark, tag_mask(F.col("s"), SKILLS), [None]) == [None]


def test_decode_categories(spark):
    got = column_values(spark, decode_categories(F.col("m")), [7, 545, 0], "m BIGINT")
    assert got == [["Cloud Computing"], ["Cloud Computing", "Big Data", "DevOp"], []]


def test_decode_labels(spark):
    got = column_values(spark, decode_labels(F.col("m"), LANGUAGES), [7, 0, 256], "m BIGINT")
    assert got == [["C", "C++", "Python"], [], ["SQL"]]
    skills = column_values(spark, decode_labels(F.col("m"), SKILLS), [(1 << 30) | 1], "m BIGINT")
    assert skills == [["AWS", "MXNet"]]


def test_mask_features(spark):
    got = column_values(spark, mask_features(F.col("m")), [6], "m BIGINT")
    assert got == [[0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 1.0, 1.0, 0.0]]


def test_field_count(spark):
    got = column_values(spark, field_count(F.col("s"), ","), ["a,b,,", "", ",,,", "a,,b", "a", None])
    assert got == [2, 0, 0, 3, 1, None]


def test_java_trim(spark):
    assert column_values(spark, java_trim(F.col("s")), ["\t a b \n", "\x00x\x1f"]) == ["a b", "x"]


def test_parentheses_are_deleted_across_line_breaks(spark):
    name = "Alden (first\nsecond) Works (x)"
    for key in (join_key, report_key, wage_key):
        assert column_values(spark, key(F.col("s")), [name]) == ["alden"]
