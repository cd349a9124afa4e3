"""Job-title roles and posting company names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from laborlens.functions.text import bind, java_trim

# Wage-filing titles: case-sensitive prefixes of the raw title, first match
# wins, anything else is NONE.
WAGE_TITLE_PREFIXES = (
    ("SOFTWARE", "SOFTWARE ENGINEER"),
    ("WEB DEVELOPER", "WEB DEVELOPER"),
    ("DATA ENGINEER", "DATA ENGINEER"),
    ("DATA SCIENTIST", "DATA SCIENTIST"),
    ("DATA ANALYST", "DATA ANALYST"),
)
WAGE_TITLE_OTHER = "NONE"

# Posting titles: substrings of the lowercased title, first match wins,
# anything else is None.
POSTING_TITLE_KEYWORDS = (
    ("software", "Software Engineer"),
    ("analy", "Data Analyst"),
    ("scientist", "Data Scientist"),
    ("developer", "Web Developer"),
    ("machine", "Machine Learning Engineer"),
)
POSTING_TITLE_OTHER = "None"

# Role alignment between the two vocabularies, applied after lowercasing.
ALIGNED_ROLES = {"machine learning engineer": "data engineer"}

# Literal substrings deleted from posting company names, in order.
COMPANY_DELETIONS = (",", "inc", "Inc")


def classify_wage_title(col: Column) -> Column:
    out = F.lit(WAGE_TITLE_OTHER)
    for prefix, role in reversed(WAGE_TITLE_PREFIXES):
        out = F.when(col.startswith(prefix), F.lit(role)).otherwise(out)
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(out)


def classify_posting_title(col: Column) -> Column:
    def pick(lowered: Column) -> Column:
        out = F.lit(POSTING_TITLE_OTHER)
        for keyword, role in reversed(POSTING_TITLE_KEYWORDS):
            out = F.when(lowered.contains(keyword), F.lit(role)).otherwise(out)
        return F.when(lowered.isNull(), F.lit(None).cast("string")).otherwise(out)

    return bind(F.lower(col), pick)


def align_title(col: Column) -> Column:
    def pick(lowered: Column) -> Column:
        out = lowered
        for source, target in ALIGNED_ROLES.items():
            out = F.when(lowered == source, F.lit(target)).otherwise(out)
        return out

    return bind(F.lower(col), pick)


def clean_posting_company(col: Column) -> Column:
    out = col
    for text in COMPANY_DELETIONS:
        out = F.replace(out, F.lit(text), F.lit(""))
    return java_trim(out)
