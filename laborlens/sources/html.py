"""Stored HTML pages as table sources.

Pages are rows of a table (``page_id``, ``url``, ``html``), so extraction is
a projection over that table: regex extraction of elements, tag stripping
and single-pass entity decoding, all Spark expressions that run inside
whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laborlens.functions.decode import html_text
from laborlens.functions.text import all_digits_to_long, bind, java_trim

_TH = r"(?is)<th(?:\s[^>]*)?>(.*?)</th\s*>"
_TR = r"(?is)<tr(?:\s[^>]*)?>(.*?)</tr\s*>"
_TD = r"(?is)<td(?:\s[^>]*)?>(.*?)</td\s*>"

_COMMENT = r"(?s)<!--.*?-->"
# Any opening or closing tag.
_TAG = r"</?[A-Za-z][A-Za-z0-9]*(?:[\s/][^>]*)?>"
# Elements that have no content and no closing tag.
VOID_ELEMENTS = ("area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr")

# Column labels of a salary-search results table, lowercased.
WAGE_PAGE_LABELS = (
    "employer", "job title", "base salary", "location", "submit date", "start date", "case status",
)


def latest_fetch(pages: DataFrame, url: str = "url", fetched_at: str = "fetched_at") -> DataFrame:
    """Keep one fetch per url, the latest (ties by the larger page_id)."""
    w = Window.partitionBy(url).orderBy(F.col(fetched_at).desc(), F.col("page_id").desc())
    return pages.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def cell_text(col: Column) -> Column:
    """Cell content with tags removed, entities decoded, commas deleted, trimmed."""
    return java_trim(F.replace(html_text(col), F.lit(","), F.lit("")))


def html_table(html: Column) -> Column:
    """A page's table: ``labels`` (header texts, trimmed and lowercased) and
    ``rows``, the cell texts of each data row."""
    labels = F.transform(F.regexp_extract_all(html, F.lit(_TH), 1), lambda t: F.lower(java_trim(html_text(t))))
    rows = F.filter(F.regexp_extract_all(html, F.lit(_TR), 1), lambda r: r.rlike(r"(?i)<td[\s>]"))
    cells = F.transform(rows, lambda r: F.transform(F.regexp_extract_all(r, F.lit(_TD), 1), cell_text))
    return F.struct(labels.alias("labels"), cells.alias("rows"))


def html_table_rows(pages: DataFrame, table: str = "table", keep: Sequence[str] = ("page_id",)) -> DataFrame:
    """One row per data row of each page's table, with its ``labels`` and
    ``cells``, plus ``keep`` columns.  Header-only pages give no rows."""
    return pages.select(*keep, F.col(f"{table}.labels").alias("labels"), F.posexplode(f"{table}.rows").alias("row_pos", "cells"))


def cell_by_label(label: str) -> Column:
    """The cell under a header label, null when the page lacks the label."""
    pos = F.array_position(F.col("labels"), F.lit(label))
    return F.get(F.col("cells"), (pos - 1).cast("int"))


def wage_page_filings(pages: DataFrame, date_format: str = "MM/dd/yyyy") -> DataFrame:
    """Typed filing rows from salary-search pages: salary as BIGINT when all
    digits, dates parsed (null when unparsable), state the last white-space
    token of the location, year and month of the submit date.

    Tables are read before the latest fetch of a url is chosen, so only cell
    texts are exchanged, not whole pages."""
    tables = pages.select("page_id", "url", "fetched_at", html_table(F.col("html")).alias("table"))
    rows = html_table_rows(latest_fetch(tables))
    location = cell_by_label("location")
    tokens = F.regexp_extract_all(location, F.lit(r"\S+"), 0)
    submit = F.try_to_date(cell_by_label("submit date"), date_format)
    out = rows.select(
        "page_id",
        cell_by_label("employer").alias("employer"),
        cell_by_label("job title").alias("job_title"),
        all_digits_to_long(cell_by_label("base salary")).alias("base_salary"),
        location.alias("location"),
        submit.alias("submit_date"),
        F.try_to_date(cell_by_label("start date"), date_format).alias("start_date"),
        cell_by_label("case status").alias("case_status"),
        F.get(tokens, F.size(tokens) - 1).alias("state"),
    )
    return out.withColumns(
        {"year": F.year("submit_date").cast("int"), "month": F.month("submit_date").cast("int")}
    )


def _element_text(html: Column, tag: str, attribute: str, value: str, child: str | None = None) -> Column:
    """Text of the first ``<tag>`` with an attribute as given, or of the first
    ``<child>`` directly inside it; null when there is none.

    The page behind the opening tag is cut at its tags.  One pass over them
    follows the depth and notes the pieces between which the text stands.
    """
    opening = rf"<(?i:{tag})\s(?:[^>]*?\s)?(?i:{attribute})\s*=\s*{value}[^>]*>"

    def inner(rest: Column) -> Column:
        pieces = F.split(rest, _TAG, -1)
        # Piece i follows tag i; piece 0 stands before the first tag.
        tags = F.regexp_extract_all(rest, F.lit(_TAG), 0)
        fields = {"i": F.lit(0), "depth": F.lit(0), "first": F.lit(0 if child is None else None).cast("int"), "last": F.lit(None).cast("int")}
        start = F.struct(*(v.alias(k) for k, v in fields.items()))

        def step(at: Column, found: Column) -> Column:
            name = F.lower(F.regexp_extract(found, "^</?([A-Za-z0-9]+)", 1))
            closing = found.startswith("</")
            void = name.isin(*VOID_ELEMENTS) | found.endswith("/>")
            depth = at["depth"] + F.when(void, 0).when(closing, -1).otherwise(1)
            i = at["i"] + 1
            first, ends = at["first"], closing & (depth < 0)
            if child is not None:
                opens = first.isNull() & (at["depth"] == 0) & (depth == 1) & (name == child)
                first = F.coalesce(first, F.when(opens, i))
                ends = closing & ~void & (depth <= F.when(at["first"].isNull(), -1).otherwise(0))
            moved = F.struct(i.alias("i"), depth.alias("depth"), first.alias("first"), F.when(ends, i - 1).alias("last"))
            return F.when(at["last"].isNotNull(), at).otherwise(moved)

        def text(end: Column) -> Column:
            last = F.coalesce(end["last"], F.size(tags))
            return F.array_join(F.slice(pieces, end["first"] + 1, F.greatest(last - end["first"] + 1, F.lit(0))), "")

        return bind(F.aggregate(tags, start, step), text)

    return html_text(bind(F.get(F.split(F.regexp_replace(html, _COMMENT, ""), opening, 2), 1), inner))


POSTING_TITLE_CLASS = "jobs-details-top-card__job-title-link"
POSTING_COMPANY_CLASS = "job-card-search__company-name-link"
POSTING_LOCATION_CLASS = "job-card-search__location"
POSTING_DETAILS_ID = "job-details"


def html_posting_fields(pages: DataFrame, html: str = "html") -> DataFrame:
    """Title, company, location and description of single job-view pages;
    a field whose element is missing is null."""
    h = F.col(html)

    def starting_with(prefix: str) -> str:
        return rf"[\"']{prefix}"

    return pages.select(
        "page_id",
        _element_text(h, "a", "class", starting_with(POSTING_TITLE_CLASS)).alias("title"),
        _element_text(h, "a", "class", starting_with(POSTING_COMPANY_CLASS)).alias("company"),
        _element_text(h, "span", "class", starting_with(POSTING_LOCATION_CLASS)).alias("location"),
        _element_text(h, r"\w+", "id", rf"[\"']?{POSTING_DETAILS_ID}(?=[\"'\s>])", child="span").alias("description"),
    )
