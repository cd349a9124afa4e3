"""Small text helpers shared by the parsing jobs.

All helpers return Spark column expressions; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's String.trim removes every character from U+0000 to U+0020 at both
# ends, while Spark's trim removes only spaces.  The rules below follow Java.
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def java_trim(col: Column) -> Column:
    """Trim characters U+0000..U+0020 from both ends."""
    return F.regexp_replace(col, _EDGE_CONTROL, "")


def split_keep_empty(col: Column, pattern: str) -> Column:
    """Split on a regex, keeping inner and trailing empty fields."""
    return F.split(col, pattern, -1)


def field_count(col: Column, sep: str | Column) -> Column:
    """Number of fields when splitting on a literal one-character separator,
    not counting trailing empty fields (an empty text has no fields).

    ``sep`` may be a Python string or a per-row column.
    """
    sep_col = F.lit(sep) if isinstance(sep, str) else sep
    stripped = F.rtrim(col, sep_col)
    return (
        F.when(col.isNull(), F.lit(None).cast("int"))
        .when(stripped == "", F.lit(0))
        .otherwise(F.size(F.split(stripped, literal_split_pattern(sep_col), -1)))
    )


def literal_split_pattern(sep: Column) -> Column:
    """Regex that matches one literal character.

    A backslash before a character that is not an ASCII letter or digit makes
    it literal in Java regex, and a letter or digit is already literal, so the
    result is at most two characters: Java's String.split then takes its
    fast path and compiles no pattern per row.
    """
    return F.when(sep.rlike("^[0-9A-Za-z]$"), sep).otherwise(F.concat(F.lit("\\"), sep))


def all_digits_to_long(col: Column) -> Column:
    """The text as BIGINT when it is one or more ASCII digits, else null."""
    return F.when(col.rlike(r"^[0-9]+\z"), col.try_cast("bigint"))


def bind(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    A CASE expression re-evaluates an input that appears in several of its
    branches; binding the input (a regex chain, say) to a variable first
    keeps it to one evaluation per row.
    """
    return F.get(F.transform(F.array(value), body), 0)


def matchable_key(key: Column, side: str, unique: Column | None = None) -> Column:
    """A join key on which empty or null keys can never match.

    An empty or null key becomes a value private to ``side`` (and to the
    row, through ``unique``), so such rows find no partner on the other
    side and do not pile up as one hot key.  The result is never null, so
    Spark adds no ``IS NOT NULL`` filter for the join; such a filter would
    be pushed below the projection and evaluate an expensive key (a regex
    chain) a second time.
    """
    tag = "\u0000" + side
    private = F.lit(tag) if unique is None else F.concat(F.lit(tag), unique.cast("string"))
    real = bind(key, lambda k: F.when(k != "", k))
    return F.coalesce(real, private, F.lit(tag))
