"""Decoding of scraped text: Python byte literals and HTML fragments.

Both decoders are plain Spark expressions.  Byte literals are turned into
percent-encoded UTF-8 and decoded by ``try_url_decode``; HTML entities are
decoded in one left-to-right pass by splitting the text on the entity pattern
and zipping the pieces with the decoded characters.
"""

from __future__ import annotations

from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

from laborlens.functions.text import bind

# A cell written as b'...' or b"..." (the quote that opens it closes it).
_BYTE_LITERAL = r"(?s)^b(['\"])(.*)\1\z"

# Two-character escapes of a bytes repr and the percent-encoded byte each
# stands for.  "\\" is handled first, so every backslash left afterwards
# starts an escape.
_SIMPLE_ESCAPES = (
    ("\\n", "%0A"),
    ("\\t", "%09"),
    ("\\r", "%0D"),
    ("\\'", "%27"),
    ('\\"', "%22"),
)


def unwrap_byte_literal(col: Column) -> Column:
    """Decode a Python byte-literal cell to text.

    ``b'...'`` and ``b"..."`` lose exactly that wrapper; ``\\n``, ``\\t``,
    ``\\r``, ``\\\\``, ``\\'``, ``\\"`` and ``\\xHH`` become bytes, and the
    bytes are read as UTF-8 (invalid sequences become U+FFFD).  A cell not in
    that form is returned unchanged.
    """
    inner = F.regexp_replace(col, _BYTE_LITERAL, "$2")
    # Protect the characters that URL decoding would otherwise interpret.
    enc = F.replace(inner, F.lit("%"), F.lit("%25"))
    enc = F.replace(enc, F.lit("+"), F.lit("%2B"))
    # A doubled backslash is one escaped backslash; a left-to-right scan of
    # non-overlapping pairs tokenizes escapes correctly.
    enc = F.regexp_replace(enc, r"\\\\", "%5C")
    enc = F.regexp_replace(enc, r"\\x([0-9a-fA-F]{2})", "%$1")
    for escape, byte in _SIMPLE_ESCAPES:
        enc = F.replace(enc, F.lit(escape), F.lit(byte))
    decoded = F.try_url_decode(enc)
    return F.when(col.rlike(_BYTE_LITERAL), decoded).otherwise(col)


# Named entities: those of HTML 4 and the apostrophe.
NAMED_ENTITIES = {name: chr(code) for name, code in name2codepoint.items()} | {"apos": "'"}
_ENTITY = r"&(#[0-9]+|#[xX][0-9a-fA-F]+|[A-Za-z][A-Za-z0-9]*);"


def _hex_byte(value: Column) -> Column:
    return F.lpad(F.hex(value), 2, "0")


def code_point_to_text(cp: Column) -> Column:
    """The character of a Unicode code point, via its UTF-8 bytes; U+FFFD
    for zero, surrogates and numbers beyond the last code point."""

    def cont(shift: int) -> Column:
        return _hex_byte(F.lit(0x80).bitwiseOR(F.shiftright(cp, shift).bitwiseAND(0x3F)))

    utf8 = (
        F.when((cp < 1) | cp.between(0xD800, 0xDFFF), F.lit("EFBFBD"))
        .when(cp < 0x80, _hex_byte(cp))
        .when(cp < 0x800, F.concat(_hex_byte(F.lit(0xC0).bitwiseOR(F.shiftright(cp, 6))), cont(0)))
        .when(
            cp < 0x10000,
            F.concat(_hex_byte(F.lit(0xE0).bitwiseOR(F.shiftright(cp, 12))), cont(6), cont(0)),
        )
        .when(
            cp <= 0x10FFFF,
            F.concat(_hex_byte(F.lit(0xF0).bitwiseOR(F.shiftright(cp, 18))), cont(12), cont(6), cont(0)),
        )
    )
    return F.coalesce(F.decode(F.unhex(utf8), "UTF-8"), F.lit("\ufffd"))


def _entity_text(name: Column) -> Column:
    """The character of an entity; an unknown name stays as it was written."""
    hexadecimal = name.rlike("^#[xX]")
    digits = F.regexp_replace(name, "^#[xX]?0*", "")
    code = F.when(hexadecimal, F.conv(digits, 16, 10)).otherwise(digits).try_cast("bigint")
    # No code point has more digits than eight.
    numeric = F.when(F.length(digits) <= 8, code_point_to_text(code)).otherwise(F.lit("\ufffd"))
    known = F.create_map(*(F.lit(x) for pair in NAMED_ENTITIES.items() for x in pair))
    named = F.coalesce(F.try_element_at(known, name), F.concat(F.lit("&"), name, F.lit(";")))
    return F.when(name.startswith("#"), numeric).otherwise(named)


def decode_entities(col: Column) -> Column:
    """Decode named and numeric entities in a single pass, so ``&amp;lt;``
    becomes ``&lt;``."""

    def decode(text: Column) -> Column:
        pieces = F.split(text, _ENTITY, -1)
        names = F.regexp_extract_all(text, F.lit(_ENTITY), 1)
        texts = F.transform(names, _entity_text)
        joined = F.array_join(
            F.zip_with(pieces, texts, lambda p, t: F.concat(F.coalesce(p, F.lit("")), F.coalesce(t, F.lit("")))),
            "",
        )
        return F.when(text.contains("&"), joined).otherwise(text)

    return bind(col, decode)


def strip_tags(col: Column) -> Column:
    """Remove every tag; a <br> adds nothing."""
    return F.regexp_replace(col, r"<[^>]*>", "")


def html_text(col: Column) -> Column:
    """Text content of an HTML fragment: tags removed, entities decoded,
    white space kept as is."""
    return decode_entities(strip_tags(col))
