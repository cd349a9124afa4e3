"""Line-first text cleaning with document-level quality rules.

Every line is judged on its own: navigation and symbol litter, shouted
punctuation and lines of boilerplate phrases go, and so do menus, which are
runs of short lines without punctuation.  A short line apart from them may be a
heading and stays, as do blank and repeated lines: verses and code need them.  A document that loses too much of its text that way is rejected as a
whole, as is one that fails the base rules (too short, or mostly made of
repeated three-word windows).  Everything is Spark SQL expressions over one
row at a time, so the job is a single scan without a shuffle.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlens.functions.text import bind
from laborlens.llm.storage import documents

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_KEPT_SHARE = 0.5

# A line with more symbols or doubled marks than this per word is litter.
MAX_MARKS_PER_WORD = 0.3
# Lines below this many words that don't end like a sentence are a menu if this
# many follow each other.
FRAGMENT_WORDS = 4
MENU_LINES = 3
SENTENCE_END = r"[.!?:;…。！？][\"'”’»)\]]*\s*$"
# A line goes if boilerplate phrases make up this share of its words; an
# article may mention one.
MIN_BOILERPLATE_SHARE = 0.3
BOILERPLATE_PHRASES = (
    # English
    "all rights reserved", "privacy policy", "terms of (?:use|service)", "accept (?:all )?cookies", "cookie policy", "enable javascript",
    "skip to (?:main )?content", "subscribe to our newsletter", "click here to", "sign in to continue",
    # German
    "alle rechte vorbehalten", "datenschutzerklärung", "allgemeine geschäftsbedingungen", "(?:alle )?cookies akzeptieren", "cookie-richtlinie",
    "javascript aktivieren", "zum inhalt springen", "newsletter abonnieren", "hier klicken", "nutzungsbedingungen",
    # French
    "tous droits réservés", "politique de confidentialité", "conditions (?:générales )?d'utilisation", "accepter (?:tous )?les cookies",
    "politique (?:relative aux|de) cookies", "activer javascript", "aller au contenu", "abonnez-vous à notre newsletter", "cliquez ici", "mentions légales",
    # Spanish
    "todos los derechos reservados", "política de privacidad", "(?:términos y )?condiciones de uso", "aceptar (?:todas )?las cookies",
    "política de cookies", "activar? javascript", "saltar al contenido", "suscríbete a nuestro boletín", "haga clic aquí", "aviso legal",
)
BOILERPLATE = rf"(?iu)(?<!\p{{L}})(?:{'|'.join(BOILERPLATE_PHRASES)})(?!\p{{L}})"


def split_words(text: Column) -> Column:
    return F.array_remove(F.split(text, WHITE_SPACE), "")


def repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice.

    Windows are sorted by hash, so equal ones become neighbours; the repeated
    positions, back in text order, cover a union of three-word intervals.
    """
    windows = bind(
        words,
        lambda w: F.when(
            F.size(w) >= 3,
            F.sort_array(
                F.transform(
                    F.sequence(F.lit(0), F.size(w) - 3),
                    lambda i: F.struct(F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("i")),
                )
            ),
        ),
    )
    repeated = bind(
        windows,
        lambda s: F.filter(
            s,
            lambda x, j: F.coalesce(F.get(s, j + 1)["h"] == x["h"], F.lit(False))
            | F.coalesce(F.get(s, j - 1)["h"] == x["h"], F.lit(False)),
        ),
    )
    starts = F.sort_array(F.transform(repeated, lambda x: x["i"]))
    covered = bind(
        starts,
        lambda p: F.aggregate(
            F.transform(p, lambda x, j: F.least(F.lit(3), F.coalesce(F.get(p, j + 1) - x, F.lit(3)))),
            F.lit(0),
            lambda total, x: total + x,
        ),
    )
    return F.coalesce(covered, F.lit(0)).cast("bigint")


def _judged(line: Column) -> Column:
    """A line with what it looks like: ``fails`` on its own, or ``short`` like an entry of a menu."""
    n_words = F.size(F.split(line, " "))
    marks = F.length(line) - F.length(F.regexp_replace(line, r"[#*$%&|<>]+|!{2,}|\?{2,}|\.{4,}", ""))
    litter = marks > n_words * MAX_MARKS_PER_WORD
    short = (n_words < FRAGMENT_WORDS) & (n_words > 1) & ~line.rlike(SENTENCE_END)
    phrases = F.array_join(F.regexp_extract_all(line, F.lit(BOILERPLATE), F.lit(0)), " ")
    boilerplate = line.rlike(BOILERPLATE) & (F.size(F.split(phrases, " ")) >= n_words * MIN_BOILERPLATE_SHARE)
    worded = line.rlike(r"[^\x20\x09-\x0D]")
    return F.struct(line.alias("line"), (worded & (litter | boilerplate)).alias("fails"), (worded & short).alias("short"))


def passing_lines(lines: Column) -> Column:
    """The lines worth keeping, in order."""

    def kept(judged: Column) -> Column:
        def in_menu(i: Column) -> Column:
            runs = [[F.coalesce(F.get(judged, i + k + first)["short"], F.lit(False)) for k in range(MENU_LINES)] for first in range(1 - MENU_LINES, 1)]
            return reduce(or_, [reduce(and_, run) for run in runs])

        return F.transform(F.filter(judged, lambda x, i: ~x["fails"] & ~(x["short"] & in_menu(i))), lambda x: x["line"])

    return bind(F.transform(lines, _judged), kept)


def assess_documents(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    max_repeated_percent: int = MAX_REPEATED_PERCENT,
    min_kept_share: float = MIN_KEPT_SHARE,
) -> DataFrame:
    """Add quality measures, the cleaned text and the verdict to documents.

    ``docs`` needs a ``text`` column.  Added: ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed``,
    ``clean_text`` and ``kept``; an input column of one of these names is
    replaced.  A null text counts as empty: no words, rejected, cleaned to
    the empty text.  Repeated rows are judged alike, one result per row.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.split(text, "\n", -1)
    worded = F.filter(lines, lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    parts = docs.withColumns({"n_words": split_words(text), "n_dup_lines": worded, "clean_text": passing_lines(lines)})
    measured = parts.withColumns(
        {
            "n_words": F.size("n_words").cast("bigint"),
            "word_chars": F.length(F.array_join("n_words", "")).cast("bigint"),
            "n_repeat_words": repeated_words(F.col("n_words")),
            "n_symbols": (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("bigint"),
            "n_dup_lines": (F.size("n_dup_lines") - F.size(F.array_distinct("n_dup_lines"))).cast("bigint"),
            "clean_text": F.array_join("clean_text", "\n"),
        }
    )
    base_failed = (F.col("n_words") < min_words) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeated_percent
    )
    enough = F.length("clean_text") >= F.length(text) * min_kept_share
    return measured.withColumn("base_failed", base_failed).withColumn("kept", ~F.col("base_failed") & enough)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return assess_documents(documents(spark, root).select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
