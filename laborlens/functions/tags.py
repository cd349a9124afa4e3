"""Keyword tags packed into integer masks, and their decoding.

A dictionary is a tuple of ``Tag(bit, label, category, rule)``.  A rule is a
regex searched anywhere in the text (no anchoring, so multi-line text works),
or a plain substring when ``literal`` is set.  ``case_sensitive`` rules look
at the original text; all others look at the lowercased text.  The mask of a
text is the sum of ``2**bit`` over the rules that hold.

Decoding keeps bit order, so a mask round-trips to the same labels whatever
the order the bits were set in.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Tag:
    bit: int
    label: str
    category: str
    rule: str
    literal: bool = False
    case_sensitive: bool = False


def _lit(bit: int, label: str, category: str, text: str) -> Tag:
    return Tag(bit, label, category, text, literal=True)


# Programming languages (nine bits).  A separator is white space or a comma.
LANGUAGES: tuple[Tag, ...] = (
    Tag(0, "C", "Language", r"c/c\+\+|[\s,]c[\s,]|^c[\s,]|[\s,]c\z"),
    _lit(1, "C++", "Language", "c++"),
    _lit(2, "Python", "Language", "python"),
    Tag(3, "Java", "Language", r"java(?!script)"),
    _lit(4, "Javascript", "Language", "javascript"),
    Tag(5, "Go", "Language", r"[Gg]o[Ll]ang|[\s,]Go[\s,]+\z", case_sensitive=True),
    _lit(6, "Scala", "Language", "scala"),
    _lit(7, "C#", "Language", "c#"),
    _lit(8, "SQL", "Language", "sql"),
)

# Detectors that exist for two more languages but are not part of the
# default mask; pass ``LANGUAGES + EXTRA_LANGUAGES`` to use them.
EXTRA_LANGUAGES: tuple[Tag, ...] = (
    _lit(9, "PHP", "Language", "php"),
    _lit(10, "Ruby", "Language", "ruby"),
)

# Technology skills (31 bits) in seven categories.
CLOUD = "Cloud Computing"
BIG_DATA = "Big Data"
DEVOP = "DevOp"
DATABASE = "Database"
BACK_END = "Back end"
FRONT_END = "Front end"
DEEP_LEARNING = "Deep Learning"

SKILL_CATEGORIES = (CLOUD, BIG_DATA, DEVOP, DATABASE, BACK_END, FRONT_END, DEEP_LEARNING)

SKILLS: tuple[Tag, ...] = (
    _lit(0, "AWS", CLOUD, "aws"),
    _lit(1, "Azure", CLOUD, "azure"),
    Tag(2, "GCP", CLOUD, r"gcp|google\s*cloud"),
    _lit(3, "Kafka", BIG_DATA, "kafka"),
    _lit(4, "Elasticsearch", BIG_DATA, "elasticsearch"),
    _lit(5, "Spark", BIG_DATA, "spark"),
    _lit(6, "Hadoop", BIG_DATA, "hadoop"),
    _lit(7, "MapReduce", BIG_DATA, "mapreduce"),
    _lit(8, "Docker", DEVOP, "docker"),
    Tag(9, "Kubernetes", DEVOP, r"kubernetes|k8s"),
    _lit(10, "Jenkins", DEVOP, "jenkins"),
    _lit(11, "Maven", DEVOP, "maven"),
    _lit(12, "PostgreSQL", DATABASE, "postgres"),
    _lit(13, "MySQL", DATABASE, "mysql"),
    _lit(14, "Hive", DATABASE, "hive"),
    _lit(15, "MongoDB", DATABASE, "mongo"),
    _lit(16, "Cassandra", DATABASE, "cassandra"),
    _lit(17, "Redis", DATABASE, "redis"),
    _lit(18, "HBase", DATABASE, "hbase"),
    _lit(19, ".NET", BACK_END, ".net"),
    _lit(20, "Django", BACK_END, "django"),
    _lit(21, "Flask", BACK_END, "flask"),
    _lit(22, "Spring", BACK_END, "spring"),
    Tag(23, "Node.JS", BACK_END, r"node\.?js"),
    Tag(24, "Express.JS", BACK_END, r"express\.?js"),
    _lit(25, "Angular.JS", FRONT_END, "angular"),
    _lit(26, "Vue.JS", FRONT_END, "vue"),
    Tag(27, "React.JS/React Native", FRONT_END, r"react\.?js|react\s+native"),
    _lit(28, "Pytorch", DEEP_LEARNING, "pytorch"),
    _lit(29, "TensorFlow", DEEP_LEARNING, "tensorflow"),
    _lit(30, "MXNet", DEEP_LEARNING, "mxnet"),
)

# Degrees (three bits).  A bachelor's or master's token counts after a
# non-letter and before a closer, at the start and before a closer, or after
# a non-letter and at the end; a closer is white space, comma, dot or slash.
_BACHELOR = r"b\.*[as]\.*|bachelor['’s]*"
_MASTER = r"m\.*s\.*|m\.*eng|master['’s]*"


def _degree_rule(token: str) -> str:
    return rf"[^a-z](?:{token})[\s,./]|^(?:{token})[\s,./]|[^a-z](?:{token})\z"


DEGREES: tuple[Tag, ...] = (
    Tag(0, "Bachelor", "Degree", _degree_rule(_BACHELOR)),
    Tag(1, "Master", "Degree", _degree_rule(_MASTER)),
    Tag(2, "Doctorate", "Degree", r"ph\.*d"),
)


def _holds(tag: Tag, text: Column, lowered: Column) -> Column:
    source = text if tag.case_sensitive else lowered
    if tag.literal:
        return source.contains(tag.rule)
    return source.rlike(tag.rule)


def tag_mask(text: Column, dictionary: tuple[Tag, ...]) -> Column:
    """BIGINT mask of the dictionary's rules that hold for ``text``.

    The lowercased text is projected once and shared by every rule.
    """
    lowered = F.lower(text)
    # A null text gives a null mask; the null test is added rather than
    # wrapped around the sum so every rule stays unconditional and the
    # lowercased text is computed once.
    mask = F.when(text.isNull(), F.lit(None).cast("bigint")).otherwise(F.lit(0).cast("bigint"))
    for tag in dictionary:
        mask = mask + F.when(_holds(tag, text, lowered), F.lit(1 << tag.bit)).otherwise(0)
    return mask


def bit_is_set(mask: Column, bit: int) -> Column:
    return F.shiftright(mask, bit).bitwiseAND(1) == 1


def decode_labels(mask: Column, dictionary: tuple[Tag, ...], category: str | None = None) -> Column:
    """Labels of the set bits in increasing bit order, optionally of one category."""
    tags = sorted((t for t in dictionary if category is None or t.category == category), key=lambda t: t.bit)
    return F.array_compact(F.array(*[F.when(bit_is_set(mask, t.bit), F.lit(t.label)) for t in tags]))


def decode_tag_structs(mask: Column, dictionary: tuple[Tag, ...]) -> Column:
    """Array of ``struct(label, category)`` for the set bits, in bit order."""
    tags = sorted(dictionary, key=lambda t: t.bit)
    return F.array_compact(
        F.array(
            *[
                F.when(
                    bit_is_set(mask, t.bit),
                    F.struct(F.lit(t.label).alias("label"), F.lit(t.category).alias("category")),
                )
                for t in tags
            ]
        )
    )


def category_masks(dictionary: tuple[Tag, ...]) -> list[tuple[str, int]]:
    """(category, mask of its bits) in first-bit order."""
    out: dict[str, int] = {}
    for t in sorted(dictionary, key=lambda t: t.bit):
        out[t.category] = out.get(t.category, 0) | (1 << t.bit)
    return list(out.items())


def decode_categories(mask: Column, dictionary: tuple[Tag, ...] = SKILLS) -> Column:
    """Categories with at least one set bit, each once, in category order."""
    return F.array_compact(
        F.array(
            *[
                F.when(mask.bitwiseAND(F.lit(bits)) != 0, F.lit(name))
                for name, bits in category_masks(dictionary)
            ]
        )
    )


def mask_features(mask: Column, dictionary: tuple[Tag, ...] = LANGUAGES) -> Column:
    """0/1 doubles for every bit of the dictionary, highest bit first."""
    bits = sorted((t.bit for t in dictionary), reverse=True)
    return F.array(*[F.when(bit_is_set(mask, b), F.lit(1.0)).otherwise(F.lit(0.0)) for b in bits])


def feature_labels(dictionary: tuple[Tag, ...] = LANGUAGES) -> list[str]:
    """Labels in the order of ``mask_features``."""
    return [t.label for t in sorted(dictionary, key=lambda t: t.bit, reverse=True)]
