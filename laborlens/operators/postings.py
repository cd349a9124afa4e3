"""Job postings: decoding, tagging and per-(company, role) profiles.

Scraped posting cells arrive as Python byte literals.  They are decoded to
text, each description is tagged with language, skill and degree masks, and
postings are merged into one profile per cleaned company and role by OR-ing
their masks.  ``bit_or`` is associative and commutative, so the merge does
not depend on row order, partitioning or repeated postings, and it combines
on the map side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborlens.functions.decode import unwrap_byte_literal
from laborlens.functions.tags import (
    DEGREES,
    LANGUAGES,
    SKILLS,
    Tag,
    bit_is_set,
    decode_categories,
    decode_labels,
    tag_mask,
)
from laborlens.functions.titles import align_title, classify_posting_title, clean_posting_company
from laborlens.session import stored

POSTING_TEXT_COLUMNS = ("title", "company", "location", "description")


def decode_postings(postings: DataFrame) -> DataFrame:
    """Unwrap the byte-literal cells; posting_id and file_name are copied."""
    return postings.select(
        "posting_id",
        "file_name",
        *[unwrap_byte_literal(F.col(c)).alias(c) for c in POSTING_TEXT_COLUMNS],
    )


def tag_postings(decoded: DataFrame, dictionary: tuple[Tag, ...], name: str) -> DataFrame:
    """posting_id with one mask of the description."""
    return decoded.select("posting_id", tag_mask(F.col("description"), dictionary).alias(name))


def posting_profiles(
    decoded: DataFrame,
    masks: dict[str, tuple[Tag, ...]] | None = None,
) -> DataFrame:
    """One row per (cleaned company, role) with the OR of each mask and the
    number of postings.  By default it carries language, skill and degree
    masks; the named profile tables select from this frame."""
    masks = masks or {"language_mask": LANGUAGES, "skill_mask": SKILLS, "degree_mask": DEGREES}
    tagged = decoded.select(
        clean_posting_company(F.col("company")).alias("company"),
        classify_posting_title(F.col("title")).alias("role"),
        *[tag_mask(F.col("description"), d).alias(n) for n, d in masks.items()],
    )
    return tagged.groupBy("company", "role").agg(
        *[F.bit_or(n).cast("bigint").alias(n) for n in masks], F.count(F.lit(1)).alias("n_postings")
    )


def profile_labels(profiles: DataFrame) -> DataFrame:
    """Skill and language labels of each profile's set bits, in bit order."""
    return profiles.select(
        "company",
        "role",
        decode_labels(F.col("skill_mask"), SKILLS).alias("skills"),
        decode_labels(F.col("language_mask"), LANGUAGES).alias("languages"),
    )


def profile_categories(profiles: DataFrame) -> DataFrame:
    """Skill categories present in each profile, each once."""
    return profiles.select("company", "role", decode_categories(F.col("skill_mask"), SKILLS).alias("categories"))


def distinct_titles(decoded: DataFrame) -> DataFrame:
    return decoded.select("title").where(F.col("title").isNotNull()).distinct().select(
        "title", classify_posting_title(F.col("title")).alias("role")
    )


def distinct_companies(decoded: DataFrame) -> DataFrame:
    return decoded.select("company").where(F.col("company").isNotNull()).distinct().select(
        "company", clean_posting_company(F.col("company")).alias("company_clean")
    )


def aligned_titles(wage_titles: DataFrame, posting_roles: DataFrame) -> DataFrame:
    """Distinct wage titles and posting roles in one lowercase vocabulary."""
    w = wage_titles.select(F.lit("wage").alias("source"), F.col("job_title").alias("title"))
    p = posting_roles.select(F.lit("posting").alias("source"), F.col("role").alias("title"))
    return (
        w.unionByName(p)
        .where(F.col("title").isNotNull())
        .distinct()
        .withColumn("aligned", align_title(F.col("title")))
    )


def label_pairs(decoded: DataFrame, dictionaries: Sequence[tuple[Tag, ...]] = (LANGUAGES, SKILLS)) -> DataFrame:
    """Postings per pair of labels, and how much more often than by chance they meet.

    Equal postings count once.  Postings are counted per combination of masks,
    and only those counts are repeated for every pair.  An empty label that all
    postings have gives the count of each label, and of all postings, in the
    same pass.
    """
    once = decoded.select(*POSTING_TEXT_COLUMNS).distinct()
    masks = [f"mask_{i}" for i in range(len(dictionaries))]
    tagged = once.select(*[tag_mask(F.col("description"), d).alias(m) for m, d in zip(masks, dictionaries)])
    counted = tagged.groupBy(*masks).agg(F.count(F.lit(1)).alias("n"))
    labels = F.concat(F.array(F.lit("")), *[decode_labels(F.col(m), d) for m, d in zip(masks, dictionaries)])
    placed = counted.select("n", F.posexplode(labels).alias("at", "skill_a"), labels.alias("labels"))
    # A label pairs with those behind it, and the empty one with itself too.
    behind = F.slice("labels", F.when(F.col("at") == 0, 1).otherwise(F.col("at") + 2), F.size("labels"))
    pairs = placed.select("skill_a", F.explode(behind).alias("skill_b"), "n").groupBy("skill_a", "skill_b").agg(F.sum("n").alias("postings"))
    single = pairs.where("skill_a = ''").select(F.col("skill_b").alias("label"), F.col("postings").alias("n"))
    a, b = (single.select(F.col("label").alias(f"skill_{x}"), F.col("n").alias(f"n_{x}")) for x in "ab")
    total = single.where("label = ''").select(F.lit(True).alias("all"), F.col("n").alias("n_all"))
    found = pairs.where("skill_a != ''").withColumn("all", F.lit(True)).join(a, "skill_a").join(b, "skill_b").join(total, "all")
    lift = F.col("postings").cast("double") * F.col("n_all") / (F.col("n_a").cast("double") * F.col("n_b"))
    return found.select("skill_a", "skill_b", "postings", lift.alias("lift"))


def frequent_label_sets(decoded: DataFrame, dictionaries: Sequence[tuple[Tag, ...]] = (LANGUAGES, SKILLS), percent: int = 1) -> DataFrame:
    """All sets of labels that at least ``percent`` of the distinct postings, and two of them, ask for.

    Frequent-pattern growth over the set bits of each posting.  A label is its
    place in the dictionaries, so equal names in two of them stay apart.
    """
    once = decoded.select(*POSTING_TEXT_COLUMNS).distinct()
    masks = [f"mask_{i}" for i in range(len(dictionaries))]
    tagged = stored(once.select(*[tag_mask(F.col("description"), d).alias(m) for m, d in zip(masks, dictionaries)]), "posting-masks")
    labels = [(m, tag) for m, d in zip(masks, dictionaries) for tag in sorted(d, key=lambda t: t.bit)]
    places = [F.when(bit_is_set(F.col(m), tag.bit), place) for place, (m, tag) in enumerate(labels)]
    n = tagged.count()
    least = max(2, -(-n * percent // 100))
    # Half a posting below the least number, so that rounding cannot move it.
    growth = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / max(n, 1)))
    sets = growth.fit(tagged.select(F.array_compact(F.array(*places)).alias("items"))).freqItemsets.where(F.col("freq") >= least)
    names = F.array(*[F.lit(tag.label) for _, tag in labels])
    return sets.select(
        F.transform(F.array_sort("items"), lambda p: F.get(names, p)).alias("skills"), F.size("items").alias("size"),
        F.col("freq").alias("postings"), (F.col("freq") / F.lit(float(max(n, 1)))).alias("share"),
    )


WORD = r"[\p{L}\p{Nd}+#]+"
# Log-likelihood ratios from here on are unlikely by chance (5%, one degree of freedom).
MIN_SCORE = 3.84


def distinctive_words(decoded: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Words that a larger share of a role's postings has than of all others.

    Each distinct posting counts a word once.  The score is the log-likelihood
    ratio of the four counts of postings inside and outside the role, with and
    without the word.  Counts per role and word are all that is compared.
    """
    once = decoded.select(*POSTING_TEXT_COLUMNS).distinct()
    words = F.array_distinct(F.regexp_extract_all(F.lower("description"), F.lit(WORD), F.lit(0)))
    # The empty word stands for all postings.
    listed = once.select(classify_posting_title(F.col("title")).alias("role"), F.explode(F.concat(F.array(F.lit("")), F.coalesce(words, F.array().cast("array<string>")))).alias("word"))
    counts = listed.groupBy("role", "word").agg(F.count("*").alias("postings"))
    roles = counts.where("word = ''").select(F.coalesce("role", F.lit("\u0000")).alias("key"), F.col("postings").alias("role_size"))
    totals = counts.groupBy("word").agg(F.sum("postings").alias("with"))
    size = totals.where("word = ''").select(F.lit(True).alias("all"), F.col("with").alias("size"))
    table = counts.where("word != ''").withColumns({"key": F.coalesce("role", F.lit("\u0000")), "all": F.lit(True)})
    table = table.join(roles, "key").join(totals, "word").join(size, "all").withColumn("others", F.col("with") - F.col("postings"))
    rest, without = F.col("size") - F.col("role_size"), F.col("size") - F.col("with")
    cells = (
        (F.col("postings"), F.col("role_size"), F.col("with")), (F.col("role_size") - F.col("postings"), F.col("role_size"), without),
        (F.col("others"), rest, F.col("with")), (rest - F.col("others"), rest, without),
    )
    terms = [F.when(o > 0, o * F.ln(o.cast("double") * F.col("size") / (row.cast("double") * column))).otherwise(0.0) for o, row, column in cells]
    more_often = F.col("postings") * rest > F.col("others") * F.col("role_size")
    scored = table.where(more_often).select("role", "word", "postings", "others", (2 * (terms[0] + terms[1] + terms[2] + terms[3])).alias("score"))
    return scored.where(F.col("score") >= min_score)
