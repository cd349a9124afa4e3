"""Preparation of a text corpus for language-model training.

Five stages, each over everything the one before it kept: line-first
cleaning, one document per group of near copies, removal of documents that
hold benchmark passages, redaction of personal data, and packing into token
sequences.  ``run`` writes every stage as Parquet in the shared folder and
goes on from the written table.

A null text fails the cleaning; the later stages keep it and find nothing in
it.  Stages take an empty table, and all but the last return the columns they
were given, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlens.llm.contamination import MIN_ITEM_BYTES, find_items
from laborlens.llm.packing import packed_documents
from laborlens.llm.personal_data import find_personal_data, fit_selector
from laborlens.llm.quality import assess_documents
from laborlens.llm.similar_sets import similar_documents
from laborlens.llm.storage import documents, written
from laborlens.sources.tables import table_path


def _packed(docs: DataFrame) -> DataFrame:
    """The text beside all other columns in one, so that no result takes the name of a column."""
    return docs.select("text", F.struct(*[c for c in docs.columns if c != "text"]).alias("others"))


def _unpacked(found: DataFrame, columns: list[str]) -> DataFrame:
    """The columns of documents again, with ``n_chars`` in line with a changed text."""
    docs = found.select("text", "others.*")
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return docs.select(columns)


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop failing lines, and documents that fail the rules or lose too much text."""
    kept = assess_documents(_packed(docs)).where("kept")
    return _unpacked(kept.select(F.col("clean_text").alias("text"), "others"), docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of smallest id of every group of near copies.

    Groups share at least 0.8 of their five-word shingles.  Rows with a null
    id belong to no group and stay; a row given twice stays once.
    """
    groups = similar_documents(docs, percent=80, words=5)
    copies = groups.where("doc_id != component_id").select("doc_id").distinct()
    repeated = groups.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id")
    # Only repeated ids need their texts compared; all other rows stay where they are.
    single = docs.join(copies.union(repeated), "doc_id", "left_anti")
    once = docs.join(repeated, "doc_id", "left_semi").join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"])
    return single.select(docs.columns).union(once.select(docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage.

    Items too short to be searched with edits, such as a single word, stand in
    many texts by chance and drop none.
    """
    items = spark.read.parquet(table_path(sf_dir, "benchmark")).where(F.octet_length(F.trim("text")) >= MIN_ITEM_BYTES)
    clean = find_items(_packed(docs), items).where(F.size("found_items") == 0)
    return clean.select("text", "others.*").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in texts by its kind."""
    return _unpacked(find_personal_data(_packed(docs), fit_selector(docs), redact=True), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents in sequences of 2048 token ids."""
    return packed_documents(docs)


STAGES = [
    ("quality_rules", clean_lines),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet`` and return the packing."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
