"""Language identification by compression.

Every language has a zstandard dictionary of raw sample text.  A text is
compressed with each of them and gets the language of the smallest result;
where the runner-up comes close, the prediction is marked as not confident.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlens.llm.storage import documents, spread_sample

UNDETERMINED = "und"
NO_LETTERS = re.compile(r"[\W\d_]+")

# The dictionaries are fitted on at most this many documents per language,
# with this many characters from the middle of each.
SAMPLE_DOCUMENTS = 128
SAMPLE_CHARS = 512

# Short matches count: word endings tell languages apart.
LEVEL = 6
MIN_MATCH = 3
# Long texts are compressed in blocks, so that the dictionary and not the
# text's own beginning explains them.
BLOCK_BYTES = 2048
MIN_MARGIN = 0.02


def sample_texts(labelled: DataFrame) -> dict[str, str]:
    """Sample text per language from ``doc_id``, ``text`` and ``lang``.

    Null and empty texts are not used.
    """
    usable = labelled.where("text is not null and lang is not null and text != ''")
    start = F.greatest(F.lit(1), (F.length("text") - SAMPLE_CHARS) / 2).cast("int")
    middle = F.substring(F.col("text"), start, F.lit(SAMPLE_CHARS))
    rows = spread_sample(usable, "doc_id", SAMPLE_DOCUMENTS, middle, by="lang")
    found: dict[str, list[str]] = {}
    for lang, text in rows:
        found.setdefault(lang, []).append(text)
    return {lang: "\n".join(texts) for lang, texts in found.items()}


def has_letter(text: str) -> bool:
    """Whether a text has a letter; signs for numbers such as ½ are none."""
    return any(m[0].isalpha() for m in re.finditer(r"[^\W\d_]", text))


def letters(text: str) -> bytes:
    """Lower-case words with single spaces; digits and marks say nothing about the language."""
    return NO_LETTERS.sub(" ", text.lower()).encode()


class CompressionClassifier:
    def __init__(self, samples: dict[str, str]):
        import zstandard

        self.languages = sorted(samples)
        self.compressors = []
        settings = zstandard.ZstdCompressionParameters.from_level(LEVEL, min_match=MIN_MATCH, write_content_size=0)
        for lang in self.languages:
            raw = zstandard.ZstdCompressionDict(letters(samples[lang]), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            raw.precompute_compress(compression_params=settings)
            self.compressors.append(zstandard.ZstdCompressor(compression_params=settings, dict_data=raw))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and the share by which the runner-up is larger, from 0 to 1."""
        if not text or not self.languages or not has_letter(text):
            return UNDETERMINED, 0.0
        data = letters(text)
        blocks = [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
        sizes = sorted((sum(len(c.compress(b)) for b in blocks), lang) for c, lang in zip(self.compressors, self.languages))
        if len(sizes) == 1:
            return sizes[0][1], 1.0
        return sizes[0][1], 1.0 - sizes[0][0] / sizes[1][0]


def identify_languages(docs: DataFrame, samples: dict[str, str], min_margin: float = MIN_MARGIN) -> DataFrame:
    """Predict the language of every ``text`` from the text alone.

    Adds ``lang_pred``, ``score`` (0 to 1) and ``confident``; an input column
    of one of these names is replaced, all others are kept.  A null text and
    one without a letter give ``und`` and score 0, as does a classifier
    without languages.  Languages that compress a text equally well rank by
    name.
    """
    docs = docs.drop("lang_pred", "score", "confident")
    names = docs.columns

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = CompressionClassifier(samples)
        for batch in batches:
            found = [classifier.predict(t.as_py()) for t in batch["text"]]
            columns = [
                pa.array([x[0] for x in found], pa.string()),
                pa.array([x[1] for x in found], pa.float64()),
                pa.array([x[1] >= min_margin for x in found], pa.bool_()),
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*names, "lang_pred", "score", "confident"])

    schema = docs.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0), "confident": F.lit(True)}).schema
    return docs.mapInArrow(predict, schema)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(True))
    docs = documents(spark, root).withColumn("held_out", held_out)
    samples = sample_texts(docs.where(~F.col("held_out")).select("doc_id", "text", "lang"))
    predicted = identify_languages(docs.select("doc_id", "held_out", "text"), samples)
    return predicted.select("doc_id", "held_out", "lang_pred", "score", "confident")
