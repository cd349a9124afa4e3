"""Every stage of the corpus pipeline on small documents made up for the tests."""

import random

import pytest

import corpus_pipeline as pipeline

# Columns of the same names as the ones that stages work with.
DOCUMENT = "doc_id long, text string, kept string, n_words string, pii string, found_items string, n_chars long"


def prose(rnd, n):
    return " ".join("".join(rnd.choice("abcdefghij") for _ in range(rnd.randint(2, 8))) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(21)
    clean = [prose(rnd, 70) for _ in range(12)]
    return {
        **dict(enumerate(clean)),
        20: clean[0], 21: clean[1].replace(clean[1].split()[5], "changed"), 30: None, 31: "", 32: " \n", 33: "too short",
        34: f"{clean[2]} {BENCHMARK} {clean[3]}", 35: f"{prose(rnd, 60)} write to someone@example.org or Paris {prose(rnd, 9)}",
    }


BENCHMARK = prose(random.Random(22), 30)


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "k", "n", "p", "f", len(t or "")) for i, t in texts.items()], DOCUMENT)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    items = [(1, BENCHMARK), (2, "Paris"), (3, None), (4, "")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_cleaning_drops_rejected_documents(spark, docs, root, texts):
    found = pipeline.clean_lines(spark, docs, root)
    assert found.schema == docs.schema
    assert {r["doc_id"] for r in found.collect()} == {i for i, t in texts.items() if t and len(t.split()) >= 50}


def test_one_document_of_near_copies_stays(spark, docs, root, texts):
    found = pipeline.drop_near_copies(spark, docs.union(docs.where("doc_id = 5")), root)
    assert found.schema == docs.schema
    assert sorted(r["doc_id"] for r in found.collect()) == sorted(set(texts) - {20, 21})


def test_documents_with_benchmark_passages_go(spark, docs, root, texts):
    found = pipeline.drop_contaminated(spark, docs, root)
    assert found.schema == docs.schema
    # A single word is no proof, so the text with "Paris" stays.
    assert {r["doc_id"] for r in found.collect()} == set(texts) - {34}


def test_personal_data_is_redacted(spark, docs, root, texts):
    found = {r["doc_id"]: r for r in pipeline.redact_personal_data(spark, docs, root).collect()}
    assert found.keys() == texts.keys()
    assert "someone@example.org" not in found[35]["text"] and found[35]["text"].startswith(texts[35][:90])
    assert found[35]["n_chars"] == len(found[35]["text"])
    assert all(found[i]["text"] == t for i, t in texts.items() if i != 35)


def test_every_document_is_packed(spark, docs, root, texts):
    assert {r["doc_id"] for r in pipeline.pack_sequences(spark, docs, root).collect()} == set(texts)


def test_stages_take_an_empty_table(spark, docs, root):
    for name, stage in pipeline.STAGES:
        assert stage(spark, docs.limit(0), root).count() == 0, name
