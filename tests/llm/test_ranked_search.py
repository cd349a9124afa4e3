"""Ranked search against scoring every document, on texts made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from laborlens.llm import ranked_search as search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCUMENT, ITEM = "doc_id long, text string, score string", "item_id long, text string, rank string"


def plain_terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranks(docs, items, k):
    counted = [(i, Counter(plain_terms(t))) for i, t in docs]
    counted = [(i, c, c.total()) for i, c in counted if c]
    n_docs, n_terms = len(counted), sum(n for *_, n in counted)
    df = Counter(t for _, c, _ in counted for t in c)
    out = []
    for item, text in items:
        scored = []
        for i, c, n in counted:
            m = 10 + 90 * n * n_docs // n_terms
            weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) for t in set(plain_terms(text)) if t in c}
            scored.append((-sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, w in weight.items()), i))
        out += [(item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scored if x[0] < 0)[:k])]
    return sorted(out)


@pytest.mark.parametrize("size", [(4096, 1024), (7, 3)])
def test_ranks_equal_scoring_everything(spark, monkeypatch, size):
    monkeypatch.setattr(search, "SLICE_DOCUMENTS", size[0])
    monkeypatch.setattr(search, "BLOCK_ITEMS", size[1])
    rnd = random.Random(7)
    words = [f"w{int(rnd.expovariate(0.05))}" for _ in range(4000)] + ["Ünï", "ünï", "É1", "ABC", "abc", "東京"] * 9
    text = lambda n: rnd.choice([" ", "-", "\n"]).join(rnd.choices(words, k=n))
    docs = [(i, text(rnd.randint(0, 60))) for i in range(150)]
    # Equal texts tie; odd texts match nothing.
    docs += [(i + 200, t) for i, t in docs[:40]] + [(900, None), (901, ""), (902, "?! \u007f"), (903, "w1 " * 4000)]
    # One item has more terms than a machine word has bits.
    items = [(i, text(rnd.randint(1, 30))) for i in range(8)] + [(50, " ".join(sorted(set(words)))), (51, None), (52, "unknown"), (53, "...")]
    rnd.shuffle(docs)
    found = search.ranked_search(
        spark.createDataFrame([(*d, "clash") for d in docs], DOCUMENT), spark.createDataFrame([(*i, "clash") for i in items], ITEM), k=10
    )
    assert sorted(map(tuple, found.collect())) == plain_ranks(docs, items, 10)


def test_texts_are_cut_into_terms_once(spark, monkeypatch, tmp_path):
    plans, written = {}, search.written

    def noted(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return written(df, name)

    monkeypatch.setattr(search, "written", noted)
    spark.createDataFrame([(1, "apple pie", None), (2, "?", None)], DOCUMENT).write.parquet(f"{tmp_path}/documents")
    docs, items = spark.read.parquet(f"{tmp_path}/documents"), spark.createDataFrame([(7, "apple", None)], ITEM)
    found = search.ranked_search(docs, items)
    assert [r["doc_id"] for r in found.collect()] == [1]
    assert plans["search-postings"].count("split(translate(") == 1
    assert f"{tmp_path}/documents" not in found._jdf.queryExecution().executedPlan().toString()


def test_postings_are_dealt_to_slices_without_a_join(spark):
    docs, items = spark.createDataFrame([(1, "apple pie", None)], DOCUMENT), spark.createDataFrame([(7, "apple", None)], ITEM)
    plan = search.ranked_search(docs, items)._jdf.queryExecution().optimizedPlan()
    while "FlatMapCoGroupsInArrow" not in plan.nodeName():
        plan = plan.children().head()
    postings = plan.children().head().toString()
    assert "tf#" in postings
    assert "Join" not in postings


def test_repeated_rows_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "apple pie", None), (1, "apple pie", None), (None, "apple", None), (2, "plum", None), (3, "pear", None)], DOCUMENT)
    items = spark.createDataFrame([(7, "apple", None), (7, "apple", None), (7, "plum", None), (None, "pear", None)], ITEM)
    found = [(r["item_id"], r["rank"], r["doc_id"]) for r in search.ranked_search(docs, items).collect()]
    assert sorted(found, key=str) == [(7, 1, 2), (7, 2, 1), (7, 3, 1), (None, 1, 3)]
    assert search.ranked_search(docs.limit(0), items).count() == 0
    assert search.ranked_search(docs, items.limit(0)).count() == 0
