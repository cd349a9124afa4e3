"""Periodic runs against a plain search of every period, on words made up for the tests."""

import hashlib
import random

import numpy as np

from laborlens.llm.periodic import collapse_runs, find_runs, run_summaries


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i + period - start
            if i > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            i += i == start
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def looping_words(rnd):
    letters = "abc"[: rnd.randint(1, 3)]
    words = rnd.choices(letters, k=rnd.randint(0, 40))
    at = rnd.randint(0, len(words))
    return words[:at] + rnd.choices(letters, k=rnd.randint(1, 7)) * rnd.randint(0, 7) + words[at:]


def test_runs_equal_a_plain_search():
    rnd = random.Random(5)
    for _ in range(3000):
        words = looping_words(rnd)
        numbers = np.unique(np.array(words, "U1"), return_inverse=True)[1] if words else np.empty(0, np.int64)
        assert list(zip(*(x.tolist() for x in find_runs(numbers)))) == plain_runs(words), words


def test_summaries_of_documents(spark):
    rnd = random.Random(6)
    texts = [" ".join(looping_words(rnd)) for _ in range(200)]
    # White space beyond ASCII belongs to words; copies in other documents do not count.
    texts += [None, "", " \n\t", "a" * 9, "a a " * 3, "\x0ba\x1fb a\x1fb\x0c" * 5, "one two three", "one two three", "x " * 5000]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    rows = {r["doc_id"]: r for r in run_summaries(collapse_runs(docs)).collect()}
    assert set(rows) == set(range(len(texts)))
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = plain_runs(words)
        best = max(runs, key=lambda r: (r[1], -r[0], -r[2]), default=None)
        gone = {j for s, n, p in runs for j in range(s + p, s + n)}
        expected = (
            len(runs),
            *(best or (None,) * 3),
            best and 1000 * best[1] // best[2],
            hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest(),
            hashlib.sha256(" ".join(w for j, w in enumerate(words) if j not in gone).encode()).hexdigest(),
        )
        assert tuple(rows[i])[1:] == expected, text


def test_null_and_repeated_ids_and_empty_tables(spark):
    schema = "doc_id long, text string"
    found = collapse_runs(spark.createDataFrame([(None, "a " * 6), (1, "b"), (1, "b")], schema)).collect()
    assert sorted((r["doc_id"] or 0, len(r["runs"]), r["collapsed"]) for r in found) == [(0, 1, "a"), (1, 0, "b"), (1, 0, "b")]
    assert run_summaries(collapse_runs(spark.createDataFrame([], schema))).count() == 0
