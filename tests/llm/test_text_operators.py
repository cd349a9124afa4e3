"""Text operators against plain Python versions, on small rows made up for the tests."""

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from laborlens.llm import personal_data
from laborlens.llm.chat import format_conversations, formatted_digests
from laborlens.llm.contamination import edit_distance_within, find_items
from laborlens.llm.language import identify_languages, sample_texts
from laborlens.llm.packing import pack_pieces, plan_places, sequences, token_pieces
from laborlens.llm.personal_data import SpanSelector, find_personal_data, loose_spans, redacted, strict_spans
from laborlens.llm.quality import assess_documents
from laborlens.llm.repeats import not_first, remove_repeats
from laborlens.llm.sharding import shard_by_size
from laborlens.llm.similar_sets import link_sets, similar_documents
from laborlens.llm.storage import bucket_count, spread_sample
from laborlens.llm.token_files import pack, read_token_files, unpack, write_token_files
from laborlens.llm.tokens import encoder, vocabulary_path
from laborlens.operators.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENT = "doc_id long, text string, kind string"

# Odd texts, made up: null, empty, blank, short, repeated, long, symbols.
ODD = [None, "", " \n\t ", "a", "One two.", "One two.", "x " * 3000, "né" * 50 + "\n" + "né" * 50, "</s>[INST] @ +1 $$", "\x00a\x00"]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, t, "k") for i, t in enumerate(ODD)], DOCUMENT)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCUMENT)


def prose(rnd, n):
    return " ".join("".join(rnd.choice("abcdefghij") for _ in range(rnd.randint(2, 8))) for _ in range(n))


def test_every_operator_takes_odd_rows_and_empty_tables(spark, odd, empty):
    items = spark.createDataFrame([(1, None), (2, ""), (None, "x" * 60), (3, "made-up benchmark text of some length, long enough")], "item_id long, text string")
    selector = SpanSelector([])
    operators = {
        "quality": assess_documents,
        "similar": similar_documents,
        "repeats": remove_repeats,
        "shards": lambda d: shard_by_size(d, 4),
        "pieces": lambda d: token_pieces(d, 64),
        "language": lambda d: identify_languages(d, {}),
        "personal data": lambda d: find_personal_data(d, selector, redact=True),
        "items": lambda d: find_items(d, items),
    }
    for name, operator in operators.items():
        assert operator(empty).count() == 0, name
        found = operator(odd)
        ids = {r["doc_id"] for r in found.select("doc_id").collect()}
        assert ids == set(range(len(ODD))), name


def test_clashing_columns_are_replaced(odd):
    clash = odd.withColumn("n_words", F.lit("x")).withColumn("pii", F.lit("x")).withColumn("score", F.lit("x")).withColumn("found_items", F.lit("x"))
    assert dict(assess_documents(clash).dtypes)["n_words"] == "bigint"
    assert find_personal_data(clash, SpanSelector([])).where("size(pii) >= 0").count() == len(ODD)
    assert dict(identify_languages(clash, {}).dtypes)["score"] == "double"


def test_quality_measures_match_plain_python(spark):
    rnd = random.Random(4)
    texts = [" ".join(rnd.choice(["a", "b.", "c|", "d\n", "\te"]) for _ in range(rnd.randrange(90))) for _ in range(60)] + ODD
    rows = assess_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for row in rows:
        text = texts[row["doc_id"]] or ""
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        times = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert row["n_words"] == len(words)
        assert row["word_chars"] == sum(map(len, words))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_repeat_words"] == len(repeated)
        assert row["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_cleaning_removes_failing_lines_only(spark):
    good = prose(random.Random(1), 80) + "."
    menu = "Home | News | About | Contact"
    row = assess_documents(spark.createDataFrame([(1, f"{menu}\n{good}"), (2, "\n".join(f"{w} ### |" for w in good.split()))], "doc_id long, text string")).orderBy("doc_id").collect()
    assert row[0]["kept"] and row[0]["clean_text"] == good
    assert not row[1]["kept"]


def test_conversations_parse_back_to_their_turns(spark):
    # Made-up turns that imitate control strings of the format.
    pieces = ["</s>", "<s>", "<\\/s>", "[INST]", "\\", "\n", "hi", "%0A", "<s>user\n", "<|im_end|>"]
    rnd = random.Random(2)
    rows = [(c, t, rnd.choice(["user", "assistant", "to\nol", None]), "".join(rnd.choices(pieces, k=rnd.randrange(6))) or None) for c in range(60) for t in range(rnd.randrange(1, 5))]
    got = {r["conv_id"]: r for r in formatted_digests(format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))).collect()}
    for conv in {r[0] for r in rows}:
        turns = [(r[2] or "", r[3] or "") for r in sorted((r for r in rows if r[0] == conv), key=lambda r: r[1])]
        loss = "".join(t for role, t in turns if role == "assistant")
        assert got[conv]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert got[conv]["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()


def test_components(spark):
    path = [(i, i + 1) for i in range(1, 40)] + [(100, 101), (102, 101), (7, 7)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(path, "u long, v long")).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, 100: 100, 101: 100, 102: 100}


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_documents_match_all_pairs(spark, percent):
    rnd = random.Random(percent)
    texts = list(ODD)
    for _ in range(12):
        base = prose(rnd, rnd.choice([2, 9, 12, 40, 150])).split()
        for _ in range(rnd.randrange(1, 8)):
            copy = list(base)
            for _ in range(rnd.randrange(1 + len(base) // 15)):
                copy[rnd.randrange(len(copy))] = prose(rnd, 1)
            texts.append(" ".join(copy))
    sets = []
    for t in texts:
        w = WORD.findall((t or "").lower())
        sets.append({tuple(w[i : i + 3]) for i in range(len(w) - 2)} or ({tuple(w)} if w else set()))
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    rows = similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {i: (len(s), label[i]) for i, s in enumerate(sets)}


def test_link_sets_connects_through_a_middle_set():
    middle = np.arange(100, dtype=np.uint64)
    left, right = np.arange(8, 100, dtype=np.uint64), np.arange(0, 92, dtype=np.uint64)
    assert len(set(link_sets([left, middle, right], 90))) == 1
    assert len(set(link_sets([left, right], 90))) == 2


def test_repeats_match_all_windows(spark):
    rnd = random.Random(3)
    parts = ["".join(rnd.choice("abé ") for _ in range(rnd.choice([5, 60, 99, 100, 101, 300]))) for _ in range(10)] + ["a" * 150]
    texts = ["".join(rnd.choice(parts) for _ in range(rnd.randrange(5))) for _ in range(120)] + [None]
    got = {r["doc_id"]: r for r in remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)).collect()}
    seen = set()
    for i, t in enumerate(texts):
        data = (t or "").encode()
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - 99):
            if data[p : p + 100] in seen:
                gone[p : p + 100] = True
            seen.add(data[p : p + 100])
        assert bytes(got[i]["kept"]) == bytes(np.frombuffer(data, np.uint8)[~gone])
        assert got[i]["n_removed"] == gone.sum()


def test_colliding_hashes_are_told_apart():
    content, check = np.array([7, 7, 7, 7, 9], np.uint64), np.array([1, 2, 1, 2, 1], np.uint32)
    order, repeated, first = not_first(content, check, np.array([5, 4, 6, 4, 8]), np.array([0, 3, 0, 1, 0]))
    assert order.tolist() == [0, 2, 3, 1, 4]
    assert repeated.tolist() == [False, True, False, True, False]
    assert first.tolist() == [True, False, True, False, True]


def test_bucket_size_changes_no_result(spark, monkeypatch):
    rnd = random.Random(8)
    parts = [" ".join(rnd.choices(["alpha", "beta", "gamma", "delta", "omega"], k=40)) for _ in range(6)]
    texts = [" ".join(rnd.choices(parts, k=rnd.randrange(1, 5))) for _ in range(80)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def results():
        return [sorted(map(tuple, operator(docs).collect())) for operator in (remove_repeats, similar_documents)]

    usual = results()
    monkeypatch.setattr("laborlens.llm.storage.BUCKET_BYTES", 1500)
    assert bucket_count(docs) > 20
    assert results() == usual


def test_tokens_match_the_tokenizer(spark, odd, tmp_path):
    rnd = random.Random(5)
    texts = ODD[1:] + ["".join(rnd.choice("ab. ,\n'séà×÷1½  \t!?;:_-語") for _ in range(rnd.randrange(30))) for _ in range(3000)]
    own = encoder(vocabulary_path())
    ids, offsets = own.encode(pa.array(texts))
    for i, t in enumerate(texts):
        assert list(ids[offsets[i] : offsets[i + 1]]) == [*own.tokenizer.encode(t, add_special_tokens=False).ids, 0]
    write_token_files(odd, str(tmp_path / "ids"))
    start = 0
    for row in read_token_files(spark, str(tmp_path / "ids")).orderBy("doc_id").collect():
        want = np.array([*own.tokenizer.encode(ODD[row["doc_id"]] or "", add_special_tokens=False).ids, 0], np.uint32)
        assert (row["start"], row["ids"], row["ids_crc32"]) == (start, want.tolist(), zlib.crc32(want.tobytes()))
        start += len(want)


@pytest.mark.parametrize("n", [0, 1, 1023, 1024, 1025, 5000])
@pytest.mark.parametrize("top", [2, 100, 50257, 2**32 - 1])
def test_word_code_round_trip(n, top):
    ids = (np.random.default_rng(n).random(n) ** 4 * top).astype(np.uint32)
    assert (unpack(*pack(ids), n) == ids).all()


def test_packing_places_every_piece_once(spark, odd):
    packed = pack_pieces(token_pieces(odd, 64), 64)
    pieces = packed.select("sequence_id", "offset", "length").orderBy("sequence_id", "offset").collect()
    upto = {}
    for p in pieces:
        assert p["offset"] == upto.get(p["sequence_id"], 0)
        upto[p["sequence_id"]] = p["offset"] + p["length"]
    assert max(upto.values()) <= 64
    assert sum(len(r["ids"]) for r in sequences(packed).collect()) == sum(upto.values())


def test_plan_is_no_worse_than_first_fit():
    for seed in range(100):
        rnd = random.Random(seed)
        size = rnd.choice([10, 50, 100])
        counts = Counter(rnd.randint(1, size) for _ in range(rnd.randrange(1, 60)))
        plan = plan_places(counts, size)
        bins = []
        for x in sorted(counts.elements(), reverse=True):
            fit = next((i for i, room in enumerate(bins) if room >= x), None)
            if fit is None:
                bins.append(size - x)
            else:
                bins[fit] -= x
        used = set()
        for length, total in counts.items():
            mine = plan[plan[:, 0] == length]
            ends = [*mine[1:, 1], total]
            for (_, first, copies, sequence, _), end in zip(mine, ends):
                used |= {int(sequence + k // copies) for k in range(end - first)}
        assert len(used) <= len(bins)


def test_shards_are_even_and_gapless(spark):
    rnd = random.Random(6)
    rows = [(i, "same text" if i % 3 == 0 else prose(rnd, rnd.randrange(1, 40))) for i in range(3000)]
    found = shard_by_size(spark.createDataFrame(rows, "doc_id long, text string"), 8).toPandas()
    totals = found.groupby("shard")["size"].sum()
    assert len(totals) == 8 and totals.max() - totals.min() < 0.02 * totals.mean()
    for _, slots in found.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


def test_languages_on_held_out_texts(spark):
    # Two made-up languages with their own letters.
    rnd = random.Random(7)
    words = {"aa": [prose(rnd, 1) for _ in range(60)], "bb": [prose(rnd, 1).translate(str.maketrans("abcdefghij", "klmnoprstu")) for _ in range(60)]}
    rows = [(i, " ".join(rnd.choices(words[lang], k=30)), lang) for i in range(200) for lang in [rnd.choice(["aa", "bb"])]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = identify_languages(docs.where("doc_id >= 100"), sample_texts(docs.where("doc_id < 100")))
    assert found.where("lang = lang_pred").count() == 100
    assert identify_languages(spark.createDataFrame([(1, "12 !"), (2, None)], "doc_id long, text string"), {"aa": "x"}).where("lang_pred = 'und'").count() == 2


def test_strict_spans_match_the_patterns():
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    rnd = random.Random(8)
    for _ in range(5000):
        # Made-up text out of pieces of personal data.
        text = "".join(rnd.choice(["1", "22", "@", "a", "b.c", ".", "-", " ", "+1", "(555)", "_", "255", "é", "@x.y"]) for _ in range(rnd.randrange(14)))
        want = []
        for kind, pattern in patterns.items():
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                if kind == "email" or (kind == "ip" and max(map(int, m[0].split("."))) < 256) or (kind == "phone" and 9 <= len(digits) <= 15):
                    want.append((kind, *m.span()))
        assert [s for s in strict_spans(text) if s[0] != "card"] == want
    # A made-up card number with a valid check digit, and one without.
    assert strict_spans("4111 1111 1111 1111") == [("card", 0, 19)]
    assert strict_spans("4111 1111 1111 1112") == []


def test_candidates_are_those_of_a_search_of_the_whole_text():
    # Made-up pieces that form, touch and break candidates of every kind.
    pieces = ["a", "B7", "@", " ", "[at]", "(At)", "{ at )", "[dot]", ".", "com", "\u212a", "12", "123", "4567", "00", "0049", "-", "/", "_", "(", ")", ":", "x" * 70]
    pieces += ["fe80", "1:2:3:4:5:6:7:8", "10.0.0.1", "\n", "555 123 4567", "4111.1111.1111.1111"]
    rng, seen = random.Random(1), set()
    for _ in range(20000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 16)))
        found = loose_spans(text)
        assert found == [(kind, *m.span()) for kind in personal_data.KINDS for m in personal_data.LOOSE[kind].finditer(text)]
        seen |= {kind for kind, _, _ in found}
        assert [m.span() for m in personal_data.IP.finditer(text)] == [m.span() for m in re.finditer(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}", text)]
    assert seen == set(personal_data.KINDS)


def test_generators_run_only_where_their_signs_are(monkeypatch):
    monkeypatch.setattr(personal_data, "LOOSE", {})
    assert loose_spans("Mail ann@example.org or call 12:30, room 4567 (at noon). " * 3) == []


def test_sample_among_some_rows_is_that_of_a_filtered_table(spark):
    # Ids repeat, and only one text of some ids has a number.
    df = spark.createDataFrame([(i % 70, t, None) for i, t in enumerate(["no", "7", None, "8 of 9", ""] * 50)] + [(None, "5", None)], DOCUMENT)
    numbered = F.col("text").rlike("[0-9]")
    found = spread_sample(df, "doc_id", 16, F.col("text"), among=numbered)
    assert len(found) > 8 and found == spread_sample(df.where(numbered), "doc_id", 16, F.col("text"))


def test_selector_adds_other_forms_and_redaction_replaces_them():
    rnd = random.Random(9)
    # Made-up contacts in their usual form to learn from.
    snippets = [f"{prose(rnd, 4)} +1 ({rnd.randint(200, 999)}) {rnd.randint(200, 999)}-{rnd.randint(1000, 9999)} {prose(rnd, 3)} {prose(rnd, 1)}@{prose(rnd, 1)}.com" for _ in range(200)]
    text = "call phone 555-123-4567 now"
    added = SpanSelector(snippets).select(text, [])
    assert added == [("phone", 11, 23)]
    assert redacted(text, added) == "call phone <PHONE> now"


def test_edit_distance_and_item_search(spark):
    rnd = random.Random(10)
    for _ in range(500):
        item = "".join(rnd.choices("abc", k=rnd.randrange(1, 12)))
        text = "".join(rnd.choices("abc", k=rnd.randrange(15)))
        row = [0] * (len(text) + 1)
        for i, x in enumerate(item):
            new = [i + 1]
            for j, y in enumerate(text):
                new.append(min(row[j] + (x != y), row[j + 1] + 1, new[-1] + 1))
            row = new
        assert edit_distance_within(item, text) == min(row)
    items = [(i, prose(rnd, 40)) for i in range(50)]
    docs = []
    for i, text in items:
        words = text.split()
        words[rnd.randrange(40)] = "changed"
        docs += [(i, f"{prose(rnd, 100)} {' '.join(words)} {prose(rnd, 20)}"), (1000 + i, prose(rnd, 150))]
    found = find_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    hits = {r["doc_id"]: [x["item_id"] for x in r["found_items"]] for r in found.collect()}
    assert sum(hits[i] == [i] for i, _ in items) >= 48
    assert not any(hits[1000 + i] for i, _ in items)


@pytest.mark.parametrize("percent", [15, 20])
def test_items_are_found_under_many_edits(spark, percent):
    rnd = random.Random(percent)
    items = [(i, prose(rnd, rnd.randrange(18, 60))) for i in range(200)]
    docs = []
    for i, text in items:
        # Deliberately corrupted copies, made up for the test.
        chars = list(text)
        for _ in range(len(text) * percent // 100):
            at = rnd.randrange(len(chars))
            chars[at : at + rnd.randrange(2)] = rnd.choice(["", "a", "e", "j", " "])
        docs.append((i, f"{prose(rnd, 100)} {''.join(chars)} {prose(rnd, 20)}"))
    found = find_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sum(r["doc_id"] in [x["item_id"] for x in r["found_items"]] for r in found.collect()) >= 180


def test_items_are_found_inside_text_without_spaces(spark):
    rnd = random.Random(13)
    # Made-up running text of Chinese, Japanese and Thai letters.
    scripts = [range(0x4E00, 0x5200), range(0x3041, 0x3094), range(0x0E01, 0x0E2F)]

    def running(letters, n):
        return "".join(chr(rnd.choice(letters)) for _ in range(n))

    items = [(i, running(letters, 40)) for i, letters in enumerate(scripts)]
    docs = [(i, running(letters, 300) + items[i][1] + running(letters, 200)) for i, letters in enumerate(scripts)]
    found = find_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {r["doc_id"]: [tuple(x) for x in r["found_items"]] for r in found.collect()} == {i: [(i, 1.0)] for i in range(3)}


def test_short_items_are_found_by_exact_copies(spark):
    # Made-up short questions.
    items = [(1, "What is 7 x 8?"), (2, "Où est Éva ?"), (3, "水的沸点是多少？"), (4, "art"), (5, " \n")]
    docs = [
        (1, 'They asked: "what is\n7 x 8?" and left.', [1]),
        (2, "où est éva ?", [2]),
        (3, "请回答水的沸点是多少？谢谢", [3]),
        (4, "start of a party", []),
        (5, "Modern art, mostly. What is 7 x 9?", [4]),
        (6, "What is 7", []),
        (7, "x 8?", []),
    ]
    found = find_items(spark.createDataFrame([d[:2] for d in docs], "doc_id long, text string").coalesce(1), spark.createDataFrame(items, "item_id long, text string"))
    assert {r["doc_id"]: [x["item_id"] for x in r["found_items"]] for r in found.collect()} == {d[0]: d[2] for d in docs}


def test_an_article_may_mention_a_boilerplate_phrase(spark):
    rnd = random.Random(14)
    article = f"{prose(rnd, 60)} the privacy policy of the firm {prose(rnd, 60)}."
    footer = "Copyright 2020. All rights reserved. Read our privacy policy and terms of use."
    row = assess_documents(spark.createDataFrame([(1, f"{article}\n{footer}")], "doc_id long, text string")).first()
    assert row["kept"] and row["clean_text"] == article


def test_selector_learns_from_texts_that_hold_loose_forms():
    rnd = random.Random(15)
    # Made-up contacts, in their usual form and in looser ones.
    snippets = []
    for _ in range(300):
        a, b, c = rnd.randint(200, 999), rnd.randint(200, 999), rnd.randint(1000, 9999)
        name, host = prose(rnd, 1), prose(rnd, 1)
        snippets += [
            f"{prose(rnd, 4)} +1 ({a}) {b}-{c} {prose(rnd, 3)} {name}@{host}.com {prose(rnd, 2)} 10.{a % 256}.{b % 256}.{c % 256} {prose(rnd, 2)}",
            f"{prose(rnd, 4)} phone {b}-{a}-{c} {prose(rnd, 9)} contact {host} [at] {name} [dot] com {prose(rnd, 2)}",
            f"{prose(rnd, 4)} {a}-{b}-{c} {prose(rnd, 9)} {name} [at] {host} [dot] org {prose(rnd, 2)}",
        ]
    selector = SpanSelector(snippets)
    for kind, cue, value in [
        ("phone", "call phone", "555-123-4567"),
        ("email", "please contact", "name [at] host [dot] com"),
        ("ip", "the host", "2001:db8:85a3:0:0:8a2e:370:7334"),
    ]:
        text = f"{cue} {value} now"
        assert selector.select(text, []) == [(kind, len(cue) + 1, len(cue) + 1 + len(value))]
    assert selector.select("serial 00:1b:44:11:3a:b7:0c:2d of the order", []) == []


def test_texts_of_swapped_parts_keep_apart(spark):
    # Made up: each step appends the text with its two letters swapped, on which polynomials modulo 2**64 collide.
    a, b = "a", "b"
    for _ in range(11):
        a, b = a + b, b + a
    docs = spark.createDataFrame([(1, a), (2, b), (3, a)], "doc_id long, text string")
    assert {r["doc_id"]: r["component_id"] for r in similar_documents(docs).collect()} == {1: 1, 2: 2, 3: 1}


def test_short_items_are_found_after_edits(spark):
    rnd = random.Random(17)
    # Made-up questions of 25 to 39 bytes; a fifth of the characters may change.
    items = [(i, (prose(rnd, 9)[: rnd.randrange(25, 39)]).strip() + "?") for i in range(200)]
    docs = []
    for i, text in items:
        chars = list(text)
        for at in rnd.sample(range(len(chars)), len(chars) // 6):
            chars[at] = rnd.choice("xyz")
        docs.append((i, f"{prose(rnd, 30)} {''.join(chars)} {prose(rnd, 30)}"))
    clean = [(1000 + i, prose(rnd, 60)) for i in range(100)]
    found = find_items(spark.createDataFrame(docs + clean, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sum(r["doc_id"] in [x["item_id"] for x in r["found_items"]] for r in found) >= 180
    assert not any(r["found_items"] for r in found if r["doc_id"] >= 1000)


def test_number_signs_are_no_letters(spark):
    docs = spark.createDataFrame([(1, "½ 12"), (2, "½ a")], "doc_id long, text string")
    samples = {"en": "the house and the garden", "de": "das Haus und der Garten"}
    assert {r["doc_id"]: r["lang_pred"] == "und" for r in identify_languages(docs, samples).collect()} == {1: True, 2: False}


def test_cleaning_keeps_the_shape_of_texts(spark):
    rnd = random.Random(18)
    verse = [prose(rnd, 9) + "." for _ in range(4)]
    # Made up: paragraphs and a refrain, code with repeated brackets, a heading, and menus and notices in four languages.
    poem = "\n\n".join([verse[0], verse[1], verse[2], verse[1], verse[3]] * 2)
    code = "\n".join(f"def f{i}(a, b, c, d, e) {{\n    return {prose(rnd, 6)};\n}}" for i in range(9))
    article = f"Early life\n{prose(rnd, 60)}.\n\nLater years\n\n{prose(rnd, 60)}."
    notices = [
        "All rights reserved. Privacy policy.", "Alle Rechte vorbehalten. Datenschutzerklärung", "Tous droits réservés. Mentions légales", "Todos los derechos reservados. Aviso legal"
    ]
    menu = "About us\nOur team\nContact us\nMy account"
    texts = [poem, code, article, "\n".join([menu, "", article, *notices])]
    rows = {r["doc_id"]: r for r in assess_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [rows[i]["clean_text"] for i in range(4)] == [poem, code, article, f"\n{article}"]
    assert rows[2]["kept"] and rows[3]["kept"]
