"""Detection and redaction of personal data.

Strict patterns find e-mail addresses, IP addresses, card and phone numbers
in their usual form.  Loose generators propose further spans (numbers with
other separators, no country code, spelled-out addresses), and boosted trees
decide from the span's format and its surroundings which of them to add.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlens.llm.boosting import BoostedTrees
from laborlens.llm.storage import documents, spread_sample

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# It starts with the digit and not with the look behind it, so the search skips from digit to digit.
IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9]+")

# High-recall generators of further candidates.
AT, DOT = r"\s?[\[({]\s?at\s?[\])}]\s?", r"\s?[\[({]\s?dot\s?[\])}]\s?"
LOOSE = {
    "email": re.compile(rf"[A-Za-z0-9._%+-]{{1,64}}(?:{AT}|\s@\s?|@\s)[A-Za-z0-9-]{{1,63}}(?:(?:{DOT}|\.)[A-Za-z0-9-]{{1,63}})+", re.I),
    "ip": re.compile(r"(?<![0-9A-Za-z:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Za-z:])"),
    "card": re.compile(r"(?<![0-9])[0-9]{4}(?:[./_\x20-]{1,3}[0-9]{4}){2}[./_\x20-]{1,3}[0-9]{1,7}(?![0-9])"),
    "phone": re.compile(r"(?<![0-9])(?:00[0-9]{1,3}[\x20.-])?\(?[0-9]{3,4}\)?[\x20./-]{1,2}[0-9]{3}[\x20.-][0-9]{3,4}(?![0-9])"),
}
# What every match of a generator has, quick to find, and how far behind its start at most.
SIGNS = {
    "email": (re.compile(r"[\[({@](?:(?<=\s@)|(?<=@)(?=\s)|(?<!@)\s?[Aa][Tt]\s?[\])}])"), 65),
    "ip": (re.compile(r":[0-9A-Fa-f]{1,4}:[0-9A-Fa-f]{1,4}:"), 4),
    "card": (re.compile(r"[0-9]{4}[./_\x20-]{1,3}[0-9]{4}"), 0),
    "phone": (re.compile(r"[0-9]{3}[\x20.-][0-9]{3}"), 14),
}
CUES = {
    "email": re.compile(r"\b(?:e-?mail|contact|write|reach)", re.I),
    "ip": re.compile(r"\b(?:ip|host|server|address|client)\b", re.I),
    "card": re.compile(r"\b(?:card|visa|master|credit|payment|pay)", re.I),
    "phone": re.compile(r"\b(?:tel|phone|call|fax|mobile|cell|dial)", re.I),
}
OTHER_NUMBER = re.compile(r"\b(?:version|isbn|issn|order|invoice|page|section|figure|serial|id|no)\b", re.I)
CONTEXT = 40

# The trees are fitted on snippets of at most this many documents.
SAMPLE_DOCUMENTS = 2048
SNIPPETS_PER_DOCUMENT = 4
MIN_EXAMPLES = 40
MIN_PRECISION = 0.98


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield "email", start, end
        at = text.find("@", max(at + 1, end))


def strict_spans(text: str) -> list[Span]:
    """Personal data in its usual form: leftmost matches per kind that pass their check."""
    spans = list(_emails(text))
    spans += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p) < 4 and int(p or "0") <= 255 for p in (p.lstrip("0") for p in m[0].split(".")))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = "".join(DIGITS.findall(m[0]))
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append(("card", *m.span()))
    spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= sum(map(len, DIGITS.findall(m[0]))) <= 15]
    return spans


def _candidates(kind: str, text: str) -> Iterator[Span]:
    """All matches of a generator, which only runs from shortly before its next sign."""
    (sign, behind), end = SIGNS[kind], 0
    while (at := sign.search(text, end)) and (m := LOOSE[kind].search(text, max(end, at.start() - behind))):
        end = m.end()
        yield kind, m.start(), end


def loose_spans(text: str) -> list[Span]:
    """Candidates of all generators; they may overlap."""
    return [span for kind in KINDS for span in _candidates(kind, text)]


def features(text: str, span: Span) -> list[float]:
    """Format of a span and cues in the text around it."""
    kind, start, end = span
    value = text[start:end]
    around = text[max(0, start - CONTEXT) : start] + " " + text[end : end + CONTEXT]
    digits = "".join(DIGITS.findall(value))
    groups = DIGITS.findall(value)
    return [
        KINDS.index(kind),
        len(value),
        len(digits),
        len(groups),
        max(map(len, groups), default=0),
        sum(c.isalpha() for c in value),
        len({c for c in value if not c.isalnum()}),
        len(digits) >= 13 and passes_luhn(digits),
        bool(start and text[start - 1].isalnum()),
        text[end : end + 1].isalnum(),
        bool(CUES[kind].search(around)),
        bool(OTHER_NUMBER.search(around)),
        sum(c.isdigit() for c in around) / len(around),
        "(" in value,
    ]


def may_be_personal(text: str, span: Span) -> bool:
    """Whether a candidate has a valid format or a cue of its kind nearby."""
    kind, start, end = span
    value = text[start:end]
    groups = DIGITS.findall(value)
    valid = {
        # A domain ends in letters, unlike a price after an at sign.
        "email": value[-2:].isalpha(),
        # Eight pairs of digits are a hardware address.
        "ip": any(len(g) != 2 for g in value.split(":")),
        "card": passes_luhn("".join(groups)),
        "phone": value.startswith("00") or [len(g) for g in groups] == [3, 3, 4],
    }
    return valid[kind] or bool(CUES[kind].search(text[max(0, start - CONTEXT) : start] + " " + text[end : end + CONTEXT]))


def looser_forms(kind: str, value: str) -> list[str]:
    """Other ways to write a value that is known to be personal data."""
    groups = DIGITS.findall(value)
    if kind == "email":
        name, _, domain = value.partition("@")
        return [f"{name} [at] {domain}", f"{name} (at) {domain.replace('.', ' (dot) ')}", f"{name} @ {domain}"]
    if kind == "card":
        digits = "".join(groups)
        fours = [digits[i : i + 4] for i in range(0, len(digits), 4)]
        return [".".join(fours), " - ".join(fours)]
    if kind == "ip":
        a, b, c, d = (int(g) % 256 for g in groups)
        return [f"2001:db8:{a:x}:{b:x}:0:0:{c:x}:{d:x}", f"2001:0db8:{a:04x}:{b:04x}:{a:02x}{b:02x}:{c:02x}{d:02x}:{b:02x}{c:02x}:{d:02x}{a:02x}"]
    if kind == "phone" and len(groups) > 2:
        return ["-".join(groups[-3:]), f"({groups[-3]}) {groups[-2]}-{groups[-1]}", ".".join(groups[-3:])]
    return []


def look_alike(kind: str, value: str, form: str) -> str:
    """Something that is written like a looser form of a value but is not personal data."""
    if kind == "email":
        return f"{value.partition('@')[0]} @ {len(value)}.50"
    if kind == "ip":
        return ":".join(f"{int(g) % 256:02x}" for g in DIGITS.findall(value) * 2)
    return form[:-1] + str((int(form[-1]) + 1) % 10)


class SpanSelector:
    """Boosted trees over loose candidates, with a probability threshold per kind."""

    def __init__(self, snippets: list[str]):
        examples: list[tuple[list[float], bool, str]] = []
        for text in snippets:
            known = strict_spans(text)
            for kind, start, end in known:
                for form in looser_forms(kind, text[start:end]):
                    cue = {"email": "contact", "card": "card", "phone": "phone", "ip": "host"}[kind]
                    head, tail = text[:start], text[end:]
                    # With a cue word it is personal data; as a plain number among others it is not.
                    examples.append((features(f"{head}{cue} {form}{tail}", (kind, start + len(cue) + 1, start + len(cue) + 1 + len(form))), True, kind))
                    changed = look_alike(kind, text[start:end], form)
                    examples.append((features(f"{head}order {changed}{tail}", (kind, start + 6, start + 6 + len(changed))), False, kind))
            for span in loose_spans(text):
                # What may well be personal data teaches nothing either way.
                if not may_be_personal(text, span) and not any(s < span[2] and span[1] < e for _, s, e in known):
                    examples.append((features(text, span), False, span[0]))
        self.trees, self.thresholds = None, {}
        labels = np.array([e[1] for e in examples], bool)
        if len(examples) < MIN_EXAMPLES or labels.all() or not labels.any():
            return
        x = np.array([e[0] for e in examples], float)
        kinds = np.array([e[2] for e in examples])
        held_out = np.arange(len(examples)) % 3 == 0
        self.trees = BoostedTrees().fit(x[~held_out], labels[~held_out].astype(float))
        p = self.trees.probability(x[held_out])
        for kind in KINDS:
            mine = kinds[held_out] == kind
            order = np.argsort(-p[mine])
            hits = labels[held_out][mine][order]
            precise = np.flatnonzero(np.cumsum(hits) >= MIN_PRECISION * np.arange(1, len(hits) + 1))
            if len(precise) and hits.any():
                self.thresholds[kind] = max(0.5, float(p[mine][order][precise[-1]]))

    def select(self, text: str, known: list[Span]) -> list[Span]:
        """Candidates to add to the known spans, the likelier of two that overlap."""
        if self.trees is None:
            return []
        taken = [(s, e) for _, s, e in known]
        free = [c for c in loose_spans(text) if c[0] in self.thresholds and not any(s < c[2] and c[1] < e for s, e in taken)]
        if not free:
            return []
        p = self.trees.probability(np.array([features(text, c) for c in free], float))
        added = []
        for i in np.argsort(-p, kind="stable"):
            kind, start, end = free[i]
            if p[i] >= self.thresholds[kind] and not any(s < end and start < e for s, e in taken):
                taken.append((start, end))
                added.append(free[i])
        return added


def redacted(text: str, spans: list[Span]) -> str:
    """The text with every span, or union of overlapping spans, replaced by its kind in angle brackets."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, end)
    return "".join(out) + text[at:]


def fit_selector(docs: DataFrame) -> SpanSelector:
    """Fit the span selector on snippets around digits and at signs, from a bounded sample."""
    snippets = F.slice(
        F.regexp_extract_all("text", F.lit(r"(?s).{0,60}(?:@|[0-9]{3}).{0,80}"), F.lit(0)), 1, SNIPPETS_PER_DOCUMENT
    )
    with_numbers = F.contains("text", F.lit("@")) | F.col("text").rlike("[0-9]{3}")
    sample = spread_sample(docs.select("doc_id", "text"), "doc_id", SAMPLE_DOCUMENTS, snippets, among=with_numbers)
    return SpanSelector([s for _, found in sample for s in found])


def find_personal_data(docs: DataFrame, selector: SpanSelector, redact: bool = False) -> DataFrame:
    """Add ``pii``, an array of (kind, start, end, strict), to documents.

    Offsets are code points, the end exclusive; spans are ordered by kind
    (email, ip, card, phone) and start, and those of different kinds may
    overlap.  With ``redact``, ``text`` is replaced by the redacted text.  A
    null text has no spans and stays null.  An input column named ``pii`` is
    replaced, all other columns and every row are kept.
    """
    docs = docs.drop("pii")
    names = docs.columns

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("strict", pa.bool_())]))
        for batch in batches:
            found, texts = [], []
            for value in batch["text"]:
                text = value.as_py()
                strict = strict_spans(text) if text else []
                added = selector.select(text, strict) if text else []
                spans = [(*s, True) for s in strict] + [(*s, False) for s in added]
                spans.sort(key=lambda s: (KINDS.index(s[0]), s[1]))
                found.append([dict(zip(("kind", "start", "end", "strict"), s)) for s in spans])
                if redact:
                    texts.append(redacted(text, strict + added) if spans else text)
            columns = {n: batch[n] for n in names} | {"pii": pa.array(found, span_type)}
            if redact:
                columns["text"] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    kind = "array<struct<kind:string,start:bigint,end:bigint,strict:boolean>>"
    return docs.mapInArrow(find, docs.withColumn("pii", F.lit(None).cast(kind)).schema)


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of all spans, joined with commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: strict spans per kind and in digest, and all spans."""
    docs = documents(spark, root).select("doc_id", "text")
    found = find_personal_data(docs, fit_selector(docs))
    strict = F.filter("pii", lambda s: s["strict"])
    kinds = F.transform(strict, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(spans_text(strict), 256).alias("base_sha256"), spans_text(F.col("pii")).alias("spans"))
