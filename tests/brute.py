"""Plain-Python restatements of the posting rules, used as brute-force
checks of the posting, demand and wage-skill queries."""

from __future__ import annotations

import ast
import re

from laborlens.functions.names import JOIN_PROFILE

LANGUAGE_RULES = [
    (0, lambda t, lo: bool(re.search(r"c/c\+\+|[\s,]c[\s,]|^c[\s,]|[\s,]c\Z", lo, re.A))),
    (1, lambda t, lo: "c++" in lo),
    (2, lambda t, lo: "python" in lo),
    (3, lambda t, lo: bool(re.search(r"java(?!script)", lo))),
    (4, lambda t, lo: "javascript" in lo),
    (5, lambda t, lo: bool(re.search(r"[Gg]o[Ll]ang|[\s,]Go[\s,]+\Z", t, re.A))),
    (6, lambda t, lo: "scala" in lo),
    (7, lambda t, lo: "c#" in lo),
    (8, lambda t, lo: "sql" in lo),
]

SKILL_WORDS = [
    "aws", "azure", r"gcp|google\s*cloud", "kafka", "elasticsearch", "spark", "hadoop", "mapreduce", "docker",
    r"kubernetes|k8s", "jenkins", "maven", "postgres", "mysql", "hive", "mongo", "cassandra", "redis", "hbase",
    r"\.net", "django", "flask", "spring", r"node\.?js", r"express\.?js", "angular", "vue",
    r"react\.?js|react\s+native", "pytorch", "tensorflow", "mxnet",
]

_B = r"b\.*[as]\.*|bachelor['’s]*"
_M = r"m\.*s\.*|m\.*eng|master['’s]*"


def _deg(tok):
    return re.compile(rf"[^a-z](?:{tok})[\s,./]|^(?:{tok})[\s,./]|[^a-z](?:{tok})\Z", re.A)


DEGREE_RULES = [(0, _deg(_B)), (1, _deg(_M)), (2, re.compile(r"ph\.*d"))]

SKILL_CATEGORY_BITS = [
    ("Cloud Computing", range(0, 3)), ("Big Data", range(3, 8)), ("DevOp", range(8, 12)),
    ("Database", range(12, 19)), ("Back end", range(19, 25)), ("Front end", range(25, 28)),
    ("Deep Learning", range(28, 31)),
]
SKILL_LABELS = [
    "AWS", "Azure", "GCP", "Kafka", "Elasticsearch", "Spark", "Hadoop", "MapReduce", "Docker", "Kubernetes",
    "Jenkins", "Maven", "PostgreSQL", "MySQL", "Hive", "MongoDB", "Cassandra", "Redis", "HBase", ".NET", "Django",
    "Flask", "Spring", "Node.JS", "Express.JS", "Angular.JS", "Vue.JS", "React.JS/React Native", "Pytorch",
    "TensorFlow", "MXNet",
]
LANGUAGE_LABELS = ["C", "C++", "Python", "Java", "Javascript", "Go", "Scala", "C#", "SQL"]


def decode_cell(v: str) -> str:
    if len(v) >= 3 and v[0] == "b" and v[1] in "'\"" and v[-1] == v[1]:
        return ast.literal_eval(v).decode("utf-8", errors="replace")
    return v


def language_mask(text: str) -> int:
    lo = text.lower()
    return sum(1 << b for b, f in LANGUAGE_RULES if f(text, lo))


def skill_mask(text: str) -> int:
    lo = text.lower()
    return sum(1 << b for b, w in enumerate(SKILL_WORDS) if re.search(w, lo, re.A))


def degree_mask(text: str) -> int:
    lo = text.lower()
    return sum(1 << b for b, r in DEGREE_RULES if r.search(lo))


def java_trim(s: str) -> str:
    i, j = 0, len(s)
    while i < j and ord(s[i]) <= 0x20:
        i += 1
    while j > i and ord(s[j - 1]) <= 0x20:
        j -= 1
    return s[i:j]


def clean_company(c: str) -> str:
    return java_trim(c.replace(",", "").replace("inc", "").replace("Inc", ""))


def posting_role(title: str) -> str:
    lo = title.lower()
    for word, role in [("software", "Software Engineer"), ("analy", "Data Analyst"), ("scientist", "Data Scientist"),
                       ("developer", "Web Developer"), ("machine", "Machine Learning Engineer")]:
        if word in lo:
            return role
    return "None"


def join_key(name: str) -> str:
    out = name.lower()
    for p in JOIN_PROFILE.passes:
        out = re.sub(p, "", out, flags=re.A)
    return java_trim(out)


def align(title: str) -> str:
    lo = title.lower()
    return "data engineer" if lo == "machine learning engineer" else lo


def set_bits(mask: int, n: int):
    return [b for b in range(n) if mask >> b & 1]


def categories(mask: int):
    return [name for name, bits in SKILL_CATEGORY_BITS if any(mask >> b & 1 for b in bits)]
