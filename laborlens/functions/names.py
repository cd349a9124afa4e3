"""Employer-name keys and brand merging.

A name key is built by lowercasing a name, deleting every match of a series of
regex passes, and trimming.  Each pass is one alternation scanned left to
right; at any position the first listed alternative that matches wins, so the
order of the words inside a pass matters as much as the order of the passes.
There are no word boundaries and inner spaces are not collapsed: the keys are
deliberately crude, and downstream reports depend on exactly these keys.

Three profiles exist:

* join profile - matches petitions, wage filings and posting companies;
* report profile - petition pivots, industry rates and name audits;
* wage profile - the employer key of the salary study.

The word lists are stated below in their original order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from laborlens.functions.text import bind, java_trim

# Punctuation deleted by every profile: . & , - / * ^ @ # $ % ! ?
# (apostrophes and quotes stay).
PUNCTUATION = r"[.&,\-/*^@#$%!?]"

# Everything from the first "(" to the last ")", across line breaks too.
PARENTHESES = r"(?s:\(.*\))"

# Legal-form words of the join profile, in matching order.
LEGAL_FORMS_JOIN = (
    "inc", "llc", "limited", "incorporation", "incorporated", "corporate",
    "corporation", "orporated", "company", "lp", "llp", "ltd", "university",
    "associates?", " com ", " co ", " corp ", " com,", " co,", " corp,", "corp",
    "group", "holding", "labs?",
)

# The report profile appends one pattern to the legal forms: dots or white
# space, "co", any repetition of "m" or "rp", then commas or white space.
LEGAL_FORMS_REPORT = LEGAL_FORMS_JOIN + (r"[\s.]+co(?:m|rp)*[,\s]+",)

# Legal-form words of the wage profile: no "llp" and no bare "corp".
LEGAL_FORMS_WAGE = (
    "inc", "llc", "limited", "incorporation", "incorporated", "corporate",
    "corporation", "orporated", "company", "lp", "ltd", "university",
    "associates?", " com ", " co ", " corp ", " com,", " co,", " corp,",
    "group", "holding", "labs?",
)

# Service words, join and report profiles.
SERVICE_WORDS = (
    "services?", "online", "systems?", "solutions?", "data", "software",
    "infotech", "digital", r"[\s,]info[\s,]", r"\ssoft", "web", "solns",
)

# Service words, wage profile: "soft" anywhere, no "solns".
SERVICE_WORDS_WAGE = (
    "services?", "online", "systems?", "solutions?", "data", "software",
    "infotech", "digital", r"[\s,]info[\s,]", "soft", "web",
)

# Industry words, join and report profiles ("$" inside the class is literal).
INDUSTRY_WORDS = (
    "consulting", "financial", "technolog(?:y|ies)", "communications?",
    "entertainment", r"[\s,]it[$\s,]", "information", "business", "networks?",
    "resources?", "consultancy", "svcs", "tech",
)

# Industry words, wage profile: starts with "marketing"; no "consultancy",
# "svcs" or "tech".
INDUSTRY_WORDS_WAGE = (
    "marketing", "consulting", "financial", "technolog(?:y|ies)",
    "communications?", "entertainment", r"[\s,]it[$\s,]", "information",
    "business", "networks?", "resources?",
)

# Place words, join and report profiles.
PLACE_WORDS = ("international", "global", "americas?", r"[,\s]us[,\s]", r"[,\s]usa?")

# Place words, wage profile: a bare "usa" at the end.
PLACE_WORDS_WAGE = ("international", "global", "americas?", r"[,\s]us[,\s]", "usa")

# Brands that replace any key containing them, in priority order.
BRANDS = (
    "amazon", "google", "facebook", "microsoft", "netflix", "vmware", "nvidia",
    "adobe", "linkedin",
)


def _alternation(words: tuple[str, ...]) -> str:
    return "|".join(f"(?:{w})" for w in words)


@dataclass(frozen=True)
class NameProfile:
    """An ordered list of deletion patterns applied after lowercasing."""

    name: str
    passes: tuple[str, ...]

    def key(self, col: Column) -> Column:
        out = F.lower(col)
        for pattern in self.passes:
            out = F.regexp_replace(out, pattern, "")
        return java_trim(out)


JOIN_PROFILE = NameProfile(
    "join",
    (
        PUNCTUATION,
        PARENTHESES,
        _alternation(LEGAL_FORMS_JOIN),
        _alternation(SERVICE_WORDS),
        _alternation(INDUSTRY_WORDS),
        _alternation(PLACE_WORDS),
    ),
)

REPORT_PROFILE = NameProfile(
    "report",
    (
        PARENTHESES,
        _alternation(LEGAL_FORMS_REPORT),
        _alternation(SERVICE_WORDS),
        _alternation(INDUSTRY_WORDS),
        _alternation(PLACE_WORDS),
        PUNCTUATION,
    ),
)

WAGE_PROFILE = NameProfile(
    "wage",
    (
        PUNCTUATION,
        PARENTHESES,
        _alternation(LEGAL_FORMS_WAGE),
        _alternation(SERVICE_WORDS_WAGE),
        _alternation(INDUSTRY_WORDS_WAGE),
        _alternation(PLACE_WORDS_WAGE),
    ),
)


def join_key(col: Column) -> Column:
    """Employer join key (punctuation removed first)."""
    return JOIN_PROFILE.key(col)


def report_key(col: Column) -> Column:
    """Employer report key (punctuation removed last, one more legal form)."""
    return REPORT_PROFILE.key(col)


def wage_key(col: Column) -> Column:
    """Employer key of the salary study."""
    return WAGE_PROFILE.key(col)


def brand_key(col: Column, brands: tuple[str, ...] = BRANDS) -> Column:
    """Replace a key that contains a known brand with that brand.

    The key is lowercased first; the first brand contained, in priority
    order, wins; otherwise the key is returned unchanged.
    """

    def pick(lowered: Column) -> Column:
        out = lowered
        for brand in reversed(brands):
            out = F.when(lowered.contains(brand), F.lit(brand)).otherwise(out)
        return out

    return bind(F.lower(col), pick)
