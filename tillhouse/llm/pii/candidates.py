"""Rule-based PII matching, candidate span generation and feature extraction for candidates."""

import math
import re
from collections import Counter
from itertools import pairwise
from typing import NamedTuple

RULE_BASED_KINDS = ("email", "ip", "card", "phone")
KINDS = (*RULE_BASED_KINDS, "national_id", "iban", "birth_date", "secret")


class Span(NamedTuple):
    """A text span from `start` (inclusive) to `end` (exclusive), measured in code points."""

    kind: str
    start: int
    end: int


# Every match that passes its kind's validator is accepted. The second alternatives consume an entire
# non-matching run, since retrying at each of its characters would take quadratic time.
_RULE_PATTERNS = {
    "email": re.compile(
        r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+"
    ),
    "ip": re.compile(r"([0-9]++(?:\.[0-9]++){3})|[0-9]+"),
    "card": re.compile(r"([0-9](?:[ -]?[0-9])++)"),
    "phone": re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"),
}
_VALIDATORS = {
    "email": lambda value: True,
    "ip": lambda value: all(
        int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split(".")
    ),
    "card": lambda value: 16 <= len(_extract_digits(value)) <= 19
    and passes_luhn(_extract_digits(value)),
    "phone": lambda value: 8 <= len(_extract_digits(value)) <= 15,
}
_RULE_PREFILTERS = {"email": "@", "ip": "[0-9]", "card": "[0-9]", "phone": r"\+[0-9]"}

_AT = r"(?: ?[\[({]at[\])}] ?| at | @ )"
_DOT = r"(?: ?[\[({]dot[\])}] ?| dot |\.)"
_SECRET_KEYWORD = r"(?:pass(?:word|wort|wd|phrase)|pwd|secret|token|key)"

# High-recall patterns as (kind, prefilter, pattern). A text must match the prefilter first, and the
# pattern's first capture group is the span. Patterns that capture in a lookahead yield overlapping spans.
_CANDIDATE_PATTERNS = [
    (kind, prefilter, re.compile(pattern, re.ASCII))
    for kind, prefilter, pattern in (
        (
            "email",
            r"(?i)[\[({](at|dot)[\])}]| @ | dot | at [\w-]+\.\w",
            rf"(?i)(?<![\w.+-])([\w.+-]{{1,64}}{_AT}[\w-]{{1,63}}(?:{_DOT}[\w-]{{2,63}}){{1,4}})",
        ),
        (
            "ip",
            "(?i):[0-9a-f]{0,4}:",
            r"(?i)(?<![\w:])((?:[\da-f]{0,4}:){2,7}[\da-f]{1,4})(?![\w:])",
        ),
        ("card", "[0-9]{4}", r"\b(\d{13,19})\b"),
        (
            "card",
            "[0-9]{4}",
            r"\b(?=(\d{4}([ .-])(?:\d{4}\2\d{4}\2\d{4}|\d{6}\2\d{4,5}))\b)",
        ),
        (
            "phone",
            "[0-9]{2}",
            r"(?<![\w+(])(?=((?:\+\d{1,3} ?)?(?:\(\d{2,5}\)|\d{2,5})(?:[ ./-]?\d{2,4}){2,4})\b)",
        ),
        ("national_id", "[0-9]{4}", r"\b(\d{3}([ -]?)\d{2}\2\d{4})\b"),
        (
            "iban",
            "[A-Z]{2}[0-9]{2}",
            r"\b([A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){2,7}(?: ?\d{1,3})?)\b",
        ),
        ("birth_date", "[0-9]{4}", r"\b(\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4})\b"),
        (
            "secret",
            "[:=]",
            rf"""(?i){_SECRET_KEYWORD}["']? ?[:=] ?["']?([^\s"',;]{{4,}})""",
        ),
        (
            "secret",
            "[0-9_]|[A-Z]{20}",
            r"(?<![\w-])(?=[\w-]*[\d_]|[A-Z]{20})([\w-]{20,})",
        ),
    )
]

# Each prefilter is a regex that Arrow can evaluate over a whole batch.
PREFILTERS = sorted(
    {
        *_RULE_PREFILTERS.values(),
        *(prefilter for _, prefilter, _ in _CANDIDATE_PATTERNS),
    }
)

# Context keywords for each kind, in English, German, French and Spanish, followed by keywords that
# indicate a non-PII number or code.
CONTEXT_KEYWORDS = {
    "email": ("contact", "correo", "courriel", "email", "mail", "write to"),
    "ip": ("address", "client", "host", "ip", "ipv6"),
    "card": ("amex", "card", "carte", "kreditkarte", "mastercard", "tarjeta", "visa"),
    "phone": (
        "call",
        "fax",
        "handy",
        "mobile",
        "phone",
        "tel",
        "telefon",
        "teléfono",
        "téléphone",
    ),
    "national_id": ("social security", "ssn", "tax id", "taxpayer"),
    "iban": ("account", "compte", "cuenta", "iban", "konto"),
    "birth_date": (
        "birthday",
        "born",
        "date of birth",
        "dob",
        "geboren",
        "nacido",
        "né le",
    ),
    "secret": (
        "api_key",
        "bearer",
        "key",
        "passphrase",
        "password",
        "passwort",
        "secret",
        "token",
    ),
}
NON_PII_KEYWORDS = (
    "build checksum commit invoice isbn order published serial sha256 sku ticket total tracking "
    "updated version"
).split()

# Access key prefixes of widely used services.
KEY_PREFIXES = ("AIza", "AKIA", "ASIA", "ghp_", "sk-", "sk_live_", "xoxb-")

_CONTEXT_CHARS = 40
_CONTEXT_PATTERNS = {
    kind: re.compile(rf"(?is).*(?<![^\W_])(?:{'|'.join(keywords)})(?![^\W_])")
    for kind, keywords in (CONTEXT_KEYWORDS | {"harmless": NON_PII_KEYWORDS}).items()
}


def find_rule_based_spans(
    text: str, matched_prefilters: frozenset[str] = frozenset(PREFILTERS)
) -> list[Span]:
    """Find email addresses, IPv4 addresses, card numbers and international phone numbers.

    Returns the leftmost non-overlapping matches for each kind. `matched_prefilters` is the subset of
    `PREFILTERS` that the text matches.
    """
    return [
        Span(kind, *match.span())
        for kind, pattern in _RULE_PATTERNS.items()
        if _RULE_PREFILTERS[kind] in matched_prefilters
        for match in pattern.finditer(text)
        if match[1] and _VALIDATORS[kind](match[1])
    ]


def find_candidate_spans(
    text: str, matched_prefilters: frozenset[str] = frozenset(PREFILTERS)
) -> list[Span]:
    """Find all candidate PII spans. They may overlap, and most are false positives."""
    spans = {
        Span(kind, *match.span(1))
        for kind, prefilter, pattern in _CANDIDATE_PATTERNS
        if prefilter in matched_prefilters
        for match in pattern.finditer(text)
    }
    return sorted(spans)


def features(text: str, span: Span) -> list[float]:
    """Return the span's feature vector: its one-hot kind, format features and context features."""
    left_context = text[max(0, span.start - _CONTEXT_CHARS) : span.start]
    return [
        *(span.kind == kind for kind in KINDS),
        *_format_features(text[span.start : span.end]),
        *_context_features(span.kind, left_context, text[span.end : span.end + 2]),
    ]


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_remainder(value: str) -> int:
    """Return the IBAN's mod-97 remainder, which is 1 if the check digits are valid."""
    return (
        int("".join(str(int(character, 36)) for character in value[4:] + value[:4]))
        % 97
    )


def _format_features(value: str) -> list[float]:
    digits = _extract_digits(value)
    compact = value.replace(" ", "")
    length = len(value)
    digit_run_lengths = [len(run) for run in re.findall("[0-9]+", value)] or [0]
    char_probs = [count / length for count in Counter(value).values()]
    return [
        length,
        len(digits),
        len(digits) / length,
        sum(map(str.isupper, value)) / length,
        sum(map(str.islower, value)) / length,
        -sum(prob * math.log2(prob) for prob in char_probs),
        sum(left.isdigit() != right.isdigit() for left, right in pairwise(value))
        / length,
        len(digit_run_lengths),
        digit_run_lengths[0],
        digit_run_lengths[-1],
        len(set(re.findall(r"[ ./-]", value))),
        value.count(" "),
        value.count(":"),
        value[0] in "+(0",
        value[0] in "3456",
        any(bracket in value for bracket in "[({"),
        13 <= len(digits) <= 19 and passes_luhn(digits),
        bool(re.fullmatch("[A-Z0-9]{15,34}", compact)) and iban_remainder(compact) == 1,
        value.startswith(KEY_PREFIXES),
        bool(re.search(r"(?i)\W(com|de|edu|es|fr|gov|io|net|org|uk)$", value)),
    ]


def _context_features(kind: str, left_context: str, right_context: str) -> list[float]:
    matches = [
        _CONTEXT_PATTERNS[name].match(left_context) for name in (kind, "harmless")
    ]
    pii_distance, non_pii_distance = (
        len(left_context) - match.end() if match else _CONTEXT_CHARS
        for match in matches
    )
    return [
        pii_distance,
        non_pii_distance,
        pii_distance < non_pii_distance,
        left_context.rstrip("\"' ").endswith((":", "=")),
        bool(re.search(r"\d[./-]$", left_context)),
        bool(re.search(r"[\d)] $", left_context)),
        bool(re.match(r"[./-]\d", right_context)),
        bool(re.match(r" \d", right_context)),
    ]


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)
