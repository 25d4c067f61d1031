"""Synthetic labelled sentences to bootstrap the PII detector until annotated data is available.

All values are randomly generated, not taken from real people. Each PII kind has hard negatives, and
context-dependent values, such as dates of birth, also appear without that context as negatives.
"""

import random
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.pii import candidates
from tillhouse.llm.pii.candidates import (
    CONTEXT_KEYWORDS,
    NON_PII_KEYWORDS,
    KEY_PREFIXES,
    KINDS,
)

# Each placeholder in the templates below is replaced by a random character from its alphabet.
_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "&": string.ascii_lowercase,
    "^": string.ascii_uppercase + "234567",
    "~": string.ascii_uppercase,
    "?": string.ascii_letters + string.digits,
}

# Templates for values that are PII in any context.
_UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "&&&&.&&&&& [at] &&&&&& [dot] com",
        "&&&&&##(at)&&&&&(dot)org",
        "&&&&&& at &&&&& dot net",
        "&&&{at}&&&&&&&.de",
        "&&&&&&& @ &&&&.&&&&&.edu",
    ),
    "ip": (
        "2001:db8:%%%%:%%%:%%%%:%%%%:%%:%%%%",
        "2001:db8::%%%%:%%%",
        "fe80::%%%%:%%%%:%%%%:%%%%",
    ),
    "card": (
        "4###############",
        "5###-####-####-####",
        "37## ###### #####",
        "4###.####.####.####",
    ),
    "phone": (
        "(###) ###-####",
        "+1 (###) ###-####",
        "+## ### ### ####",
        "###-###-####",
        "###.###.####",
        "0# ## ## ## ##",
    ),
    "national_id": ("###-##-####",),
    "iban": (
        "DE00 #### #### #### #### ##",
        "FR00#######################",
        "GB00~~~~##############",
    ),
    "secret": tuple(
        prefix + ("^" * 16 if prefix.isupper() else "?" * 32) for prefix in KEY_PREFIXES
    ),
}

# Templates for values that are PII only when preceded by a context keyword.
_AMBIGUOUS_TEMPLATES = {
    "email": ("&&&&& at &&&&&&.com",),
    "phone": ("##########", "0### #######", "###-####", "### ### ###"),
    "national_id": ("#########", "### ## ####"),
    "birth_date": ("19##-0#-1#", "1#/0#/19##", "#.#.200#"),
    "secret": (
        "%" * 18,
        "%" * 32,
        "%" * 40,
        "%" * 64,
        "?" * 24,
        "~&&&&&##!",
        "&&&&&&#",
        "?" * 12,
    ),
}

# Templates for values that are never PII.
_NON_PII_TEMPLATES = (
    "##:##:##",
    "19##-20##",
    "20## 20## 20##",
    "### ### ### ###",
    "## ## ##",
    "###.##.###",
    "#####.####",
    "######",
    "########",
    "978-#-###-#####-#",
    "1###############",
    "9###-####-####-####",
    "~~## #### #### ####",
    "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
    "&&&&_&&&&&&_&&&&&_&&&&&&",
    "&&&&&-&&&-&&&&&&&-20##",
    "~" * 20,
    "~" * 24,
    "&&&& at &&&&&.&&&&&&",
    "&&& at &&& dot &&&&&",
    "password: required",
    "password = ********",
    "token: &&&&&&",
    "key: ~&&&&&&",
    "secret=None",
)

_FILLER_WORDS = "and auf avec con de der for la les mit of para please see the this und was with".split()
_KEYWORD_SEPARATORS = (" ", ": ", " is ", " no. ")
_ASSIGNMENT_SEPARATORS = ("=", " = ", ": ", ' = "', '="')


def generate_examples(
    spark: SparkSession, count: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate `count` training rows, each with a `text` and its labelled PII `spans`."""
    rng = random.Random(seed)
    span_type = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
    schema = pa.schema({"text": pa.string(), "spans": pa.list_(span_type)})
    sentences = [_generate_sentence(rng) for _ in range(count)]
    return spark.createDataFrame(pa.Table.from_pylist(sentences, schema))


def _generate_sentence(rng: random.Random) -> dict:
    text, spans = "", []
    for _ in range(rng.randint(1, 2)):
        prefix, value, kind = _generate_mention(rng)
        text += (
            "".join(
                f"{word} " for word in rng.choices(_FILLER_WORDS, k=rng.randint(0, 6))
            )
            + prefix
        )
        if kind:
            spans.append(
                {"kind": kind, "start": len(text), "end": len(text) + len(value)}
            )
        text += value + ('" ' if prefix.endswith('"') else rng.choice((" ", " ", ", ")))
    return {"text": text + rng.choice(_FILLER_WORDS), "spans": spans}


def _generate_mention(rng: random.Random) -> tuple[str, str, str | None]:
    """Return a random `(prefix, value, kind)`, where `kind` is None if the value is not PII."""
    kind, draw = rng.choice(KINDS), rng.random()
    pii_prefix = rng.choice(CONTEXT_KEYWORDS[kind]) + rng.choice(
        _ASSIGNMENT_SEPARATORS if kind == "secret" else _KEYWORD_SEPARATORS
    )
    non_pii_prefix = rng.choice(
        ("", rng.choice(NON_PII_KEYWORDS) + rng.choice(_KEYWORD_SEPARATORS))
    )
    if draw < 0.3:
        return non_pii_prefix, _fill_template(rng, rng.choice(_NON_PII_TEMPLATES)), None
    if kind in _AMBIGUOUS_TEMPLATES and (
        draw < 0.7 or kind not in _UNAMBIGUOUS_TEMPLATES
    ):
        value = _fill_template(rng, rng.choice(_AMBIGUOUS_TEMPLATES[kind]))
        return (
            (pii_prefix, value, kind)
            if rng.random() < 0.5
            else (non_pii_prefix, value, None)
        )
    value = _with_check_digits(
        kind, _fill_template(rng, rng.choice(_UNAMBIGUOUS_TEMPLATES[kind]))
    )
    return rng.choice(("", pii_prefix)), value, kind


def _fill_template(rng: random.Random, template: str) -> str:
    return "".join(
        rng.choice(_PLACEHOLDER_ALPHABETS.get(character, character))
        for character in template
    )


def _with_check_digits(kind: str, value: str) -> str:
    if kind == "card":
        body = "".join(filter(str.isdigit, value[:-1]))
        return value[:-1] + next(
            d for d in string.digits if candidates.passes_luhn(body + d)
        )
    if kind == "iban":
        return f"{value[:2]}{98 - candidates.iban_remainder(value.replace(' ', '')):02}{value[4:]}"
    return value
