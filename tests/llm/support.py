"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string

import pyarrow as pa

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One two three four",
    "a\u00a0b c\x1cd e\u0085f g\u2003h i\x00j",
    "ÉCOLE École école İstanbul \u212a ß 漢字 🙂 e\u0301",
    "same line\nsame line\n same line\n\n\nsame line\r\nsame line",
    "w " * 60,
    "x" * 30_000,
]

# Column names the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = (
    "at block bearer content content_digest count digest family failures host ids key length "
    "measured n_words original page payload row row_no salt shingle spans tokens words"
).split()


def generate_text(seed: int, n_words: int, vocabulary: int = 100_000) -> str:
    rng = random.Random(seed)
    digits_to_letters = str.maketrans(string.digits, "aeioubdlmr")
    return " ".join(
        f"{rng.randrange(vocabulary):04}".translate(digits_to_letters)
        for _ in range(n_words)
    )


def documents(spark, texts, ids=None, num_partitions=3):
    ids = range(len(texts)) if ids is None else ids
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return with_conflicting_columns(
        spark.createDataFrame(table).repartition(num_partitions)
    )


def pages(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'clash' AS `{name}`" for name in [*CONFLICTING_COLUMNS, "a.b"])
    )


def collect_by_id(df):
    rows = df.collect()
    assert len(rows) == len({row[0] for row in rows})
    return {row[0]: row for row in rows}


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text):
    return (text or "").translate(_LOWER)


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))
