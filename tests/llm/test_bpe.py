import random
import sys
from itertools import batched

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import collect_by_id, documents
from tests.support import values
from tillhouse.llm import bpe, queries

BYTE_RANKS = {bytes([value]): value for value in range(256)}


def build_tiktoken_encoding(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.from_file(queries.get_tokenizer_path(queries.BPE_RANKS_FILE))


def test_token_ids_match_tiktoken_and_round_trip(spark, vocabulary, texts):
    code_points = [*range(0x500), *range(0x2000, 0x2070), 0x1F642]
    random_text = "".join(map(chr, random.Random(0).choices(code_points, k=20_000)))
    texts = [
        *texts,
        random_text,
        "it's <|endoftext|>  \n\n'll",
        "漢字" * 200,
        " " * 999,
    ]
    rows = collect_by_id(bpe.round_trip(documents(spark, texts), vocabulary))
    expected = build_tiktoken_encoding(vocabulary).encode_ordinary_batch(
        [text or "" for text in texts]
    )
    for doc_id, text in enumerate(texts):
        assert (rows[doc_id].ids, rows[doc_id].decoded) == (
            expected[doc_id],
            (text or "").encode(),
        )


def test_pretokenization_matches_tiktoken_for_all_assigned_characters(vocabulary):
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    assigned_chars = regex.findall(r"[^\p{Cn}\p{Co}\p{Cs}]", all_chars)
    # An apostrophe starts a new pre-token after a letter or digit, and attaches to anything else.
    texts = ["'s".join(batch) + "'s" for batch in batched(assigned_chars, 500)]
    ids = bpe.Encoder(vocabulary).encode(pa.array(texts)).to_pylist()
    assert ids == build_tiktoken_encoding(vocabulary).encode_ordinary_batch(texts)


@settings(deadline=None, max_examples=150)
@given(
    tokens=st.lists(
        st.text("ab", min_size=2, max_size=5), unique=True, min_size=1, max_size=20
    ),
    texts=st.lists(st.text("ab", max_size=40), min_size=1, max_size=8),
)
def test_merge_ties_and_unreachable_tokens_in_short_and_long_pretokens(tokens, texts):
    vocabulary = bpe.Vocabulary(
        BYTE_RANKS | {t.encode(): rank for rank, t in enumerate(tokens, 256)}
    )
    texts += [text * 30 for text in texts]
    ids = bpe.Encoder(vocabulary).encode(pa.array(texts)).to_pylist()
    assert ids == list(map(build_tiktoken_encoding(vocabulary).encode_ordinary, texts))


def test_handles_duplicate_ids_nulls_and_empty_input(spark):
    vocabulary = bpe.Vocabulary(BYTE_RANKS)
    encoded_df = bpe.encode(
        documents(spark, ["a", "a", None], ids=[1, 1, None]), vocabulary
    )
    assert values(encoded_df) == [(None, []), (1, [97]), (1, [97])]
    token_ids_df = spark.createDataFrame(
        [(1, None), (2, [0xC3])], "doc_id int, ids array<long>"
    )
    assert values(bpe.decode(token_ids_df, vocabulary), "decoded") == [None, b"\xc3"]
    assert (
        bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary).count()
        == 0
    )
