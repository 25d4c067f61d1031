import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.support import documents
from tests.support import values
from tillhouse.llm.queries import COUNTING_TOKENIZER_FILE, get_tokenizer_path
from tillhouse.llm.token_counts import TokenizerFile, count_tokens


def reference_token_counts(path, texts):
    if path.suffix == ".model":
        return [*map(len, SentencePieceProcessor(model_file=str(path)).encode(texts))]
    tokenizer = Tokenizer.from_file(str(path))
    return [len(tokenizer.encode(text, add_special_tokens=False).ids) for text in texts]


@pytest.mark.parametrize(
    "name", [COUNTING_TOKENIZER_FILE, "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_token_counts_match_reference_tokenizer(spark, tmp_path, texts, name):
    path, texts = get_tokenizer_path(name), [
        *texts,
        "a <|endoftext|> b  <|endoftext|>  c \n d",
    ]
    counts_df = count_tokens(
        documents(spark, texts), TokenizerFile(path), str(tmp_path)
    )
    filled_texts = [text or "" for text in texts]
    byte_counts = [len(text.encode()) for text in filled_texts]
    assert values(counts_df) == [
        *zip(range(len(texts)), byte_counts, reference_token_counts(path, filled_texts))
    ]


def test_per_word_counting_matches_full_text_tokenization():
    path = get_tokenizer_path(COUNTING_TOKENIZER_FILE)
    rng = random.Random(0)
    fragments = [*"   \n\t\u00a0\u0085'.1é漢", "the", "'s", "ll", "<|endoftext|>"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(20_000)
    ]
    counts = TokenizerFile(path).counter()(pa.array(texts))
    assert counts.tolist() == reference_token_counts(path, texts)


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    tokenizer = TokenizerFile(get_tokenizer_path(COUNTING_TOKENIZER_FILE))
    cache_path = str(tmp_path)
    first_df = documents(
        spark, ["a b", "a b", "a b", None, ""], ids=[1, 1, None, None, 2]
    )
    counts_df = count_tokens(first_df, tokenizer, cache_path)
    assert values(counts_df) == [
        (None, 0, 0),
        (None, 3, 2),
        (1, 3, 2),
        (1, 3, 2),
        (2, 0, 0),
    ]
    assert values(spark.read.parquet(cache_path), "n_tokens") == [0, 2]

    second_df = documents(spark, ["a b", "a b c"])
    assert values(count_tokens(second_df, tokenizer, cache_path), "n_tokens") == [2, 3]
    assert values(spark.read.parquet(cache_path), "n_tokens") == [0, 2, 3]

    count_tokens(
        second_df, TokenizerFile(get_tokenizer_path("piece_bpe_32k.model")), cache_path
    )
    assert values(
        spark.read.parquet(cache_path).groupBy("tokenizer").count(), "count"
    ) == [2, 3]


def test_count_tokens_handles_empty_input(spark, tmp_path):
    tokenizer = TokenizerFile(get_tokenizer_path(COUNTING_TOKENIZER_FILE))
    assert count_tokens(documents(spark, []), tokenizer, str(tmp_path)).count() == 0
