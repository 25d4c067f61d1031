"""Token counts cached by content digest, so no text is tokenized twice by the same tokenizer.

The cache is an append-only Parquet table of `content_digest` and `n_tokens`. It is partitioned by
`tokenizer`, a digest of the vocabulary file and the tokenizer library's version.
"""

import hashlib
import os
from collections.abc import Callable, Iterator
from functools import partial
from importlib.metadata import version
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillhouse.llm.batches import pack_binary, sums, slice_texts, unpack_binary
from tillhouse.llm.frames import Workspace, null_to_empty
from tillhouse.operators.skew import salted_left_join
from tillhouse.sources import files

_LIBRARY_BY_SUFFIX = {".json": "tokenizers", ".model": "sentencepiece"}
_CACHE_SCHEMA = "content_digest binary, n_tokens long"

# The tokenizer libraries use about 100 bytes of memory per token in each encode call.
_ENCODE_BATCH_BYTES = 16 << 10
_WORD_BATCH_BYTES = 32 << 20

TokenCounter = Callable[[pa.Array], np.ndarray]


class TokenizerFile:
    """A vocabulary file for `tokenizers` (`.json`) or `sentencepiece` (`.model`)."""

    def __init__(self, path: str | os.PathLike):
        path = Path(path)
        if path.suffix not in _LIBRARY_BY_SUFFIX:
            raise ValueError(f"{path.name} is neither a .json nor a .model tokenizer")
        self._library = _LIBRARY_BY_SUFFIX[path.suffix]
        self._content = path.read_bytes()
        library_version = f"{self._library} {version(self._library)}\n".encode()
        self.digest = hashlib.sha256(library_version + self._content).hexdigest()

    def counter(self) -> TokenCounter:
        """Return a function that counts tokens without special tokens, truncation or padding."""
        if self._library == "sentencepiece":
            model = SentencePieceProcessor(model_proto=self._content)
            return partial(_count_whole_texts, partial(model.encode, num_threads=1))
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        model = Tokenizer.from_buffer(self._content)
        model.no_truncation()
        model.no_padding()
        count = partial(
            _count_whole_texts,
            partial(model.encode_batch_fast, add_special_tokens=False),
        )
        return partial(_count_by_words, count) if _can_split_at_spaces(model) else count


def count_tokens(
    docs: DataFrame, tokenizer: TokenizerFile, cache_folder: str
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for every row, adding any misses to the cache.

    Normalization never affects tokenization: null becomes the empty string, which has no tokens,
    and the digest is computed over UTF-8 bytes. Texts are never truncated. Null and duplicate ids
    are preserved. Empty input produces an empty result.
    """
    workspace = Workspace(docs.sparkSession)
    partition_path = f"{files.qualify_path(docs.sparkSession, cache_folder)}/tokenizer={tokenizer.digest}"
    texts = docs.select("doc_id", null_to_empty("text").alias("text")).withColumns(
        {"content_digest": F.unhex(F.sha2("text", 256)), "bearer": F.xxhash64("doc_id")}
    )
    n_bytes = F.octet_length("text").cast("long").alias("n_bytes")
    digests = workspace.stage(
        texts.select("doc_id", "content_digest", "bearer", n_bytes)
    )

    # Pick one representative document (`bearer`) per uncached text, so that its duplicates are
    # not all shuffled to the same task.
    representatives = digests.groupBy("content_digest").agg(
        F.min("bearer").alias("bearer")
    )
    uncached_digests = representatives.join(
        _read_cache(docs.sparkSession, partition_path), "content_digest", "left_anti"
    )
    cache_misses, n_misses = workspace.stage_counted(uncached_digests)
    if n_misses:
        join_keys = ["content_digest", "bearer"]
        uncached_texts = texts.join(
            cache_misses, join_keys, "left_semi"
        ).dropDuplicates(join_keys)
        _compute_token_counts(uncached_texts, tokenizer).write.mode("append").parquet(
            partition_path
        )

    # Deduplicate the cache, since concurrent jobs may each have appended the same digest.
    counts = _read_cache(docs.sparkSession, partition_path).dropDuplicates(
        ["content_digest"]
    )
    joined = salted_left_join(digests, counts, "content_digest", spread_by="doc_id")
    return joined.select("doc_id", "n_bytes", "n_tokens")


def _read_cache(spark: SparkSession, folder: str) -> DataFrame:
    files.make_folder(folder)
    return spark.read.schema(_CACHE_SCHEMA).parquet(files.escape_glob(folder))


def _compute_token_counts(texts: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = tokenizer.counter()
        for batch in batches:
            for chunk in slice_texts(batch["text"], _WORD_BATCH_BYTES):
                digests = batch["content_digest"][chunk]
                counts = count(batch["text"][chunk])
                yield pa.record_batch({"content_digest": digests, "n_tokens": counts})

    return texts.select("content_digest", "text").mapInArrow(
        count_batches, _CACHE_SCHEMA
    )


def _count_whole_texts(
    encode: Callable[[list[str]], list], texts: pa.Array
) -> np.ndarray:
    encoded_batches = (
        encode(texts[chunk].to_pylist())
        for chunk in slice_texts(texts, _ENCODE_BATCH_BYTES)
    )
    return np.fromiter(
        (len(tokens) for batch in encoded_batches for tokens in batch), np.int64
    )


def _count_by_words(count: TokenCounter, texts: pa.Array) -> np.ndarray:
    """Count tokens per text, tokenizing each distinct segment only once.

    Texts are split into segments at each space that follows a visible ASCII character.
    """
    content, text_offsets = unpack_binary(texts.cast(pa.binary()), np.uint8)
    is_visible = (content > ord(" ")) & (content <= ord("~"))
    space_offsets = np.flatnonzero(is_visible[:-1] & (content[1:] == ord(" "))) + 1
    split_offsets = np.insert(
        space_offsets, np.searchsorted(space_offsets, text_offsets), text_offsets
    )
    segments = pack_binary(content, split_offsets).dictionary_encode()
    counts = count(segments.dictionary.cast(pa.string()))[segments.indices.to_numpy()]
    return sums(counts, np.searchsorted(split_offsets, text_offsets))


def _can_split_at_spaces(model: Tokenizer) -> bool:
    """Return whether splitting at spaces preserves tokens, as with the usual byte-level regex."""
    pre_tokenizer = model.pre_tokenizer
    added_tokens = model.get_added_tokens_decoder().values()
    return (
        model.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(token.rstrip or " " in token.content for token in added_tokens)
    )
