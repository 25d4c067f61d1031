"""Byte-level BPE encoding and decoding, with merges driven by a segment tree over byte positions.

Text is pre-tokenized into pieces with a regex. Each piece starts as one token per byte, and the
lowest-ranked adjacent pair is merged until no mergeable pair remains. Each leaf of the tree holds
the rank of the pair starting at its byte, with the position in the low bits, so the root is always
the leftmost lowest-ranked pair. A merge updates three leaves, so encoding a piece of n bytes takes
O(n log n) in the worst case.
"""

import base64
import itertools
import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillhouse.llm.batches import (
    BATCH_BYTES,
    fill_null_texts,
    to_list_array,
    counts_to_offsets,
    slice_by_size,
    slice_texts,
)
from tillhouse.llm.pieces import SPLIT_PATTERN, PreTokenizer

# Pieces up to this length are common, so their merges are vectorized with NumPy. Longer pieces are
# too rare to benefit from batching and are merged one at a time.
_SHORT_PIECE_BYTES = 255

_NO_TOKEN = -1
_NO_RANK = (1 << 30) - 1
_POSITION_MASK = (1 << 32) - 1

_ENCODED_SCHEMA = "doc_id long, ids array<int>"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, decoded binary"

Batches = Iterator[pa.RecordBatch]


class Vocabulary:
    """BPE tokens indexed by rank (which is also the token id), and their merge table."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.splitter = PreTokenizer(pattern)
        self.byte_ids = np.array([ranks[bytes([value])] for value in range(256)])
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )
        merges = {
            ranks[token[:split_pos]] << 32 | ranks[token[split_pos:]]: rank
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        }
        self.pairs = np.fromiter(merges, np.int64)
        self.pair_ranks = np.fromiter(merges.values(), np.int64)

    @classmethod
    def from_file(
        cls, path: str | os.PathLike, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Read a `.tiktoken` file, which has a base64 token and its rank on each line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each row into `doc_id` and `ids`. Adds no special tokens and needs no shuffle.

    Null or empty text yields no token ids. Texts and pieces are never truncated. `doc_id` is only
    passed through, so it may be null or duplicated. Empty input returns an empty DataFrame.
    """
    return _select_texts(docs).mapInArrow(
        partial(_encode_batches, vocabulary), _ENCODED_SCHEMA
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode token ids to bytes, returning `doc_id`, `ids` and `decoded`.

    The output is binary because a token sequence may end in the middle of a character. Null `ids`
    decode to null; an out-of-range token id raises an error.
    """
    ids_df = encoded.selectExpr(
        "bigint(doc_id) AS doc_id", "CAST(ids AS array<int>) AS ids"
    )
    return ids_df.mapInArrow(partial(_decode_batches, vocabulary), _DECODED_SCHEMA)


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compute `decode(encode(docs))` with one Python worker per task instead of two."""

    def encode_and_decode(batches: Batches) -> Batches:
        return _decode_batches(vocabulary, _encode_batches(vocabulary, batches))

    return _select_texts(docs).mapInArrow(encode_and_decode, _DECODED_SCHEMA)


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.selectExpr("bigint(doc_id) AS doc_id", "text")


def _encode_batches(vocabulary: Vocabulary, batches: Batches) -> Batches:
    encoder = Encoder(vocabulary)
    for batch in batches:
        for row_slice in slice_texts(batch["text"]):
            ids = encoder.encode(fill_null_texts(batch["text"][row_slice]))
            yield pa.record_batch({"doc_id": batch["doc_id"][row_slice], "ids": ids})


def _decode_batches(vocabulary: Vocabulary, batches: Batches) -> Batches:
    for batch in batches:
        token_counts = pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
        for row_slice in slice_by_size(token_counts, BATCH_BYTES // 2):
            ids = batch["ids"][row_slice]
            tokens = to_list_array(
                vocabulary.tokens.take(ids.flatten()),
                counts_to_offsets(token_counts[row_slice]),
            )
            decoded = pc.if_else(ids.is_valid(), pc.binary_join(tokens, b""), None)
            yield batch[row_slice].append_column("decoded", decoded)


class Encoder:
    """Encodes text batches within a task, deduplicating each batch's pieces before merging."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._pairs = pd.Index(vocabulary.pairs)
        self._pair_ranks = np.append(vocabulary.pair_ranks, _NO_RANK)
        self._rank_of_pair = dict(
            zip(vocabulary.pairs.tolist(), vocabulary.pair_ranks.tolist())
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        pieces_per_text = self._vocabulary.splitter.split(texts)
        pieces = pa.concat_arrays(pieces_per_text).dictionary_encode()
        ids = self._encode_pieces(pieces.dictionary).take(pieces.indices)
        return to_list_array(
            ids.values,
            ids.offsets.to_numpy()[counts_to_offsets(list(map(len, pieces_per_text)))],
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        # A piece in the vocabulary maps directly to its token, even if no merge order produces it.
        direct_ids = pc.index_in(pieces, self._vocabulary.tokens)
        lengths = pc.binary_length(pieces).to_numpy()
        widths = np.where(
            np.asarray(direct_ids.is_valid()), 1, 1 << np.frexp(lengths)[1].astype(int)
        )
        chunks = [pa.array([], pa.list_(pa.int32()))]
        for width in np.unique(widths).tolist():
            mask = widths == width
            if width == 1:
                chunks.append(
                    to_list_array(direct_ids.filter(mask), np.arange(mask.sum() + 1))
                )
            elif width <= _SHORT_PIECE_BYTES + 1:
                chunks.append(self._merge_side_by_side(pieces.filter(mask), width))
            else:
                merged = [
                    self._merge(piece, width)
                    for piece in pieces.filter(mask).to_pylist()
                ]
                chunks.append(pa.array(merged, chunks[0].type))
        return pa.concat_arrays(chunks).take(
            np.argsort(np.argsort(widths, kind="stable"))
        )

    def _merge(self, piece: bytes, width: int) -> list[int]:
        """Apply BPE merges to one piece. The last of `width` leaves is a sentinel for both ends."""
        ids = self._vocabulary.byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        ids += [_NO_TOKEN] * (width - len(ids))
        next_pos = [*range(1, width), 0]
        prev_pos = [width - 1, *range(width - 1)]

        def compute_leaf(pos: int) -> int:
            return (
                self._rank_of_pair.get(ids[pos] << 32 | ids[next_pos[pos]], _NO_RANK)
                << 32
                | pos
            )

        tree = [*itertools.repeat(0, width), *map(compute_leaf, range(width))]
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while (rank := tree[1] >> 32) != _NO_RANK:
            left = tree[1] & _POSITION_MASK
            right = next_pos[left]
            ids[left], ids[right] = rank, _NO_TOKEN
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for changed_pos in (right, left, prev_pos[left]):
                node = width + changed_pos
                tree[node] = compute_leaf(changed_pos)
                while node := node >> 1:
                    tree[node] = min(tree[2 * node], tree[2 * node + 1])
        return [token_id for token_id in ids if token_id != _NO_TOKEN]

    def _merge_side_by_side(self, pieces: pa.Array, width: int) -> pa.ListArray:
        """Vectorized `_merge`: each iteration applies the next merge to every unfinished piece.

        Pieces are laid out in one flat leaf array with a stride of `width`. `levels[k]` has one
        node per 2^k leaves, so the last level holds one root per piece.
        """
        byte_mask = np.arange(width) < pc.binary_length(pieces).to_numpy()[:, None]
        piece_bytes = np.frombuffer(b"".join(np.asarray(pieces)), np.uint8)
        ids = np.full(byte_mask.size, _NO_TOKEN)
        ids[byte_mask.ravel()] = self._vocabulary.byte_ids[piece_bytes]
        positions = np.arange(byte_mask.size).reshape(byte_mask.shape)
        next_pos = np.roll(positions, -1, axis=1).ravel()
        prev_pos = np.roll(positions, 1, axis=1).ravel()

        def compute_leaves(pos: np.ndarray) -> np.ndarray:
            pair_indices = self._pairs.get_indexer(ids[pos] << 32 | ids[next_pos[pos]])
            return self._pair_ranks[pair_indices] << 32 | pos

        levels = [compute_leaves(positions.ravel())]
        while len(levels[-1]) > len(pieces):
            levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
        while len(best_pairs := levels[-1][levels[-1] >> 32 != _NO_RANK]):
            left = best_pairs & _POSITION_MASK
            right = next_pos[left]
            ids[left], ids[right] = best_pairs >> 32, _NO_TOKEN
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for node in (right, left, prev_pos[left]):
                levels[0][node] = subtree_min = compute_leaves(node)
                for child_level, parent_level in itertools.pairwise(levels):
                    subtree_min = np.minimum(subtree_min, child_level[node ^ 1])
                    node = node >> 1
                    parent_level[node] = subtree_min
        is_token = ids != _NO_TOKEN
        return to_list_array(
            ids[is_token].astype(np.int32),
            counts_to_offsets(is_token.reshape(byte_mask.shape).sum(axis=1)),
        )
