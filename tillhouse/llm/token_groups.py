"""Serialization and comparison of groups of sets, each one column of the token-group matrix."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tillhouse.llm.batches import to_list_array, unpack_binary

STORED_COLUMNS = ("members", "tokens", "bits")
GROUP_SCHEMA = (
    "n_members long, members binary, tokens binary, bits binary, "
    "prefix array<struct<token: long, size: long, reach: long>>"
)

_MEMBER_DTYPE = np.dtype([("doc_id", "i8"), ("n_shingles", "i8"), ("copies", "i8")])
_TOKEN_BATCH_SIZE = 4096


def build(sets: pa.Table, percent: int) -> dict:
    """Build the `GROUP_SCHEMA` columns: the sets' sorted token union and a token-member bit matrix.

    `prefix` supports prefix filtering. It lists the tokens that could be the rarest one a member
    shares with a similar set. `size` is the size of the smallest member with that prefix token, and
    `reach` is the size of the largest set that could match through it.
    """
    members = np.rec.fromarrays(
        [sets[name].to_numpy() for name in _MEMBER_DTYPE.names], _MEMBER_DTYPE
    )
    tokens, offsets = unpack_binary(sets["tokens"], np.int64)
    member_idx = np.repeat(np.arange(len(members)), np.diff(offsets))
    union, token_idx = np.unique(tokens, return_inverse=True)
    bits = np.zeros((len(union), (len(members) + 7) // 8), np.uint8)
    np.bitwise_or.at(
        bits, (token_idx, member_idx >> 3), (128 >> (member_idx & 7)).astype(np.uint8)
    )

    sizes = members["n_shingles"][member_idx]
    suffix_lengths = offsets[1:][member_idx] - np.arange(len(tokens))
    in_prefix = 100 * suffix_lengths >= percent * sizes
    min_sizes = np.full(len(union), sizes.max())
    max_match_sizes = np.zeros(len(union), np.int64)
    np.minimum.at(min_sizes, token_idx[in_prefix], sizes[in_prefix])
    np.maximum.at(
        max_match_sizes,
        token_idx[in_prefix],
        suffix_lengths[in_prefix] * (100 + percent) // percent - sizes[in_prefix],
    )
    prefix = pa.StructArray.from_arrays(
        [union, min_sizes, max_match_sizes], ["token", "size", "reach"]
    )
    prefix = prefix.filter(max_match_sizes > 0)
    serialized = {
        name: [array.tobytes()]
        for name, array in zip(STORED_COLUMNS, (members, union, bits))
    }
    return {
        "n_members": [len(members)],
        **serialized,
        "prefix": to_list_array(prefix, [0, len(prefix)]),
    }


def find_links_within(group: dict, percent: int) -> np.ndarray:
    """Find the links (pairs that meet the Jaccard threshold) among a group's members.

    Returns a three-row array with one column per linked member: its id, the minimum id in its
    connected component over these links, and the number of documents it links to.
    """
    members, _, bits = _deserialize_group(group)
    ids, sizes, copies = (members[name] for name in _MEMBER_DTYPE.names)
    overlaps = _count_overlaps(bits, len(members))
    adjacency = _meets_jaccard_threshold(
        overlaps, sizes[:, None], sizes, percent
    ) | np.eye(len(members), dtype=bool)
    link_stats = np.stack(
        [ids, _propagate_min_ids(adjacency, ids, ids)[0], adjacency @ copies - copies]
    )
    return link_stats[:, link_stats[2] > 0]


def find_links_between(queries: dict, group: dict, percent: int) -> np.ndarray:
    """Find links between members of `queries` and `group`, in the format of `find_links_within`."""
    sources, source_tokens, source_bits = _deserialize_group(queries)
    targets, target_tokens, target_bits = _deserialize_group(group)
    _, source_idx, target_idx = np.intersect1d(
        source_tokens, target_tokens, assume_unique=True, return_indices=True
    )
    source_bits, target_bits = source_bits[source_idx], target_bits[target_idx]

    max_overlaps = sum(
        chunk.sum(axis=0, dtype=np.int64) for chunk in _rows(source_bits, len(sources))
    )
    min_target_sizes = np.maximum(max_overlaps, targets["n_shingles"].min())
    is_candidate = _meets_jaccard_threshold(
        max_overlaps, sources["n_shingles"], min_target_sizes, percent
    )
    if not is_candidate.any():
        return np.empty((3, 0), np.int64)

    chunk_pairs = zip(
        _rows(source_bits, len(sources)), _rows(target_bits, len(targets))
    )
    overlaps = sum(
        (source_chunk[:, is_candidate].T @ target_chunk).astype(np.int64)
        for source_chunk, target_chunk in chunk_pairs
    )
    sources = sources[is_candidate]
    adjacency = _meets_jaccard_threshold(
        overlaps, sources["n_shingles"][:, None], targets["n_shingles"], percent
    )
    ids = sources["doc_id"], targets["doc_id"]
    link_counts = adjacency @ targets["copies"], sources["copies"] @ adjacency
    link_stats = np.stack(
        [
            np.concatenate(pair)
            for pair in (ids, _propagate_min_ids(adjacency, *ids), link_counts)
        ]
    )
    return link_stats[:, link_stats[2] > 0]


def _deserialize_group(group: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    tokens = np.frombuffer(group["tokens"], np.int64)
    bits = np.frombuffer(group["bits"], np.uint8).reshape(len(tokens), -1)
    return np.frombuffer(group["members"], _MEMBER_DTYPE), tokens, bits


def _rows(bits: np.ndarray, n_members: int) -> Iterator[np.ndarray]:
    """Yield the token-member matrix in float32 chunks small enough for their sums to be exact."""
    for start in range(0, len(bits), _TOKEN_BATCH_SIZE):
        chunk = bits[start : start + _TOKEN_BATCH_SIZE]
        yield np.unpackbits(chunk, axis=1, count=n_members).astype(np.float32)


def _count_overlaps(bits: np.ndarray, n_members: int) -> np.ndarray:
    """Count the tokens shared by each pair of members. Identical token rows are multiplied once."""
    patterns, counts = np.unique(bits.view(f"V{bits.shape[1]}"), return_counts=True)
    chunks = _rows(patterns.view(np.uint8).reshape(len(counts), -1), n_members)
    weight_chunks = np.split(
        counts, range(_TOKEN_BATCH_SIZE, len(counts), _TOKEN_BATCH_SIZE)
    )
    return sum(
        ((chunk.T * weights) @ chunk).astype(np.int64)
        for chunk, weights in zip(chunks, weight_chunks)
    )


def _meets_jaccard_threshold(
    overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray, percent: int
) -> np.ndarray:
    return 100 * overlap >= percent * (size + other_size - overlap)


def _propagate_min_ids(
    adjacency: np.ndarray, row_ids: np.ndarray, column_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Propagate the minimum id between linked rows and columns until convergence."""
    while True:
        column_ids = np.minimum(
            column_ids, np.where(adjacency, row_ids[:, None], column_ids).min(axis=0)
        )
        new_row_ids = np.minimum(
            row_ids, np.where(adjacency, column_ids, row_ids[:, None]).min(axis=1)
        )
        if np.array_equal(new_row_ids, row_ids):
            return row_ids, column_ids
        row_ids = new_row_ids
