"""Substring deduplication by level-wise doubling of the window length.

A window can repeat only if both its halves do. All short windows are counted first, then only the
repeated ones are doubled in length and counted again, until no candidates remain or the target
length is reached: 5, 10, then 20 words. Longer repeats are covered by overlapping windows and need
no extra level. The lower levels only prune candidates; the last level compares 128-bit fingerprints
and finds each sequence's first occurrence.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillhouse.llm import batches
from tillhouse.llm.batches import (
    WordBatch,
    lead_values,
    combine_hashes,
    to_list_array,
    counts_to_offsets,
    pack_binary,
    unpack_binary,
)
from tillhouse.llm.blocks import (
    PARTIAL_COUNTS_SCHEMA,
    DocumentBlocks,
    FingerprintCounter,
)
from tillhouse.llm.frames import Workspace

# Nearly all shorter windows repeat somewhere, so counting them would prune few candidates.
_MIN_WINDOW_LENGTH = 4

# A sequence's first occurrence in a block, stored in `claims`; `at` is its word offset in the block.
_OCCURRENCE_DTYPE = np.dtype(
    [("high", "u8"), ("low", "u8"), ("doc_id", "i8"), ("at", "u4")]
)
_OCCURRENCES_SCHEMA = "bucket long, block long, claims binary, later binary"
_DUPLICATE_STARTS_SCHEMA = "block long, later binary"
_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, text string, "
    "removed array<struct<start: long, end: long>>"
)


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, block_bytes: int = batches.BATCH_BYTES
) -> DataFrame:
    """Remove every word covered by a `window`-word sequence that also occurs earlier.

    Occurrences are ordered by document id, then position. All windows are evaluated against the
    original input. Each output row has `doc_id`, `n_words`, `n_removed`, `text` (the remaining words
    joined by single spaces) and `removed` (zero-based, end-exclusive word ranges).

    Null or blank text has no words and yields an empty string. Input texts are never truncated.
    Rows with the same id are separate documents, one of which counts as earlier, so a duplicate
    row's text is kept once. Null ids sort last. Empty input produces an empty result.
    """
    lengths = get_window_lengths(window)
    workspace = Workspace(docs.sparkSession)
    blocks = DocumentBlocks(docs, workspace, block_bytes)
    counter = blocks.census
    with Workspace(docs.sparkSession) as level_workspace:
        map_blocks = blocks.map
        for level in range(1, len(lengths)):
            partial_counts = map_blocks(
                partial(_count_candidates, counter, lengths[:level]),
                PARTIAL_COUNTS_SCHEMA,
            )
            survivors, n_survivor_rows = level_workspace.stage_counted(
                counter.repeated(partial_counts)
            )
            if not n_survivor_rows:
                empty_df = docs.sparkSession.createDataFrame(
                    [], _DUPLICATE_STARTS_SCHEMA
                )
                return blocks.map_with(
                    empty_df, partial(_remove_duplicate_windows, window), _RESULT_SCHEMA
                )
            map_blocks = partial(blocks.map_with, survivors)
        occurrences = map_blocks(
            partial(_find_first_occurrences, counter, lengths), _OCCURRENCES_SCHEMA
        )
        duplicate_starts = workspace.stage(
            occurrences.groupBy("bucket").applyInArrow(
                _settle, _DUPLICATE_STARTS_SCHEMA
            )
        )
    return blocks.map_with(
        duplicate_starts, partial(_remove_duplicate_windows, window), _RESULT_SCHEMA
    )


def get_window_lengths(window: int) -> list[int]:
    """Return the window length of each level. Halves of an odd-length window overlap by a word."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    lengths = [window]
    while (half := (lengths[0] + 1) // 2) >= _MIN_WINDOW_LENGTH:
        lengths.insert(0, half)
    return lengths


def _compute_fingerprints(
    words: WordBatch, lengths: list[int], half: int = 0
) -> list[np.ndarray]:
    """Compute each level's window fingerprints by combining those of the two half-windows."""
    fingerprints = [words.windows(lengths[0], half)]
    for shorter, longer in pairwise(lengths):
        fingerprints.append(
            combine_hashes(
                fingerprints[-1], lead_values(fingerprints[-1], longer - shorter)
            )
        )
    return fingerprints


def _find_candidates(
    census: FingerprintCounter,
    lengths: list[int],
    words: WordBatch,
    survivors: pa.Table | None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets and fingerprints of last-level windows whose halves both repeat."""
    fingerprints = _compute_fingerprints(words, lengths)
    is_candidate = words.remaining >= lengths[-1]
    if survivors is not None:
        is_repeated = census.counts(fingerprints[-2], survivors) > 1
        is_candidate &= is_repeated & lead_values(
            is_repeated, lengths[-1] - lengths[-2]
        )
    return np.flatnonzero(is_candidate), fingerprints[-1][is_candidate]


def _count_candidates(
    census: FingerprintCounter,
    lengths: list[int],
    docs: pa.Table,
    survivors: pa.Table | None = None,
) -> pa.Table:
    return census.tally(
        docs, _find_candidates(census, lengths, WordBatch(docs["text"]), survivors)[1]
    )


def _find_first_occurrences(
    census: FingerprintCounter,
    lengths: list[int],
    docs: pa.Table,
    survivors: pa.Table | None = None,
) -> pa.Table:
    """Emit each candidate's first occurrence in the block and mark the rest as duplicates."""
    words = WordBatch(docs["text"])
    starts, high_hashes = _find_candidates(census, lengths, words, survivors)
    doc_ids = docs["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
    low_hashes = _compute_fingerprints(words, lengths, half=1)[-1][starts]
    occurrences = np.rec.fromarrays(
        [high_hashes, low_hashes, doc_ids[words.text_no[starts]], starts],
        _OCCURRENCE_DTYPE,
    )
    occurrences = occurrences[
        np.lexsort((low_hashes, high_hashes, census.bucket_of(high_hashes)))
    ]
    is_duplicate = _same_as_previous(occurrences)
    buckets, sizes = np.unique(
        census.bucket_of(occurrences["high"][~is_duplicate]), return_counts=True
    )
    # Within-block duplicates go in an extra final row, bucketed by a hash of the block id alone.
    duplicates_bucket = census.bucket_of(
        batches.mix64(docs["block"][:1].to_numpy().astype(np.uint64))
    )
    return pa.table(
        {
            "bucket": np.append(buckets, duplicates_bucket),
            "block": pa.repeat(docs["block"][0], len(buckets) + 1),
            "claims": pack_binary(
                occurrences[~is_duplicate], counts_to_offsets(np.append(sizes, 0))
            ),
            "later": pack_binary(
                occurrences["at"][is_duplicate],
                counts_to_offsets(np.append(0 * sizes, is_duplicate.sum())),
            ),
        }
    )


def _settle(rows: pa.Table) -> pa.Table:
    """Resolve first occurrences across blocks and return each block's duplicate start offsets."""
    occurrences, offsets = unpack_binary(rows["claims"], _OCCURRENCE_DTYPE)
    block_ids = np.repeat(rows["block"].to_numpy(), np.diff(offsets))
    order = np.lexsort(
        (block_ids, occurrences["doc_id"], occurrences["low"], occurrences["high"])
    )
    is_duplicate = np.empty(len(occurrences), bool)
    is_duplicate[order] = _same_as_previous(occurrences[order])
    duplicate_starts = pack_binary(
        occurrences["at"][is_duplicate],
        counts_to_offsets(batches.sums(is_duplicate, offsets)),
    )
    duplicate_starts = pc.binary_join_element_wise(
        rows["later"].cast(pa.binary()), duplicate_starts, b""
    )
    result = pa.table({"block": rows["block"], "later": duplicate_starts})
    return result.filter(pc.greater(pc.binary_length(duplicate_starts), 0))


def _same_as_previous(occurrences: np.ndarray) -> np.ndarray:
    matches_previous = np.zeros(len(occurrences), bool)
    matches_previous[1:] = (np.diff(occurrences["high"]) == 0) & (
        np.diff(occurrences["low"]) == 0
    )
    return matches_previous


def _remove_duplicate_windows(window: int, docs: pa.Table, later: pa.Table) -> pa.Table:
    words = WordBatch(docs["text"])
    is_duplicate_start = np.zeros(len(words.values), bool)
    is_duplicate_start[unpack_binary(later["later"], np.uint32)[0]] = True
    is_removed = batches.window_coverage_mask(is_duplicate_start, window)
    n_removed = words.per_text(is_removed)
    retained_words = to_list_array(
        words.values.filter(~is_removed), counts_to_offsets(words.counts - n_removed)
    )

    word_positions = words.counts[words.text_no] - words.remaining
    is_range_start = is_removed & ((word_positions == 0) | ~np.roll(is_removed, 1))
    is_range_end = is_removed & ((words.remaining == 1) | ~lead_values(is_removed, 1))
    ranges = pa.StructArray.from_arrays(
        [word_positions[is_range_start], word_positions[is_range_end] + 1],
        ["start", "end"],
    )
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_words": words.counts,
            "n_removed": n_removed,
            "text": pc.binary_join(
                retained_words, pa.scalar(" ", retained_words.type.value_type)
            ),
            "removed": to_list_array(
                ranges, counts_to_offsets(words.per_text(is_range_start))
            ),
        }
    )
