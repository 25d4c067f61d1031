"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix.

1. Compute each shingle's document frequency. Prune documents with too many unique shingles.
2. Collapse exact duplicates, and equal-sized documents that differ only in unique shingles, into
   one equivalence class. They have the same similarity to every other document, so each class is
   compared only once.
3. Partition similar classes into groups of bounded size. A group stores the union of its tokens
   (shingle fingerprints) and which members contain each. Boilerplate shared by unrelated texts never
   determines their group, since the resulting mixed groups would all have to be compared pairwise.
4. Generate candidate group pairs from the matrix, stored sparsely as (token, group) rows. Prefix
   filtering uses only each set's rarest tokens, so boilerplate produces no join matches.
5. Query each member of one group against the other group. Its overlap with the union is an upper
   bound on its overlap with any member, so only queries that pass are compared with the members.

Links are counted inside the task that finds them and only a spanning forest is emitted, so a large
family of near-duplicates is never materialized as a table of pairs. Counting all links in such a
family still takes quadratic time. When only components are needed, neighbouring groups are linked
first, and groups already known to be connected are never compared.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm import token_groups
from tillhouse.llm.batches import (
    BATCH_BYTES,
    WordBatch,
    combine_hashes,
    counts_to_offsets,
    pack_binary,
    mix64,
    sums,
)
from tillhouse.llm.blocks import (
    PARTIAL_COUNTS_SCHEMA,
    DocumentBlocks,
    FingerprintCounter,
)
from tillhouse.llm.components import connected_components
from tillhouse.llm.frames import Workspace
from tillhouse.operators.skew import salted_left_join
from tillhouse.sources.rows import create_empty_df

_TOKENS_PER_GROUP = 500_000
_MAX_BROADCAST_IDS = 1_000_000

_SHINGLE_SETS_SCHEMA = (
    "doc_id long, digest binary, "
    "n_shingles long, n_shared long, family long, kin long, rivals long, tokens binary"
)
_LINKS_SCHEMA = "doc_id long, anchor long, n_links long"


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 75,
    group_size: int = 512,
    block_bytes: int = BATCH_BYTES,
    count_links: bool = True,
) -> DataFrame:
    """Find connected components, linking documents with a Jaccard similarity of at least `percent`.

    Texts are split on ASCII whitespace, with A to Z lowercased. A text shorter than `shingle_words`
    words forms a single shingle. Shingles are compared by 64-bit fingerprint. The result contains
    `doc_id`, `n_shingles`, `component_id` (the smallest id in the component) and, if `count_links`
    is set, `n_links`. `group_size` and `block_bytes` control task size and don't affect the result.

    A null or blank text has no shingles and no links. Texts are never truncated. The threshold is
    inclusive. Rows with the same id are one node in the graph, and duplicate rows link to each
    other. A row with a null id has no links and a null component. Empty input produces an empty
    result.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be above 0 and at most 100")
    with Workspace(docs.sparkSession) as workspace:
        shingle_sets = _build_shingle_sets(
            docs, shingle_words, percent, block_bytes, workspace
        )
        classes = workspace.stage(_build_equivalence_classes(shingle_sets, percent))
        known_roots = create_empty_df(
            docs.sparkSession, {"node": "long", "root": "long"}
        )
        groups, metrics = workspace.stage_measured(
            _split_into_groups(classes, known_roots, percent, group_size),
            split="count(parts)",
        )
        if metrics["split"] and not count_links:
            split_groups = groups.where("parts > 1")
            neighbour_links = _find_links(
                split_groups,
                workspace.stage(_find_neighbour_pairs(split_groups)),
                percent,
            )
            known_roots = connected_components(
                _links_to_edges(neighbour_links), workspace
            )
            groups = workspace.stage(
                _split_into_groups(classes, known_roots, percent, group_size)
            )
        links = workspace.stage(
            _find_links(groups, workspace.stage(_group_pairs(groups)), percent)
        )
        roots = connected_components(
            _links_to_edges(links).union(known_roots), workspace
        )
        result = _build_document_results(shingle_sets, classes, links, roots)
        return Workspace(docs.sparkSession).stage(
            result if count_links else result.drop("n_links")
        )


def deduplicate_by_component(docs: DataFrame, **options: int) -> DataFrame:
    """Keep the rows with the smallest id in each component, preserving all columns.

    Rows with the same id and text are kept once. A row with a null id is never a near-duplicate.
    """
    components = jaccard_components(docs, count_links=False, **options)
    id_stats = components.groupBy("doc_id").agg(
        F.expr("count(*) AS n_rows"),
        F.expr("count_if(component_id < doc_id) = 0 AS stays"),
    )
    duplicate_ids, metrics = Workspace(docs.sparkSession).stage_measured(
        id_stats.where("n_rows > 1 OR NOT stays").drop("n_rows"),
        size="count(*)",
        repeated="count_if(stays)",
    )
    if metrics["size"] <= _MAX_BROADCAST_IDS:
        duplicate_ids = F.broadcast(duplicate_ids)
    join_condition = docs["doc_id"].eqNullSafe(duplicate_ids["doc_id"])
    unique_docs = docs.join(duplicate_ids, join_condition, "left_anti")
    if not metrics["repeated"]:
        return unique_docs
    # Only rows with a repeated id need to be shuffled to compare their texts.
    repeated_id_docs = docs.join(
        duplicate_ids.where("stays"), join_condition, "left_semi"
    )
    return unique_docs.union(repeated_id_docs.dropDuplicates(["doc_id", "text"]))


def _build_shingle_sets(
    docs: DataFrame, length: int, percent: int, block_bytes: int, workspace: Workspace
) -> DataFrame:
    with Workspace(docs.sparkSession) as block_workspace:
        blocks = DocumentBlocks(docs, block_workspace, block_bytes)
        counter = blocks.census
        partial_counts = blocks.map(
            lambda block: counter.tally(block, _extract_shingles(block, length)[0]),
            PARTIAL_COUNTS_SCHEMA,
        )
        shared = block_workspace.stage(counter.repeated(partial_counts))
        build_rows = partial(_build_shingle_set_rows, counter, length, percent)
        return workspace.stage(
            blocks.map_with(shared, build_rows, _SHINGLE_SETS_SCHEMA)
        )


def _extract_shingles(docs: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingles of each document in a block, and each shingle's document index."""
    words = WordBatch(pc.ascii_lower(docs["text"]))
    is_complete = words.remaining >= np.minimum(words.counts, length)[words.text_no]
    tokens = words.windows(length)[is_complete]
    doc_idx = words.text_no[is_complete]
    is_first = (
        ~pd.Series(combine_hashes(tokens, doc_idx.astype(np.uint64)))
        .duplicated()
        .to_numpy()
    )
    return tokens[is_first], doc_idx[is_first]


def _build_shingle_set_rows(
    census: FingerprintCounter,
    length: int,
    percent: int,
    docs: pa.Table,
    shared: pa.Table,
) -> pa.Table:
    """Build one `_SHINGLE_SETS_SCHEMA` row per document.

    `tokens` holds the tokens shared with other documents, rarest first, and is empty if the document
    cannot have a link. Any linked document must contain a token from the set's prefix, and `rivals`
    is the highest document frequency in that prefix.

    `family` and `kin` are MinHash values. `family` excludes tokens far more frequent than the set's
    typical token, and `kin` excludes tokens with a document frequency above twice `rivals`.
    """
    tokens, doc_idx = _extract_shingles(docs, length)
    set_sizes = np.bincount(doc_idx, minlength=len(docs))
    doc_freq = census.counts(tokens, shared)
    min_overlap = -(-set_sizes * percent // 100)
    n_shared = sums(doc_freq > 1, counts_to_offsets(set_sizes))
    n_shared[(n_shared < min_overlap) | np.asarray(docs["doc_id"].is_null())] = 0
    shared_idx = np.flatnonzero((doc_freq > 1) & (n_shared > 0)[doc_idx])
    shared_idx = shared_idx[np.argsort(tokens[shared_idx])]
    shared_idx = shared_idx[
        np.argsort(doc_idx[shared_idx] << 32 | doc_freq[shared_idx], kind="stable")
    ]
    tokens, doc_freq, doc_idx = (
        tokens[shared_idx],
        doc_freq[shared_idx],
        doc_idx[shared_idx],
    )

    offsets = counts_to_offsets(n_shared)
    n_remaining = offsets[1:][doc_idx] - np.arange(len(tokens))
    max_prefix_freq, typical_freq = np.zeros((2, len(docs)), np.int64)
    max_prefix_freq[n_shared > 0] = doc_freq[n_remaining == min_overlap[doc_idx]]
    typical_freq[n_shared > 0] = doc_freq[
        n_remaining == (min_overlap - min_overlap // 3)[doc_idx]
    ]
    # Near-duplicates differ in their rare tokens, so a MinHash of the other tokens groups them.
    family_minhash, kin_minhash = np.full((2, len(docs)), np.iinfo(np.int64).max)
    in_suffix = n_remaining <= min_overlap[doc_idx]
    hashes = mix64(tokens).view(np.int64)
    for minhash, reference_freq in (
        (family_minhash, typical_freq),
        (kin_minhash, max_prefix_freq),
    ):
        is_informative = in_suffix & (doc_freq <= 2 * reference_freq[doc_idx])
        np.minimum.at(minhash, doc_idx[is_informative], hashes[is_informative])
    hash_sums = (
        sums(values, offsets, np.uint64) for values in (tokens, mix64(~tokens))
    )
    digests = np.column_stack(
        [
            combine_hashes(hash_sum, set_sizes.astype(np.uint64))
            for hash_sum in hash_sums
        ]
    )
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "digest": pack_binary(digests.ravel(), 2 * np.arange(len(docs) + 1)),
            "n_shingles": set_sizes,
            "n_shared": n_shared,
            "family": family_minhash,
            "kin": kin_minhash,
            "rivals": max_prefix_freq,
            "tokens": pack_binary(tokens, offsets),
        }
    )


def _build_equivalence_classes(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Return one row per equivalence class that may have links, identified by its smallest id.

    `copies` is the member count, and `mutual` is true if the members link to each other.
    """
    class_attributes = [F.first(name).alias(name) for name in shingle_sets.columns[2:]]
    mutual_expr = f"100 * n_shared >= {percent} * (2 * n_shingles - n_shared) AS mutual"
    return (
        shingle_sets.where("rivals > 0")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            *class_attributes,
        )
        .selectExpr("*", mutual_expr)
    )


def _split_into_groups(
    classes: DataFrame, known_roots: DataFrame, percent: int, group_size: int
) -> DataFrame:
    """Partition classes into groups by known component, falling back to `family`.

    A class whose prefix tokens occur only in its own members is skipped. Classes with a low `rivals`
    count are partitioned by `kin` to keep them together. `parts` is null if no split was needed.
    """
    candidate_classes = (
        classes.where(f"rivals > least(copies, {np.iinfo(np.uint32).max - 1})")
        .join(_get_component_membership(known_roots), "doc_id", "left")
        .withColumn(
            "family", F.expr("struct(component IS NULL, coalesce(component, family))")
        )
    )
    n_parts = F.greatest(
        F.count("*") / group_size, F.sum("n_shingles") / _TOKENS_PER_GROUP
    )
    large_families = (
        candidate_classes.groupBy("family")
        .agg(F.ceil(n_parts).alias("parts"))
        .where("parts > 1")
    )
    members = salted_left_join(
        candidate_classes, large_families, "family", spread_by="digest"
    )
    partition_hash = (
        f"if(2 * rivals <= {group_size}, xxhash64(0, kin), xxhash64(0, digest))"
    )
    members = members.withColumn(
        "part", F.expr(f"pmod({partition_hash}, coalesce(parts, 1))")
    )

    def build_group(rows: pa.Table) -> pa.Table:
        group = token_groups.build(rows, percent)
        return pa.table(
            {name: rows[name][:1] for name in ("component", "parts")} | group
        )

    schema = f"component long, parts long, {token_groups.GROUP_SCHEMA}"
    groups = members.groupBy("family", "part").applyInArrow(build_group, schema)
    return groups.withColumn("group_id", F.monotonically_increasing_id())


def _find_neighbour_pairs(groups: DataFrame) -> DataFrame:
    """Pair each group with its most frequent predecessor across its prefix tokens."""
    previous_group_id = F.lag("group_id").over(
        Window.partitionBy("token").orderBy("group_id")
    )
    matrix = groups.select("group_id", F.inline("prefix")).withColumn(
        "previous", previous_group_id
    )
    return (
        matrix.groupBy("group_id").agg(F.mode("previous").alias("queries_id")).dropna()
    )


def _group_pairs(groups: DataFrame) -> DataFrame:
    """Return the candidate group pairs that share a prefix token and pass the size filter.

    Groups in the same known component share one matrix column, so they are not paired together.
    """
    matrix_column = F.expr(
        "struct(component IS NULL, coalesce(component, group_id)) AS column"
    )
    matrix = (
        groups.select(matrix_column, F.inline("prefix"))
        .groupBy("token", "column")
        .agg(F.min("size").alias("size"), F.max("reach").alias("reach"))
    )
    join_condition = "a.token = b.token AND a.column < b.column AND a.size <= b.reach AND b.size <= a.reach"
    pairs = matrix.alias("a").join(matrix.alias("b"), F.expr(join_condition))
    group_ids = groups.select(matrix_column, "group_id")
    return (
        pairs.selectExpr("a.column AS queries", "b.column")
        .distinct()
        .join(group_ids.toDF("queries", "queries_id"), "queries")
        .join(group_ids, "column")
        .select("queries_id", "group_id")
    )


def _links_to_edges(links: DataFrame) -> DataFrame:
    return links.where("anchor < doc_id").selectExpr("doc_id AS high", "anchor AS low")


def _get_component_membership(roots: DataFrame) -> DataFrame:
    """Return `doc_id` and `component` for every linked node, including the roots."""
    return roots.selectExpr(
        "explode(array(node, root)) AS doc_id", "root AS component"
    ).distinct()


def _find_links(groups: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    group_struct = F.struct(*token_groups.STORED_COLUMNS).alias("group")
    packed_groups = groups.select("group_id", group_struct)
    query_groups = packed_groups.toDF("queries_id", "queries")
    paired_groups = (
        pairs.join(query_groups, "queries_id")
        .join(packed_groups, "group_id")
        .select("queries", "group")
    )
    self_join_groups = groups.where("n_members > 1 AND component IS NULL").select(
        group_struct
    )
    links_within = self_join_groups.mapInArrow(
        partial(_find_links_in_batches, token_groups.find_links_within, percent),
        _LINKS_SCHEMA,
    )
    links_between = paired_groups.mapInArrow(
        partial(_find_links_in_batches, token_groups.find_links_between, percent),
        _LINKS_SCHEMA,
    )
    return links_within.union(links_between)


def _find_links_in_batches(
    find: Callable[..., np.ndarray], percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        links = [
            find(*(group.as_py() for group in row), percent)
            for row in zip(*batch.columns)
        ]
        yield pa.record_batch([*np.hstack(links)], ["doc_id", "anchor", "n_links"])


def _build_document_results(
    shingle_sets: DataFrame, classes: DataFrame, links: DataFrame, roots: DataFrame
) -> DataFrame:
    external_link_counts = links.groupBy("doc_id").agg(
        F.sum("n_links").alias("outside")
    )
    class_results = (
        classes.join(external_link_counts, "doc_id", "left")
        .join(_get_component_membership(roots), "doc_id", "left")
        .withColumn("links", F.expr("if(mutual, copies - 1, 0) + nvl(outside, 0)"))
        .where("links > 0 OR component IS NOT NULL")
        .selectExpr("digest", "coalesce(component, doc_id) AS root", "links")
    )
    docs = shingle_sets.select("doc_id", "n_shingles", "digest", "rivals")
    joined_docs = salted_left_join(
        docs.where("rivals > 0"), class_results, "digest", spread_by="doc_id"
    )
    return joined_docs.unionByName(
        docs.where("rivals = 0"), allowMissingColumns=True
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(root, doc_id) AS component_id",
        "nvl(links, 0) AS n_links",
    )
