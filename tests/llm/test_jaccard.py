import random
from itertools import combinations

import pytest

from tests.llm.support import documents, lowercase_ascii, generate_text, words
from tests.support import override_spark_conf, get_executed_plan, values
from tillhouse.llm import jaccard
from tillhouse.llm.components import connected_components
from tillhouse.llm.jaccard import jaccard_components, deduplicate_by_component


def reference_jaccard_components(texts, shingle_size=5, threshold_percent=75):
    shingles = [
        {
            tuple(tokens[start : start + shingle_size])
            for start in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }
        for tokens in (words(lowercase_ascii(text)) for text in texts)
    ]
    roots, degrees = list(range(len(shingles))), [0] * len(shingles)
    for i, j in combinations(range(len(shingles)), 2):
        overlap = len(shingles[i] & shingles[j])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingles[i]) + len(shingles[j]) - overlap
        ):
            degrees[i] += 1
            degrees[j] += 1
            low, high = sorted((roots[i], roots[j]))
            roots = [low if root == high else root for root in roots]
    return list(zip(range(len(shingles)), map(len, shingles), roots, degrees))


def generate_near_duplicates(seed):
    """Generate clusters of exact and randomly edited copies, plus texts sharing boilerplate."""
    rng, texts = random.Random(seed), []
    for cluster_id in range(12):
        variants = [
            generate_text(
                cluster_id, rng.choice([3, 8, 30, 120]), vocabulary=300
            ).split()
        ]
        for _ in range(rng.choice([1, 5, 70])):
            tokens = list(rng.choice(variants))
            for _ in range(rng.randrange(3)):
                start = rng.randrange(len(tokens) + 1)
                tokens[start : start + rng.randrange(3)] = generate_text(
                    rng.random(), rng.randrange(3), 9
                ).split()
            variants.append(tokens)
        texts += map(" ".join, variants)
    texts += [
        f"{generate_text(i, i % 25)} {generate_text(-1, 60)}" for i in range(100, 160)
    ]
    return rng.sample(texts, len(texts))


def test_matches_reference_on_corpus_and_edge_cases(spark, texts):
    texts = [*texts, *(text and text.upper() for text in texts[-11:]), texts[-1][5000:]]
    assert values(
        jaccard_components(documents(spark, texts))
    ) == reference_jaccard_components(texts)


@pytest.mark.parametrize(
    "length, percent, group_size", [(5, 75, 7), (2, 50, 1), (3, 100, 512)]
)
def test_finds_all_edges_with_small_groups_and_blocks(
    spark, length, percent, group_size
):
    texts = generate_near_duplicates(length)
    result_df = jaccard_components(
        documents(spark, texts), length, percent, group_size, 5000
    )
    assert values(result_df) == reference_jaccard_components(texts, length, percent)


def test_prelinking_large_clusters_preserves_components(spark):
    texts = generate_near_duplicates(1)
    result_df = jaccard_components(
        documents(spark, texts), group_size=4, count_links=False
    )
    assert values(result_df) == [row[:3] for row in reference_jaccard_components(texts)]


def test_templated_texts_match_directly_transitively_or_not_at_all(spark):
    suffix_lengths = {1: 3, 2: 14, 3: 14}
    texts = [
        f"{generate_text(template_id, 60)} {generate_text(100 * template_id + i, length)}"
        for template_id, length in suffix_lengths.items()
        for i in range(5)
    ]
    texts.append(generate_text(2, 60))
    actual = values(jaccard_components(documents(spark, texts)))
    assert actual == reference_jaccard_components(texts)
    assert [row[2:] for row in actual[4::5]] == [(0, 4), (5, 1), (14, 0)]


@pytest.mark.parametrize("own_words", [91, 43])
def test_shared_footer_creates_no_cross_group_candidates(spark, monkeypatch, own_words):
    footer = generate_text(1000, 60)
    pair_counts = []
    original_group_pairs = jaccard._group_pairs
    # At these lengths both texts in a pair have the same minimum overlap, so they share a group.
    texts = [
        f"{prefix}{generate_text(i, own_words)} {footer}"
        for i in range(150)
        for prefix in ("", f"x{i} ")
    ]

    def spy_group_pairs(groups_df):
        pair_counts.append(original_group_pairs(groups_df).count())
        return original_group_pairs(groups_df)

    monkeypatch.setattr(jaccard, "_group_pairs", spy_group_pairs)
    result_df = jaccard_components(documents(spark, texts), group_size=16)
    assert values(result_df) == reference_jaccard_components(texts)
    assert pair_counts == [0]


def test_dropping_few_duplicates_does_not_shuffle_texts(spark, scratch):
    docs = scratch.stage(
        documents(
            spark, [generate_text(1, 30), generate_text(1, 30), generate_text(2, 30)]
        )
    )
    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": 1}):
        deduped_df = deduplicate_by_component(docs)
        assert "hashpartitioning" not in get_executed_plan(deduped_df)
        assert values(deduped_df, "doc_id") == [0, 2]


def test_inclusive_threshold_with_null_and_duplicate_ids(spark):
    tokens = generate_text(1, 12).split()
    texts = [
        " ".join(part)
        for part in (tokens, tokens[:10], tokens[3:], tokens, ["x"], ["x"])
    ]
    docs = documents(spark, texts, ids=[5, 6, 7, None, 9, 9])
    assert values(jaccard_components(docs)) == [
        (None, 8, None, 0),
        (5, 8, 5, 1),
        (6, 6, 5, 1),
        (7, 5, 7, 0),
        (9, 1, 9, 1),
        (9, 1, 9, 1),
    ]
    deduped_df = deduplicate_by_component(docs)
    assert (deduped_df.columns, values(deduped_df, "doc_id")) == (
        docs.columns,
        [None, 5, 7, 9],
    )


def test_compares_texts_only_for_duplicate_ids(spark, scratch):
    texts = [
        generate_text(1, 30),
        generate_text(1, 30),
        generate_text(2, 30),
        generate_text(3, 30),
        generate_text(3, 30),
        None,
    ]
    deduped_df = deduplicate_by_component(scratch.stage(documents(spark, texts)))
    assert values(deduped_df, "doc_id") == [0, 2, 3, 5]
    assert "hashpartitioning" not in get_executed_plan(deduped_df)
    for shared_id in (7, None):
        deduped_df = deduplicate_by_component(
            documents(spark, texts, ids=[0, 1, *[shared_id] * 4])
        )
        assert len(rows := values(deduped_df, "doc_id", "text")) == 4
        assert set(rows) == {
            (0, texts[0]),
            (shared_id, texts[2]),
            (shared_id, texts[3]),
            (shared_id, None),
        }


def test_empty_input(spark):
    assert jaccard_components(documents(spark, [])).count() == 0


def test_long_chains_converge_to_min_node_id(spark, scratch):
    shuffled_nodes = random.Random(0).sample(range(100, 140), 40)
    edges = [
        sorted(pair)[::-1]
        for path in (range(40), shuffled_nodes)
        for pair in zip(path, path[1:])
    ]
    roots_df = connected_components(
        spark.createDataFrame(edges, "high long, low long"), scratch
    )
    assert values(roots_df) == [
        (n, n // 100 * 100) for n in [*range(1, 40), *range(101, 140)]
    ]
