import random

import pytest

from tests.llm.support import documents, generate_text, words
from tests.support import get_executed_plan, values
from tillhouse.llm.substrings import get_window_lengths, remove_repeated_passages

COLUMNS = "doc_id", "n_words", "n_removed", "text"


def reference_substring_dedup(texts, window_size=20):
    seen, rows = set(), []
    for doc_id, tokens in enumerate(map(words, texts)):
        removed_positions = set()
        for start in range(len(tokens) - window_size + 1):
            if (ngram := " ".join(tokens[start : start + window_size])) in seen:
                removed_positions.update(range(start, start + window_size))
            seen.add(ngram)
        deduped_text = " ".join(
            word for i, word in enumerate(tokens) if i not in removed_positions
        )
        rows.append((doc_id, len(tokens), len(removed_positions), deduped_text))
    return rows


def test_matches_reference_on_corpus_and_edge_cases(spark, texts):
    texts = [*texts, texts[-1][300_000:]]
    result_df = remove_repeated_passages(documents(spark, texts), block_bytes=50_000)
    assert values(result_df, *COLUMNS) == reference_substring_dedup(texts)


@pytest.mark.parametrize("window", [1, 13, 20])
def test_keeps_windows_whose_halves_only_repeat_separately(spark, window):
    texts = [
        generate_text(i, random.Random(i).randrange(90), vocabulary=2)
        for i in range(150)
    ]
    result_df = remove_repeated_passages(
        documents(spark, texts), window, block_bytes=2000
    )
    assert values(result_df, *COLUMNS) == reference_substring_dedup(texts, window)


def test_removed_ranges_with_null_negative_and_duplicate_ids(spark):
    passage = generate_text(1, 25)
    other_passage = generate_text(2, 20)
    texts = [passage, f"a {passage} b {passage}", passage, other_passage, other_passage]
    result_df = remove_repeated_passages(
        documents(spark, texts, ids=[None, 4, -3, 7, 7])
    )
    assert values(result_df, "doc_id", "removed") == [
        (None, [(0, 25)]),
        (-3, []),
        (4, [(1, 26), (27, 52)]),
        (7, []),
        (7, [(0, 20)]),
    ]


def test_window_lengths_double_and_search_stops_without_candidates(spark):
    assert get_window_lengths(20) == [5, 10, 20]
    result_df = remove_repeated_passages(
        documents(spark, [generate_text(1, 50), generate_text(2, 50)])
    )
    assert values(result_df, "n_removed") == [0, 0]
    assert "Bucketed: true" in get_executed_plan(result_df)
    assert get_executed_plan(result_df).count("Exchange") == 1


def test_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
