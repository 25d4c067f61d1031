from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tests.llm.support import documents, generate_text, terms, with_conflicting_columns
from tests.support import override_spark_conf, values
from tillhouse.llm.contamination import drop_contaminated, find_contamination


def benchmark(spark, items):
    return with_conflicting_columns(
        spark.createDataFrame(list(items), "item_id long, text string")
    )


def reference_contamination(texts, items):
    ngram_index = defaultdict(set)
    for item_id, tokens in enumerate(map(terms, items)):
        for start in range(max(len(tokens) - 12, bool(tokens))):
            ngram_index[tuple(tokens[start : start + 13])].add(item_id)
    rows = []
    for doc_id, tokens in enumerate(map(terms, texts)):
        hit_positions, item_ids = set(), set()
        for size in set(map(len, ngram_index)):
            for start in range(len(tokens) - size + 1):
                if matched_ids := ngram_index.get(tuple(tokens[start : start + size])):
                    hit_positions.update(range(start, start + size))
                    item_ids |= matched_ids
        rows.append(
            (
                doc_id,
                len(tokens),
                len(hit_positions),
                sorted(item_ids),
                20 * len(hit_positions) >= max(len(tokens), 1),
            )
        )
    return rows


def test_matches_reference_on_corpus_and_edge_cases(spark, sample_snapshot, texts):
    items = pq.read_table(f"{sample_snapshot}/benchmark.parquet")["text"].to_pylist()
    items += [
        None,
        "",
        "?!",
        "ONE",
        "école",
        "two, three",
        texts[-1][600_000:600_300],
        "w " * 14,
    ]
    result_df = find_contamination(
        documents(spark, texts), benchmark(spark, enumerate(items))
    )
    assert values(result_df) == reference_contamination(texts, items)


@pytest.mark.parametrize(("shingle_words", "broadcast_shingles"), [(5, 0), (2, 1000)])
def test_matches_reference_with_many_partial_matches(
    spark, shingle_words, broadcast_shingles
):
    texts = [generate_text(i, i, vocabulary=2) for i in range(120)]
    items = [generate_text(-i, i, vocabulary=2) for i in range(6, 30)]
    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = find_contamination(
            documents(spark, texts),
            benchmark(spark, enumerate(items)),
            shingle_words=shingle_words,
            broadcast_shingles=broadcast_shingles,
        )
        assert values(result_df) == reference_contamination(texts, items)


def test_inclusive_threshold_with_null_and_duplicate_ids(spark):
    item = generate_text(1, 13)
    benchmark_df = benchmark(spark, [(3, item), (3, item), (None, "secret answer")])
    texts = [
        f"{item} {generate_text(2, 247)}",
        f"{item} {generate_text(2, 248)}",
        item,
        "clean",
        "Secret answer",
    ]
    docs = documents(spark, texts, ids=[1, 2, 4, 4, None])
    assert values(find_contamination(docs, benchmark_df)) == [
        (None, 2, 2, [], True),
        (1, 260, 13, [3], True),
        (2, 261, 13, [3], False),
        (4, 1, 0, [], False),
        (4, 13, 13, [3], True),
    ]
    clean_df = drop_contaminated(docs, benchmark_df)
    assert (clean_df.columns, values(clean_df, "doc_id")) == (docs.columns, [2, 4])


@pytest.mark.parametrize("broadcast_bytes", ["-1", "10m"])
def test_keeps_clean_rows_with_null_or_duplicate_ids(spark, broadcast_bytes):
    item = generate_text(1, 13)
    docs = documents(spark, [item, item, "clean", None] * 2, ids=[1] * 4 + [None] * 4)
    with override_spark_conf(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
    ):
        clean_df = drop_contaminated(docs, benchmark(spark, [(1, item)]))
        assert values(clean_df, "doc_id", "text") == [
            (None, None),
            (None, "clean"),
            (1, None),
            (1, "clean"),
        ]


def test_empty_tables(spark):
    result_df = find_contamination(documents(spark, ["a b"]), benchmark(spark, []))
    assert values(result_df) == [(0, 2, 0, [], False)]
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).count()
        == 0
    )
