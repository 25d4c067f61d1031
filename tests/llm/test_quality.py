from collections import Counter
from pathlib import Path

from tests.llm.support import collect_by_id, documents, generate_text, words
from tests.support import get_executed_plan, values
from tillhouse.llm import quality, queries


def reference_quality_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(5)
    }
    n_symbols = sum((text or "").count(symbol) for symbol in "#*$%&|<>")
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference(spark, scratch, texts):
    ledger = collect_by_id(
        quality.build_ledger(documents(spark, texts), scratch.folder("ledger"))
    )
    assert [ledger[i][1:6] for i in range(len(texts))] == list(
        map(reference_quality_metrics, texts)
    )


def test_each_rule_sets_its_own_bit(spark, scratch):
    clean_words = generate_text(1, 100).split()
    failing_texts = {
        "too_short": None,
        "repeated_windows": " ".join(clean_words + clean_words[:20]),
        "symbols": "$ ".join(clean_words),
        "repeated_lines": "menu\n" * 3 + " ".join(clean_words),
        "word_length": " ".join(word * 3 for word in clean_words),
        "few_letters": " ".join(map(str, range(1000, 1100))),
        "shouting": " ".join(clean_words).upper(),
        "bullet_list": "\n".join(f"- {generate_text(i, 9)}" for i in range(10)),
        "teasers": "...\n".join(clean_words),
        "abusive": " ".join(clean_words) + " Idiot, you clown!",
    }
    docs = documents(spark, [*failing_texts.values(), " ".join(clean_words)])
    ledger_df = quality.build_ledger(docs, scratch.folder("ledger"))
    assert list(failing_texts) == list(quality.RULES)
    assert values(ledger_df, "doc_id", "failures") == [
        *enumerate([*(1 << n for n in range(10)), 0])
    ]


def test_ratio_equal_to_threshold_passes(spark, scratch):
    repeated_text = f"{generate_text(1, 5)} {generate_text(1, 5)}"
    docs = documents(
        spark,
        [
            f"{repeated_text} {generate_text(2, 40)}",
            f"{repeated_text} {generate_text(2, 39)}",
        ],
    )
    ledger_df = quality.build_ledger(docs, scratch.folder("ledger"))
    assert values(quality.apply_policy(ledger_df), "doc_id", "kept") == [
        (0, True),
        (1, False),
    ]


def test_policies_and_ablations_need_only_the_ledger(spark):
    short_mask, symbols_mask, abusive_mask = map(
        quality.rules_to_bitmask, ("too_short", "symbols", "abusive")
    )
    rows = [
        (0, 50),
        (short_mask, 3),
        (short_mask | symbols_mask, 4),
        (symbols_mask, 20),
        (symbols_mask, 30),
        (abusive_mask, 70),
    ]
    ledger_df = spark.createDataFrame(rows, "failures long, n_words long")
    policies = quality.BASE_POLICY, quality.PROSE_POLICY, quality.CURRENT_POLICY
    pass_counts = [
        quality.apply_policy(ledger_df, policy).filter("kept").count()
        for policy in policies
    ]
    assert pass_counts == [4, 2, 1]
    ablations_df = quality.compute_ablations(ledger_df, quality.PROSE_POLICY)
    assert values(ablations_df.filter("docs_failing > 0")) == [
        ("abusive", False, 1, 1, 70),
        ("symbols", True, 3, 2, 50),
        ("too_short", True, 2, 1, 3),
    ]


def test_filter_preserves_columns_and_null_or_duplicate_ids_in_one_pass(spark):
    docs = documents(
        spark, [generate_text(1, 30)] * 3 + [None, ""], ids=[1, 1, None, 2, None]
    )
    filtered_df = quality.filter_by_policy(docs)
    assert filtered_df.columns == docs.columns
    assert values(filtered_df, "doc_id") == [None, 1, 1]
    assert get_executed_plan(filtered_df).count("ArrowEvalPython") == 1


def test_empty_input(spark, scratch):
    ledger_df = quality.build_ledger(documents(spark, []), scratch.folder("ledger"))
    assert ledger_df.count() == 0
    assert values(quality.compute_ablations(ledger_df), "docs_failing") == [0] * len(
        quality.RULES
    )


def test_current_policy_agrees_with_labels(spark, sample_snapshot):
    sf_dir = str(Path(sample_snapshot).with_name("sf0.01"))
    ledger_df = queries.quality_ledger(spark, sf_dir).filter("n_words >= 10")
    labeled_df = ledger_df.join(queries.table(spark, sf_dir, "labels"), "doc_id")
    pass_rates_df = labeled_df.selectExpr(
        "avg(int(kept)) FILTER (WHERE quality = 1 AND toxic = 0)",
        "avg(int(kept)) FILTER (WHERE quality = 0)",
        "avg(int(kept)) FILTER (WHERE toxic = 1)",
    )
    clean_pass_rate, low_quality_pass_rate, toxic_pass_rate = pass_rates_df.first()
    assert (
        clean_pass_rate > 0.97
        and low_quality_pass_rate < 0.05
        and toxic_pass_rate < 0.25
    )
