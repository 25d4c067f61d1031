"""Document quality filtering with a ledger of rule-failure bitmasks.

The corpus is scanned once. The ledger stores each document's metrics and one bit per failed rule.
A policy is a versioned set of rules, so evaluating another policy or measuring a rule's impact only
needs bitwise operations on the ledger, not another scan of the corpus.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    WordBatch,
    combine_hashes,
    window_coverage_mask,
    fill_null_texts,
    sums,
    slice_texts,
)
from tillhouse.sources import files

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
    "n_letter_words",
    "n_upper_words",
    "n_abusive_words",
)

# Failure condition for each rule. A rule's position determines its bit, so add new rules at the
# end to keep stored ledgers valid.
RULES = {
    "too_short": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "n_dup_lines > 1 AND 100 * n_dup_lines > 30 * n_lines",
    "word_length": "word_chars < 3 * n_words OR word_chars > 12 * n_words",
    "few_letters": "100 * n_letter_words < 60 * n_words",
    "shouting": "100 * n_upper_words > 40 * n_words",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "teasers": "100 * n_ellipsis_lines > 30 * n_lines",
    "abusive": "n_abusive_words > 1 AND 200 * n_abusive_words > n_words",
}

SYMBOLS = b"#*$%&|<>"

# Common English insults, lower case.
ABUSIVE_WORDS = (
    "asshole bastard bitch clown cretin disgusting dumb dumbass fool idiot idiots imbecile jerk "
    "loser losers moron morons pathetic scum scumbag stupid trash worthless"
).split()


def rules_to_bitmask(*rules: str) -> int:
    """Return the bitmask for the given rules."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules that a document must pass. Published versions are immutable."""

    version: int
    rules: tuple[str, ...]

    def violations(self, failures: Column) -> Column:
        return failures.bitwiseAND(rules_to_bitmask(*self.rules))

    def keeps(self, failures: Column) -> Column:
        return self.violations(failures) == 0


BASE_POLICY = Policy(1, ("too_short", "repeated_windows"))
PROSE_POLICY = Policy(
    2,
    (
        *BASE_POLICY.rules,
        "symbols",
        "repeated_lines",
        "word_length",
        "few_letters",
        "shouting",
    ),
)
CURRENT_POLICY = Policy(3, (*PROSE_POLICY.rules, "bullet_list", "teasers", "abusive"))


def build_ledger(docs: DataFrame, folder: str) -> DataFrame:
    """Evaluate all rules, write the ledger to a new folder as Parquet, and read it back.

    The ledger has `doc_id`, the `METRIC_COLUMNS` and `failures`, with one row per input row, even
    for null or duplicate ids. Null or blank text has all-zero metrics and fails only `too_short`.
    Texts are never truncated. Empty input produces an empty ledger.
    """
    metrics_df = docs.select("doc_id", _metrics_column().alias("measured"))
    ledger = metrics_df.select("doc_id", "measured.*").withColumn(
        "failures", _failure_bitmask()
    )
    ledger.write.parquet(folder)
    return docs.sparkSession.read.schema(ledger.schema).parquet(
        files.escape_glob(folder)
    )


def apply_policy(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add the `kept` and `policy_version` columns to the ledger."""
    policy_columns = {
        "kept": policy.keeps(F.col("failures")),
        "policy_version": F.lit(policy.version),
    }
    return ledger.withColumns(policy_columns)


def filter_by_policy(docs: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Return the rows that pass the policy, with all their columns.

    The failure bitmask is computed inline, so no shuffle is needed.
    """
    metrics_df = docs.select(
        F.struct("*").alias("row"), _metrics_column().alias("measured")
    )
    return (
        metrics_df.select("row", "measured.*")
        .where(policy.keeps(_failure_bitmask()))
        .select("row.*")
    )


def compute_ablations(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Count the documents that fail each rule and the impact of toggling that rule in the policy.

    `docs_at_stake` and `words_at_stake` count what would be recovered by removing a rule from the
    policy, or filtered out by adding one to it. Rules with no failures are listed with zeros.
    """
    counts_by_mask = ledger.groupBy("failures").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )

    def build_ablation(rule: str) -> Column:
        bit = rules_to_bitmask(rule)
        failures = F.col("failures")
        is_only_violation = (
            failures.bitwiseAND(rules_to_bitmask(rule, *policy.rules)) == bit
        )
        return F.struct(
            F.lit(rule).alias("rule"),
            F.lit(rule in policy.rules).alias("in_policy"),
            _sum_if("docs", failures.bitwiseAND(bit) != 0).alias("docs_failing"),
            _sum_if("docs", is_only_violation).alias("docs_at_stake"),
            _sum_if("words", is_only_violation).alias("words_at_stake"),
        )

    ablations = counts_by_mask.agg(
        F.array(*map(build_ablation, RULES)).alias("effects")
    )
    return ablations.select(F.inline("effects"))


def _sum_if(column: str, condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0))


def _failure_bitmask() -> Column:
    bit_exprs = (
        f"IF({condition}, {rules_to_bitmask(rule)}L, 0L)"
        for rule, condition in RULES.items()
    )
    return F.expr(" | ".join(bit_exprs))


def _metrics_column() -> Column:
    @F.arrow_udf(", ".join(f"{name} long" for name in METRIC_COLUMNS))
    def metrics_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_metrics(fill_null_texts(texts[chunk]))
                for chunk in slice_texts(texts)
            ]
        )

    return metrics_udf("text")


def _compute_metrics(texts: pa.Array) -> pa.StructArray:
    metrics = _compute_word_metrics(WordBatch(texts)) | _compute_line_metrics(texts)
    text_bytes = np.asarray(texts.cast(pa.binary()))
    metrics["n_symbols"] = [
        len(text) - len(text.translate(None, SYMBOLS)) for text in text_bytes
    ]
    columns = [pa.array(metrics[name], pa.int64()) for name in METRIC_COLUMNS]
    return pa.StructArray.from_arrays(columns, METRIC_COLUMNS)


def _compute_word_metrics(words: WordBatch) -> dict[str, np.ndarray]:
    vocabulary = words.encoded.dictionary
    word_ids = words.encoded.indices.to_numpy()
    normalized = pc.ascii_lower(pc.ascii_trim(vocabulary, ".,;:!?\"'()"))
    per_word = {
        "word_chars": pc.utf8_length(vocabulary),
        "n_letter_words": pc.match_substring_regex(vocabulary, r"\pL"),
        "n_upper_words": pc.utf8_is_upper(vocabulary),
        "n_abusive_words": pc.is_in(normalized, pa.array(ABUSIVE_WORDS)),
    }
    metrics = {
        name: words.per_text(np.asarray(value)[word_ids])
        for name, value in per_word.items()
    }
    window_hashes = combine_hashes(words.windows(5), words.text_no.astype(np.uint64))
    is_repeated = pd.Index(window_hashes).duplicated(keep=False) & (
        words.remaining >= 5
    )
    return metrics | {
        "n_words": words.counts,
        "n_repeat_words": words.per_text(window_coverage_mask(is_repeated, 5)),
    }


def _compute_line_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.values
    trimmed = pc.ascii_trim_whitespace(line_lists.values)
    has_word = pc.binary_length(trimmed).to_numpy() > 0
    line_ids = lines.dictionary_encode().indices.to_numpy()
    is_duplicate = pd.Index(
        pc.list_parent_indices(line_lists).to_numpy() << 32 | line_ids
    ).duplicated()
    per_line = {
        "n_lines": has_word,
        "n_dup_lines": has_word & is_duplicate,
        "n_bullet_lines": pc.match_substring_regex(trimmed, r"^[-*•‣◦]\s"),
        "n_ellipsis_lines": pc.or_(
            pc.ends_with(trimmed, "..."), pc.ends_with(trimmed, "…")
        ),
    }
    return {
        name: sums(value, line_lists.offsets.to_numpy())
        for name, value in per_line.items()
    }
