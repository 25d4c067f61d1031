"""Queries that run each operator on a corpus folder and summarize the result as counts and digests.

A corpus folder holds `documents.parquet`, `pages.parquet` and `benchmark.parquet`. Every query
takes `(spark, folder)` and writes only to the session's shared scratch space. The `.sql` files next
to this module are DuckDB reference implementations.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import (
    bpe,
    contamination,
    hosts,
    jaccard,
    licenses,
    quality,
    substrings,
)
from tillhouse.llm.pii import detector, examples
from tillhouse.llm.pii.candidates import RULE_BASED_KINDS
from tillhouse.llm.token_counts import TokenizerFile, count_tokens
from tillhouse.llm.warc import archives, index
from tillhouse.sources import files
from tillhouse.sources.scratch import Scratch

URL_RULES = (
    hosts.Rule("block", "net"),
    hosts.Rule("allow", "example.net", "/en/"),
    hosts.Rule("block", "example.com", "/de/"),
    hosts.Rule("allow", "org", "/fr/"),
)

# Phrases for which every match position is reported.
BASE_NOTICES = (
    licenses.Notice("mit", "[under the mit license]"),
    licenses.Notice("apache-2", "[apache license version 2]"),
    licenses.Notice("cc-by-nc", "[cc by nc]"),
)

BPE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
COUNTING_TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(files.escape_glob(f"{folder}/{name}.parquet"))


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in `tokenizer_dir` (default: `$TOKENIZER_DIR`)."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name


def get_reference_sql(name: str) -> str:
    """Return a query's DuckDB reference SQL, covering the columns with a single correct value."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's metrics, failed rules, and base and current policy results."""
    docs = table(spark, folder, "documents")
    ledger = quality.apply_policy(
        quality.build_ledger(docs, Scratch(spark).folder("ledger"))
    )
    return ledger.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.BASE_POLICY.keeps(F.col("failures"))).alias("base_failed"),
        "kept",
        "failures",
        "policy_version",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page as allowed or blocked, by URL rule or weak labels of its host's pages."""
    pages = table(spark, folder, "pages")
    return hosts.classify_urls(pages, hosts.derive_weak_labels(pages), URL_RULES)


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded bytes."""
    vocabulary = bpe.Vocabulary.from_file(
        get_tokenizer_path(BPE_RANKS_FILE, tokenizer_dir)
    )
    return bpe.round_trip(table(spark, folder, "documents"), vocabulary).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component and link count in the near-duplicate graph."""
    return jaccard.jaccard_components(table(spark, folder, "documents"))


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to WARC archives, read them back, and return each page's index record."""
    manifest = archives.write_archives(
        table(spark, folder, "pages"), Scratch(spark).folder("warc")
    )
    return index.resolve_revisits(index.build_capture_index(manifest)).selectExpr(
        "page_id",
        "response.payload_bytes",
        "payload_digest",
        "record_type",
        "IF(record_type = 'revisit', response.page_id, NULL) AS refers_to",
        "url_key",
        "position",
        "visit",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus and summarize each remaining text."""
    deduplicated = substrings.remove_repeated_passages(
        table(spark, folder, "documents")
    )
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each document's benchmark contamination and summarize the matching items."""
    docs = table(spark, folder, "documents")
    benchmark = table(spark, folder, "benchmark")
    return contamination.find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license labels and the positions of its `BASE_NOTICES` matches."""
    notices = (*BASE_NOTICES, *licenses.NOTICES)
    scan_results = licenses.scan_licenses(table(spark, folder, "documents"), notices)
    base_matches = F.filter(
        "matches", lambda match: match["notice"] < len(BASE_NOTICES)
    )
    return scan_results.withColumn("base", base_matches).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.start) AS first_word",
        "array_max(base.start) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, starting from an empty cache."""
    tokenizer = TokenizerFile(
        get_tokenizer_path(COUNTING_TOKENIZER_FILE, tokenizer_dir)
    )
    docs = table(spark, folder, "documents")
    cache_folder = Scratch(spark).folder("token-counts")
    counts = count_tokens(docs, tokenizer, cache_folder)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of those marked `certain`."""
    model = detector.train(examples.generate_examples(spark))
    detections = detector.find_personal_data(table(spark, folder, "documents"), model)
    count_columns = [
        F.expr(f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}")
        for kind in RULE_BASED_KINDS
    ]
    return detections.withColumn(
        "base", F.expr("filter(spans, span -> span.certain)")
    ).select(
        "doc_id",
        *count_columns,
        F.sha2(_format_spans("base"), 256).alias("base_sha256"),
        _format_spans("spans").alias("spans"),
    )


def _format_spans(spans: str) -> Column:
    formatted = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(formatted, ",")
