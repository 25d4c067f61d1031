"""From raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

Each stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` is the corpus directory. Every
stage except the last preserves its input columns, regardless of their names. All stages accept
an empty DataFrame and process texts of any length without truncation.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import bpe, contamination, jaccard, quality
from tillhouse.llm.frames import Workspace
from tillhouse.llm.pii import detector, examples
from tillhouse.llm.queries import BPE_RANKS_FILE, table, get_tokenizer_path
from tillhouse.session import get_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including null and empty texts.

    Document ids do not affect the result.
    """
    return quality.filter_by_policy(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster and deduplicate identical rows.

    Rows with a null id or no words are excluded from near-duplicate matching.
    """
    return jaccard.deduplicate_by_component(docs)


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark text.

    Null and empty texts are kept. Rows are evaluated independently, so ids may be null or
    duplicated.
    """
    return contamination.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII and recompute `n_chars` if present. All rows are kept; null texts stay null."""
    redacted_df = detector.redact(
        docs, detector.train(examples.generate_examples(spark))
    )
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `ids` and the SHA-256 of the decoded bytes for each row.

    A null text is encoded as an empty string.
    """
    vocabulary = bpe.Vocabulary.from_file(get_tokenizer_path(BPE_RANKS_FILE))
    return bpe.round_trip(docs, vocabulary).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "ids",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated_documents),
    ("pii", redact_personal_data),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet."""
    workspace = Workspace(spark)
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = workspace.stage(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    run(get_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
