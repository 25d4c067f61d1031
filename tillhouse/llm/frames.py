"""DataFrame helpers shared by several operators, all in pure Spark SQL."""

import json
import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.sources.scratch import Scratch

# Matches a run of anything but ASCII punctuation, whitespace and control characters in lowercased
# text. Letters come first so that most characters match on the first comparison.
TERM_PATTERN = "[a-z0-9\x80-\U0010ffff]+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace(Scratch):
    """Scratch space that limits a multi-step job's peak disk usage to that of its largest step."""

    def stage(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Stage the DataFrame and let Spark clean up the shuffle files used to compute it."""
        previous_value = self.spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        self.spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            return super().stage(df, partition_by)
        finally:
            self.spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z, so the result is independent of locale and Unicode version."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def null_to_empty(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def terms(column: str) -> Column:
    """Tokenize text into lowercase words without ASCII punctuation; null yields an empty array."""
    return F.regexp_extract_all(
        ascii_lower(null_to_empty(column)), F.lit(TERM_PATTERN), 0
    )


def literal_table(spark: SparkSession, rows: Iterable[dict], schema: str) -> DataFrame:
    """Create a small DataFrame whose rows are embedded in the query plan as a literal."""
    rows_array = F.from_json(F.lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(0, 1, 1, 1).select(F.inline(rows_array))
