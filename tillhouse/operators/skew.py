"""Salted join that handles key skew regardless of the session's adaptive execution settings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.session import get_shuffle_partitions


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, *join_keys: str, spread_by: str
) -> DataFrame:
    """Left-join a lookup table of any size to a DataFrame whose join keys may be skewed.

    Rows are salted with a hash of `spread_by`. Each lookup row is replicated only for the salts
    that occur with its key, which avoids unnecessary replication of rare keys.
    """
    n_salts = 4 * get_shuffle_partitions(df.sparkSession)
    salted_df = df.withColumn("salt", F.pmod(F.xxhash64(spread_by), F.lit(n_salts)))
    salted_lookup_df = (
        salted_df.select(*join_keys, "salt").distinct().join(lookup_df, list(join_keys))
    )
    return salted_df.join(salted_lookup_df, [*join_keys, "salt"], "left").drop("salt")
