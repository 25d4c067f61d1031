"""Test the numbering, ranking and key operators against plain Python results."""

import random
from collections import Counter

import pytest

from tests.support import override_spark_conf, values
from tillhouse.operators import keys
from tillhouse.operators.skew import salted_left_join
from tillhouse.sources.rows import create_local_df


@pytest.fixture
def many_slices(spark):
    conf = {"spark.sql.shuffle.partitions": 7, "spark.sql.adaptive.enabled": False}
    with override_spark_conf(spark, conf):
        yield


@pytest.fixture
def lopsided():
    """Return (id, kind, value) rows in random order, skewed towards one kind and one value."""
    rng = random.Random(5)
    rows = [
        (
            row_id,
            rng.choice("aaaaaabc"),
            rng.choice([7, 7, rng.randint(-300_000, 300_000)]),
        )
        for row_id in range(500)
    ]
    rng.shuffle(rows)
    return rows


def table(spark, rows):
    return create_local_df(spark, rows, "id bigint, kind string, value bigint")


def test_get_first_per_key_preserves_entire_rows(spark, lopsided):
    result_df = keys.get_first_per_key(
        table(spark, lopsided), ["value"], ["kind", "id"]
    )
    expected = {
        row[2]: row
        for row in sorted(lopsided, key=lambda r: (r[1], r[0]), reverse=True)
    }
    assert values(result_df, "id", "kind", "value") == sorted(expected.values())


def test_surrogate_keys_are_unique_and_independent_of_input_order(spark, many_slices):
    def build_key_map(df):
        keys_df = df.selectExpr("id % 5000 AS key").distinct()
        return dict(
            values(keys.with_surrogate_keys(keys_df, "new_id", ["key"], above=2**40))
        )

    asc_ids = build_key_map(spark.range(0, 9000, 1, 2))
    desc_ids = build_key_map(spark.range(9000, 0, -1, 5))
    assert asc_ids == desc_ids
    assert len(set(asc_ids.values())) == 5000
    assert 2**40 < min(asc_ids.values()) <= max(asc_ids.values()) < 2**40 + 6000


def test_surrogate_keys_are_unique_across_partitions_and_preserve_partition_count(
    spark,
):
    keyed_df = keys.with_surrogate_keys(
        spark.range(0, 200, 1, 64), "new_id", ["id"], above=0
    )
    assert len(set(values(keyed_df, "new_id"))) == 200
    assert len(set(values(keyed_df, "spark_partition_id()"))) == 64


def test_salted_join_matches_left_join_and_distributes_hot_key(spark, many_slices):
    skewed_df = spark.range(7000).selectExpr(
        "id", "if(id % 2 = 0, 0, nullif(id % 50, 1)) AS key"
    )
    lookup_df = spark.range(40).selectExpr("id AS key", "-id AS found")
    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        joined_df = salted_left_join(skewed_df, lookup_df, "key", spread_by="id")
        assert values(joined_df) == values(skewed_df.join(lookup_df, "key", "left"))
        assert max(Counter(values(joined_df, "spark_partition_id()")).values()) < 2500
