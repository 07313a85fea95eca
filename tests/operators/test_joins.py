"""Test that lookups match plain joins and salt hot keys when broadcasting is not possible."""

import pytest
from pyspark.sql.functions import spark_partition_id

from streamgauge.operators.joins import lookup, is_frequent_key_candidate
from streamgauge.session import default_settings
from tests.support.compare import collect_sorted_tuples


@pytest.fixture
def facts(spark):
    key_expr = (
        "case when id < 2000 then 7 when id < 2500 then null else id - 2500 end as key"
    )
    return spark.range(4_000).selectExpr("id", key_expr)


@pytest.fixture
def labels(spark):
    return spark.range(1_000).selectExpr("id as key", "concat('label ', id) as label")


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_matches_plain_join(no_broadcast, facts, labels, how):
    salted_df = lookup(facts, labels, ["key"], spread_by=["id"], how=how)
    assert collect_sorted_tuples(salted_df) == collect_sorted_tuples(
        facts.join(labels, "key", how)
    )


def test_hot_keys_are_spread_across_partitions(spark, no_broadcast, facts, labels):
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined_df = lookup(facts, labels, ["key"], spread_by=["id"])
        key_partitions = collect_sorted_tuples(
            joined_df.select("key", spark_partition_id())
        )
    for hot_key in (7, None):
        assert (
            len(
                {partition_id for key, partition_id in key_partitions if key == hot_key}
            )
            > 1
        )


def test_duplicate_fact_rows_are_spread_across_partitions(spark, no_broadcast, labels):
    duplicates_df = spark.range(100, numPartitions=10).selectExpr("id div 100 as key")
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined_df = lookup(duplicates_df, labels, ["key"], spread_by=["key"])
        assert (
            len(set(collect_sorted_tuples(joined_df.select(spark_partition_id())))) > 1
        )


def test_only_small_lookup_tables_are_broadcast(spark, facts, labels, capsys):
    lookup(facts, labels, ["key"], spread_by=["id"]).explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out
    lookup(facts, spark.range(10**9).toDF("key"), ["key"], spread_by=["id"]).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_candidates_include_all_frequent_keys_with_few_false_positives(facts):
    candidates = collect_sorted_tuples(
        facts.filter(is_frequent_key_candidate(facts, ["key"], 0.1))
        .select("key")
        .distinct()
    )
    assert {(7,), (None,)} <= set(candidates)
    assert len(candidates) <= 10
