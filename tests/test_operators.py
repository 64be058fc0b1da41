"""Test that the skew-resistant operators match their built-in Spark equivalents."""

import math
import random
from collections import Counter
from itertools import combinations
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    desc_nulls_last,
    row_number,
    spark_partition_id,
)

from quotemill.operators.joins import (
    flag_bloom_matches,
    lookup_join,
    repeat_in_order_sql,
    assign_tiles,
    tiled_join,
    tiled_pairs,
)
from quotemill.operators.ordering import add_preceding_max, add_row_number
from quotemill.operators.ranking import dense_rank, top_n_per_group
from quotemill.operators.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    snapshot,
)
from quotemill.operators.sizing import can_broadcast
from quotemill.sources import files
from tests.support import assert_rows_equal, create_dataframe, settings


@pytest.fixture
def skewed(spark):
    """Return 30,000 rows, a third with hot key 0 and some with a null key."""
    return spark.range(30_000).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 101 > 0 THEN id % 997 END AS key"
    )


@pytest.fixture
def scores(spark):
    rng = random.Random(4)
    values = [None, 0.0, -0.0, 1e300, -1e300, 1e-300, math.inf, -math.inf] * 40
    values += [round(rng.gauss(0, 10 ** rng.randint(0, 6)), 1) for _ in range(2000)]
    rows = [(index, rng.choice("ab"), value) for index, value in enumerate(values)]
    return create_dataframe(
        spark, "id int, part string, score double", rows + rows[:50]
    )


def largest_task_share(df) -> float:
    partition_sizes = [
        row[1] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_matches_builtin_join(spark, skewed, as_if_large, how):
    lookup_df = spark.range(1200).selectExpr("id % 600 AS key", "id AS value")
    assert_rows_equal(
        lookup_join(skewed, lookup_df, "key", "id", how),
        skewed.join(lookup_df, "key", how),
    )


def test_salted_lookup_spreads_hot_key_across_partitions(spark, skewed, as_if_large):
    lookup_df = spark.range(997).selectExpr("id AS key")
    assert largest_task_share(skewed.join(lookup_df, "key")) > 1 / 3
    assert largest_task_share(lookup_join(skewed, lookup_df, "key", "id")) < 1 / 5


def test_aqe_splits_skewed_partition_when_salt_is_constant(spark, as_if_large):
    df = spark.range(0, 300_000, 1, 16).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "0 AS same", "xxhash64(id) AS payload"
    )
    low_threshold_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, low_threshold_conf):
        joined_df = lookup_join(df, df.groupBy("key").count(), "key", spread="same")
        assert largest_task_share(joined_df.filter("payload <> count")) < 1 / 5


@pytest.mark.parametrize(
    ("threshold", "fits"), [("10MB", True), ("1k", False), ("-1", False)]
)
def test_can_broadcast_respects_session_threshold(spark, skewed, threshold, fits):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert can_broadcast(materialize(skewed)) is fits


def test_tiled_join_matches_builtin_join(skewed):
    left_df = skewed.filter("id < 400").union(skewed.filter("id < 30"))
    right_df = skewed.filter("id < 250").withColumnRenamed("id", "other")
    assert_rows_equal(
        tiled_join(left_df, right_df, ["key"], side=16), left_df.join(right_df, "key")
    )


def test_tile_sizes_are_bounded(skewed):
    df = skewed.filter("id < 3000")
    left_df, right_df, join_keys = assign_tiles(df, df, ["key"], side=100)
    for tiled_df in (left_df, right_df):
        assert tiled_df.groupBy(join_keys).count().agg(F.max("count")).first()[0] < 150


def test_repeat_in_order(spark):
    df = create_dataframe(
        spark, "name string, times bigint", [("c", 1), ("a", 70_000), ("b", 65_536)]
    )
    repeated_df = spark.sql(repeat_in_order_sql("{rows}", "times", ["name"]), rows=df)
    names = [row.name for row in repeated_df.collect()]
    assert names == sorted(names)
    assert Counter(names) == {"a": 70_000, "b": 65_536, "c": 1}


@pytest.mark.parametrize("within", [[], ["part"]])
def test_dense_rank_matches_window_function(scores, as_if_large, within):
    window = Window.partitionBy(*within)
    expected_df = scores.select(
        "*",
        F.dense_rank().over(window.orderBy(desc_nulls_last("score"))),
        F.dense_rank().over(window.orderBy(asc_nulls_last("score"))),
    )
    assert_rows_equal(
        dense_rank(scores, {"down": "score", "up": "score"}, within, ["up"]),
        expected_df,
    )


def test_top_n_per_group_keeps_all_ties(scores):
    rank = F.dense_rank().over(Window.partitionBy("part").orderBy(desc("score")))
    expected_df = scores.withColumn("rank", rank).filter("rank <= 5")
    assert_rows_equal(
        top_n_per_group(scores, "rank", "score", ["part"], 5).select(
            expected_df.columns
        ),
        expected_df,
    )


def test_add_row_number_matches_window_function(skewed, as_if_large):
    order_by = [desc("key"), "id"]
    expected_df = skewed.withColumn(
        "number", row_number().over(Window.orderBy(order_by))
    )
    assert_rows_equal(add_row_number(skewed, "number", order_by), expected_df)


def test_add_preceding_max_matches_window_function(skewed, as_if_large):
    value = col("id") + 20 * col("key")
    preceding_window = Window.orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    expected_df = skewed.withColumn("most", F.max(value).over(preceding_window))
    assert_rows_equal(add_preceding_max(skewed, "most", value, ["id"]), expected_df)


def test_snapshot_stores_rows_collects_metrics_and_deletes_on_discard(spark):
    range_snapshot = snapshot(spark.range(10), total=F.sum("id"))
    snapshot_dir = Path(range_snapshot.folder.path.removeprefix("file://"))
    assert (
        range_snapshot.measures == {"total": 45} and range_snapshot.rows.count() == 10
    )
    range_snapshot.discard()
    assert not snapshot_dir.exists() and snapshot_dir.parent.exists()


def test_scratch_scope_deletes_only_snapshots_created_in_scope(spark):
    outer_snapshot = snapshot(spark.range(1))
    with scratch_scope():
        inner_snapshot = snapshot(spark.range(1))
    assert files.exists(spark, outer_snapshot.folder.path) and not files.exists(
        spark, inner_snapshot.folder.path
    )


def test_scratch_folder_uses_configured_checkpoint_dir(monkeypatch):
    monkeypatch.setattr("quotemill.operators.scratch._application_folders", {})
    session = SimpleNamespace(
        sparkContext=None, conf={"spark.checkpoint.dir": "/shared/"}
    )
    assert create_scratch_folder(session, "rows").path.startswith("/shared/quotemill-")


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "rows")


@pytest.mark.parametrize("side", [4, 1000])
def test_tiled_pairs_lists_each_pair_once(spark, as_if_large, side):
    ids_by_key = {"crowded": range(30), "small": range(3), "single": range(1)}
    rows = [(key, member_id) for key, ids in ids_by_key.items() for member_id in ids]
    df = create_dataframe(spark, "key string, id bigint", rows)
    expected = [
        (key, *pair) for key, ids in ids_by_key.items() for pair in combinations(ids, 2)
    ]
    assert sorted(tiled_pairs(df, ["key"], "id", side).collect()) == sorted(expected)


@pytest.mark.parametrize(("max_words", "most_flagged"), [(1, 5000), (1000, 520)])
def test_bloom_filter_has_no_false_negatives_at_any_size(
    spark, max_words, most_flagged
):
    flagged_df = flag_bloom_matches(
        spark.range(5000), spark.range(0, 5000, 10), "hit", max_words
    )
    hits = {row.id for row in flagged_df.filter("hit").collect()}
    assert hits >= set(range(0, 5000, 10)) and len(hits) <= most_flagged
    assert flagged_df.filter("NOT hit").count() == 5000 - len(hits)
