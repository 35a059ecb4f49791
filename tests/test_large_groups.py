"""Compare the operators that split large groups with NumPy, using skewed synthetic data with one hot key."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from millgauge.operators.blocks import pack_blocks, assign_blocks
from millgauge.operators.groups import join_lookup
from millgauge.operators.metrics import compute_ranking_metrics
from millgauge.operators.ordering import with_position, with_running_aggregates
from millgauge.sources.tables import create_small_table
from tests.helpers import INF, NAN, pairwise_auc, group_by, to_matrix, rows


@pytest.fixture(scope="module")
def skewed(spark):
    rng = np.random.default_rng(1)
    keys = (
        ["hot"] * 1500
        + [None] * 300
        + ["single"]
        + [f"k{n}" for n in rng.integers(20, size=700)]
    )
    values = [*rng.integers(40, size=len(keys) - 3).astype(float), NAN, INF, None]
    records = zip(range(len(keys)), keys, rng.permutation(values), [None] * len(keys))
    return create_small_table(
        spark, records, "id long, key string, value double, empty double"
    ).repartition(5)


def test_positions_and_running_aggregates(skewed, any_blocks):
    df = skewed.where("value < 100").withColumn("wave", F.sin("id") * F.col("id"))
    order_by = [F.desc("value"), "id"]
    actual = rows(
        with_position(
            with_running_aggregates(
                df, ["key"], order_by, sums=["value"], maxima=["wave"]
            ),
            ["key"],
            order_by,
        )
    )
    assert len(actual) == df.count()
    for group in group_by("key", actual).values():
        group.sort(key=lambda row: (-row["value"], row["id"]))
        values, waves = to_matrix(group, ["value", "wave"]).T
        assert [row["position"] for row in group] == list(range(len(group)))
        assert [row["value_before"] for row in group] == list(values.cumsum() - values)
        assert [row["wave_before"] for row in group] == [
            None,
            *np.maximum.accumulate(waves)[:-1],
        ]
        assert {(row["value_total"], row["group_rows"]) for row in group} == {
            (values.sum(), len(group))
        }


def test_auc_with_many_ties(skewed, any_blocks):
    scored_df = skewed.selectExpr(
        "key", "id % 701 / 700 AS score", "id % 701 + id * 37 % 500 > 700 AS positive"
    )
    groups = group_by("key", rows(scored_df))
    for row in rows(compute_ranking_metrics(scored_df, ["key"])):
        scores, labels = to_matrix(groups[row["key"]], ["score", "positive"]).T
        assert row["auc_score"] == (
            pytest.approx(pairwise_auc(scores, labels))
            if 0 < labels.mean() < 1
            else None
        )


def test_blocks_have_bounded_size_and_preserve_all_rows(skewed, small_blocks):
    assigned_df = assign_blocks(skewed, ["key"], "id").withColumn(
        "point", F.array("value", "empty")
    )
    blocks = rows(pack_blocks(assigned_df, ["key", "block"], "point", "id"))
    assert max(block["rows"] for block in blocks) < 260
    assert all(len(block["point"]) == 2 * block["rows"] for block in blocks)
    assert sorted(row_id for block in blocks for row_id in block["id"]) == list(
        range(skewed.count())
    )


def test_uses_skew_join_when_lookup_is_too_large_to_broadcast(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(0, 90_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id % 1000, 1)) AS key"
    )
    means_df = df.groupBy("key").agg(F.avg("id").alias("mean"))
    result_df = (
        join_lookup(df, means_df, ["key"])
        .groupBy("key")
        .agg(F.count_if(F.col("id") >= F.col("mean")).alias("above"))
    )
    assert sum(row.above for row in result_df.collect()) == 45_000
    assert "skew=true" in result_df._jdf.queryExecution().executedPlan().toString()
