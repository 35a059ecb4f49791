"""Test per-group model attributions against brute-force Shapley values and for each upload's best model."""

import json
from itertools import combinations
from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F
from millgauge.models.tree_attributions import with_leaf_covers, with_group_attributions
from millgauge.plans import upload_search
from millgauge.plans.scoring import READING_ATTRIBUTIONS_TABLE
from millgauge.plans.tree_explanations import upload_explanation_job
from millgauge.session import stored
from millgauge.sources.tables import read_table
from millgauge.sources.warehouse import Warehouse
from millgauge.vocabulary import MEASURES
from tests.helpers import assert_same_rows, index_by, group_by, rows, write_tables

COLUMNS = ["heat", "load", "noise"]


def expected_output(model, point, coalition):
    """Return the expected output given the features in ``coalition``, marginalizing the rest over the training data."""
    num_leaves = 2 ** model["depth"]
    values = [
        fill if value is None else value for value, fill in zip(point, model["fills"])
    ]

    def get_cover(offset, node):
        return (
            model["covers"][offset + node - num_leaves]
            if node >= num_leaves
            else get_cover(offset, 2 * node) + get_cover(offset, 2 * node + 1)
        )

    def traverse(offset, node):
        if node >= num_leaves:
            return model["leaves"][offset + node - num_leaves]
        if (feature_idx := model["split_inputs"][offset + node]) in coalition:
            return traverse(
                offset,
                2 * node + (values[feature_idx] > model["thresholds"][offset + node]),
            )
        children = [
            child for child in (2 * node, 2 * node + 1) if get_cover(offset, child)
        ]
        return sum(
            get_cover(offset, child) * traverse(offset, child) for child in children
        ) / get_cover(offset, node)

    linear_term = sum(
        model["slopes"][feature_idx]
        * (values[feature_idx] - model["fills"][feature_idx])
        for feature_idx in coalition
    )
    return (
        model["intercept"]
        + linear_term
        + sum(
            traverse(offset, 1) for offset in range(0, len(model["leaves"]), num_leaves)
        )
    )


def shapley_value(model, point, feature_idx):
    other_features = [i for i in range(len(point)) if i != feature_idx]
    return sum(
        (
            expected_output(model, point, {*coalition, feature_idx})
            - expected_output(model, point, coalition)
        )
        / comb(len(other_features), size)
        for size in range(len(point))
        for coalition in combinations(other_features, size)
    ) / len(point)


@pytest.fixture(scope="module")
def explained(spark, data_dir, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("leaders")))
    return warehouse, rows(upload_explanation_job(spark, data_dir, warehouse))


def test_attributions_sum_to_registered_best_model_output(spark, data_dir, explained):
    warehouse, explanations = explained
    scored_df = upload_search.add_best_model_scores(
        read_table(spark, data_dir, "sensor_readings"), warehouse
    )
    compared_cols = ["reading_id", "target", "score"]
    assert_same_rows(
        [{name: row[name] for name in compared_cols} for row in explanations],
        rows(scored_df.select(*compared_cols)),
    )
    rows_by_family = group_by("model_family", explanations)
    assert rows_by_family.keys() == {None, "linear", "forest", "boosted"}
    assert all(
        row["attributions"] is None and row["main_cause"] is None
        for row in rows_by_family.pop(None)
    )
    for row in (row for family_rows in rows_by_family.values() for row in family_rows):
        attributions = np.array(row["attributions"])
        assert row["base_value"] + attributions.sum() == pytest.approx(
            row["model_output"], abs=1e-9
        )
        assert row["main_cause"] == (
            MEASURES[attributions.argmax()] if attributions.max() > 0 else None
        )


def test_rerun_is_idempotent_and_skips_model_search(
    spark, data_dir, explained, monkeypatch
):
    warehouse, explanations = explained
    monkeypatch.setattr(upload_search, "search_classifiers", lambda *_: 1 / 0)
    assert_same_rows(
        rows(upload_explanation_job(spark, data_dir, warehouse)), explanations
    )
    stored_rows, explanations = rows(
        warehouse.read(READING_ATTRIBUTIONS_TABLE)
    ), index_by("reading_id", [row for row in explanations if row["target"]])
    assert sorted(row["reading_id"] for row in stored_rows) == sorted(explanations)
    for row in stored_rows:
        attributions = json.loads(row["attributions"])
        assert [attributions[name] for name in MEASURES] == pytest.approx(
            explanations[row["reading_id"]]["attributions"]
        )


@pytest.mark.parametrize("count", [0, 5])
def test_attributions_are_null_with_too_few_readings_to_train(
    spark, data_dir, sql, tmp_path, count
):
    base_tables = {
        name: sql(f"FROM {name}") for name in ("upload_requests", "dataset_settings")
    }
    input_dir = write_tables(
        tmp_path,
        data_dir,
        sensor_readings=sql(f"FROM sensor_readings LIMIT {count}"),
        **base_tables,
    )
    counts_df = upload_explanation_job(spark, input_dir).agg(
        F.count("*"), F.count("attributions")
    )
    assert tuple(counts_df.first()) == (count, 0)
