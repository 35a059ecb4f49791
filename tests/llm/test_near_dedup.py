import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from millgauge.llm import minhash, near_dedup, queries
from millgauge.llm.components import find_connected_components
from millgauge.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from millgauge.sources.tables import create_small_table
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    sort_records,
    prose,
    read_records,
    perturb_text,
    smallest,
    collect_sorted_tuples,
)

COLUMNS = "doc_id", "n_shingles", "component_id", "kept"


def brute_force_near_dedup(records, shingle_size):
    shingle_sets = []
    for _, text in records:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                b" ".join(words[start : start + shingle_size])
                for start in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    components = [{index} for index in range(len(records))]
    for a, b in combinations(range(len(records)), 2):
        min_size, max_size = sorted([len(shingle_sets[a]), len(shingle_sets[b])])
        if (
            min_size
            and 5 * min_size >= 4 * max_size
            and 9 * len(shingle_sets[a] & shingle_sets[b]) >= 4 * (min_size + max_size)
        ):
            merged = components[a] | components[b]
            for index in merged:
                components[index] = merged
    component_ids = [
        smallest(records[index][0] for index in component) for component in components
    ]
    return [
        (doc_id, len(shingles), component_id, doc_id == component_id)
        for (doc_id, _), shingles, component_id in zip(
            records, shingle_sets, component_ids
        )
    ]


def test_query_matches_brute_force(spark, data_dir):
    expected = brute_force_near_dedup(
        read_records(data_dir, "documents", "doc_id", "text"), 2
    )
    assert collect_sorted_tuples(queries.near_dedup(spark, data_dir)) == sort_records(
        expected
    )


def test_handles_edge_cases_transitive_chains_and_threshold_boundary(spark):
    tokens = [f"n{i}" for i in range(200)]
    records = [
        *EDGE_CASE_ROWS,
        (1, perturb_text(LONG_TEXT, 1, 100)),
        (2, "Few WORDS"),
        (3, "few\nwords"),
        (4, "few"),
        (5, prose("two texts", 41)),
        (10, prose("no id", 40)),
        (11, prose("edge", 104)),
        (12, prose("edge", 84)),
        (13, prose("beyond", 104)),
        (14, prose("beyond", 83)),
        *(
            (200 - offset, " ".join(tokens[offset : offset + 60]))
            for offset in range(0, 140, 5)
        ),
    ]
    docs_df = documents(spark, records)
    expected = brute_force_near_dedup(records, 5)
    assert {(12, 80, 11, False), (14, 79, 14, True), (200, 56, 65, False)} <= set(
        expected
    )
    assert collect_sorted_tuples(
        find_near_duplicate_groups(docs_df), *COLUMNS
    ) == sort_records(expected)
    retained_records = [
        record for record, (*_, is_kept) in zip(records, expected) if is_kept
    ]
    assert collect_sorted_tuples(
        drop_near_duplicates(docs_df), "doc_id", "text"
    ) == sort_records(retained_records)


@pytest.mark.parametrize("broadcast_bytes", [2**20, -1])
def test_large_cluster_near_threshold_matches_brute_force(
    spark, small_blocks, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(
        "millgauge.operators.groups.MAX_BROADCAST_BYTES", broadcast_bytes
    )
    monkeypatch.setattr("millgauge.llm.near_dedup._NODES_PER_LANE", 8)
    monkeypatch.setattr(
        "millgauge.llm.near_dedup._CROWDED_BUCKET", 0 if broadcast_bytes > 0 else 32
    )
    rng = random.Random(3)
    texts = [prose("family", 100)]
    for i in range(400):
        texts.append(
            perturb_text(
                rng.choice(texts[: 1 + i // 3]), i, rng.choice([1, 4, 5, 6, 6, 7])
            )
        )
    records = list(enumerate(rng.sample(texts, len(texts)) + texts[:1] * 200))
    expected = brute_force_near_dedup(records, 2)
    assert 20 < sum(is_kept for *_, is_kept in expected) < 300
    assert collect_sorted_tuples(
        find_near_duplicate_groups(documents(spark, records), 2), *COLUMNS
    ) == sort_records(expected)


def test_templated_texts_avoid_all_pairs_comparison(spark, monkeypatch):
    max_pair_counts = []
    original_thinned = near_dedup._thinned

    def thinned_spy(*args):
        entries_df = original_thinned(*args)
        bucket_pairs_df = entries_df.groupBy("key").agg(
            (F.count_if("is_open") * F.count("*")).alias("pairs")
        )
        max_pair_counts.append(bucket_pairs_df.agg(F.max("pairs")).first()[0])
        return entries_df

    monkeypatch.setattr(near_dedup, "_thinned", thinned_spy)
    texts = [f"{prose('template', 100)} {prose(i, 16, 10**9)}" for i in range(2000)]
    texts += [f"{text} and more" for text in texts[:5]]
    duplicates_df = find_near_duplicate_groups(
        documents(spark, enumerate(texts))
    ).filter("NOT kept")
    assert collect_sorted_tuples(duplicates_df, "doc_id", "component_id") == [
        (2000 + i, i) for i in range(5)
    ]
    assert max(max_pair_counts) < len(texts)


def test_signatures_within_guaranteed_distance_share_lsh_key(spark):
    rng = np.random.default_rng(0)
    symbols = rng.integers(0, 256, (200, minhash.SYMBOLS), np.uint8)
    # Worst case: two mismatches in every chunk except one.
    mismatches = rng.permuted(
        np.tile([1, 1, 0, 0, 0, 0, 0, 0], (200, 16, 1)), axis=2
    ).reshape(200, -1)
    mismatches[
        np.arange(200), [rng.choice(np.flatnonzero(row)) for row in mismatches]
    ] = 0
    perturbed = symbols ^ (mismatches << rng.integers(0, 8, mismatches.shape)).astype(
        np.uint8
    )
    signatures = (
        minhash.bit_slice_signatures(side).tolist() for side in (symbols, perturbed)
    )
    pairs_df = create_small_table(
        spark,
        zip(range(200), *signatures),
        "pair int, one array<long>, other array<long>",
    )
    distances_df = pairs_df.select(
        minhash.signature_distance(F.col("one"), F.col("other"))
    ).distinct()
    assert collect_sorted_tuples(distances_df) == [(minhash.GUARANTEED_DISTANCE,)]
    left_keys_df, right_keys_df = (
        minhash.explode_lsh_keys(pairs_df.withColumnRenamed(side, "signature"), "pair")
        for side in ("one", "other")
    )
    assert collect_sorted_tuples(
        left_keys_df.intersect(right_keys_df), "pair"
    ) == sort_records((pair_id,) for pair_id in range(200))


@pytest.mark.parametrize("links_per_task", [0, 2**20])
def test_connected_components_of_chain_and_star_graphs_across_partitions(
    spark, configure, monkeypatch, links_per_task
):
    monkeypatch.setattr("millgauge.llm.components._LINKS_PER_TASK", links_per_task)
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "9",
        }
    )
    chain = random.Random(1).sample(range(1500), 1500)
    edges = [
        *zip(chain, chain[1:]),
        *((9000, leaf) for leaf in range(2000, 2300)),
        (7000, 7000),
        (2001, 9000),
    ]
    expected = [(node, 0) for node in range(1, 1500)] + [
        (node, 2000) for node in [*range(2001, 2300), 9000]
    ]
    assert collect_sorted_tuples(
        find_connected_components(
            create_small_table(spark, edges, "a long, b long").repartition(9)
        )
    ) == sort_records(expected)


@pytest.mark.parametrize("records", [[], [(1, None), (2, "")]])
def test_handles_empty_table_and_empty_texts(spark, records):
    assert collect_sorted_tuples(
        find_near_duplicate_groups(documents(spark, records)), *COLUMNS
    ) == brute_force_near_dedup(records, 5)
