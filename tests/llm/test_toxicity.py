import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from millgauge.llm import queries
from millgauge.llm.toxicity import (
    MIN_G_STATISTIC,
    CharacterNgramHasher,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from tests.helpers import pairwise_auc, index_by, rows, write_tables
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    prose,
    read_records,
    collect_sorted_tuples,
)

LABELLED_SCHEMA = "doc_id long, text string, toxic int"

# Synthetic insults keep real offensive language out of the tests.
INSULTS = ["grobnik", "Zlotfrump", "blörgel"]
EXAMPLES = [
    (i, f"{prose(i, 20, 300)} {INSULTS[i % 3] * (i % 4 == 0)}", int(i % 4 == 0))
    for i in range(240)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_label_rows = [(900, "grobnik", None), (901, "harmless", 7)] * 30
    return fit_toxicity_model(
        documents(spark, EXAMPLES + invalid_label_rows, LABELLED_SCHEMA)
    )


def get_ngram_buckets(text):
    return set(CharacterNgramHasher().of(pa.array([text or ""]))[1])


def test_ngrams_come_from_padded_words_and_are_deduplicated():
    texts = ["Öl  im\tÖL", "", "a", "한글 😀😀😀 abcdefghij abcdefghij", "öl"]
    text_indices, buckets = CharacterNgramHasher(bits=30).of(pa.array(texts))
    actual = [set(buckets[text_indices == i]) for i in range(len(texts))]
    padded = [[f" {word} " for word in text.lower().split()] for text in texts]
    expected = [
        {
            w[i : i + n]
            for w in words
            for n in range(3, 8)
            for i in range(len(w) - n + 1)
        }
        for words in padded
    ]
    assert len(text_indices) == sum(map(len, expected))
    assert [[len(a & b) for a in actual] for b in actual] == [
        [len(a & b) for a in expected] for b in expected
    ]


def test_model_matches_reference_implementation(model):
    doc_buckets = [get_ngram_buckets(text) for _, text, _ in EXAMPLES]
    labels = np.array([label for *_, label in EXAMPLES])
    class_sizes = np.bincount(labels)
    counts = Counter(
        (bucket, label)
        for buckets, label in zip(doc_buckets, labels)
        for bucket in buckets
    )
    ratios = {}
    for bucket in sorted(set().union(*doc_buckets)):
        doc_counts = np.array([counts[bucket, 0], counts[bucket, 1]])
        observed = np.array([doc_counts, class_sizes - doc_counts])
        expected = np.outer(observed.sum(axis=1), class_sizes) / len(labels)
        if (
            2
            * sum(
                a * math.log(a / b) for a, b in zip(observed.flat, expected.flat) if a
            )
            >= MIN_G_STATISTIC
        ):
            ratios[bucket] = np.diff(
                np.log(doc_counts / class_sizes + 1 / len(labels))
            )[0]
    ratios = {
        bucket: ratio for bucket, ratio in ratios.items() if abs(ratio) >= math.log(3)
    }
    assert dict(zip(model.buckets, model.ratios)) == pytest.approx(ratios)

    features = np.array(
        [
            [1, *(ratio * (bucket in buckets) for bucket, ratio in ratios.items())]
            for buckets in doc_buckets
        ]
    )
    ridge = np.diag([0.0] + [1.0] * len(ratios))
    reference_weights = np.zeros(1 + len(ratios))

    def loss(weights):
        return (
            np.logaddexp(0, features @ weights) - labels * (features @ weights)
        ).sum() + weights @ ridge @ weights / 2

    for _ in range(40):
        probabilities = 1 / (1 + np.exp(-features @ reference_weights))
        hessian = features.T * (probabilities * (1 - probabilities)) @ features + ridge
        reference_weights -= np.linalg.solve(
            hessian, (probabilities - labels) @ features + ridge @ reference_weights
        )
    assert loss(np.r_[model.intercept, model.weights]) == pytest.approx(
        loss(reference_weights), rel=0.01
    )


def test_edge_case_scores_match_formula_and_insults_are_detected_at_any_position(
    spark, model
):
    records = [*EDGE_CASE_ROWS, (1, f"{LONG_TEXT} GROBNIK!"), (2, "you zlotfrumps")]
    coefficients = dict(zip(model.buckets, model.weights * model.ratios))
    margins = [
        model.intercept
        + sum(coefficients.get(bucket, 0) for bucket in get_ngram_buckets(text))
        for _, text in records
    ]
    actual = collect_sorted_tuples(score_toxicity(documents(spark, records), model))
    assert sorted(score for _, score, _ in actual) == pytest.approx(
        sorted(1 / (1 + np.exp(-np.array(margins))))
    )
    assert [doc_id for doc_id, _, predicted in actual if predicted] == [1, 2]


def test_weak_features_are_excluded_even_when_statistically_significant(spark):
    word_expr = "if(id div 2 % 10 < 4 + id % 2, 'common', '')"
    labelled_df = spark.range(40_000).selectExpr(
        "id % 2 AS toxic", f"concat({word_expr}, repeat(' grobnik', id % 2)) AS text"
    )
    assert set(fit_toxicity_model(labelled_df).buckets) == get_ngram_buckets("grobnik")


def test_drop_toxic_keeps_clean_rows_and_all_columns(spark, model):
    docs = documents(spark, [*EDGE_CASE_ROWS, (1, "blörgel")])
    assert collect_sorted_tuples(drop_toxic(docs, model)) == collect_sorted_tuples(
        documents(spark, EDGE_CASE_ROWS)
    )


def test_invalid_utf8_is_scored(spark, model):
    docs = spark.sql("SELECT 1 AS doc_id, concat(string(X'ffc3'), ' grobnik') AS text")
    assert collect_sorted_tuples(score_toxicity(docs, model), "predicted") == [(1,)]


@pytest.mark.parametrize(
    ("examples", "score"),
    [
        ([], 0.5),
        ([(1, "fine", 0)] * 3, 0.125),
        ([(None, None, 1), (1, "", 1), (2, "", 0)], 0.625),
    ],
)
def test_predicts_base_rate_without_informative_features(spark, examples, score):
    model = fit_toxicity_model(documents(spark, examples, LABELLED_SCHEMA))
    actual = collect_sorted_tuples(
        score_toxicity(documents(spark, [(1, "grobnik"), (2, None)]), model), "score"
    )
    assert [value for (value,) in actual] == pytest.approx([score] * 2)
    assert collect_sorted_tuples(score_toxicity(documents(spark, []), model)) == []


def test_classifies_held_out_documents_accurately(spark, large_dir):
    scored = index_by("doc_id", rows(queries.toxicity(spark, large_dir)))
    assert len(scored) == len(read_records(large_dir, "documents", "doc_id"))
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scored.items()
    )
    labels = read_records(large_dir, "labels", "doc_id", "toxic")
    held_out = [
        (scored[doc_id], toxic)
        for doc_id, toxic in labels
        if scored[doc_id]["held_out"]
    ]
    assert (
        pairwise_auc(
            [row["score"] for row, _ in held_out], [toxic for _, toxic in held_out]
        )
        > 0.97
    )
    assert np.mean([row["predicted"] for row, toxic in held_out if toxic]) > 0.85
    assert np.mean([row["predicted"] for row, toxic in held_out if not toxic]) < 0.01


def test_held_out_labels_do_not_leak_into_training(spark, tiny_dir, tmp_path):
    scored = index_by("doc_id", rows(queries.toxicity(spark, tiny_dir)))
    docs, labels = (
        pq.read_table(f"{tiny_dir}/{name}.parquet").to_pylist()
        for name in ("documents", "labels")
    )
    flipped_labels = [
        row | {"toxic": row["toxic"] ^ scored[row["doc_id"]]["held_out"]}
        for row in labels
    ]
    for row in rows(
        queries.toxicity(
            spark,
            write_tables(tmp_path, tiny_dir, documents=docs, labels=flipped_labels),
        )
    ):
        assert row["score"] == pytest.approx(scored[row["doc_id"]]["score"], abs=1e-6)
