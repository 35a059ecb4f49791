import math
import random
import re
import string
import subprocess
import sys
import zlib
from collections import Counter
from functools import cache, partial

import numpy as np
import pytest

from millgauge.llm import queries
from millgauge.llm.batches import broadcast_with_code
from millgauge.llm.gram_statistics import estimate_models
from millgauge.llm.language_id import (
    drop_unidentified,
    fit_language_models,
    identify_languages,
)
from millgauge.sources.tables import read_table
from tests.helpers import index_by, rows, write_tables
from tests.llm.samples import (
    KOREAN_TEXT,
    EDGE_CASE_ROWS,
    documents,
    sort_records,
    read_records,
    collect_sorted_tuples,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def models(spark, data_dir):
    return fit_language_models(
        read_table(spark, data_dir, "documents").filter("lang != 'fr'")
    )


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def textbook_probability(counts, gram):
    if not gram:
        return 1 / (sys.maxunicode + 1)
    lower_order_prob = textbook_probability(
        Counter(ngram[1:] for ngram in counts), gram[1:]
    )
    context_counts = [
        count for ngram, count in counts.items() if ngram[:-1] == gram[:-1]
    ]
    n1, n2 = (list(counts.values()).count(frequency) for frequency in (1, 2))
    discount = n1 / (n1 + 2 * n2) if n1 and n2 else 0.75
    return (
        (
            max(counts[gram] - discount, 0)
            + discount * len(context_counts) * lower_order_prob
        )
        / sum(context_counts)
        if context_counts
        else lower_order_prob
    )


def total_probability(model, context):
    grams = np.column_stack(
        np.broadcast_arrays(*map(ord, context), np.arange(sys.maxunicode + 1))
    )
    return model.probabilities(grams.astype(np.uint32)).sum()


def test_model_matches_reference_kneser_ney(spark):
    labelled_records = [
        (1, text, "en")
        for text in ["The CAT, the hat; 12 and that rat!", "?", "a cat sat"]
    ]
    normalised_texts = ["  the cat the hat and that rat ", "  a cat sat "]
    counts = Counter(
        text[i : i + 3] for text in normalised_texts for i in range(len(text) - 2)
    )
    model = fit_language_models(
        documents(spark, labelled_records, LABELLED_SCHEMA), order=3
    ).models["en"]
    for gram in ["the", "at ", "  t", "zat", "zzt", "th한"]:
        (actual,) = model.probabilities(np.array([list(map(ord, gram))], np.uint32))
        assert actual == pytest.approx(textbook_probability(counts, gram))
    assert total_probability(model, "th") == pytest.approx(1)


def test_predictions_match_reference_classifier(spark):
    def extract_trigrams(text):
        normalised = "  " + " ".join(re.findall(r"[^\W\d_]+", text.lower())) + " "
        return [normalised[i : i + 3] for i in range(len(normalised) - 2)]

    training_texts = {
        "de": "Die Katze saß auf der Matte.",
        "en": "The cat sat on the mat.",
        "fr": "Le chat est sur le tapis.",
    }
    fitted = fit_language_models(
        documents(
            spark,
            [(1, text, lang) for lang, text in training_texts.items()],
            LABELLED_SCHEMA,
        ),
        3,
    )
    probability_fns = {
        lang: cache(partial(textbook_probability, Counter(extract_trigrams(text))))
        for lang, text in training_texts.items()
    }
    texts = [
        "the mat sat",
        "der Kater",
        "at",
        "le tapis est chat",
        "xyzzy qwq vvv jjj 한글",
        "e",
    ]
    predictions = rows(identify_languages(documents(spark, enumerate(texts)), fitted))
    for row in predictions:
        trigrams = extract_trigrams(texts[row["doc_id"]])
        costs = {
            lang: -sum(math.log2(probability_fn(gram)) for gram in trigrams)
            for lang, probability_fn in probability_fns.items()
        }
        best_lang = min(costs, key=costs.get)
        score, (baseline, margin) = (
            1 / sum(2 ** (costs[best_lang] - cost) for cost in costs.values()),
            fitted.limits[best_lang],
        )
        assert (row["lang_pred"], row["score"]) == (best_lang, pytest.approx(score))
        assert row["rejected"] == (
            costs[best_lang] / len(trigrams)
            > baseline + margin / math.sqrt(len(trigrams))
        )
    assert {row["rejected"] for row in predictions} == {False, True}


@pytest.mark.parametrize("bound", [{"max_texts": 50}, {"max_bytes": 30_000}])
def test_model_size_is_bounded_as_corpus_grows(spark, bound):
    # Use random Chinese characters so that almost no n-gram repeats.
    rng = random.Random(2)
    texts = [
        "".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(200))
        for _ in range(1000)
    ]
    for num_texts in (100, 1000):
        fitted = fit_language_models(
            documents(
                spark, [(1, text, "zh") for text in texts[:num_texts]], LABELLED_SCHEMA
            ),
            **bound,
        )
        assert len(fitted.models["zh"]._levels[-1][0].hashes) == pytest.approx(
            50 * 201, abs=10
        )


def test_held_out_documents_are_identified_and_accepted(spark, data_dir):
    labels = dict(read_records(data_dir, "documents", "doc_id", "lang"))
    predictions = index_by("doc_id", rows(queries.language_id(spark, data_dir)))
    assert {doc_id: row["held_out"] for doc_id, row in predictions.items()} == {
        doc_id: is_held_out(doc_id) for doc_id in labels
    }
    held_out = [row for row in predictions.values() if row["held_out"]]
    assert (
        np.mean([row["lang_pred"] == labels[row["doc_id"]] for row in held_out]) >= 0.99
    )
    assert all(0 < row["score"] <= 1 and not row["rejected"] for row in held_out)


def test_held_out_labels_do_not_affect_predictions(spark, tiny_dir, tmp_path):
    relabelled = [
        {"doc_id": doc_id, "text": text, "lang": "xx" if is_held_out(doc_id) else lang}
        for doc_id, text, lang in read_records(
            tiny_dir, "documents", "doc_id", "text", "lang"
        )
    ]
    relabelled_dir = write_tables(tmp_path, tiny_dir, documents=relabelled)
    before, after = (
        collect_sorted_tuples(queries.language_id(spark, input_dir))
        for input_dir in (tiny_dir, relabelled_dir)
    )
    assert after == before


def test_rejects_unknown_language_unseen_script_and_noise(spark, data_dir, models):
    unknown_df = identify_languages(
        read_table(spark, data_dir, "documents").filter("lang = 'fr'"), models
    )
    assert np.mean([row.rejected for row in unknown_df.collect()]) >= 0.9
    noise = "".join(random.Random(0).choices(string.ascii_lowercase + "   ", k=400))
    assert drop_unidentified(
        documents(spark, [(1, noise), (2, KOREAN_TEXT)]), models
    ).isEmpty()


def test_rare_languages_get_rejection_threshold_that_accepts_their_texts(
    spark, tiny_dir
):
    docs_df = read_table(spark, tiny_dir, "documents").select("doc_id", "text", "lang")
    french_records = collect_sorted_tuples(
        docs_df.filter("lang = 'fr' AND pmod(xxhash64(text), 10) != 0")
    )
    rare_df = documents(
        spark, [*french_records[:10], (0, KOREAN_TEXT, "ko")], LABELLED_SCHEMA
    ).select(docs_df.columns)
    fitted = fit_language_models(docs_df.filter("lang != 'fr'").union(rare_df))
    assert (
        fitted.limits.keys() == fitted.models.keys()
        and np.isfinite(list(fitted.limits.values())).all()
    )

    # Synthetic noise from letters that none of the common languages use.
    noise_texts = [
        "".join(random.Random(0).choices(letters, k=400))
        for letters in ("éèêà", "이문ᚠᚢᚦᚨᚱᚲ")
    ]
    texts = [*noise_texts, KOREAN_TEXT, *(text for _, text, _ in french_records[:20])]
    predictions = collect_sorted_tuples(
        identify_languages(documents(spark, enumerate(texts)), fitted),
        "doc_id",
        "lang_pred",
        "rejected",
    )
    assert [(doc_id, lang) for doc_id, lang, rejected in predictions if rejected] == [
        (0, "fr"),
        (1, "ko"),
    ]


def test_model_fitted_on_single_text_rejects_unseen_script(spark):
    fitted = fit_language_models(
        documents(spark, [(1, "the cat sat on the mat", "en")], LABELLED_SCHEMA)
    )
    docs_df = documents(spark, [(1, "the cat sat on the mat"), (2, KOREAN_TEXT)])
    assert collect_sorted_tuples(drop_unidentified(docs_df, fitted), "doc_id") == [(1,)]


def test_returns_one_prediction_per_edge_case_row(spark, models):
    docs_df = documents(
        spark, [*EDGE_CASE_ROWS, (1, "12 34 ?!\N{COMBINING ACUTE ACCENT}")]
    )
    predictions = identify_languages(docs_df, models).collect()
    undetermined = [row for row in predictions if row.lang_pred == "und"]
    assert len(predictions) == len(EDGE_CASE_ROWS) + 1
    assert sort_records(row.doc_id for row in undetermined) == sort_records(
        [1, 9001, 9002, 9003, None]
    )
    assert all(
        row.rejected and row.score == 0 and row.bits is None for row in undetermined
    )
    assert all(
        row.lang_pred in models.models and math.isfinite(row.bits)
        for row in predictions
        if row not in undetermined
    )


def test_handles_ties_single_language_and_empty_training_set(spark):
    docs_df = documents(spark, [(1, "same text"), (2, None)])
    cases = {
        "aa": [
            (1, "same text", "bb"),
            (None, "same text", "aa"),
            (3, None, "cc"),
            (4, "same", None),
        ],
        "bb": [(doc_id, text, "bb") for doc_id, text in EDGE_CASE_ROWS],
        "und": [],
    }
    for expected, labelled_records in cases.items():
        fitted = fit_language_models(
            documents(spark, labelled_records, LABELLED_SCHEMA)
        )
        assert collect_sorted_tuples(
            identify_languages(docs_df, fitted), "doc_id", "lang_pred"
        ) == [(1, expected), (2, "und")]
    assert collect_sorted_tuples(drop_unidentified(docs_df, fitted), "doc_id") == [(1,)]
    assert identify_languages(documents(spark, []), fitted).isEmpty()


def test_pruned_models_respect_max_grams_and_preserve_full_corpus_statistics(
    spark, tiny_dir
):
    docs_df = read_table(spark, tiny_dir, "documents")
    pruned = fit_language_models(docs_df, max_grams=1200)
    assert all(
        250 < len(model._levels[-1][0].hashes) <= 300
        for model in pruned.models.values()
    )
    assert (
        identify_languages(docs_df, pruned)
        .join(docs_df, "doc_id")
        .filter("lang != lang_pred")
        .count()
        <= 2
    )

    pruned_model = pruned.models["en"]
    full_model = fit_language_models(docs_df).models["en"]
    for (pruned_grams, _), (all_grams, _) in zip(
        pruned_model._levels, full_model._levels, strict=True
    ):
        assert dict(zip(*pruned_grams)).items() <= dict(zip(*all_grams)).items()
    assert total_probability(pruned_model, " th") == pytest.approx(1)


def make_letter_counts(spark, size):
    """Build counts for ``size`` unigrams: ten in a small language and the rest in a large one."""
    columns = (
        "if(id < 10, 'small', 'large') AS lang",
        "unhex(lpad(hex(id), 8, '0')) AS gram",
        "id + 1 AS seen",
    )
    return spark.range(size).selectExpr(*columns)


@pytest.mark.parametrize(
    "size, max_grams, expected",
    [(100, 100, 90), (200, 100, 90), (1_000_020, None, 1_000_010)],
)
def test_prunes_ngrams_only_when_max_grams_is_exceeded(
    spark, size, max_grams, expected
):
    (fitted,) = estimate_models(make_letter_counts(spark, size), ["seen"], 1, max_grams)
    assert {
        lang: len(model._levels[0][0].hashes) for lang, model in fitted.items()
    } == {"small": 10, "large": expected}


def test_broadcast_models_unpickle_without_package_installed(spark, models, tmp_path):
    script = "import pickle, sys; print(*pickle.load(open(sys.argv[1], 'rb')).models, 'millgauge' in sys.modules)"
    command = [sys.executable, "-c", script, broadcast_with_code(spark, models)._path]
    assert (
        subprocess.check_output(command, cwd=tmp_path, text=True) == "de en es False\n"
    )
