"""Tests for PII detection and redaction. All addresses, numbers and names are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest

from millgauge.llm import queries
from millgauge.llm.personal_data import DETECTORS
from millgauge.llm.sanitisation import find_private_spans, sanitise
from millgauge.session import stored
from tests.helpers import index_by, rows
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    sort_records,
    prose,
    read_records,
    collect_sorted_tuples,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def is_valid(kind, match):
    digits = [int(character) for character in match if character.isdigit()]
    luhn_sum = sum(digits[::-2]) + sum(
        [0, 2, 4, 6, 8, 1, 3, 5, 7, 9][digit] for digit in digits[-2::-2]
    )
    if kind == "ip":
        return max(map(int, match.split("."))) <= 255
    return {
        "email": True,
        "card": 12 <= len(digits) <= 19 and luhn_sum % 10 == 0,
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_query_matches_reference_patterns(spark, data_dir):
    rows_by_id = index_by("doc_id", rows(queries.personal_data(spark, data_dir)))
    all_spans = []
    for doc_id, text in read_records(data_dir, "documents", "doc_id", "text"):
        row, spans = rows_by_id.pop(doc_id), reference_spans(text)
        serialised_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialised_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in REFERENCE_PATTERNS
        )
        assert set(serialised_spans) <= set(row["spans"].split(",")) and bool(
            spans
        ) == bool(row["spans"])
        all_spans += serialised_spans
    assert all_spans and not rows_by_id


def test_fuzzed_and_edge_case_texts_match_reference_patterns(spark):
    rng = random.Random(0)
    fragments = [
        *"@@..--+ (_aé😀",
        "1",
        "255",
        "256",
        "007",
        "1.2.",
        "a.b",
        "4111 1111 1111 1111",
        "+1 555 010 0199",
    ]
    records = [(i, "".join(rng.choices(fragments, k=14))) for i in range(3000)]
    records += [
        *EDGE_CASE_ROWS,
        (None, "a@b.c"),
        (None, "a@b.c"),
        (9999, LONG_TEXT + " last@example.com"),
    ]
    result_rows = find_private_spans(documents(spark, records)).collect()
    actual = [
        (
            row.doc_id,
            [
                (span.kind, span.start, span.end)
                for span in row.spans
                if span.kind != "term"
            ],
        )
        for row in result_rows
    ]
    assert sort_records(actual) == sort_records(
        (doc_id, reference_spans(text)) for doc_id, text in records
    )


def test_detectors_scan_long_digit_runs_in_linear_time():
    for detector in DETECTORS:
        assert not list(detector.mentions("7" * 500_000 + "@ 1.2"))


@pytest.fixture
def clinic(spark):
    """Build 900 texts, 9 sharing one email address; "zorblat" occurs only with it, "Quimby" in 11, "visit" in most."""
    texts = [f"visit Quimby ann@example.com zorblat u{i}" for i in range(9)]
    texts += [
        "Quimby alone",
        "Quimby again",
        "Brzk: visit bob@example.com " + "visit " * 30 + "faraway, said Brzk",
    ]
    return documents(
        spark, enumerate(texts + ["visit " + prose(i, 5) for i in range(888)])
    )


def test_terms_are_generalised_or_removed_by_disclosure_risk(clinic):
    sanitised_texts = dict(
        collect_sorted_tuples(
            sanitise(clinic, find_private_spans(clinic, generalise_at=0.89))
        )
    )
    assert [sanitised_texts[0], sanitised_texts[9]] == [
        "visit [name] [email]  u0",
        "Quimby alone",
    ]
    assert (
        sanitised_texts[11]
        == "[name]: visit [email] " + "visit " * 30 + "[word], [word] [name]"
    )


@pytest.mark.parametrize("threshold, expected", [(0.937, "a town"), (0.938, "Quimby")])
def test_disclosure_is_mutual_information_over_information_content(
    clinic, threshold, expected
):
    # log((9/900) / (9/900 * 12/900)) / -log(9/900) = 0.9375
    spans_df = find_private_spans(
        clinic, broader_terms={"quimby": "a town"}, generalise_at=threshold
    )
    assert (
        dict(collect_sorted_tuples(sanitise(clinic, spans_df)))[0]
        == f"visit {expected} [email]  u0"
    )


def test_term_cooccurrence_ignores_distance_from_entity(spark):
    texts = [f"Quimby {'visit ' * gap}ann@example.com" for gap in [0] * 3 + [50] * 7]
    docs_df = documents(spark, enumerate(texts + ["visit"] * 990))
    sanitised_texts = dict(
        collect_sorted_tuples(sanitise(docs_df, find_private_spans(docs_df)))
    )
    assert [sanitised_texts[0], sanitised_texts[9]] == [
        " [email]",
        f" {'visit ' * 50}[email]",
    ]


def test_redacted_terms_match_brute_force_cooccurrence_counts(spark):
    rng, records = random.Random(1), []
    for i in range(600):
        user_ids = rng.sample(range(150), rng.choice([0, 0, 1, 3]))
        names = [f"n{user_id}" for user_id in user_ids if rng.random() < 0.7]
        records.append(
            (
                i,
                " ".join(
                    [
                        *names,
                        prose(i, 60),
                        *(f"n{user_id}@example.com" for user_id in user_ids),
                    ]
                ),
            )
        )
    records += records[:20] + [(None, text) for _, text in records[10:30]]
    entities_and_terms = [
        (set(re.findall(r"\S+@\S+", text)), set(re.findall(r"\w+", text)))
        for _, text in records
    ]
    doc_frequencies = Counter(
        token for entities, terms in entities_and_terms for token in entities | terms
    )
    cooccurrences = Counter(
        (entity, term)
        for entities, terms in entities_and_terms
        for entity in entities
        for term in terms
    )

    def find_redacted_spans(text, entities):
        for match in re.finditer(r"\S+", text):
            conditional_probs = {
                entity: cooccurrences[entity, match[0]]
                / (doc_frequencies[match[0]] + 1)
                for entity in entities
                if "@" not in match[0]
            }
            if any(
                1 + math.log(prob, len(records) / doc_frequencies[entity]) >= 0.75
                for entity, prob in conditional_probs.items()
            ):
                yield match.span()

    expected = [
        (doc_id, list(find_redacted_spans(text, entities)))
        for (doc_id, text), (entities, _) in zip(records, entities_and_terms)
    ]
    result_rows = find_private_spans(
        documents(spark, records), generalise_at=0.75
    ).collect()
    actual = [
        (
            row.doc_id,
            [(span.start, span.end) for span in row.spans if span.kind == "term"],
        )
        for row in result_rows
    ]
    assert any(spans for _, spans in expected) and sort_records(actual) == sort_records(
        expected
    )


def test_redacts_every_name_in_long_email_list(spark):
    mailing_list = " ".join(
        [
            *(f"Name{i}" for i in range(5000)),
            *(f"u{i}@example.com" for i in range(5000)),
        ]
    )
    docs_df = documents(spark, enumerate([mailing_list] * 2 + ["visit"] * 998))
    (spans,) = find_private_spans(docs_df).filter("doc_id = 0").select("spans").first()
    assert Counter(span.kind for span in spans) == {"email": 5000, "term": 5000}


def test_intermediate_row_counts_are_linear_for_list_of_recurring_emails(
    spark, monkeypatch
):
    row_counts = []

    def stored_spy(df):
        stored_df = stored(df)
        row_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr("millgauge.llm.sanitisation.stored", stored_spy)
    entries = [f"Name{i} u{i}@example.com" for i in range(2000)]
    docs_df = documents(spark, enumerate([" ".join(entries), *entries]))
    (spans,) = find_private_spans(docs_df).filter("doc_id = 0").select("spans").first()
    assert (
        Counter(span.kind for span in spans) == {"email": 2000, "term": 2000}
        and max(row_counts) <= 4 * 2000
    )


def test_protected_phrases_and_overlapping_spans(spark):
    docs_df = documents(
        spark,
        [
            (1, "😀 has Purple Fever, not purple fevers"),
            (2, "x me@10.0.0.1 y"),
            (3, None),
        ],
    )
    expected = [
        (1, "😀 has [protected], not purple fevers"),
        (2, "x [email] y"),
        (3, ""),
    ]
    assert (
        collect_sorted_tuples(
            sanitise(docs_df, find_private_spans(docs_df, protected=["purple fever"]))
        )
        == expected
    )


def test_empty_input_returns_empty_result(spark):
    spans_df = find_private_spans(documents(spark, []))
    assert spans_df.isEmpty() and sanitise(documents(spark, []), spans_df).isEmpty()
