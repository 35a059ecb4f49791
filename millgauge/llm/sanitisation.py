"""Redact personal data and the terms that could re-identify it (C-sanitisation; Sánchez and Batet, 2016).

Masking an address is not enough if a rare word next to it links back to that address elsewhere in the corpus. The
*disclosure* of a term ``t`` about an entity ``e`` is their pointwise mutual information, normalised by the entity's
information content::

    log(p(e, t) / (p(e) p(t))) / -log p(e)

It is 0 for unrelated terms and approaches 1 for a term that never occurs without the entity. The probabilities are
relative document frequencies; ``p(e, t)`` counts the documents that contain both, at any distance. Each term's document
frequency is smoothed by adding one document without the entity, so that a single co-occurrence scores lower than many.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millgauge.llm.batches import sizes_to_offsets, make_text_udf, slice_texts
from millgauge.llm.bloom import build_bloom_filter, may_contain
from millgauge.llm.frames import ROW_KEY, select_keyed_texts
from millgauge.llm.personal_data import DETECTORS, Detector, make_phrase_detector
from millgauge.llm.words import NOT_ALPHANUMERIC, TokenisedTexts
from millgauge.operators.groups import join_lookup, measured
from millgauge.session import stored

_TERM_PATTERN = re.compile(f"[^{re.escape(NOT_ALPHANUMERIC.decode())}]+")
_TERMS_PER_TASK = 2**19
_TEXT_KEY = ["text_hash", "terms_hash"]
_SCAN_SCHEMA = """
    mentions array<struct<start long, precedence int, end long, kind string, replacement string>>,
    entities array<long>,
    terms array<long>,
    places array<array<struct<start long, end long, broader string>>>"""


def find_private_spans(
    docs: DataFrame,
    protected: Sequence[str] = (),
    broader_terms: Mapping[str, str] | None = None,
    generalise_at: float = 0.9,
    remove_at: float = 0.97,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the ``spans`` to redact for each input row, sorted by start and then kind.

    A span has ``start`` and ``end`` (code points, end exclusive), a ``kind`` and a ``replacement``. Entities are the
    matches of the ``personal_data`` detectors and the ``protected`` phrases; spans of different kinds may overlap. If
    any other word discloses one of the document's entities, each of its occurrences in that document becomes a span of
    kind ``term``. At a disclosure of ``generalise_at`` or above, the word is replaced by its entry in ``broader_terms``
    (lowercase keys) or else by a placeholder for its class; at ``remove_at`` or above, it is removed. Documents without
    an entity have no spans.

    Texts are never truncated, and null is treated as empty. Every row contributes to the statistics and is evaluated on
    its own text, even if its ID is null or duplicated. Other columns are ignored, and empty input gives empty output.
    """
    texts = select_keyed_texts(docs, id_column, text_column)
    detectors = (
        [*DETECTORS, make_phrase_detector(protected)] if protected else DETECTORS
    )
    scan_udf = make_text_udf(
        lambda chunk: _scan_texts(chunk, detectors, broader_terms or {}), _SCAN_SCHEMA
    )
    scanned = stored(
        texts.select(*ROW_KEY, scan_udf("text").alias("found")).select(
            *ROW_KEY, "found.*"
        )
    )

    scanned = scanned.withColumn("terms_hash", F.xxhash64("terms"))
    redactions = _compute_disclosures(
        texts, scanned, min(generalise_at, remove_at)
    ).groupBy(*_TEXT_KEY, "slot")
    redactions = redactions.agg(
        (F.max("disclosure") >= remove_at).alias("removed")
    ).groupBy(*_TEXT_KEY)
    redactions = redactions.agg(
        F.collect_list(F.struct("slot", "removed")).alias("hidden")
    )
    term_spans = F.expr(f"""
        flatten(transform(coalesce(hidden, array()), term -> transform(places[term.slot], place -> named_struct(
            'start', place.start, 'precedence', {len(detectors)}, 'end', place.end, 'kind', 'term',
            'replacement', if(term.removed, '', place.broader)))))""")
    spans = F.transform(
        F.sort_array(F.concat("mentions", term_spans)),
        lambda span: span.dropFields("precedence"),
    )
    return join_lookup(scanned, redactions, _TEXT_KEY).select(
        *ROW_KEY, spans.alias("spans")
    )


def sanitise(
    docs: DataFrame,
    spans: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and ``text`` for each row, with the spans from ``find_private_spans`` replaced.

    Overlapping spans are merged and use the first span's replacement. Null text becomes empty, and texts are never
    truncated. Rows with null or duplicate IDs are all kept, each redacted with the spans of its own text. Other columns
    are dropped, and empty input gives empty output.
    """
    non_empty_spans = measured(spans.filter("size(spans) > 0").dropDuplicates(ROW_KEY))
    joined = join_lookup(
        select_keyed_texts(docs, id_column, text_column), non_empty_spans, ROW_KEY
    )
    return joined.select(
        "doc_id",
        F.coalesce(_replace_spans(F.col("text"), F.col("spans")), "text").alias("text"),
    )


def _replace_spans(text: Column, spans: Column) -> Column:
    @F.arrow_udf("string")
    def replace(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(_replace, texts.to_pylist(), span_lists.to_pylist()), pa.string()
        )

    return replace(F.when(spans.isNotNull(), text), spans)


def _replace(text: str | None, spans: list[dict] | None) -> str | None:
    if text is None:
        return None
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], span["replacement"]]
        cursor = max(cursor, span["end"])
    return "".join(parts) + text[cursor:]


def _disclosure_score(joint_count: Column, num_docs: int) -> Column:
    information = F.log(F.lit(num_docs) / F.col("with_entity"))
    return F.try_divide(
        information + F.log(joint_count / (F.col("with_term") + 1)), information
    )


def _compute_disclosures(
    texts: DataFrame, scanned: DataFrame, threshold: float
) -> DataFrame:
    """Return (``_TEXT_KEY``, ``slot``, ``disclosure``) rows including each term's maximum, if it reaches ``threshold``.

    Among the entities that co-occur with a term in only one text, the rarest has the highest disclosure. A pair that
    co-occurs in several texts must also occur outside the entity's ``longest`` text. That text, which may list thousands
    of addresses, therefore needs no cross join of the entity with all its terms: it is only probed for the pairs found
    in other texts.
    """
    num_docs = scanned.count()
    first_aggs = [F.first(name).alias(name) for name in ("entities", "terms")]
    distinct_texts = stored(
        scanned.filter("size(entities) > 0")
        .groupBy(*_TEXT_KEY)
        .agg(F.count("*").alias("copies"), *first_aggs)
    )
    text_entities = _deduplicate_entities(distinct_texts)
    candidates = stored(
        _find_candidate_terms(texts, distinct_texts, text_entities, num_docs, threshold)
    )

    cooccurrences = join_lookup(
        candidates,
        text_entities.filter(F.struct(*_TEXT_KEY) != F.col("longest")),
        _TEXT_KEY,
        "inner",
    )
    cooccurrences = stored(
        cooccurrences.filter(
            _disclosure_score(F.least("with_entity", "with_term"), num_docs)
            >= threshold
        )
    )
    pairs = cooccurrences.groupBy(
        "entity", "term", "with_entity", "with_term", "longest"
    ).agg(F.sum("copies").alias("met"))
    pairs = join_lookup(
        pairs.select("*", "longest.*"),
        candidates.drop("with_term"),
        [*_TEXT_KEY, "term"],
    ).fillna({"copies": 0})
    pairs = stored(
        pairs.withColumn(
            "disclosure", _disclosure_score(F.col("met") + F.col("copies"), num_docs)
        )
    )

    other_text_scores = join_lookup(
        cooccurrences, pairs.select("entity", "term", "disclosure"), ["entity", "term"]
    )
    rarest_scores = candidates.withColumnRenamed("rarest", "with_entity")
    rarest_scores = rarest_scores.withColumn(
        "disclosure", _disclosure_score(F.col("copies"), num_docs)
    )
    score_dfs = (
        df.select(*_TEXT_KEY, "slot", "disclosure")
        for df in (pairs.dropna(subset="slot"), other_text_scores, rarest_scores)
    )
    return reduce(DataFrame.union, score_dfs).filter(F.col("disclosure") >= threshold)


def _find_candidate_terms(
    texts: DataFrame,
    distinct_texts: DataFrame,
    text_entities: DataFrame,
    num_docs: int,
    threshold: float,
) -> DataFrame:
    """Return each text's terms whose disclosure could reach ``threshold``, with the frequency of its ``rarest`` entity.

    A pair's co-occurrence count is at most the lower of its two document frequencies. Pairs for which this upper bound
    is too low can be pruned without counting them.
    """
    entity_bounds = text_entities.groupBy(*_TEXT_KEY).agg(
        F.min("with_entity").alias("with_entity"), F.max("with_entity").alias("most")
    )
    terms = distinct_texts.select(
        *_TEXT_KEY, "copies", F.posexplode("terms").alias("slot", "term")
    )
    term_stats = join_lookup(
        join_lookup(
            terms, _count_document_frequencies(texts, terms), ["term"], "inner"
        ),
        measured(entity_bounds),
        _TEXT_KEY,
    )
    candidates = term_stats.filter(
        _disclosure_score(F.least("most", "with_term"), num_docs) >= threshold
    )
    return candidates.withColumnRenamed("with_entity", "rarest").drop("most")


def _deduplicate_entities(distinct_texts: DataFrame) -> DataFrame:
    """Return (``_TEXT_KEY``, ``entity``) rows with the entity's document frequency (``with_entity``) and ``longest`` text.

    Entities that occur in exactly the same texts have identical disclosure scores, so only one representative is kept.
    """
    text_entities = distinct_texts.select(
        *_TEXT_KEY,
        "copies",
        F.size("terms").alias("length"),
        F.explode("entities").alias("entity"),
    )
    entity_stats = text_entities.groupBy("entity").agg(
        F.sum("copies").alias("with_entity"),
        F.sum(F.col("text_hash").cast("decimal(28, 0)")).alias("fingerprint"),
        F.max(F.struct("length", *_TEXT_KEY)).dropFields("length").alias("longest"),
    )
    representatives = entity_stats.groupBy("with_entity", "fingerprint", "longest").agg(
        F.min("entity").alias("entity")
    )
    return measured(
        join_lookup(
            text_entities.select(*_TEXT_KEY, "entity"),
            representatives.drop("fingerprint"),
            ["entity"],
            "inner",
        )
    )


def _count_document_frequencies(texts: DataFrame, target_terms: DataFrame) -> DataFrame:
    """Return the corpus-wide document frequency of each ``term`` in ``target_terms``, as ``with_term``."""
    bloom = build_bloom_filter(target_terms, "term")

    def count_chunk(chunk: pa.Array) -> pa.Table:
        words = TokenisedTexts(chunk, NOT_ALPHANUMERIC)
        encoded = pa.array(words.hashes).dictionary_encode()
        terms = encoded.dictionary.to_numpy()
        codes = encoded.indices.to_numpy()
        is_target = may_contain(bloom, terms)
        positions = np.flatnonzero(is_target[codes])
        distinct_codes_per_text = pc.unique(
            words.owner[positions] << 32 | codes[positions]
        ).to_numpy() & (2**32 - 1)
        frequencies = np.bincount(distinct_codes_per_text, minlength=len(terms))
        return pa.table(
            {"term": terms[is_target].view(np.int64), "texts": frequencies[is_target]}
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = count_chunk(pa.array([""]))
        for batch in batches:
            grouped = pa.concat_tables(
                [totals, *map(count_chunk, slice_texts(batch["text"]))]
            ).group_by("term", use_threads=False)
            totals = grouped.aggregate([("texts", "sum")]).rename_columns(
                ["term", "texts"]
            )
            if len(totals) > _TERMS_PER_TASK:
                yield from totals.to_batches()
                totals = totals[:0]
        yield from totals.to_batches()

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "term long, texts long"
    )
    return partial_counts.groupBy("term").agg(F.sum("texts").alias("with_term"))


def _scan_texts(
    texts: pa.Array, detectors: Sequence[Detector], broader_terms: Mapping[str, str]
) -> list:
    """Return each text's entity spans, entity hashes, term hashes and term positions by slot.

    All four are empty for a text without an entity.
    """
    results = [([], [], [], [])] * len(texts)
    hint_pattern = "|".join(detector.hint for detector in detectors)
    candidate_rows = pc.indices_nonzero(pc.match_substring_regex(texts, hint_pattern))
    words = TokenisedTexts(texts.take(candidate_rows), NOT_ALPHANUMERIC)
    for row, terms in zip(
        candidate_rows.to_pylist(),
        np.split(words.hashes.view(np.int64), words.offsets[1:]),
    ):
        text = texts[row].as_buffer().to_pybytes().decode(errors="replace")
        mentions = [
            (start, end, entity, precedence, detector.kind)
            for precedence, detector in enumerate(detectors)
            if re.search(detector.hint, text)
            for start, end, entity in detector.mentions(text)
        ]
        if mentions:
            spans = [
                (start, precedence, end, kind, f"[{kind}]")
                for start, end, _, precedence, kind in mentions
            ]
            entities = {
                xxhash.xxh3_64_intdigest(entity.encode()) - 2**63
                for _, _, entity, *_ in mentions
            }
            results[row] = (
                spans,
                sorted(entities),
                *_extract_terms_and_positions(text, terms, mentions, broader_terms),
            )
    return list(zip(*results))


def _extract_terms_and_positions(
    text: str,
    terms: np.ndarray,
    mentions: list[tuple],
    broader_terms: Mapping[str, str],
) -> tuple[list, list]:
    """Return the distinct terms of ``text`` and the (start, end, generalisation) of each term's occurrences.

    A word inside an entity counts as a term, as it does in the document frequencies, but that occurrence is not listed
    for redaction.
    """
    is_entity_char = np.zeros(len(text), bool)
    for start, end, *_ in mentions:
        is_entity_char[start:end] = True
    bounds = np.array(
        [match.span() for match in _TERM_PATTERN.finditer(text)], np.int64
    ).reshape(-1, 2)
    is_outside_entity = np.diff(sizes_to_offsets(is_entity_char)[bounds]).ravel() == 0
    positions = {term: [] for term in terms.tolist()}
    for term, (start, end) in zip(
        terms[is_outside_entity].tolist(), bounds[is_outside_entity].tolist()
    ):
        positions[term].append(
            (start, end, _generalise_term(text[start:end], broader_terms))
        )
    return list(positions), list(positions.values())


def _generalise_term(word: str, broader_terms: Mapping[str, str]) -> str:
    return broader_terms.get(
        word.lower(),
        "[number]" if word.isdigit() else "[name]" if word.istitle() else "[word]",
    )
