"""Queries that run each operator on a full input table: ``documents``, ``pages``, ``benchmark`` or ``labels``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millgauge.llm.decontamination import compute_benchmark_overlap
from millgauge.llm.exact_dedup import find_exact_duplicate_groups
from millgauge.llm.html_extraction import extract_main_text
from millgauge.llm.language_id import fit_language_models, identify_languages
from millgauge.llm.line_dedup import deduplicate_lines
from millgauge.llm.near_dedup import find_near_duplicate_groups
from millgauge.llm.packing import pack_documents
from millgauge.llm.personal_data import DETECTORS
from millgauge.llm.sanitisation import find_private_spans
from millgauge.llm.token_alignment import align_tokens, count_links
from millgauge.llm.token_counts import compute_length_histogram
from millgauge.llm.toxicity import fit_toxicity_model, score_toxicity
from millgauge.llm.warc import (
    build_warc_records,
    read_archives,
    resolve_revisits,
    write_archives,
)
from millgauge.operators.groups import measured
from millgauge.session import create_scratch_folder, stored
from millgauge.sources.tables import read_table, spread


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates, ignoring whitespace differences."""
    return find_exact_duplicate_groups(read_table(spark, data_dir, "documents"))


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    extracted = extract_main_text(spread(read_table(spark, data_dir, "pages")))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "path"
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's number of words covered by benchmark 10-grams and a digest of the matching item IDs."""
    overlap = compute_benchmark_overlap(
        _read_documents(spark, data_dir),
        read_table(spark, data_dir, "benchmark"),
        window=10,
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's personal data counts by kind and its spans to redact, formatted as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    kinds = [detector.kind for detector in DETECTORS]
    return find_private_spans(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.size(filter_spans("term")).cast("long").alias("n_term"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC with revisit records, read them back and return each page's resolved record."""
    pages = read_table(spark, data_dir, "pages")
    archive_dir = f"{create_scratch_folder(spark)}/archives"
    write_archives(build_warc_records(spread(pages), min_bytes=100), archive_dir)
    payload_metrics = {
        "payload_bytes": F.length("payload").cast("long"),
        "sha256": F.sha2("payload", 256),
    }
    page_id = F.col("page_id").cast(pages.schema["page_id"].dataType)
    headers = stored(
        read_archives(spark, archive_dir)
        .withColumns(payload_metrics | {"page_id": page_id})
        .drop("payload")
    )
    return resolve_revisits(headers, ["page_id", *payload_metrics]).select(
        "page_id",
        "original.payload_bytes",
        F.col("original.sha256").alias("payload_digest"),
        "record_type",
        F.when(F.col("record_type") == "revisit", F.col("original.page_id")).alias(
            "refers_to"
        ),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document count, quantile and tokens retained by a context of that size for each tokenised length."""
    return compute_length_histogram(_read_documents(spark, data_dir))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that equal, or are within two edits of, an earlier line in the corpus."""
    return deduplicate_lines(_read_documents(spark, data_dir))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document, excluding the 25% ``held_out`` split from training."""
    docs = _read_documents(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(docs, fit_language_models(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits", "rejected"
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using two-word shingles and an 80% similarity threshold."""
    return find_near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words=2, similarity=0.8
    ).drop("text_hash")


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 2048-token sequences and return the position of every piece."""
    return pack_documents(_read_documents(spark, data_dir), capacity=2048)


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens and summarise the corpus frequency of their links."""
    docs = _read_documents(spark, data_dir)
    num_links = F.size("link_counts").cast("long")
    return align_tokens(docs, count_links(docs)).select(
        "doc_id",
        "n_a",
        "n_b",
        num_links.alias("n_groups"),
        num_links.alias("n_links"),
        F.size(F.array_remove("link_is_best", False)).cast("long").alias("n_best"),
        F.aggregate(
            "link_counts", F.lit(0).cast("long"), lambda total, count: total + count
        ).alias("count_sum"),
        F.when(num_links > 0, F.sha2("groups", 256))
        .otherwise("")
        .alias("groups_sha256"),
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, excluding the labels of the 20% ``held_out`` split from training."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", "toxic")
    )
    scored = score_toxicity(
        docs, fit_toxicity_model(docs.join(measured(labels), "doc_id"))
    )
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents"))
