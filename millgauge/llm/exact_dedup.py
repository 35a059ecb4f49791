"""Exact deduplication using a 128-bit content hash and byte-level verification. Uses only built-in functions.

Only hashes are grouped across the full corpus. Texts are compared only for rows that share a hash, and each task
combines its duplicates map-side before the shuffle, so heavily duplicated texts do not cause skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millgauge.llm.frames import column, text_or_empty
from millgauge.operators.groups import join_lookup, measured
from millgauge.operators.ordering import first_per_group
from millgauge.session import stored

# Matches any run of ASCII whitespace that is not already a single space.
_IRREGULAR_SPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
_DEDUP_KEY = ["content_hash", "content"]


def normalise_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace in ``text`` to a single space, without trimming."""
    return F.regexp_replace(text, _IRREGULAR_SPACE_PATTERN, " ")


def find_exact_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    hash_bytes: int = 16,
) -> DataFrame:
    """Assign each document to a group of exact duplicates.

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts of any length are duplicates if their bytes are equal after ``normalise_whitespace``; null is treated as
    empty. ``keep_id`` is the smallest id in the group, and is null only if all ids in the group are null. Repeated
    rows each count towards ``group_size`` and get the same result. Other columns are ignored, and empty input produces
    empty output. The content hash is the first ``hash_bytes`` bytes of the SHA-256 digest; a shorter hash requires
    more comparisons but gives the same result.
    """
    rows = _pack_rows(docs, id_column, text_column)
    digests, candidate_ids = _find_duplicate_candidates(rows, hash_bytes)
    candidates = _with_content_key(
        join_lookup(rows, candidate_ids, ["doc_id"], "left_semi"), hash_bytes
    )
    candidates = stored(candidates.select("doc_id", "text_sha256", *_DEDUP_KEY))
    groups = candidates.groupBy(*_DEDUP_KEY).agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    singletons = join_lookup(digests, candidate_ids, ["doc_id"], "left_anti")
    singletons = singletons.withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")}
    )
    grouped = (
        join_lookup(candidates, groups, _DEDUP_KEY)
        .drop("content")
        .unionByName(singletons)
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return grouped.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    hash_bytes: int = 16,
) -> DataFrame:
    """Deduplicate ``docs``, keeping exactly one unchanged row per group: one with the smallest id, nulls last.

    Groups are defined as in ``find_exact_duplicate_groups``.
    """
    rows = _pack_rows(docs, id_column, text_column)
    _, candidate_ids = _find_duplicate_candidates(rows, hash_bytes)
    candidates = _with_content_key(
        join_lookup(rows, candidate_ids, ["doc_id"], "left_semi"), hash_bytes
    )
    sort_order = [F.asc_nulls_last("doc_id"), F.xxhash64(F.col("row").cast("string"))]
    deduped = first_per_group(candidates, _DEDUP_KEY, sort_order)
    return (
        join_lookup(rows, candidate_ids, ["doc_id"], "left_anti")
        .select("row.*")
        .union(deduped.select("row.*"))
    )


def _pack_rows(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    row_struct = F.struct("*").alias("row")
    return docs.select(
        column(docs, id_column).alias("doc_id"),
        text_or_empty(docs, text_column).alias("text"),
        row_struct,
    )


def _with_content_key(rows: DataFrame, hash_bytes: int) -> DataFrame:
    rows = rows.withColumn(
        "content", normalise_whitespace(F.col("text")).cast("binary")
    )
    rows = rows.withColumn("text_sha256", F.sha2("content", 256))
    return rows.withColumn(
        "content_hash", F.unhex(F.substring("text_sha256", 1, 2 * hash_bytes))
    )


def _find_duplicate_candidates(
    rows: DataFrame, hash_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the hashes of all rows, and the distinct ids of rows that share a content hash with another row."""
    digests = stored(
        _with_content_key(rows, hash_bytes).select(
            "doc_id", "text_sha256", "content_hash"
        )
    )
    dup_hashes = digests.groupBy("content_hash").count().filter("count > 1")
    return digests, measured(
        join_lookup(digests, dup_hashes, ["content_hash"], "left_semi")
        .select("doc_id")
        .distinct()
    )
