"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. The four filter stages
return the retained rows unchanged, with all their columns regardless of name. All stages process full texts of any
length, treat null text as empty, accept null and duplicate ids, and return an empty result for empty input.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from millgauge.llm.decontamination import drop_contaminated
from millgauge.llm.exact_dedup import drop_exact_duplicates
from millgauge.llm.language_id import drop_unidentified, fit_language_models
from millgauge.llm.near_dedup import drop_near_duplicates
from millgauge.llm.packing import pack_documents
from millgauge.session import create_scratch_folder, scratch_scope, stored
from millgauge.sources.tables import read_table, spread


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language models on the labelled documents and drop texts that have no letters or match no model.

    Unlabelled documents are filtered the same way. If no document is labelled, only texts without letters are dropped.
    """
    docs = spread(docs)
    return drop_unidentified(docs, fit_language_models(docs))


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate repeated rows and texts that differ only in whitespace, keeping one row with the smallest id."""
    return drop_exact_duplicates(docs)


def keep_first_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster near-duplicates that share 80% of their five-word shingles and keep the smallest id per cluster."""
    return drop_near_duplicates(spread(docs), shingle_words=5, similarity=0.8)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a ``benchmark`` item, or all of a shorter item."""
    return drop_contaminated(
        spread(docs), read_table(spark, sf_dir, "benchmark"), window=10
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the position of each document chunk."""
    return pack_documents(spread(docs), capacity=2048)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_first_copies),
    ("near_dedup", keep_first_near_copies),
    ("decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, stages: Sequence[tuple[str, Callable]] = STAGES
) -> DataFrame:
    """Apply the stages to ``documents``, materializing each result as Parquet in the shared directory.

    Once a stage's output is written, its intermediate tables and the previous stage's output are deleted.
    """
    if not stages:
        return read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = stages
    output_dir = create_scratch_folder(spark)
    with scratch_scope():
        return stored(
            final_stage(spark, run(spark, sf_dir, upstream_stages), sf_dir), output_dir
        )
