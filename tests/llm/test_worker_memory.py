"""Text UDFs must limit and release memory, since Python workers share an executor with a JVM at full memory use."""

import numpy as np
import pyarrow as pa
import pytest

from millgauge.llm.batches import make_text_udf
from millgauge.llm.tokens import Vocabulary

CACHE_LIMIT_BYTES = 2**20


@pytest.fixture
def encoder(spark, monkeypatch):
    encoder = Vocabulary.default().encoder(spark).value
    # The class was pickled by value, so its methods have their own copy of the module's constants.
    monkeypatch.setitem(encoder._ids_of.__globals__, "_MEMO_BYTES", CACHE_LIMIT_BYTES)
    return encoder


def make_texts_with_unique_words(count):
    """Yield synthetic texts, each with two shared words and 500 unique words."""
    for text_index in range(count):
        yield pa.array(
            [
                " ".join(
                    [
                        "the",
                        "mill",
                        *(f"w{text_index}x{word_index}" for word_index in range(500)),
                    ]
                )
            ]
        )


def test_encoding_never_duplicates_cache_in_memory(encoder, monkeypatch):
    baseline_bytes = pa.total_allocated_bytes()
    allocated_bytes = []
    original_concat = pa.concat_arrays

    def concat_spy(arrays):
        result = original_concat(arrays)
        allocated_bytes.append(pa.total_allocated_bytes() - baseline_bytes)
        return result

    monkeypatch.setattr(pa, "concat_arrays", concat_spy)
    for texts in make_texts_with_unique_words(80):
        encoder.encode(texts)
    assert 0.9 * CACHE_LIMIT_BYTES < max(allocated_bytes) < 1.3 * CACHE_LIMIT_BYTES


def test_cache_eviction_retains_common_words_and_their_ids(encoder, monkeypatch):
    cache_misses = []
    encode_words = encoder._encode_words
    monkeypatch.setattr(
        encoder,
        "_encode_words",
        lambda words: cache_misses.extend(words) or encode_words(words),
    )
    first, *others = make_texts_with_unique_words(80)
    expected, *_, actual = (
        encoder.encode(texts)[0] for texts in [first, *others, first]
    )
    assert (cache_misses.count("mill"), cache_misses.count("w0x0")) == (1, 2)
    assert np.array_equal(actual, expected)


def test_text_udfs_use_system_allocator_to_release_memory(spark):
    allocator_udf = make_text_udf(
        lambda texts: [[pa.default_memory_pool().backend_name] * len(texts)],
        "name string",
    )
    texts_df = spark.range(3).selectExpr("string(id) AS text")
    assert {
        row.used.name
        for row in texts_df.select(allocator_udf("text").alias("used")).collect()
    } == {"system"}
