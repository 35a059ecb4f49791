"""Helpers for processing texts with NumPy in size-bounded slices. Texts are never split; a long text ends its slice."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

SLICE_BYTES = 2**19

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "2m"


def use_small_batches() -> None:
    """Limit the Arrow batches sent to Python workers to a few megabytes, unless the session already sets a size.

    Each batch is copied several times off-heap, where executor memory is limited.
    """
    conf = SparkSession.active().conf
    conf.set(_BATCH_SETTING, conf.get(_BATCH_SETTING, _BATCH_BYTES))


def slice_texts(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of ``texts`` of about ``target_bytes`` each."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    split_indices = (
        np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // target_bytes)) + 1
    )
    yield from (
        texts[start:end] for start, end in pairwise([0, *split_indices, len(texts)])
    )
    # Workers are reused across tasks, so each allocator would otherwise retain its peak memory during later operators.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def slice_batches(
    batches: Iterable[pa.RecordBatch], text_col: str, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into slices with about ``target_bytes`` of data in ``text_col``."""
    for batch in batches:
        for text_slice in slice_texts(batch[text_col], target_bytes):
            yield batch[: len(text_slice)]
            batch = batch[len(text_slice) :]


def make_text_udf(
    func: Callable[[pa.Array], Sequence],
    return_schema: str,
    target_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that maps text, which must not be null, to a struct with the DDL schema ``return_schema``.

    ``func`` receives a slice of the texts and returns one array or list per field.
    """
    use_small_batches()
    struct_type = StructType.fromDDL(return_schema)
    fields = list(to_arrow_type(struct_type))

    def to_struct_array(values: Sequence) -> pa.StructArray:
        columns = [
            pa.array(value, field.type)
            for value, field in zip(values, fields, strict=True)
        ]
        return pa.StructArray.from_arrays(columns, fields=fields)

    def process_batch(texts: pa.Array) -> pa.Array:
        with _use_system_allocator():
            return pa.concat_arrays(
                [
                    to_struct_array(func(text_slice))
                    for text_slice in slice_texts(texts, target_bytes)
                ]
            )

    # If the UDF is deterministic, filtering on one field makes Spark rerun it in a second worker for the other fields.
    return F.arrow_udf(process_batch, struct_type).asNondeterministic()


@contextmanager
def _use_system_allocator() -> Iterator[None]:
    """Make Arrow share NumPy's allocator. Arrow's default pool retains tens of megabytes even after a release."""
    previous_pool = pa.default_memory_pool()
    pa.set_memory_pool(pa.system_memory_pool())
    try:
        yield
    finally:
        pa.set_memory_pool(previous_pool)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object with its class definitions, so that executors do not need this package installed."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given the sizes of contiguous segments, return each element's segment index and position within that segment."""
    segment_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - sizes_to_offsets(sizes)[segment_ids],
    )


def decode_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode valid UTF-8 ``texts`` into a flat array of code points and the offsets that delimit each text."""
    joined = pc.binary_join(
        to_list_array([0, len(texts)], texts.cast(pa.string())), ""
    )[0].as_py()
    return np.frombuffer(joined.encode("utf-32-le"), np.uint32), sizes_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )
