"""Filter, label, decode, score and explain photos stored in DataFrames.

Photos are decoded and resized by JVM image readers in the same task that scans them. Models then process the
preprocessed images in batches, and only the derived columns are passed downstream.
"""

import operator
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millgauge.functions import paths
from millgauge.functions.numeric import sigmoid
from millgauge.functions.verdicts import OK_THRESHOLD
from millgauge.images.descriptors import describe
from millgauge.images.pixels import IMAGE_SIZE
from millgauge.images.tiles import GRID_SIZE, TILE_SIZE, TileModel, split_into_tiles
from millgauge.java import call_java
from millgauge.operators.groups import join_lookup
from millgauge.sources.tables import spread

BACKGROUND_SAMPLE_SIZE = 50

# zlib compression levels. COMPACT_PNG takes twice as long and makes an overlay 25% smaller.
QUICK_PNG, COMPACT_PNG = 1, 5

_DECODED_SCHEMA = "width int, height int, format string, pixels binary"
_IMAGE_BATCH_SIZE = 8


def image_files(files_df: DataFrame, *folders: str) -> DataFrame:
    """Filter to files with an image extension, optionally restricted to ``folders``."""
    images_df = files_df.where(paths.is_image(F.col("path")))
    return (
        images_df.where(reduce(operator.or_, map(F.col("path").startswith, folders)))
        if folders
        else images_df
    )


def requested_photos(files_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Return the image files of image requests, with ``is_defect`` derived from their folder's label.

    ``is_defect`` is false unless a request with binary labels marks the folder as defective.
    """
    defect_labels = F.filter("folder_labels", lambda entry: entry["label"] == "defect")
    folders_df = requests_df.where("file_type = 'image'").select(
        "upload_id",
        F.when(F.col("label_type") == "binary", defect_labels["folder"]).alias(
            "_defect_folders"
        ),
    )
    is_defect = F.exists(
        "_defect_folders",
        lambda folder: F.col("path").startswith(F.concat(folder, F.lit("/"))),
    )
    photos_df = join_lookup(
        image_files(files_df).where("upload_id IS NOT NULL"),
        folders_df,
        ["upload_id"],
        "inner",
    )
    return photos_df.withColumn("is_defect", F.coalesce(is_defect, F.lit(False))).drop(
        "_defect_folders"
    )


def get_labelled_photos(files_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Return ``requested_photos`` for requests with binary labels."""
    return requested_photos(files_df, requests_df.where("label_type = 'binary'"))


def is_readable() -> Column:
    """Return a predicate on ``read_photos`` output that is true if the file was fully decoded."""
    return F.col("format").isNotNull()


def decode_photos(
    files_df: DataFrame, keep_cols: Sequence[str], side: int = IMAGE_SIZE
) -> DataFrame:
    """Decode photos into ``width``, ``height``, ``format`` and ``pixels``, passing ``keep_cols`` through.

    ``pixels`` holds RGB bytes, resized to a square by nearest-neighbour sampling. The format is detected from the
    content. All decoded columns are null unless the content is a complete PNG or JPEG file.
    """
    decoded = call_java(
        files_df.sparkSession, "DecodePhoto", _DECODED_SCHEMA, "content", F.lit(side)
    )
    # Wrap the call in a generator so that filter pushdown cannot make Spark decode the photo twice.
    return spread(files_df).select(*keep_cols, F.inline_outer(F.array(decoded)))


def encode_png(photos_df: DataFrame, column: str, width: int = IMAGE_SIZE) -> DataFrame:
    """Replace the RGB bytes in ``column`` with their PNG encoding."""
    encoded = call_java(
        photos_df.sparkSession,
        "EncodePng",
        "binary",
        column,
        F.lit(width),
        F.lit(QUICK_PNG),
    )
    return photos_df.withColumn(column, encoded)


def with_channel_means(df: DataFrame, column: str) -> DataFrame:
    """Add ``channel_means``: the mean red, green and blue values (0 to 255) of the RGB bytes in ``column``."""
    return df.withColumn(
        "channel_means",
        call_java(df.sparkSession, "ChannelMeans", "array<double>", column),
    )


def read_photos(
    files_df: DataFrame,
    keep_cols: Sequence[str],
    batch_fn: Callable[[np.ndarray], Sequence] | None = None,
    ddl: str = "",
) -> DataFrame:
    """Return ``keep_cols``, ``width``, ``height``, ``format`` and the derived columns declared in ``ddl``.

    ``batch_fn`` takes a batch of preprocessed images and returns one array per derived column, with one entry per
    image. All columns except ``keep_cols`` are null for unreadable files.
    """
    if batch_fn is None:
        return decode_photos(files_df, keep_cols, side=0).drop("pixels")
    photos_df = decode_photos(files_df, keep_cols)
    derived_schema = StructType.fromDDL(ddl)
    fields = list(to_arrow_schema(derived_schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _IMAGE_BATCH_SIZE):
                yield _append_derived_columns(
                    batch.slice(start, _IMAGE_BATCH_SIZE), batch_fn, fields
                )

    return photos_df.mapInArrow(
        process_batches,
        StructType(photos_df.drop("pixels").schema.fields + derived_schema.fields),
    )


def _append_derived_columns(
    batch: pa.RecordBatch, batch_fn: Callable, fields: Sequence[pa.Field]
) -> pa.RecordBatch:
    valid_mask = batch["pixels"].is_valid().to_numpy(zero_copy_only=False)
    images = [
        np.frombuffer(pixels.as_buffer(), np.uint8)
        for pixels in batch["pixels"]
        if pixels.is_valid
    ]
    derived = (
        batch_fn(np.stack(images).reshape(-1, IMAGE_SIZE, IMAGE_SIZE, 3))
        if images
        else [[]] * len(fields)
    )
    batch, indices = batch.drop_columns("pixels"), pa.array(
        valid_mask.cumsum() - 1, mask=~valid_mask
    )
    for field, values in zip(fields, derived, strict=True):
        if pa.types.is_binary(field.type):
            values = [value.tobytes() for value in values]
        elif pa.types.is_list(field.type):
            values = [np.ravel(value) for value in values]
        batch = batch.append_column(field, pa.array(values, field.type).take(indices))
    return batch


def with_descriptors(files_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Add ``point``, the feature vector used to train classifiers."""
    return read_photos(
        files_df,
        keep_cols,
        lambda images: [list(map(describe, images))],
        "point array<double>",
    )


def score_photos(
    files_df: DataFrame, models: Sequence[TileModel], keep_cols: Sequence[str]
) -> DataFrame:
    """Score photos with every model, returning ``p_ok`` in one row per readable photo and ``model_id``."""

    def compute_margins(images: np.ndarray) -> Sequence:
        tiles = split_into_tiles(images)
        return [
            np.reshape(
                [model.margins(model.tile_values(tiles)) for model in models],
                (-1, len(images)),
            ).T
        ]

    scored_df = read_photos(
        files_df, keep_cols, compute_margins, "margins array<double>"
    ).select(*keep_cols, F.posexplode("margins"))
    model_id = F.lit([model.model_id for model in models]).cast("array<long>")[
        F.col("pos")
    ]
    return scored_df.select(
        *keep_cols, model_id.alias("model_id"), sigmoid(F.col("col")).alias("p_ok")
    )


def score_with_network(
    files_df: DataFrame, load_network: Callable[[], Callable], keep_cols: Sequence[str]
) -> DataFrame:
    """Add the raw ``scores`` of an externally trained network, such as an ONNX export.

    ``load_network`` is called once per task. It must return a callable that takes a batch of preprocessed images,
    as ``float32`` values from 0 to 1, and returns ``[p_ok]`` or ``[p_defect, p_ok]`` for each image.
    """
    network = None

    def score_batch(images: np.ndarray) -> Sequence:
        nonlocal network
        if network is None:
            network = load_network()
        return [np.asarray(network(images / np.float32(255)), float)]

    return read_photos(files_df, keep_cols, score_batch, "scores array<double>")


def inspect_photos(
    files_df: DataFrame, model: TileModel, keep_cols: Sequence[str]
) -> DataFrame:
    """Classify photos with ``model``, adding ``model_id``, ``p_ok`` and ``is_defect``."""

    def score_batch(images: np.ndarray) -> Sequence:
        # Process one image at a time: its tiles fit in the CPU cache, whereas a whole batch's do not.
        margins = [
            model.margins(model.tile_values(split_into_tiles(image)))
            for image in images
        ]
        return [model.model_id] * len(images), np.concatenate(margins)

    scored_df = read_photos(
        files_df, keep_cols, score_batch, "model_id long, margin double"
    )
    p_ok = sigmoid(F.col("margin"))
    return scored_df.withColumns({"p_ok": p_ok, "is_defect": p_ok < OK_THRESHOLD}).drop(
        "margin"
    )


def render_overlay_png(
    spark: SparkSession, model: TileModel, zlib_level: int = QUICK_PNG
) -> Column:
    """Render the model's heatmap over the preprocessed ``content`` image as a PNG, or null if it is unreadable."""
    filters = (
        np.column_stack([model.kernels.T, model.biases, model.weights])
        .astype(">f8")
        .tobytes()
    )
    pixels = call_java(
        spark, "DecodePhoto", _DECODED_SCHEMA, "content", F.lit(IMAGE_SIZE)
    )["pixels"]
    overlay = call_java(
        spark,
        "PaintHeatmap",
        "binary",
        pixels,
        F.lit(IMAGE_SIZE),
        F.lit(TILE_SIZE),
        F.lit(filters),
    )
    return call_java(
        spark, "EncodePng", "binary", overlay, F.lit(IMAGE_SIZE), F.lit(zlib_level)
    )


def compute_background_tiles(
    files_df: DataFrame, model: TileModel, n: int = BACKGROUND_SAMPLE_SIZE
) -> np.ndarray | None:
    """Return the mean tile values of the first ``n`` readable photos by path, or None if there are none.

    Only the first few files are decoded; the limit is raised if too few of them are readable.
    """

    def compute_tile_values(images: np.ndarray) -> Sequence:
        return [model.tile_values(split_into_tiles(images))]

    limit = 2 * n
    while True:
        num_files, last_path = (
            files_df.select("path")
            .orderBy("path")
            .limit(limit)
            .agg(F.count("*"), F.max("path"))
            .first()
        )
        head_df = read_photos(
            files_df.where(F.col("path") <= last_path),
            ["path"],
            compute_tile_values,
            "tiles array<double>",
        )
        samples = [
            row.tiles for row in head_df.where(is_readable()).orderBy("path").take(n)
        ]
        if len(samples) == n or num_files < limit:
            return np.mean(samples, axis=0) if samples else None
        limit *= 4


def explain_photos(
    files_df: DataFrame,
    model: TileModel,
    background: np.ndarray,
    keep_cols: Sequence[str],
) -> DataFrame:
    """Compute ``attributions``: each tile's contribution to ``margin`` relative to the background's ``base_value``.

    The margin is additive over tiles, so these are the tiles' exact Shapley values (Lundberg and Lee, 2017).
    """
    base_value = model.margins(background)

    def explain_batch(images: np.ndarray) -> Sequence:
        values = model.tile_values(split_into_tiles(images))
        return (
            [base_value] * len(images),
            model.margins(values),
            (values - background) / GRID_SIZE**2,
        )

    explained_df = read_photos(
        files_df,
        keep_cols,
        explain_batch,
        "base_value double, margin double, attributions array<double>",
    )
    return explained_df.where(is_readable())
