"""Blocking keys for finding all pairs of lines within a small edit distance (Pass-Join; Li, Deng, Wang and Feng, 2011).

A line is indexed under ``max_edits + 1`` disjoint segments, at least one of which is unaffected by the edits. Some
unaffected segment ``i`` has at most ``i`` edits before it and ``max_edits - i`` after it, so another line only needs to
probe the few substrings within that distance of the segment's position. Segments are positioned from the nearer end of
the line and their width is rounded, so one set of probes covers all lengths in a length class.

Lines generated from the same template share segments without being similar, which creates hot keys. Two lines that
match on an unaffected segment are still within ``max_edits`` once it is removed. Hot keys are therefore split
recursively: the matched segment is removed and the key's lines are reindexed among themselves, using new segments from
the range where they differ. Splitting never loses a pair.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millgauge.operators.groups import join_lookup, measured
from millgauge.session import stored

# A key with more segment entries than this is a hot key.
_HOT_KEY_THRESHOLD = 32
# Fraction of a key's lines that may differ before the range used for the new segments, and likewise after it.
_OUTLIER_FRACTION = 0.05
# A hot key is split if its new segments together retain at most this fraction of its candidate pairs.
_MAX_RETAINED_BY_ALL = 1 / 3
# A very hot key justifies several rounds, so it is also split if a single new segment retains at most the fraction below.
_VERY_HOT_KEY_THRESHOLD = 256
_MAX_RETAINED_BY_BEST = 1 / 32


def with_blocking_keys(lines: DataFrame, max_edits: int) -> DataFrame:
    """Add blocking ``keys`` for each ``line`` of ``length`` characters. Lines within ``max_edits`` share a key."""
    return (
        _with_probes(_with_full_range(lines), max_edits, _segment_key)
        .withColumnRenamed("probes", "keys")
        .drop("rest")
    )


def build_index_entries(
    lines: DataFrame, keep_cols: Sequence[str], max_edits: int
) -> DataFrame:
    """Return index entries (``keep_cols``, ``key``, ``is_segment``), several per ``line`` of ``length`` characters.

    ``keep_cols`` must include the unique ``line_id``. Any two lines within ``max_edits`` share a key that is a segment
    of the shorter one; if their lengths are equal, such a key exists for each. A key stays hot only if new segments are
    not selective enough to separate its lines, as in a cluster of near-duplicates.
    """
    rows = _with_full_range(lines).withColumns(
        {"row_id": F.col("line_id"), "parent": F.lit(0), "is_segment": F.lit(True)}
    )
    entries, final_parts, size_threshold = (
        _explode_probes(rows, keep_cols, max_edits),
        [],
        _VERY_HOT_KEY_THRESHOLD,
    )
    while not (hot_keys := measured(_find_hot_keys(entries))).isEmpty():
        rows = _remove_matched_segments(
            join_lookup(entries, hot_keys, ["key"], "left_semi"), rows, keep_cols
        )
        child_entries = _explode_probes(
            _with_differing_ranges(rows), keep_cols, max_edits
        )
        splittable = measured(_find_splittable_parents(child_entries, size_threshold))
        if (max_size := splittable.agg(F.max("size")).first()[0]) is None:
            break
        if max_size > _VERY_HOT_KEY_THRESHOLD:
            # The very hot key needs further rounds anyway, so smaller keys can be split in the same rounds.
            size_threshold = _HOT_KEY_THRESHOLD
        final_parts.append(
            join_lookup(entries, splittable.toDF("key", "size"), ["key"], "left_anti")
        )
        entries = join_lookup(child_entries, splittable, ["parent"], "left_semi")
    index = reduce(
        DataFrame.union,
        (
            part.select(*keep_cols, "key", "is_segment")
            for part in [*final_parts, entries]
        ),
    )
    return stored(index) if final_parts else index


def _with_full_range(lines: DataFrame) -> DataFrame:
    return lines.withColumns(
        {"rest": F.col("line"), "begin": F.lit(0), "end": F.col("length")}
    )


def _with_probes(
    rows: DataFrame, max_edits: int, probe_fn: Callable[[int, Column, Column], Column]
) -> DataFrame:
    """Add ``probes`` for the range of ``rest`` from ``begin`` to ``end``: its segments first, then the other substrings."""

    def build_probes(width: Column) -> Column:
        probes = []
        for shift in sorted(range(-max_edits, max_edits + 1), key=abs):
            for segment in range(abs(shift), max_edits + 1 - abs(shift)):
                from_end = max_edits + 1 - segment
                start = (
                    F.col("begin") + segment * width
                    if segment < from_end
                    else F.col("end") - from_end * width
                )
                probes.append(probe_fn(segment, start + shift, width))
        return F.array(*probes)

    range_length = F.col("end") - F.col("begin")
    own_width = F.col("own_width")
    min_width = F.col("lesser_width")
    lengths = {"own_width": range_length, "lesser_width": range_length - max_edits}
    with_widths = rows.withColumns(
        {name: _segment_width(length, max_edits) for name, length in lengths.items()}
    )
    all_probes = F.concat(
        build_probes(own_width),
        F.when(own_width != min_width, build_probes(min_width)).otherwise(F.array()),
    )
    return with_widths.withColumn("probes", all_probes).drop("begin", "end", *lengths)


def _segment_width(length: Column, max_edits: int) -> Column:
    """Return ``length`` divided by the number of segments, rounded down to five significant bits."""
    raw_width = (F.greatest(length, F.lit(0)) / (max_edits + 1)).cast("int")
    bits_to_clear = F.greatest(F.length(F.bin(raw_width)) - 5, F.lit(0))
    return raw_width.bitwiseAND(F.call_function("shiftleft", F.lit(-1), bits_to_clear))


def _segment_key(segment: int, start: Column, width: Column) -> Column:
    return F.xxhash64(F.lit(segment), width, F.substring("rest", start + 1, width))


def _make_probe(segment: int, start: Column, width: Column) -> Column:
    return F.struct(
        _segment_key(segment, start, width).alias("key"),
        start.alias("start"),
        width.alias("width"),
    )


def _explode_probes(
    rows: DataFrame, keep_cols: Sequence[str], max_edits: int
) -> DataFrame:
    """Return one row per probe. A probe is a segment only if the line's entry under the ``parent`` key was one too."""
    # With a non-outer generator, Spark would compute the probes a second time to filter out empty arrays.
    probe = F.posexplode_outer("probes").alias("number", "probe")
    entry_cols = {
        "key": F.xxhash64("parent", "probe.key"),
        "start": F.col("probe.start"),
        "width": F.col("probe.width"),
        "is_segment": F.col("is_segment") & (F.col("number") <= max_edits),
    }
    probes = _with_probes(rows, max_edits, _make_probe).select(
        *keep_cols, "row_id", "parent", "is_segment", probe
    )
    return stored(probes.withColumns(entry_cols).drop("probe"))


def _find_hot_keys(entries: DataFrame) -> DataFrame:
    return (
        entries.filter("is_segment")
        .groupBy("key")
        .count()
        .filter(F.col("count") > _HOT_KEY_THRESHOLD)
        .select("key")
    )


def _remove_matched_segments(
    entries: DataFrame, rows: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Remove each entry's matched substring from ``rest`` and make its key the new ``parent``.

    Shifted probes within a run of repeated characters leave identical remainders, which are deduplicated.
    """
    remainder = F.concat(
        F.left("rest", "start"), F.substr("rest", F.col("start") + F.col("width") + 1)
    )
    remainders = entries.join(rows.select("row_id", "rest"), "row_id").withColumns(
        {"parent": F.col("key"), "rest": remainder}
    )
    deduped = remainders.groupBy("parent", "rest", *keep_cols).agg(
        F.bool_or("is_segment").alias("is_segment")
    )
    return stored(
        deduped.withColumn(
            "row_id",
            F.unhex(F.md5(F.concat_ws(" ", "parent", F.hex("line_id"), "rest"))),
        )
    )


def _with_differing_ranges(remainders: DataFrame) -> DataFrame:
    """Add ``begin`` and ``end`` of the range where most of a parent's remainders differ from one sampled by hash.

    Any range finds all pairs provided all of a parent's lines use the same one, so it must not depend on row order.
    """
    samples = remainders.groupBy("parent").agg(
        F.min_by("rest", "row_id").alias("example")
    )
    affix_lengths = (
        join_lookup(remainders, samples, ["parent"], "inner")
        .groupBy("parent")
        .agg(
            F.percentile(_common_affix_length(F.left), _OUTLIER_FRACTION)
            .cast("int")
            .alias("begin"),
            F.percentile(_common_affix_length(F.right), _OUTLIER_FRACTION)
            .cast("int")
            .alias("tail"),
        )
    )
    return join_lookup(remainders, affix_lengths, ["parent"], "inner").withColumn(
        "end", F.length("rest") - F.col("tail")
    )


def _common_affix_length(affix_fn: Callable[[str, Column], Column]) -> Column:
    """Binary search for the common prefix (``F.left``) or suffix (``F.right``) length of ``rest`` and ``example``."""
    max_length = F.least(F.length("rest"), F.length("example"))

    def extend_match(matched_length: Column, bit: Column) -> Column:
        candidate = F.least(
            matched_length + F.call_function("shiftleft", F.lit(1), bit), max_length
        )
        return F.when(
            affix_fn("rest", candidate) == affix_fn("example", candidate), candidate
        ).otherwise(matched_length)

    return F.aggregate(
        F.sequence(F.length(F.bin(max_length)) - 1, F.lit(0), F.lit(-1)),
        F.lit(0),
        extend_match,
    )


def _find_splittable_parents(entries: DataFrame, size_threshold: int) -> DataFrame:
    """Return the parent keys whose new segments prune enough candidate pairs to justify a split.

    A parent larger than ``size_threshold`` also qualifies if a single segment is highly selective, as a template's
    variable field is. If each line differs from the others at a different position, every segment is shared by many
    lines, and new keys would cost more than they save.
    """
    size = F.col("count").cast("double")
    key_counts = entries.filter("is_segment").groupBy("parent", "number", "key").count()
    retained_fraction = F.sum(size * (size - 1)) / (F.sum(size) * (F.sum(size) - 1))
    segment_stats = key_counts.groupBy("parent", "number").agg(
        retained_fraction.alias("together"), F.sum(size).alias("size")
    )
    has_selective_segment = (F.min("together") <= _MAX_RETAINED_BY_BEST) & (
        F.max("size") > size_threshold
    )
    should_split = (F.sum("together") <= _MAX_RETAINED_BY_ALL) | has_selective_segment
    return (
        segment_stats.groupBy("parent")
        .agg(F.max("size").alias("size"), should_split.alias("gains"))
        .filter("gains")
        .drop("gains")
    )
