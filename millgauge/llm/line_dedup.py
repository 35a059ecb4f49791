"""Removing lines that repeat an earlier line exactly or within a few edits. Built-in functions only.

Similar lines meet under the keys of ``segment_index`` and are verified by their banded edit distance.

One earlier line is enough to remove a line, so the pairs of a family of near copies are not listed. The lines of a
crowded key first try its earliest few, its *leaders*, and are *settled* if that succeeds. Only the others search the
whole index, in which the settled lines remain.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millgauge.llm.edit_distance import (
    MAX_EDITS,
    banded_distance,
    bigram_sketch,
    sketches_may_match,
)
from millgauge.llm.frames import ROW_KEY, explode_salts, select_keyed_texts, assign_salt
from millgauge.llm.segment_index import build_index_entries, with_blocking_keys
from millgauge.operators.groups import join_lookup, measured
from millgauge.operators.ordering import top_n_per_group
from millgauge.session import stored

_SEGMENTS_PER_SALT = 512
_MAX_LEADERS = 16

_TRIM_CHARS = " \t\r"
_LINE_COLUMNS = ["line_id", "first", "length", "sketch"]


def deduplicate_lines(
    docs: DataFrame,
    max_edits: int = 2,
    min_length: int = 12,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, the remaining ``text``, ``n_lines``, ``n_removed``, ``removed_lines``.

    Lines end at line feeds, are numbered from 0, and are compared whole, without outer spaces, tabs and carriage
    returns. A line goes if an earlier one, by id and line number, is equal to it or is one of its ``similar_lines``.
    Blank lines always stay.

    A null text counts as empty, which is one blank line. Null ids come last, different texts under one id are ordered
    by their hash, and repeated rows share their result. Other columns are ignored, and no rows give no rows.
    """
    texts = select_keyed_texts(docs, id_column, text_column)
    occurrences, involved = _find_occurrences_and_candidates(
        texts, max_edits, min_length
    )
    places = occurrences.select("line_id", _line_position().alias("place"))
    firsts = places.groupBy("line_id").agg(
        F.min("place").alias("first"), F.count("*").alias("copies")
    )
    echoes = _find_near_duplicate_lines(involved, max_edits).withColumn(
        "is_echo", F.lit(True)
    )
    repeated = firsts.join(echoes, "line_id", "left").filter("is_echo OR copies > 1")
    repeats = (
        join_lookup(places, repeated, ["line_id"], "inner")
        .filter("is_echo OR place > first")
        .select("place.*")
    )
    removed = repeats.groupBy(*ROW_KEY).agg(
        F.sort_array(F.collect_set("number")).alias("removed_lines")
    )

    judged = join_lookup(texts, measured(removed), ROW_KEY).withColumns(
        {
            "lines": F.split("text", "\n"),
            "removed_lines": F.coalesce("removed_lines", F.array()),
        }
    )
    staying = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "removed_lines")
    return judged.select(
        "doc_id",
        F.array_join(
            F.transform(staying, lambda number: F.get("lines", number)), "\n"
        ).alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size("removed_lines").cast("long").alias("n_removed"),
        "removed_lines",
    )


def find_similar_lines(
    docs: DataFrame,
    max_edits: int = 2,
    min_length: int = 12,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Every pair of different lines within ``max_edits``, once: ``line``, the no longer ``other``, and ``distance``.

    Both have at least ``min_length`` characters, since a few edits turn any short line into an unrelated one. Lines
    are as in ``deduplicate_lines``, so null and empty texts have none, and ids, repeated rows and other columns make no
    difference. No rows give no rows.
    """
    _, involved = _find_occurrences_and_candidates(
        select_keyed_texts(docs, id_column, text_column), max_edits, min_length
    )
    pairs = _generate_candidate_pairs(
        build_index_entries(involved, _LINE_COLUMNS, max_edits).withColumn(
            "settled", F.lit(False)
        ),
        max_edits,
    )
    return _verify_pairs(pairs, involved, max_edits).select("line", "other", "distance")


def _line_position() -> Column:
    """Where a line stands, in the order of the corpus."""
    return F.struct(F.isnull("doc_id").alias("unnamed"), *ROW_KEY, "number")


def _find_occurrences_and_candidates(
    texts: DataFrame, max_edits: int, min_length: int
) -> tuple[DataFrame, DataFrame]:
    """Where each line stands, and the distinct lines that share a key. Only those are ever moved as text."""
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"max_edits must lie between 0 and {MAX_EDITS}.")
    lines = texts.select(
        *ROW_KEY, F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    lines = lines.withColumn("line", _trim_line(F.col("line"))).filter("line != ''")
    keyed = with_blocking_keys(_with_line_id(lines), max_edits).withColumns(
        {
            "tag": F.xxhash64("line"),
            "keys": F.when(F.col("length") >= min_length, F.col("keys")),
        }
    )
    occurrences = stored(keyed.select(*ROW_KEY, "number", "line_id", "tag", "keys"))

    keys = occurrences.select("tag", F.explode("keys").alias("key"))
    shared = (
        keys.groupBy("key")
        .agg((F.min("tag") != F.max("tag")).alias("shared"))
        .filter("shared")
        .select("key")
    )
    tags = measured(
        keys.join(measured(shared), "key", "left_semi").select("tag").distinct()
    )
    involved = lines.join(tags, F.xxhash64("line") == tags["tag"], "left_semi")
    involved = _with_line_id(
        involved.groupBy("line").agg(F.min(_line_position()).alias("first"))
    )
    return occurrences, stored(
        involved.withColumn("sketch", bigram_sketch(F.col("line")))
    )


def _trim_line(line: Column) -> Column:
    """``btrim`` walks the whole line, so it is called only for the few lines that need it."""
    is_padded = reduce(
        operator.or_,
        (line.startswith(blank) | line.endswith(blank) for blank in _TRIM_CHARS),
    )
    return F.when(is_padded, F.btrim(line, F.lit(_TRIM_CHARS))).otherwise(line)


def _with_line_id(lines: DataFrame) -> DataFrame:
    """Add a 128-bit ``line_id`` and the ``length``."""
    return lines.withColumns(
        {"line_id": F.unhex(F.md5("line")), "length": F.length("line")}
    )


def _find_near_duplicate_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    """The ``line_id`` of each line that is similar to an earlier one, once."""
    entries = build_index_entries(lines, _LINE_COLUMNS, max_edits)
    settled = stored(
        _verify_pairs(
            _pair_with_closest_leaders(entries, max_edits), lines, max_edits
        ).select("line_id")
    )
    marked = entries.join(
        settled.withColumn("settled", F.lit(True)), "line_id", "left"
    ).fillna({"settled": False})
    others = _verify_pairs(
        _generate_candidate_pairs(marked, max_edits), lines, max_edits
    )
    return settled.union(stored(others.select("line_id").distinct()))


def _pair_with_closest_leaders(entries: DataFrame, max_edits: int) -> DataFrame:
    """At most one pair for each line with a crowded key: with the earlier leader whose sketch is closest."""
    crowded = measured(
        entries.groupBy("key")
        .count()
        .filter(F.col("count") > _MAX_LEADERS)
        .select("key")
    )
    entries = join_lookup(entries, crowded, ["key"], "left_semi")
    leaders = top_n_per_group(entries, ["key"], ["first"], _MAX_LEADERS, "rank").select(
        "key", *_alias_as_other(*_LINE_COLUMNS)
    )
    met = join_lookup(entries, leaders, ["key"], "inner").filter(
        _may_be_similar(max_edits) & _is_later()
    )
    gap = F.bit_count(F.col("sketch").bitwiseXOR(F.col("other_sketch")))
    return met.groupBy("line_id").agg(
        F.min_by("other_line_id", gap).alias("earlier_id")
    )


def _generate_candidate_pairs(entries: DataFrame, max_edits: int) -> DataFrame:
    """Each line that is not ``settled``, with every earlier line that probes, lengths and sketches allow for it.

    A segment that many lines share is dealt over lanes. Settled lines have lanes of their own, which other settled
    lines do not visit. Most of the pairs that meet fail inside the join and are never rows.
    """
    is_segment = F.col("is_segment")
    settled = F.col("settled")
    lanes = entries.groupBy("key").agg(
        F.count("*").alias("entries"),
        F.ceil(F.count_if(is_segment & ~settled) / _SEGMENTS_PER_SALT).alias(
            "open_lanes"
        ),
        F.ceil(F.count_if(is_segment & settled) / _SEGMENTS_PER_SALT).alias(
            "settled_lanes"
        ),
    )
    entries = join_lookup(entries, lanes.filter("entries > 1"), ["key"], "inner")

    open_lanes = F.col("open_lanes")
    settled_lanes = F.col("settled_lanes")
    reach = F.when(settled, open_lanes).otherwise(open_lanes + settled_lanes)
    probes = entries.filter(reach > 0).select(
        "key", explode_salts(reach).alias("lane"), *_LINE_COLUMNS, "settled"
    )
    lane = F.when(
        settled, open_lanes + assign_salt(settled_lanes, "line_id")
    ).otherwise(assign_salt(open_lanes, "line_id"))
    segments = entries.filter(is_segment).select(
        "key", lane.alias("lane"), *_alias_as_other(*_LINE_COLUMNS, "settled")
    )

    def of_later(own: str, other: str) -> Column:
        return F.when(_is_later(), F.col(own)).otherwise(F.col(other))

    is_ordered = F.expr(
        "length > other_length OR length = other_length AND line_id > other_line_id"
    )
    is_wanted = (
        _may_be_similar(max_edits) & is_ordered & ~of_later("settled", "other_settled")
    )
    met = probes.join(segments, ["key", "lane"]).filter(is_wanted)
    later = of_later("line_id", "other_line_id")
    earlier = of_later("other_line_id", "line_id")
    return stored(
        met.select(later.alias("line_id"), earlier.alias("earlier_id")).distinct()
    )


def _verify_pairs(pairs: DataFrame, lines: DataFrame, max_edits: int) -> DataFrame:
    """The ``pairs`` that are within ``max_edits``, with their ``distance`` and their texts, the longer as ``line``."""
    wording = lines.select("line_id", F.struct("length", "line").alias("text"))
    worded = join_lookup(
        pairs.join(wording, "line_id"),
        wording.toDF("earlier_id", "earlier"),
        ["earlier_id"],
        "inner",
    )
    texts = {
        "line": F.greatest("text", "earlier")["line"],
        "other": F.least("text", "earlier")["line"],
    }
    distance = banded_distance(F.col("line"), F.col("other"), max_edits)
    return (
        worded.withColumns(texts)
        .withColumn("distance", distance)
        .filter(F.col("distance") <= max_edits)
    )


def _alias_as_other(*names: str) -> list[Column]:
    return [F.col(name).alias(f"other_{name}") for name in names]


def _is_later() -> Column:
    return F.col("first") > F.col("other_first")


def _may_be_similar(max_edits: int) -> Column:
    lengths_allow = F.abs(F.col("length") - F.col("other_length")) <= max_edits
    return lengths_allow & sketches_may_match(
        F.col("sketch"), F.col("other_sketch"), max_edits
    )
