"""Bounded edit distance and cheap prefilters for it, implemented as built-in column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The band of 2 * limit + 1 diagonals and its carry bit must fit in a signed 64-bit integer.
MAX_EDITS = 30


def banded_distance(longer: Column, shorter: Column, limit: int) -> Column:
    """Return the Levenshtein distance in code points if it is at most ``limit``, otherwise a value above ``limit``.

    ``longer`` must be 0 to ``limit`` characters longer than ``shorter``. Uses Myers' bit-parallel algorithm on a
    diagonal band (Hyyrö, 2003): one step per character updates every cell in the band. Cells are encoded in the bit
    vectors ``up`` and ``down``, whose bits are set where the vertical delta is +1 and -1 respectively.
    """
    band_mask = 2 ** (2 * limit + 1) - 1

    def make_state(up: Column, down: Column, distance: Column) -> Column:
        return F.struct(
            up.cast("long").alias("up"),
            down.cast("long").alias("down"),
            distance.alias("distance"),
        )

    def compute_distance(pair: Column) -> Column:
        def build_match_mask(character: Column, index: Column) -> Column:
            matches = (
                F.get(pair["rows"], index + (bit - limit)) == character
                for bit in range(2 * limit + 1)
            )
            return sum(
                F.when(is_match, 2**bit).otherwise(0).cast("long")
                for bit, is_match in enumerate(matches)
            )

        def update_state(state: Column, match_mask: Column) -> Column:
            up, down = state["up"], state["down"]
            diag_zero = (
                (match_mask.bitwiseAND(up) + up)
                .bitwiseXOR(up)
                .bitwiseOR(match_mask)
                .bitwiseOR(down)
            )
            horiz_pos = down.bitwiseOR(F.bitwise_not(diag_zero.bitwiseOR(up)))
            horiz_neg = diag_zero.bitwiseAND(up)
            shifted_diag_zero = F.shiftright(diag_zero, 1)
            return make_state(
                horiz_neg.bitwiseOR(
                    F.bitwise_not(shifted_diag_zero.bitwiseOR(horiz_pos))
                ).bitwiseAND(band_mask),
                shifted_diag_zero.bitwiseAND(horiz_pos).bitwiseAND(band_mask),
                state["distance"]
                + (diag_zero.bitwiseAND(pair["last_diagonal"]) == 0).cast("int"),
            )

        initial_state = make_state(
            F.lit(band_mask - (2**limit - 1)), F.lit(2**limit - 1), pair["surplus"]
        )
        return F.aggregate(
            F.transform(pair["columns"], build_match_mask), initial_state, update_state
        )["distance"]

    length_diff = F.length(longer) - F.length(shorter)
    pair = F.struct(
        _split_characters(longer).alias("rows"),
        _split_characters(shorter).alias("columns"),
        length_diff.alias("surplus"),
        _bit_mask(length_diff + limit).alias("last_diagonal"),
    )
    return _evaluate_once(pair, compute_distance)


def bigram_sketch(text: Column) -> Column:
    """Return a 64-bit sketch in which each bit is the parity of the character bigrams that hash to it.

    A single edit flips at most four bits.
    """

    def compute_sketch(utf32: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.length(utf32) - 7, F.lit(1)), F.lit(4)
        )
        zero = F.lit(0).cast("long")
        return F.aggregate(
            starts,
            zero,
            lambda acc, pos: acc.bitwiseXOR(
                _bit_mask(F.hash(F.substring(utf32, pos, 8)))
            ),
        )

    return _evaluate_once(F.encode(F.make_valid_utf8(text), "UTF-32"), compute_sketch)


def sketches_may_match(left: Column, right: Column, limit: int) -> Column:
    """Compare two sketches, returning false only if their texts are more than ``limit`` edits apart."""
    return F.bit_count(left.bitwiseXOR(right)) <= 4 * limit


def _split_characters(text: Column) -> Column:
    return F.array_remove(F.split(text, ""), "")


def _bit_mask(bit_index: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index.bitwiseAND(63))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. The optimiser would otherwise inline it in every iteration."""
    return F.transform(F.array(value), func)[0]
