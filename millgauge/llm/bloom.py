"""A size-bounded Bloom filter that lets tasks discard hashes that cannot match in a downstream join."""

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Each hash sets three bits in one 64-bit slot. Three 6-bit fields select the bits, and the higher bits select the slot.
_BIT_SHIFTS = (0, 6, 12)
_SLOT_SHIFT = 18
_MAX_SLOTS = 2**21


def build_bloom_filter(df: DataFrame, hash_col: str) -> Broadcast:
    """Build and broadcast a Bloom filter over a column of well-distributed 64-bit hashes, for ``may_contain``.

    The filter is capped at 16 MB. Very large inputs only produce more false positives, which the join then removes.
    """
    num_slots = min(_MAX_SLOTS, 1 << (4 * df.count()).bit_length())
    slot_index = F.shiftrightunsigned(hash_col, _SLOT_SHIFT).bitwiseAND(num_slots - 1)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_col}, {shift}) & 63))"
        for shift in _BIT_SHIFTS
    )
    populated_slots = (
        df.groupBy(slot_index.alias("slot"))
        .agg(F.bit_or(F.expr(bitmask_sql)).alias("bits"))
        .toArrow()
    )
    slots = np.zeros(num_slots, np.int64)
    slots[populated_slots["slot"].to_numpy()] = populated_slots["bits"].to_numpy()
    return df.sparkSession.sparkContext.broadcast(slots.view(np.uint64))


def may_contain(bloom_filter: Broadcast, hashes: np.ndarray) -> np.ndarray:
    """Test unsigned ``hashes`` for membership. The mask may have a few false positives but no false negatives."""
    slots = bloom_filter.value[
        ((hashes >> _SLOT_SHIFT) & (len(bloom_filter.value) - 1)).view(np.int64)
    ]
    matches = np.ones(len(hashes), np.uint64)
    for shift in _BIT_SHIFTS:
        matches &= slots >> ((hashes >> shift) & 63)
    return matches.astype(bool)
