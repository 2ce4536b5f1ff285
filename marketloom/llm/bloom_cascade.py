"""A Bloom filter cascade with exact membership over a known universe (Larisch et al., 2017).

The first level encodes the member keys. The second encodes the first level's false positives in
the universe, the third encodes the members that are false positives of the second, and so on until
none remain. A key is a member if it matches an odd number of levels before its first miss.

Each level is built with a Spark aggregation, and lookups are column expressions over the bits.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.session import checkpoint

# Later levels have a false positive rate of about 2 ** -6, so only a few are needed.
_MIN_HASHES = 6


@dataclass(frozen=True)
class BloomLevel:
    """A single Bloom filter. ``words`` holds its 64-bit words as comma-separated decimals."""

    depth: int
    hashes: int
    bits: int
    words: str

    @classmethod
    def of(
        cls, keys: DataFrame, num_keys: int, depth: int, num_hashes: int
    ) -> BloomLevel:
        """Build a filter over ``keys`` with a false positive rate of about ``2 ** -num_hashes``."""
        num_words = math.ceil(num_keys * num_hashes / math.log(2) / 64)
        positions = F.array(
            *_get_bit_positions(F.col("key"), depth, num_hashes, 64 * num_words)
        )
        set_bits = keys.select(F.explode(positions).alias("position")).selectExpr(
            "position DIV 64 AS word", "shiftleft(1L, int(position % 64)) AS bits"
        )
        words_by_index = dict(set_bits.groupBy("word").agg(F.bit_or("bits")).collect())
        return cls(
            depth,
            num_hashes,
            64 * num_words,
            ",".join(str(words_by_index.get(i, 0)) for i in range(num_words)),
        )

    def passes(self, key: Column) -> Column:
        """Return whether the filter might contain ``key``, i.e. all of its bits are set."""
        # A single string literal is cheap to pass to Spark, which constant-folds it into an array.
        words = F.split(F.lit(self.words), ",").cast("array<bigint>")

        def is_set(position: Column) -> Column:
            word = F.get(words, F.shiftright(position, 6).cast("int"))
            return F.getbit(word, (position % 64).cast("int")) == 1

        return F.forall(
            F.array(*_get_bit_positions(key, self.depth, self.hashes, self.bits)),
            is_set,
        )


@dataclass(frozen=True)
class BloomCascade:
    """A membership test that is exact for member keys and the universe it was built over."""

    levels: Sequence[BloomLevel]

    @classmethod
    def build(
        cls, members: DataFrame, universe: DataFrame, universe_size: int
    ) -> BloomCascade:
        """Build a cascade from distinct ``members``; both DataFrames have a single ``key`` column.

        ``universe`` is scanned once and may contain duplicates. The upper bound ``universe_size``
        is used to size the first level so that false positives do not outnumber members. Only keys
        that match it are shuffled, and the cascade grows logarithmically with the universe.
        """
        num_keys = members.count()
        if num_keys == 0:
            return cls(())
        num_hashes = max(math.ceil(math.log2(max(universe_size / num_keys, 1))), 1)
        levels = [BloomLevel.of(members, num_keys, 0, num_hashes)]
        candidates = universe.filter(levels[0].passes(F.col("key"))).distinct()
        false_positives = checkpoint(candidates.join(members, "key", "anti"))
        previous_keys = members
        while num_keys := false_positives.count():
            levels.append(
                BloomLevel.of(false_positives, num_keys, len(levels), _MIN_HASHES)
            )
            false_positives, previous_keys = (
                checkpoint(previous_keys.filter(levels[-1].passes(F.col("key")))),
                false_positives,
            )
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Return whether ``key`` is a member. May be incorrect for keys outside the universe."""
        is_member = F.lit(False)
        for level in reversed(self.levels):
            is_member = level.passes(key) & ~is_member
        return is_member


def _get_bit_positions(
    key: Column, depth: int, num_hashes: int, num_bits: int
) -> list[Column]:
    """Return the key's bit position for each hash function.

    Seeds are hashed before the key so that a collision in one hash does not carry over to others.
    """
    return [
        F.pmod(F.xxhash64(F.lit(depth), F.lit(i), key), F.lit(num_bits))
        for i in range(num_hashes)
    ]
