"""Bloom filter that drops most non-matching rows before a join shuffles them."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmood import settings
from trendmood.operators.skew import ENTRY_BYTES, FIELD_BYTES
from trendmood.workspace import materialize

# The low bits of a hash select the block. The 6-bit fields at these offsets select three of the block's 64 bits.
_BIT_SHIFTS = 46, 52, 58


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter on the string column ``key``, sized to fit the broadcast limit regardless of key count."""

    blocks: DataFrame
    n_blocks: int
    key: str

    @classmethod
    def of(cls, df: DataFrame, key: str) -> "BloomFilter":
        n_blocks = max(
            1,
            settings.broadcast_bytes(df.sparkSession)
            // (ENTRY_BYTES + 2 * FIELD_BYTES),
        )
        blocks = df.groupBy(_block_index(key, n_blocks).alias("_block")).agg(
            F.bit_or(_bit_mask(key)).alias("_bits")
        )
        return cls(materialize(blocks), n_blocks, key)

    def sift(self, df: DataFrame) -> DataFrame:
        """Keep rows whose key may be in the filter. There are no false negatives; false positives rise as it fills."""
        matches_block = _block_index(self.key, self.n_blocks) == F.col("_block")
        has_all_bits = _bit_mask(self.key).bitwiseAND(F.bitwise_not("_bits")) == 0
        return df.join(F.broadcast(self.blocks), matches_block & has_all_bits, "semi")


def _block_index(key: str, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_blocks))


def _bit_mask(key: str) -> Column:
    positions = (
        F.shiftright(F.xxhash64(key), shift).bitwiseAND(63).cast("int")
        for shift in _BIT_SHIFTS
    )
    return reduce(
        Column.bitwiseOR,
        (
            F.call_function("shiftleft", F.lit(1).cast("bigint"), pos)
            for pos in positions
        ),
    )
