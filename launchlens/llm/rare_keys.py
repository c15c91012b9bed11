"""Join a corpus to a lookup table that matches few of its rows, without shuffling the whole corpus.

A table of contaminated documents or duplicate payloads soon gets too large to broadcast, and a regular join would then
shuffle every text. A blocked Bloom filter on the join key (Putze, Sanders and Singler, 2007) needs two bytes per key.
It rules out nearly all rows map-side, and only the remaining candidates are joined, so the result is exact.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchlens.operators.joins import Lookup
from launchlens.runtime import checkpoint

# Maximum number of rows in the broadcast filter. Each row holds a block index and its 64-bit mask.
MAX_BLOCKS = 2**22
# The false positive rate is about 1 in 200 at the target keys per block, and about 1 in 3 at the maximum.
_KEYS_PER_BLOCK, _MAX_KEYS_PER_BLOCK = 4, 24
_BITS_PER_KEY = 4


def split_by_filter(
    df: DataFrame, lookup_df: DataFrame, key: str, blocks: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in ``lookup_df`` and rows whose key definitely is not."""
    block_index = F.pmod(F.xxhash64(key), F.lit(blocks))
    key_mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(xxhash64({key}, {seed}) & 63))"
            for seed in range(_BITS_PER_KEY)
        )
    )
    bloom_df = checkpoint(
        lookup_df.groupBy(block_index.alias("_block")).agg(
            F.bit_or(key_mask).alias("_bits")
        )
    )
    # A semi join would be pushed below the key's projection and rehash each text once per bit.
    probed_df = df.join(F.broadcast(bloom_df), block_index == F.col("_block"), "left")
    might_contain = F.coalesce("_bits", F.lit(0)).bitwiseAND(key_mask) == key_mask
    return probed_df.filter(might_contain).drop(*bloom_df.columns), probed_df.filter(
        ~might_contain
    ).drop(*bloom_df.columns)


def bloom_filter_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str,
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Left or anti join ``df`` to ``lookup_df``, which must be unique on ``key`` and have the same key type.

    The filter is skipped if the lookup table is small enough to broadcast or would saturate ``max_blocks``. Otherwise
    ``df`` is scanned twice instead of being shuffled. Null keys never match, and skewed keys are split across tasks.
    """
    if how not in ("left", "anti"):
        raise ValueError(f"Rare keys can't be joined as {how!r}.")
    lookup = Lookup(lookup_df, key)
    if (
        lookup.fits_broadcast
        or (num_keys := lookup.table.count()) > max_blocks * _MAX_KEYS_PER_BLOCK
    ):
        return lookup.join(df, how)
    candidates_df, unmatched_df = split_by_filter(
        df, lookup.table, key, min(num_keys // _KEYS_PER_BLOCK + 1, max_blocks)
    )
    return lookup.join(checkpoint(candidates_df), how).unionByName(
        unmatched_df, allowMissingColumns=True
    )
