"""Semi-joins that drop most non-matching rows during the scan, for key sets far too large to broadcast.

The filter is a split-block Bloom filter (Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom
Filters", 2007) stored as a table. A key hashes to one row and sets one bit in each of that row's eight 64-bit words.
Building it is an aggregation, probing it is a broadcast join, and both use codegen without a driver-side merge.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from kithstar.operators.rows import estimate_size_in_bytes
from kithstar.operators.skew import salted_join
from kithstar.settings import FILTER_BYTES
from kithstar.sources.scratch import materialize

WORDS, BLOCK_BYTES = 8, 64

# The false positive rate is about 1 in 800 at the target load. When saturated it nears 100%, so the filter is not
# worth broadcasting.
KEYS_PER_BLOCK, SATURATED_KEYS_PER_BLOCK = 32, 256

# For inputs up to this many bytes, skip counting and size the filter for this many keys. Empty blocks cost nothing.
DEFAULT_EXPECTED_KEYS = 1 << 20

# The key's bit in each word is chosen by six bits of a second hash.
_BIT_MASKS = [
    f"shiftleft(1L, int(shiftright(_bits, {6 * word}) & 63))" for word in range(WORDS)
]
_WORDS_AGG_EXPR = (
    f"array({', '.join(f'bit_or({mask})' for mask in _BIT_MASKS)}) AS _words"
)
_ALL_BITS_SET = " AND ".join(
    f"get(_words, {word}) & {mask} <> 0" for word, mask in enumerate(_BIT_MASKS)
)


@dataclass(frozen=True)
class KeyFilter:
    """Bloom filter with no false negatives and few false positives. As in a join, a key with a null never matches.

    Lookups are deterministic. ``blocks`` has at most ``FILTER_BYTES / 64`` rows regardless of the key count: more keys
    only raise the false positive rate. If the filter is saturated, ``blocks`` is None and all non-null keys pass.
    """

    blocks: DataFrame | None
    block_count: int
    key_types: list[str]

    @classmethod
    def of(cls, keys: DataFrame, key_count: int | None = None) -> "KeyFilter":
        """Build a filter from ``keys``. An extra pass estimates ``key_count`` unless it is given or the input is small.

        The filter is recomputed by each query that uses it, so ``keys`` should be cheap to read.
        """
        key_types = _normalise_key_types(keys)
        max_blocks = max(1, FILTER_BYTES.get(keys.sparkSession) // BLOCK_BYTES)
        hash_expr = _hash_key_expr([f"`{name}`" for name in keys.columns], key_types)
        if (
            key_count is None
            and estimate_size_in_bytes(keys)
            <= DEFAULT_EXPECTED_KEYS
            <= KEYS_PER_BLOCK * max_blocks
        ):
            key_count = DEFAULT_EXPECTED_KEYS
        elif key_count is None:
            key_count = keys.selectExpr(
                f"approx_count_distinct({hash_expr}, 0.1)"
            ).collect()[0][0]
        block_count = min(max_blocks, max(1, math.ceil(key_count / KEYS_PER_BLOCK)))
        if key_count > SATURATED_KEYS_PER_BLOCK * block_count:
            return cls(None, block_count, key_types)
        blocks = (
            keys.selectExpr(*_block_and_bits_exprs(hash_expr, block_count))
            .groupBy("_block")
            .agg(F.expr(_WORDS_AGG_EXPR))
        )
        return cls(broadcast(blocks), block_count, key_types)

    def flag(
        self, df: DataFrame, on: str | Sequence[str], output_column: str
    ) -> DataFrame:
        """Add a boolean column for whether the key, given as SQL, passes the filter. Does not shuffle ``df``."""
        key_exprs = [on] if isinstance(on, str) else list(on)
        if (
            probe_types := _normalise_key_types(df.selectExpr(*key_exprs))
        ) != self.key_types:
            raise TypeError(
                f"a filter of {self.key_types} cannot be probed with {probe_types}"
            )
        if self.blocks is None:
            return df.selectExpr(
                "*",
                f"{_hash_key_expr(key_exprs, probe_types)} IS NOT NULL AS {output_column}",
            )
        hashed = df.selectExpr(
            "*",
            *_block_and_bits_exprs(
                _hash_key_expr(key_exprs, probe_types), self.block_count
            ),
        )
        probed = hashed.join(self.blocks, "_block", "left")
        return probed.selectExpr(
            "* EXCEPT (_block, _bits, _words)",
            f"({_ALL_BITS_SET}) <=> true AS {output_column}",
        )

    def screen(self, df: DataFrame, on: str | Sequence[str]) -> DataFrame:
        """Return the rows whose key passes the filter."""
        return self.flag(df, on, "_passes").filter("_passes").drop("_passes")


def bloom_semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the exact semi-join of ``df`` on all columns of ``keys``, which should be cheap to read.

    ``df`` is scanned once. Only rows that pass the Bloom filter are materialized and shuffled, with hot keys salted.
    """
    candidates = materialize(KeyFilter.of(keys).screen(df, keys.columns))
    return salted_join(candidates, keys.distinct(), keys.columns, "semi").select(
        df.columns
    )


def _normalise_key_types(keys: DataFrame) -> list[str]:
    """Return the key types with integers widened to bigint, so values that match in a join have the same hash."""
    return [
        "bigint" if dtype in ("tinyint", "smallint", "int") else dtype
        for _, dtype in keys.dtypes
    ]


def _hash_key_expr(key_exprs: Sequence[str], key_types: Sequence[str]) -> str:
    """Build a SQL expression for the key's hash, which is null if any part of the key is null."""
    casts = ", ".join(
        f"CAST({expr} AS {dtype})"
        for expr, dtype in zip(key_exprs, key_types, strict=True)
    )
    return f"if({' OR '.join(f'isnull({expr})' for expr in key_exprs)}, NULL, xxhash64({casts}))"


def _block_and_bits_exprs(hash_expr: str, block_count: int) -> list[str]:
    return [
        f"pmod({hash_expr}, {block_count}) AS _block",
        f"xxhash64({hash_expr}) AS _bits",
    ]
