"""Split off the few rows that a join or aggregation can affect, so that the rest avoid a shuffle.

Keys are hashed and checked against a Bloom filter, which can give false positives but no false negatives. The input
is scanned once for each of the two outputs, so it should be cheap to read.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from kithstar.operators.bloom import KeyFilter
from kithstar.sources.scratch import snapshot


def split_by_keys(df: DataFrame, *key_tables: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match one of ``key_tables`` on all its columns, and rows that cannot match."""
    flagged = df
    flag_cols = [f"_among_{index}" for index in range(len(key_tables))]
    for keys_df, flag_col in zip(key_tables, flag_cols, strict=True):
        flagged = KeyFilter.of(keys_df).flag(flagged, keys_df.columns, flag_col)
    return _split_by_condition(flagged, " OR ".join(flag_cols), df.columns)


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``keys`` may be duplicated, and rows known to be unique. Nulls compare equal."""
    hashed = df.selectExpr("*", f"xxhash64({', '.join(keys)}) AS _digest")
    duplicate_hashes = snapshot(
        hashed.groupBy("_digest").count().filter("count > 1").select("_digest")
    )
    flagged = KeyFilter.of(duplicate_hashes.frame, duplicate_hashes.rows).flag(
        hashed, ["_digest"], "_repeated"
    )
    return _split_by_condition(flagged, "_repeated", df.columns)


def _split_by_condition(
    df: DataFrame, condition: str, columns: list[str]
) -> tuple[DataFrame, DataFrame]:
    return df.filter(condition).select(columns), df.filter(
        f"({condition}) IS NOT TRUE"
    ).select(columns)
