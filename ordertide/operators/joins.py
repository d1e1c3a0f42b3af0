"""Skew-aware joins for raw rows that cannot be pre-aggregated and may be dominated by a single key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    explode,
    expr,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from ordertide.session import get_shuffle_partitions

MAX_BROADCAST_ITEMS = 1_000_000
MAX_BROADCAST_TEXT_BYTES = 32 << 20
# Minimum fraction of rows for a key to count as hot, which limits the number of hot keys to 1,000.
HOT_KEY_SHARE = 0.001
MAX_SALTS = 1024

_SALT_COLUMN = "_lookup_salt"


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    items_per_row: str = "1",
) -> DataFrame:
    """Join ``df`` to a narrow lookup table with few rows per key. Cache or materialize an expensive lookup first.

    The lookup is broadcast if its measured size is small enough. Adaptive query execution would do the same, but
    only after shuffling the raw rows. Larger lookups fall back to ``salted_join``.
    """
    if _can_broadcast(lookup_df, items_per_row):
        return df.join(broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, how)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join that salts hot keys across tasks and replicates the lookup rows of those keys only."""
    key_hash = xxhash64(*keys)
    num_salts = min(MAX_SALTS, 4 * get_shuffle_partitions(df.sparkSession))
    is_hot_key = key_hash.isin(
        df.select(key_hash.alias("key")).freqItems(["key"], HOT_KEY_SHARE).first()[0]
    )
    # Salt by input partition ID rather than randomly, so a recomputed partition shuffles deterministically.
    salted_df = df.withColumn(
        _SALT_COLUMN, when(is_hot_key, spark_partition_id() % num_salts).otherwise(0)
    )
    # Cast the join keys to the same types so their hashes match. DDL type strings make every field nullable,
    # which keys read from files require.
    dtypes = dict(df.dtypes)
    replicated_df = lookup_df.withColumns(
        {name: col(name).cast(dtypes[name]) for name in keys}
    ).withColumn(
        _SALT_COLUMN,
        explode(sequence(lit(0), when(is_hot_key, num_salts - 1).otherwise(0))),
    )
    return salted_df.join(replicated_df, [*keys, _SALT_COLUMN], how).drop(_SALT_COLUMN)


def _can_broadcast(lookup_df: DataFrame, items_per_row: str) -> bool:
    """Return whether the item count and the string/binary size (including nested fields) fit the broadcast limits."""
    text_cols = [
        name
        for name, dtype in lookup_df.dtypes
        if "string" in dtype or "binary" in dtype
    ]
    row_text_bytes = octet_length(
        concat_ws("", *(col(name).cast("string") for name in text_cols))
    )
    item_count, text_bytes = lookup_df.agg(
        F.sum(expr(items_per_row)), F.sum(row_text_bytes)
    ).first()
    return (item_count or 0) <= MAX_BROADCAST_ITEMS and (
        text_bytes or 0
    ) <= MAX_BROADCAST_TEXT_BYTES
