"""Join helpers that keep broadcast decisions behind a size check."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import cut_lineage

# Dimension tables (dictionary, programs, projects, table graph) stay far below
# this many rows; above it the join falls back to a shuffle join.
BROADCAST_ROW_LIMIT = 200_000
# Keys alone take some hundred bytes each, and their 64-bit hashes some fifty.
KEY_ROW_LIMIT, HASH_ROW_LIMIT = 1_000_000, 4_000_000


# What has been proven about tables that plans take many small views of.
_small: WeakKeyDictionary[DataFrame, bool] = WeakKeyDictionary()


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, source: DataFrame | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only after proving it has at most ``max_rows`` rows.

    The proof is a bounded count (``limit(max_rows + 1)``), which stops reading
    as soon as the bound is exceeded.  Larger inputs are returned unmarked and
    Spark plans an ordinary shuffle join (AQE may still broadcast at run time).
    A view that has no more rows than its ``source`` is proven by counting that once.
    """
    counted = df if source is None else source
    if counted not in _small:
        _small[counted] = counted.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if _small[counted] else df


def stored_dimension(table: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """A dimension table that many joins read, stored once.

    Unless it has too many rows, it becomes a single partition, so that its views are made and broadcast without
    a shuffle and without counting them again.
    """
    small = table.limit(max_rows + 1).count() <= max_rows
    stored = cut_lineage(table.coalesce(1) if small else table)
    _small[stored] = small
    return stored


def matching_rows(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows of a large ``table`` whose values in the columns of ``keys`` are among them.

    Hashes of the keys are broadcast, unless there are too many, so that only rows with such a hash are
    shuffled to be compared.  ``keys`` is read several times and should be stored.
    """
    hashed = F.xxhash64(*keys.columns).alias("_hash")
    hashes, near = keys.select(hashed).distinct(), table
    if keys.limit(HASH_ROW_LIMIT + 1).count() <= HASH_ROW_LIMIT:
        near = table.select("*", hashed).join(F.broadcast(hashes), "_hash", "left_semi")
    return near.join(keys, keys.columns, "left_semi").select(table.columns)
