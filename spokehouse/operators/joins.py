"""Join helpers that preserve parallelism when a key is skewed or one side is small."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, struct

from spokehouse.functions.columns import all_of

MAX_KEYS_IN_FILTER = 20_000
MAX_BROADCAST_BYTES = 512 * 2**20
# Conservative estimate of a broadcast hash table's per-entry overhead, excluding the key itself.
_BYTES_PER_ENTRY = 128


def join_groups(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join group-level values to rows, avoiding a window that puts a skewed group in one task.

    Null keys match, as they do in ``groupBy``. The null-safe join also reshuffles ``groups``,
    which matters because Spark splits a skewed join only if both sides directly follow a shuffle.
    """
    aliases = {key: f"_group_{key}" for key in keys}
    condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    )
    return rows.join(groups.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def split_by_keys(
    rows: DataFrame, keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose ``key`` appears in ``keys`` and the rest. Keys must not be null.

    Small key sets become an ``IN`` filter, which enables file skipping. Larger sets are broadcast
    if they pass a size check, with a shuffle join as the fallback.
    """
    key_filter = _build_key_filter(keys, key)
    if key_filter is None:
        side = _broadcast_if_small(keys.select(key))
        return rows.join(side, key, "left_semi"), rows.join(side, key, "left_anti")
    return rows.filter(key_filter), rows.filter(~key_filter)


def with_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Return the matched rows from ``split_by_keys`` (a semi join)."""
    return split_by_keys(rows, keys, key)[0]


def without_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Return the unmatched rows from ``split_by_keys`` (an anti join)."""
    return split_by_keys(rows, keys, key)[1]


def with_lookup(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Filter like ``with_keys`` and add the columns of ``lookup``, which has one row per key."""
    lookup_head = lookup.limit(MAX_KEYS_IN_FILTER + 1).toArrow()
    if len(lookup_head) > MAX_KEYS_IN_FILTER:
        return rows.join(_broadcast_if_small(lookup), key)
    local_lookup = rows.sparkSession.createDataFrame(lookup_head, lookup.schema)
    return rows.filter(col(key).isin(lookup_head[key].to_pylist())).join(
        broadcast(local_lookup), key
    )


def _build_key_filter(keys: DataFrame, key: str) -> Column | None:
    values = [row[0] for row in keys.select(key).take(MAX_KEYS_IN_FILTER + 1)]
    return col(key).isin(values) if len(values) <= MAX_KEYS_IN_FILTER else None


def _broadcast_if_small(side: DataFrame) -> DataFrame:
    size_bytes = F.sum(octet_length(struct("*").cast("string")) + _BYTES_PER_ENTRY)
    return (
        broadcast(side)
        if side.agg(size_bytes).first()[0] <= MAX_BROADCAST_BYTES
        else side
    )


def repartition_across_cores(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small but compute-intensive DataFrame across all cores.

    By default, Spark sizes partitions by bytes and would process it in only a few tasks.
    """
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, *keys)
