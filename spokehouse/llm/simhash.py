"""Near-duplicate detection with SimHash, using Golay-code keys to generate candidate pairs.

Fingerprints are deduplicated and then self-joined on their fuzzy keys (see ``golay``), which have
no false negatives. Each candidate pair is verified by Hamming distance. The join runs within the
partitions of a single sorted shuffle, so a bucket of n near-duplicates emits n - 1 spanning edges
instead of all pairs. Skewed buckets are split into blocks, and each pair of blocks is compared in
its own task.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from spokehouse.functions.columns import ColumnOrName
from spokehouse.llm.arrays import (
    coalesce_batches,
    lengths_to_offsets,
    find_parent_indices,
    concat_ranges,
    runs,
)
from spokehouse.llm.columns import (
    document_key,
    map_texts,
    scratch_name,
    deterministic_uniform,
)
from spokehouse.llm.golay import MAX_DIFFERING_BITS, fuzzy_keys
from spokehouse.llm.linked_groups import UnionFind, find_connected_components
from spokehouse.llm.words import LOWER_CASE, Words
from spokehouse.operators.joins import join_groups
from spokehouse.sources.work import materialize

_HASH_SEED = 42
_BATCH_BYTES = 2**20
_SHINGLES_PER_BATCH = 2**15
_FINGERPRINTS_PER_TASK = 250_000
_BUCKET_SCHEMA = "bucket long, fingerprint long"
# Fingerprints sampled per block to estimate bucket sizes. The estimates only affect how the work
# is partitioned, never which pairs are compared.
_PROBES_PER_BLOCK = 32


def fingerprint(text: ColumnOrName, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of a text as a signed long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Shingles are word
    n-grams with A-Z lowercased. A shorter text is a single shingle, and one with no words gives 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    return map_texts(
        text,
        lambda: partial(_compute_fingerprints, shingle_words),
        "long",
        _BATCH_BYTES,
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_bits: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (the minimum id in its group).

    Groups are the connected components of fingerprints within Hamming distance ``max_bits``.
    Null and empty texts have fingerprint 0 and match like any other; long texts are not truncated.
    Duplicate rows are preserved. ``component_id`` is null only if every id in the group is null.
    Other columns are ignored, and empty input returns no rows.
    """
    hashed = docs.select(id_column, fingerprint(text_column, shingle_words))
    fingerprints = materialize(hashed.toDF("id", "fingerprint"), "fingerprints")
    min_ids = _min_per_component(fingerprints, col("id"), max_bits)
    result = join_groups(fingerprints, min_ids, ["fingerprint"]).select(
        "id", "fingerprint", "lowest"
    )
    return result.toDF(id_column, "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_bits: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, unchanged, from each group of ``find_near_duplicate_groups``.

    The row with the lowest id is kept, with nulls last. Ties are broken by content hashes, so the
    result is deterministic.
    """
    key_col = scratch_name("key")
    rank_col = scratch_name("place")
    keyed = docs.withColumn(key_col, document_key(id_column, text_column))
    hashed = keyed.select(id_column, key_col, fingerprint(text_column, shingle_words))
    fingerprints = materialize(
        hashed.toDF("id", key_col, "fingerprint"), "fingerprints"
    )
    component_mins = _min_per_component(
        fingerprints, struct(isnull("id").alias("no_id"), "id", key_col), max_bits
    )
    canonical_keys = component_mins.select(col("lowest")[key_col].alias(key_col))

    # Spark also applies this window limit before the shuffle, so duplicate rows do not cause skew.
    non_text_json = to_json(struct("*").dropFields(text_column))
    row_number = F.row_number().over(Window.partitionBy(key_col).orderBy(rank_col))
    ranked = keyed.withColumn(rank_col, xxhash64(non_text_json)).withColumn(
        rank_col, row_number
    )
    return (
        ranked.filter(col(rank_col) == 1)
        .join(canonical_keys.distinct(), key_col)
        .drop(key_col, rank_col)
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_bits: int, block_size: int = 1024
) -> DataFrame:
    """Return ``src``, ``dst`` edges spanning each near-duplicate group of distinct fingerprints."""
    if not 0 <= max_bits <= MAX_DIFFERING_BITS:
        raise ValueError(
            f"the keys cover distances from 0 to {MAX_DIFFERING_BITS} bits"
        )
    # Each fingerprint explodes into about 100 rows, so size partitions by row count, not bytes.
    parallelism = fingerprints.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, fingerprints.count() // _FINGERPRINTS_PER_TASK)
    fingerprints = fingerprints.select("fingerprint").repartition(
        num_partitions, "fingerprint"
    )
    sample_fraction = min(1.0, _PROBES_PER_BLOCK / block_size)
    sample = fingerprints.filter(
        deterministic_uniform(0, "fingerprint") < sample_fraction
    ).mapInArrow(_explode_bucket_keys, _BUCKET_SCHEMA)
    num_blocks = ceil(F.count("*") / (sample_fraction * block_size)).alias("blocks")
    skewed_buckets = materialize(
        sample.groupBy("bucket").agg(num_blocks).filter("blocks > 1"), "crowded"
    )

    keyed = (
        fingerprints.mapInArrow(_explode_bucket_keys, _BUCKET_SCHEMA)
        .join(skewed_buckets, "bucket", "left")
        .fillna(1)
    )
    block = pmod(xxhash64("fingerprint"), "blocks")
    other_block = col("other")
    replicated = keyed.withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
    block_pair_key = xxhash64(
        "bucket", least(block, other_block), greatest(block, other_block)
    )
    partitioned = replicated.select(
        block_pair_key.alias("bucket"), "fingerprint"
    ).repartition("bucket")
    sorted_buckets = partitioned.sortWithinPartitions("bucket")
    return sorted_buckets.mapInArrow(
        partial(_build_bucket_edges, max_bits), "src long, dst long"
    )


def _min_per_component(
    fingerprints: DataFrame, value: Column, max_bits: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its component's minimum value as ``lowest``."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(value).alias("own")), "distinct"
    )
    components = find_connected_components(
        find_near_duplicate_edges(distinct, max_bits)
    ).withColumnRenamed("node", "fingerprint")
    members = materialize(distinct.join(components, "fingerprint"), "linked")
    component_mins = members.groupBy("group").agg(F.min("own").alias("lowest"))
    member_mins = join_groups(members, component_mins, ["group"]).select(
        "fingerprint", "lowest"
    )
    return distinct.join(member_mins, "fingerprint", "left").select(
        "fingerprint", coalesce("lowest", "own").alias("lowest")
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = Words.of(texts, LOWER_CASE)
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    shingle_starts = concat_ranges(words.bounds[:-1], shingle_counts)
    bit_counts = np.zeros((len(texts), 64), dtype=np.int64)
    for offset in range(0, len(shingle_starts), _SHINGLES_PER_BATCH):
        starts = shingle_starts[offset : offset + _SHINGLES_PER_BATCH]
        text_indices = find_parent_indices(words.bounds, starts)
        ends = np.minimum(starts + shingle_words, words.bounds[text_indices + 1])
        shingles = words.phrases(starts, ends)
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
        )
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        # Sum four 16-bit counters per 64-bit lane; a batch is too small to overflow them.
        run_starts, _ = runs(text_indices)
        lanes = np.add.reduceat(bits.astype(np.uint16).view(np.uint64), run_starts)
        bit_counts[text_indices[run_starts]] += lanes.view(np.uint16)
    majority_bits = np.packbits(
        2 * bit_counts > shingle_counts[:, None], bitorder="little"
    )
    return pa.array(majority_bits.view("<i8"))


def _explode_bucket_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, fingerprints = fuzzy_keys(batch["fingerprint"].to_numpy())
        yield pa.record_batch({"bucket": keys, "fingerprint": fingerprints})


def _build_bucket_edges(
    max_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges per bucket, buffering a batch's last bucket as it may continue in the next."""
    buckets = fingerprints = np.zeros(0, dtype=np.int64)
    for batch in coalesce_batches(batches, _BATCH_BYTES):
        buckets = np.concatenate([buckets, batch["bucket"].to_numpy()])
        fingerprints = np.concatenate([fingerprints, batch["fingerprint"].to_numpy()])
        last_bucket_start = np.searchsorted(buckets, buckets[-1])
        yield _build_spanning_edges(
            buckets[:last_bucket_start], fingerprints[:last_bucket_start], max_bits
        )
        buckets = buckets[last_bucket_start:]
        fingerprints = fingerprints[last_bucket_start:]
    yield _build_spanning_edges(buckets, fingerprints, max_bits)


def _build_spanning_edges(
    buckets: np.ndarray, fingerprints: np.ndarray, max_bits: int
) -> pa.RecordBatch:
    _, sizes = runs(buckets)
    fingerprints = fingerprints[np.repeat(sizes > 1, sizes)]
    sizes = sizes[sizes > 1]
    bucket_ends = np.repeat(lengths_to_offsets(sizes)[1:], sizes)
    union_find = UnionFind(fingerprints)
    unsigned = fingerprints.view(np.uint64)
    indices = np.arange(len(fingerprints))
    for offset in count(1):
        indices = indices[indices + offset < bucket_ends[indices]]
        if not len(indices):
            break
        matches = indices[
            np.bitwise_count(unsigned[indices] ^ unsigned[indices + offset]) <= max_bits
        ]
        union_find.unite(matches, matches + offset)
    is_non_root = union_find.nodes != union_find.roots
    return pa.record_batch(
        {"src": union_find.nodes[is_non_root], "dst": union_find.roots[is_non_root]}
    )
