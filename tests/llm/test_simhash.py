"""Tests for SimHash clustering against all-pairs comparison, and for the Golay key recall guarantee."""

import random
import re
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from spokehouse.llm import queries
from spokehouse.llm.golay import fuzzy_keys, nearby_indices
from spokehouse.llm.linked_groups import find_connected_components
from spokehouse.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpora import (
    to_multiset,
    create_documents_df,
    generate_words,
    read,
    join_words,
    with_conflicting_columns,
)


def reference_simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_clusters(fingerprints, max_bits):
    clusters = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for left, right in combinations(clusters, 2):
        if ((left ^ right) % 2**64).bit_count() <= max_bits and right not in clusters[
            left
        ]:
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    return clusters


def flip_bits(value, bits):
    unsigned = value % 2**64 ^ sum(1 << bit for bit in bits)
    return unsigned - (unsigned >> 63 << 64)


def test_query_matches_brute_force(spark, corpus_dir):
    docs = [
        (doc_id, reference_simhash(text))
        for doc_id, text in read(corpus_dir, "documents", "doc_id", "text")
    ]
    clusters = brute_force_clusters([fingerprint for _, fingerprint in docs], 4)

    def get_component_id(fingerprint):
        return min(
            (
                doc_id
                for doc_id, candidate in docs
                if doc_id is not None and candidate in clusters[fingerprint]
            ),
            default=None,
        )

    expected = [
        (doc_id, f"{fingerprint:016x}", get_component_id(fingerprint))
        for doc_id, fingerprint in docs
    ]
    assert to_multiset(queries.near_duplicates(spark, corpus_dir)) == to_multiset(
        expected
    )


def test_vectors_within_hamming_distance_two_share_an_index():
    # These vectors cover every syndrome and the code is linear, so the result holds for all vectors.
    vectors = np.arange(2**11)
    indices = nearby_indices(vectors)
    for first_bit, second_bit in combinations(range(23), 2):
        flipped_indices = nearby_indices(vectors ^ 1 << first_bit ^ 1 << second_bit)
        assert (
            (
                (indices[:, :, None] == flipped_indices[:, None])
                & (flipped_indices[:, None] >= 0)
            )
            .any((1, 2))
            .all()
        )
    for bit in range(23):
        assert (nearby_indices(vectors ^ 1 << bit) == indices[:, :1]).any(axis=1).all()


def test_fingerprints_within_hamming_distance_four_share_a_key():
    rng = random.Random(1)
    segments = [range(22), range(22, 43), range(43, 64)]
    for counts in [
        counts for counts in product(range(5), repeat=3) if sum(counts) <= 4
    ] * 20:
        fingerprint = rng.randrange(-(2**63), 2**63)
        bits = [
            bit
            for segment, count in zip(segments, counts)
            for bit in rng.sample(segment, count)
        ]
        keys, flipped_keys = (
            fuzzy_keys(np.array([value]))[0]
            for value in (fingerprint, flip_bits(fingerprint, bits))
        )
        assert set(keys) & set(flipped_keys)


def test_keys_of_random_fingerprints_rarely_collide():
    keys, _ = fuzzy_keys(np.random.default_rng(1).integers(-(2**63), 2**63, 10_000))
    assert len(keys) - len(np.unique(keys)) < 50


@pytest.mark.parametrize("max_bits, block_size", [(4, 1024), (4, 16), (2, 40)])
def test_components_match_brute_force_with_skewed_buckets(spark, max_bits, block_size):
    rng = random.Random(block_size)
    centres = [rng.getrandbits(64) for _ in range(3)]
    fingerprints = {
        flip_bits(centre, rng.sample(range(64), rng.randrange(7)))
        for centre in centres * 150
    }
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": sorted(fingerprints)})
    )
    components_df = find_connected_components(
        find_near_duplicate_edges(fingerprints_df, max_bits, block_size),
        links_per_task=200,
    )
    clusters = brute_force_clusters(fingerprints, max_bits)
    expected = {
        fingerprint: min(cluster)
        for fingerprint, cluster in clusters.items()
        if len(cluster) > 1
    }
    assert dict(components_df.collect()) == expected


def test_deduplication_keeps_exactly_one_row_per_cluster(spark):
    text_a, text_b, text_c = (
        join_words(generate_words(seed, 900)) for seed in range(3)
    )
    rows = [
        (5, text_a),
        (2, text_a + " end"),
        (None, text_a),
        (7, text_b),
        (7, text_b),
        (7, text_c),
    ]
    rows += [(None, ""), (None, None)]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string")
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    actual = to_multiset(
        (row.doc_id, row.text or "") for row in deduplicated_df.collect()
    )
    assert actual == to_multiset(
        [(2, text_a + " end"), (7, text_b), (7, text_c), (None, "")]
    )


def test_rejects_unsupported_hamming_distance(spark):
    with pytest.raises(ValueError, match="0 to 4 bits"):
        find_near_duplicate_groups(create_documents_df(spark, ["a"]), max_bits=5)
