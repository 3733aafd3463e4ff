import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rowtide.llm import queries
from rowtide.llm.kernels.bk_tree import BKForest
from rowtide.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    link_fingerprints,
    simhash,
)
from rowtide.session import create_local_dataframe
from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, id_sort_key, generate_text, split_words


def compute_fingerprint(text) -> int:
    words = split_words(text)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_pairs_within_radius(values, radius):
    return [
        (a, b)
        for a in values
        for b in values
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def components(nodes, edges) -> dict:
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            groups.update(dict.fromkeys(merged := groups[a] | groups[b], merged))
    return {node: min(group) for node, group in groups.items()}


def brute_force(rows):
    """Yield each row, its unsigned fingerprint and its connected component's first row by ID."""
    fingerprints = [compute_fingerprint(text) for _, text in rows]
    component_ids = components(
        fingerprints, find_pairs_within_radius(set(fingerprints), 2)
    )
    canonical_rows = {}
    for row, fingerprint in sorted(
        zip(rows, fingerprints), key=lambda pair: id_sort_key(pair[0][0])
    ):
        yield row, fingerprint, canonical_rows.setdefault(
            component_ids[fingerprint], row
        )


def generate_random_walks(seed: int, n_bits: int) -> list[int]:
    """Generate fingerprints by repeatedly flipping a few of the top ``n_bits`` bits at random."""
    rng = np.random.default_rng(seed)
    fingerprints = set()
    fingerprint = 0
    for _ in range(500):
        for bit in rng.integers(
            64 - n_bits, 64, rng.choice([1, 2, 2, 3, 3, 9])
        ).tolist():
            fingerprint ^= 1 << bit
        fingerprints.add(fingerprint)
    return sorted(fingerprints)


def test_single_shingle_simhash_matches_spark_xxhash64(spark):
    (expected,) = spark.range(1).select(F.xxhash64(F.lit("a bÉ"))).first()
    assert simhash(" A\tbÉ\n".encode()) == expected
    assert simhash(b"a b " * 70_000 + b"a") % 2**64 == compute_fingerprint("a b a")


@pytest.mark.parametrize("radius", [0, 2, 5, 64])
def test_bk_tree_radius_search_matches_brute_force(radius):
    values = [*generate_random_walks(radius, 64)[:200], 1, 2**64 - 2]
    fingerprints = np.array(values, np.uint64)
    tree_ids = np.bitwise_count(fingerprints) % 2
    batches = BKForest.of(tree_ids, fingerprints).within(tree_ids, fingerprints, radius)
    actual = [
        pair for probes, hits in batches for pair in zip(probes.tolist(), hits.tolist())
    ]
    expected = [
        (a, b)
        for a, b in find_pairs_within_radius(values, radius)
        if (a ^ b).bit_count() % 2 == 0
    ]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize("bits, tree_size", [(64, 1000), (14, 12)])
def test_edges_preserve_connected_components_when_buckets_are_split(
    spark, tiny_pieces, bits, tree_size
):
    values = (
        np.array(generate_random_walks(1, bits), np.uint64).astype(np.int64).tolist()
    )
    fingerprints_df = create_local_dataframe(
        spark, [(value,) for value in values], "fingerprint bigint"
    )
    edges = link_fingerprints(fingerprints_df, 2, tree_size).collect()
    assert components(values, edges) == components(
        values, find_pairs_within_radius(values, 2)
    )


def test_find_and_drop_near_duplicates_match_brute_force(spark, rows):
    docs_df = documents(spark, rows)
    expected = list(brute_force(rows))
    expected_signed = [
        (row[0], value - (value >> 63 << 64), canonical[0])
        for row, value, canonical in expected
    ]
    assert_rows_equal(find_near_duplicates(docs_df), expected_signed)
    assert_rows_equal(
        drop_near_duplicates(docs_df),
        documents(spark, list({canonical for *_, canonical in expected})),
    )


def test_transitive_near_duplicates_form_one_component(spark, tiny_pieces):
    rows = [(900 - step, generate_text(1, 2000 + 5 * step)) for step in range(60)]
    rows += [(doc_id, rows[30][1]) for doc_id in range(1000, 1100)]
    expected = list(brute_force(rows))
    component = [
        value for _, value, canonical in expected if canonical == expected[30][2]
    ]
    assert max((a ^ b).bit_count() for a in component for b in component) > 2
    result_df = find_near_duplicates(documents(spark, rows)).drop("fingerprint")
    assert_rows_equal(
        result_df, [(row[0], canonical[0]) for row, _, canonical in expected]
    )


def test_query_matches_brute_force(spark, sample_dir, sample_rows):
    expected = [
        (row[0], f"{value:016x}", canonical[0])
        for row, value, canonical in brute_force(sample_rows)
    ]
    assert_rows_equal(queries.simhash_components(spark, sample_dir), expected)
