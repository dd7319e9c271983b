"""Test SimHash fingerprints, thresholds, edges and connected components against brute force."""

from itertools import product
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    column,
    make_documents_df,
    generate_prose,
    generate_fuzz_texts,
)
from tests.support import collect_by_key, collect_rows
from wreckon.llm import pigeonhole, queries, simhash
from wreckon.llm.components import find_component_roots
from wreckon.llm.hamming_join import find_spanning_edges
from wreckon.sources.tables import create_small_dataframe


def compute_reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def compute_reference_roots(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components |= dict.fromkeys(components[b], components[a])
    return {node: min(component) for node, component in components.items()}


def find_links_brute_force(
    fingerprints: list[int], max_distance: int
) -> list[list[int]]:
    bits = np.array([value % 2**64 for value in fingerprints], np.uint64)
    return np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= max_distance).tolist()


def generate_clustered_fingerprints(third: int = 700) -> list[int]:
    """Generate and deduplicate `third` each of clustered, low-entropy and random fingerprints."""
    rng = Random(12)
    center = rng.getrandbits(64)
    cluster = (
        center ^ sum(1 << bit for bit in rng.sample(range(0, 64, 2), rng.randint(3, 7)))
        for _ in range(third)
    )
    low_entropy = (rng.getrandbits(20) << 30 for _ in range(third))
    noise = (rng.getrandbits(64) for _ in range(third))
    return sorted({value - 2**63 for value in (*cluster, *low_entropy, *noise)})


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        *generate_fuzz_texts(13, [*"aAÉé \n\x0b\xa0\x1c", "word "], 300, 20),
        "long text " * 40_000,
        None,
    ]
    actual = column(
        simhash.with_fingerprint(make_documents_df(spark, texts)), "fingerprint"
    )
    assert [value % 2**64 for value in actual] == [
        compute_reference_fingerprint(text) for text in texts
    ]


def test_allocated_thresholds_are_valid_and_minimize_cost():
    rng = np.random.default_rng(14)
    costs = [
        np.pad(rng.exponential(size=(4, 50)).cumsum(0), ((1, 0), (0, 0)))
        for _ in range(3)
    ]
    valid_allocations = [
        allocation
        for allocation in product(range(-1, 4), repeat=3)
        if sum(allocation) == 3 - 3 + 1
    ]
    for query, actual in enumerate(pigeonhole.allocate_thresholds(costs).T.tolist()):
        total_costs = {
            allocation: sum(cost[t + 1, query] for cost, t in zip(costs, allocation))
            for allocation in valid_allocations
        }
        assert tuple(actual) == min(total_costs, key=total_costs.get)


def test_groups_correlated_bits_together():
    bits = np.random.default_rng(15).integers(0, 2, (2000, 65))
    bits[:, 3:64:4], bits[:, 64] = bits[:, [3]], 1
    bit_groups = pigeonhole.group_correlated_bits(bits.T @ bits, 3)
    assert sorted(np.concatenate(bit_groups)) == list(range(64))
    assert any(set(range(3, 64, 4)) <= set(group) for group in bit_groups)


@pytest.mark.parametrize(
    ("distance", "bucket_limit"), [(0, 1024), (2, 1024), (2, 48), (3, 256)]
)
def test_spanning_edges_yield_same_components_as_brute_force(
    spark, distance, bucket_limit
):
    fingerprints = generate_clustered_fingerprints()
    df = create_small_dataframe(
        spark, ({"fingerprint": value} for value in fingerprints), "fingerprint BIGINT"
    )
    edges = [
        (row["a"], row["b"])
        for row in collect_rows(find_spanning_edges(df, distance, bucket_limit))
    ]
    expected = [
        (fingerprints[a], fingerprints[b])
        for a, b in find_links_brute_force(fingerprints, distance)
    ]
    assert compute_reference_roots(fingerprints, edges) == compute_reference_roots(
        fingerprints, expected
    )


def test_probe_plan_skips_bit_groups_with_hot_keys(spark):
    fingerprints = generate_clustered_fingerprints(third=20_000)
    df = create_small_dataframe(
        spark, ({"fingerprint": value} for value in fingerprints), "fingerprint BIGINT"
    )
    thresholds = pigeonhole.ProbePlan.fit(df, 2).thresholds(np.array(fingerprints))
    assert {(0, 0, 0), (-1, 0, 1)} <= {
        tuple(sorted(allocation)) for allocation in thresholds.T.tolist()
    }


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    chain = Random(16).sample(range(-100, 100), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(400, 600)),
        (700, 701),
        (701, 700),
    ]
    edges_df = create_small_dataframe(
        spark, ({"a": a, "b": b} for a, b in edges), "a BIGINT, b BIGINT"
    )
    roots = {
        node: row["root"]
        for node, row in collect_by_key(find_component_roots(edges_df), "node").items()
    }
    expected = compute_reference_roots({node for edge in edges for node in edge}, edges)
    assert roots == {node: root for node, root in expected.items() if node != root}


def test_keeps_one_row_per_near_duplicate_group(spark):
    rng = Random(17)
    text_a = generate_prose(rng, 400)
    text_b = generate_prose(rng)
    text_c = generate_prose(rng)
    rows = [
        (5, text_a),
        (3, text_a + " more"),
        (9, text_a.upper()),
        (None, text_a),
        (7, text_b),
        (7, text_b),
        (7, text_c),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "*", "1 AS key"
    )
    deduplicated = sorted(
        tuple(row.values())
        for row in collect_rows(simhash.drop_near_duplicates(docs_df))
    )
    assert deduplicated == sorted(
        [(3, text_a + " more", 1), (7, text_b, 1), (7, text_c, 1)]
    )


def test_query_matches_all_pairs_comparison(spark, supplied):
    docs = collect_rows(queries.table(spark, supplied, "documents"))
    ids = [doc["doc_id"] for doc in docs]
    fingerprints = [compute_reference_fingerprint(doc["text"]) for doc in docs]
    roots = compute_reference_roots(
        ids, ((ids[a], ids[b]) for a, b in find_links_brute_force(fingerprints, 2))
    )
    assert collect_by_key(queries.near_duplicate_groups(spark, supplied), "doc_id") == {
        doc_id: {
            "doc_id": doc_id,
            "fingerprint": f"{value:016x}",
            "component_id": roots[doc_id],
        }
        for doc_id, value in zip(ids, fingerprints)
    }
