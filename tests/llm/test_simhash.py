import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from larder.llm.hamming import _partition_by_node_pair, find_hamming_edges
from larder.llm.simhash import drop_near_duplicates, near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_text,
    table,
)


def expected_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^ \t-\r]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def expected_components(num_nodes: int, edges) -> list[int]:
    parents = list(range(num_nodes))

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return [find_root(node) for node in range(num_nodes)]


def expected_groups(fingerprints: list[int], max_bits: int) -> list[int]:
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_bits
    return expected_components(len(values), np.argwhere(np.triu(adjacency)).tolist())


def clustered_fingerprints() -> list[int]:
    """Generate small clusters, one large cluster, and dense runs at both ends of the uint64 range."""
    rng = random.Random(0)
    centres = [rng.getrandbits(64) for _ in range(300)]
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(4)))
        for centre in centres * 4 + centres[:1] * 300
    }
    return sorted(fingerprints | {*range(20), *range(2**64 - 20, 2**64), 1 << 63})


def create_fingerprint_df(spark, fingerprints: list[int]):
    return spark.createDataFrame(
        pa.table({"fingerprint": np.array(fingerprints, np.uint64).view(int)})
    )


@pytest.mark.parametrize(
    "max_bits, capacity", [(0, 4096), (1, 4096), (2, 4096), (3, 400), (2, 40)]
)
def test_trie_join_components_match_brute_force(spark, max_bits, capacity):
    fingerprints = clustered_fingerprints()
    index_by_fingerprint = {
        fingerprint: i for i, fingerprint in enumerate(fingerprints)
    }
    edge_rows = find_hamming_edges(
        create_fingerprint_df(spark, fingerprints), max_bits, capacity
    ).collect()
    edges = [
        [index_by_fingerprint[endpoint % 2**64] for endpoint in row]
        for row in edge_rows
    ]
    assert expected_components(len(fingerprints), edges) == expected_groups(
        fingerprints, max_bits
    )


def test_dense_cluster_is_split_to_leaf_nodes_to_fit_capacity(spark):
    fingerprints = [0b000, 0b011, 0b101, 0b1111_0000, 0b1111_1100, 0b0101_1111]
    partitioned_df = _partition_by_node_pair(
        create_fingerprint_df(spark, fingerprints), (0, 1), max_bits=2, capacity=2
    )
    sizes_df = partitioned_df.groupBy("swapped", "depth", "flips", "lower_path").count()
    assert sizes_df.agg({"count": "max"}).first()[0] == 2
    edge_rows = find_hamming_edges(
        create_fingerprint_df(spark, fingerprints), 2, capacity=2
    ).collect()
    edges = [[fingerprints.index(endpoint) for endpoint in row] for row in edge_rows]
    assert expected_components(len(fingerprints), edges) == [0, 0, 0, 3, 3, 5]


def test_fingerprints_and_components_match_reference_implementation(spark):
    originals = [generate_text(seed, 600) for seed in range(6)]
    variants = [
        f"{text} {generate_text(seed, seed % 7)}"
        for text in originals
        for seed in range(12)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *variants,
        originals[0].upper(),
        "ONE",
        "x y z w",
        generate_text(9, 70_000),
    ]
    rows = collect_sorted(near_duplicates(documents(spark, texts)))
    expected = [expected_fingerprint(text) for text in texts]
    assert [row.fingerprint % 2**64 for row in rows] == expected
    assert [row.component_id for row in rows] == expected_groups(expected, 2)
    assert len({row.component_id for row in rows}) < len(set(expected))


def test_deduplication_keeps_one_row_per_component(spark):
    text_a, text_b, text_c, text_d = (generate_text(seed, 80) for seed in range(4))
    rows = [(doc_id, text_a) for doc_id in range(9, 3000)] + [
        (None, text_a),
        (5, text_a.upper()),
    ]
    rows += [
        (7, text_b),
        (7, text_b),
        (7, text_c),
        (None, text_d),
        (None, text_d),
        (2, None),
        (1, ""),
    ]
    docs = table(spark, ({"doc_id": doc_id, "text": text} for doc_id, text in rows))
    deduplicated = [
        (row.doc_id, row.text) for row in drop_near_duplicates(docs).collect()
    ]
    assert len(deduplicated) == 5
    assert set(deduplicated) == {
        (5, text_a.upper()),
        (7, text_b),
        (7, text_c),
        (None, text_d),
        (1, ""),
    }
