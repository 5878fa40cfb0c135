import random
import re

import pytest
from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

from tests.llm.support import generate_random_text, stored, table, create_texts_df
from txlens.llm import queries
from txlens.llm.components import find_connected_components
from txlens.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_spanning_edges,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_components(fingerprints, max_distance):
    """Map each key to the smallest key in its connected component, using all-pairs Hamming distance."""
    roots = {}
    for root in sorted(fingerprints):
        stack = [root]
        while stack:
            if (key := stack.pop()) not in roots:
                roots[key] = root
                xor_masks = {
                    other_key: (fingerprints[key] ^ fingerprint) % 2**64
                    for other_key, fingerprint in fingerprints.items()
                }
                stack += [
                    other_key
                    for other_key, mask in xor_masks.items()
                    if mask.bit_count() <= max_distance
                ]
    return roots


def test_query_matches_brute_force(spark, small_dir):
    fingerprints = {
        doc_id: reference_fingerprint(text)
        for doc_id, text in stored(small_dir, "documents", "doc_id", "text")
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in brute_force_components(fingerprints, 4).items()
    ]
    assert sorted(queries.simhash_near_dedup(spark, small_dir).collect()) == sorted(
        expected
    )


@pytest.mark.parametrize("bucket_rows", [4096, 40])
def test_preserves_connectivity_in_dense_clusters_and_split_buckets(
    spark, settings, bucket_rows
):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    rng, fingerprints = random.Random(1), {0, -1}
    for centre in (0, rng.getrandbits(64), rng.getrandbits(64)):
        for _ in range(300):
            flipped = centre ^ sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 6))
            )
            fingerprints.add(flipped - (flipped >> 63 << 64))
    edges_df = find_spanning_edges(
        table(
            spark, "fingerprint long", [(fingerprint,) for fingerprint in fingerprints]
        ),
        4,
        bucket_rows,
    )
    expected = brute_force_components(
        {fingerprint: fingerprint for fingerprint in fingerprints}, 4
    )
    assert dict(find_connected_components(edges_df).collect()) == {
        node: root for node, root in expected.items() if node != root
    }


def test_long_chain_forms_single_component(spark):
    nodes = random.Random(2).sample(range(-500, 500), 200)
    edges_df = table(
        spark,
        "node long, other long",
        [*zip(nodes, nodes[1:]), (900, 901), (901, 900), (950, 950)],
    )
    expected = {node: min(nodes) for node in nodes if node != min(nodes)} | {901: 900}
    assert dict(find_connected_components(edges_df).collect()) == expected


def test_handles_edge_cases(spark):
    long_text = generate_random_text(1, 20_000)
    rows = [(7, long_text), (3, f"{long_text} more"), (None, long_text.upper())]
    rows += [(5, None), (6, " \n"), (8, "Ä b"), (8, "Ä b"), (None, "ä")]
    docs = create_texts_df(spark, rows).withColumns(
        {"member": lit(1), "place": lit(2), "fingerprint": lit(3)}
    )
    groups = {
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in find_near_duplicate_groups(docs).collect()
    }
    expected_roots = [3, 3, 3, 5, 5, 8, 8, None]
    assert groups == {
        (doc_id, reference_fingerprint(text), root)
        for (doc_id, text), root in zip(rows, expected_roots)
    }
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(deduplicated_df.collect(), key=str) == [
        (*rows[i], 1, 2, 3) for i in (1, 3, 5, 7)
    ]
    assert drop_near_duplicates(docs.limit(0)).collect() == []
