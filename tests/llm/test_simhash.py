import re
from collections import Counter
from itertools import combinations
from random import Random

import pytest
import xxhash

from chatsieve.llm import queries
from chatsieve.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_links,
    find_near_duplicate_groups,
)
from tests.llm.support import documents, count_ids, edge_case_rows, generate_prose


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def roots(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        components.update(
            dict.fromkeys(merged := components[src] | components[dst], merged)
        )
    return {node: min(component) for node, component in components.items()}


def pairs_within_distance(fingerprints, max_distance: int):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_groups(texts: dict[int, str]) -> list[tuple[int, int, int]]:
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in sorted(texts.items())
    }
    component_roots = roots(
        fingerprints.values(), pairs_within_distance(set(fingerprints.values()), 2)
    )
    min_doc_ids = {}
    return [
        (doc_id, fp, min_doc_ids.setdefault(component_roots[fp], doc_id))
        for doc_id, fp in fingerprints.items()
    ]


def test_sample_document_groups_match_brute_force(spark, tables, sample_texts):
    expected = [
        (doc_id, f"{fp:016x}", group)
        for doc_id, fp, group in reference_groups(sample_texts)
    ]
    assert sorted(queries.simhash_groups(spark, tables).collect()) == expected


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_connected_components_match_all_pairs_comparison(spark, distance):
    rng = Random(distance)
    bits = [-(2**63), *(1 << bit for bit in range(0, 60, 3))]
    fingerprints = {sum(rng.sample(bits, rng.randint(0, 7))) for _ in range(120)}
    edges = find_fingerprint_links(
        spark.createDataFrame(zip(fingerprints), "fingerprint BIGINT"), distance
    ).collect()
    assert roots(fingerprints, edges) == roots(
        fingerprints, pairs_within_distance(fingerprints, distance)
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_keeps_one_document_per_group_of_transitive_or_exact_duplicates(spark):
    texts = {
        doc_id: generate_prose(1, 900 + doc_id) for doc_id in range(60)
    } | dict.fromkeys(range(100, 400), generate_prose(2, 50))
    texts |= {doc_id: generate_prose(doc_id, 50) for doc_id in range(400, 450)}
    expected = reference_groups(texts)
    assert len({fp for _, fp, group in expected if group == 0}) > 3
    deduplicated_df = drop_near_duplicates(
        documents(spark, texts.items(), clashing=True)
    )
    assert count_ids(deduplicated_df) == Counter({group for _, _, group in expected})


def test_handles_edge_case_rows(spark):
    docs = documents(spark, edge_case_rows(), clashing=True)
    rows = find_near_duplicate_groups(docs).collect()
    expected = [
        (doc_id, reference_fingerprint(text)) for doc_id, text in edge_case_rows()
    ]
    assert Counter((row.doc_id, row.fingerprint % 2**64) for row in rows) == Counter(
        expected
    )
    assert {row.component_id for row in rows if row.fingerprint == 0} == {901}

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert count_ids(deduplicated_df) == Counter([901, None, 905, 906, 907, 907, 910])


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
    assert drop_near_duplicates(documents(spark, [])).collect() == []
