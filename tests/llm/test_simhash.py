import random
from itertools import combinations

import pytest
import xxhash

from tastemill.llm.components import component_roots
from tastemill.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    near_duplicate_groups,
    near_duplicate_links,
)
from tests.llm.texts import make_edge_case_rows, make_prose
from tests.support import sort_rows, collect_sorted

ALL_BITS = 2**64 - 1


def to_signed_int64(value):
    return value - 2**64 if value >= 2**63 else value


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def find_component_roots(nodes, edges):
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted([find(src), find(dst)])
        parent[high] = low
    return {node: find(node) for node in nodes}


def brute_force_roots(values, radius):
    return find_component_roots(
        values,
        [
            (a, b)
            for a, b in combinations(values, 2)
            if ((a ^ b) & ALL_BITS).bit_count() <= radius
        ],
    )


@pytest.fixture(scope="module")
def rows():
    rng, texts = random.Random(1), []
    for seed in range(12):
        words = make_prose(seed, 400).split()
        for _ in range(seed % 6 + 1):
            texts.append(" ".join(words))
            words[rng.randrange(len(words))] = "edited"
    texts += [texts[3].upper(), texts[3].replace(" ", " \n")]
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows()]


def test_groups_match_brute_force(documents, rows):
    fingerprints = [fingerprint(text) for _, text in rows]
    roots = brute_force_roots(set(fingerprints), 4)
    assert len(set(roots.values())) < len(roots) - 10
    doc_roots = [
        (i, roots[fp]) for (i, _), fp in zip(rows, fingerprints) if i is not None
    ]
    members = {
        value: [i for i, group in doc_roots if group == roots[value]] for value in roots
    }
    expected = [
        (i, fp, min(members[fp], default=None))
        for (i, _), fp in zip(rows, fingerprints)
    ]
    assert collect_sorted(near_duplicate_groups(documents(rows))) == sort_rows(expected)


def test_dedup_keeps_only_lowest_doc_id_per_group(documents, rows):
    roots = brute_force_roots({fingerprint(text) for _, text in rows}, 4)
    min_id_by_group = {}
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        min_id_by_group.setdefault(roots[fingerprint(text)], doc_id)
    deduped_df = drop_near_duplicates(documents(rows))
    assert deduped_df.columns == documents(rows).columns
    actual = [
        (roots[fingerprint(row.text)], row.doc_id, row.key)
        for row in deduped_df.collect()
    ]
    assert sorted(actual) == sorted(
        (group, doc_id, "my key") for group, doc_id in min_id_by_group.items()
    )


def test_empty_input_returns_no_rows(documents):
    assert drop_near_duplicates(documents([])).count() == 0


def test_any_four_bits_are_excluded_by_at_least_one_mask():
    masks = covering_masks(-1, 4)
    masks_by_bit = [
        sum(1 << i for i, mask in enumerate(masks) if mask >> bit & 1)
        for bit in range(64)
    ]
    assert all(
        a | b | c | d != 2**31 - 1 for a, b, c, d in combinations(masks_by_bit, 4)
    )


@pytest.mark.parametrize("radius", range(5))
def test_two_level_covering_leaves_at_most_sixteen_unmasked_bits(radius):
    combined_masks = [
        mask | submask
        for mask in covering_masks(-1, radius)
        for submask in covering_masks(~mask, radius)
    ]
    assert max((~mask & ALL_BITS).bit_count() for mask in combined_masks) <= 16


@pytest.mark.parametrize(
    ("radius", "most_per_bucket"), [(4, 1000), (4, 12), (2, 1), (0, 1)]
)
def test_link_components_match_brute_force_even_with_oversized_buckets(
    frame, radius, most_per_bucket
):
    rng, values = random.Random(2), set()
    for centre in (0, ALL_BITS, rng.getrandbits(64)):
        flips = (rng.sample(range(64), rng.randint(0, 6)) for _ in range(120))
        values |= {
            to_signed_int64(centre ^ sum(1 << bit for bit in bits)) for bits in flips
        }
    edges_df = near_duplicate_links(
        frame([(value,) for value in values], "fingerprint bigint"),
        radius,
        most_per_bucket,
    )
    assert find_component_roots(
        values, edges_df.distinct().collect()
    ) == brute_force_roots(values, radius)


def test_connected_components_of_path_star_and_random_graphs(frame):
    rng = random.Random(3)
    edges = [(node + 1, node) for node in range(40)] + [
        (300, node) for node in range(200, 260)
    ]
    edges += [
        tuple(sorted(rng.sample(range(1000, 1150), 2), reverse=True))
        for _ in range(100)
    ]
    roots = find_component_roots({node for edge in edges for node in edge}, edges)
    expected = sorted((node, root) for node, root in roots.items() if node != root)
    assert (
        collect_sorted(component_roots(frame(edges, "high bigint, low bigint")))
        == expected
    )
