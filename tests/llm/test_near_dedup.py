"""Tests comparing SuperMinHash signatures, connected components and near-duplicate groups with brute force."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from clickrank.llm import near_dedup, superminhash
from clickrank.llm.components import connected_components
from clickrank.llm.near_dedup import find_near_duplicates
from clickrank.llm.superminhash import SimilarityConfig, compute_signatures
from clickrank.operators.bounded import create_local_df
from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def reference_connected_components(nodes, edges) -> dict:
    roots = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots


def shingle_set(text: str | None, width: int) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(1, len(words) - width + 1))
        if words
    }


def brute_force_duplicate_groups(texts: list[str], width: int) -> list[tuple]:
    sets = [shingle_set(text, width) for text in texts]
    overlaps = (
        (a, b, len(sets[a] & sets[b]))
        for a, b in itertools.combinations(range(len(texts)), 2)
    )
    edges = [
        (a, b)
        for a, b, overlap in overlaps
        if 100 * overlap >= 80 * (len(sets[a]) + len(sets[b]) - overlap)
    ]
    return [
        (n, len(sets[n]), root, n == root)
        for n, root in reference_connected_components(range(len(texts)), edges).items()
    ]


def mutate_text(text: str, num_changes: int, rng: random.Random) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = f"w{rng.random()}"
    return " ".join(words)


def random_sets(count: int, size: int) -> np.ndarray:
    return np.random.default_rng(0).integers(0, 2**64, (count, size), dtype=np.uint64)


def test_singleton_signature_ranks_form_a_permutation():
    ranks = compute_signatures(list(random_sets(50, 1)), 64) >> 40
    assert (np.sort(ranks) == np.arange(64)).all() and len(
        {tuple(row) for row in ranks}
    ) == 50


def test_early_stopping_and_chunking_preserve_signatures(monkeypatch):
    monkeypatch.setattr(superminhash, "_ELEMENTS_AT_ONCE", 100)
    sets = [
        elements[:size] for elements, size in zip(random_sets(4, 700), (3, 700, 1, 40))
    ]
    expected = [
        compute_signatures(list(elements[:, None]), 64).min(axis=0) for elements in sets
    ]
    assert np.array_equal(compute_signatures(sets, 64), expected)


def test_jaccard_estimate_is_unbiased_with_lower_variance_than_minhash():
    unions = random_sets(2000, 30)
    estimates = (
        compute_signatures(list(unions[:, :27]), 240)
        == compute_signatures(list(unions[:, 3:]), 240)
    ).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.8, abs=0.002)
    assert estimates.var() < 0.65 * 0.8 * 0.2 / 240


def test_pairs_at_threshold_share_an_lsh_band():
    unions = random_sets(3000, 100)
    config = SimilarityConfig()
    assert (
        (
            config.band_keys(list(unions[:, :90]))
            == config.band_keys(list(unions[:, 10:]))
        )
        .any(axis=1)
        .all()
    )


def test_connected_components_of_path_and_star_graphs_across_partitions(
    spark, many_partitions
):
    nodes = random.Random(0).sample(range(200), 200)
    edges = [
        *itertools.pairwise(nodes[:120]),
        *itertools.pairwise(nodes[120:]),
        *((999, leaf) for leaf in range(200, 300)),
    ]
    actual = connected_components(
        create_local_df(
            spark,
            [(max(edge), min(edge)) for edge in edges] * 2,
            "node long, parent long",
        )
    )
    expected = reference_connected_components([*range(300), 999], edges)
    assert sorted(actual.collect()) == [
        (node, root) for node, root in expected.items() if node != root
    ]


@pytest.mark.parametrize(
    ("width", "block_bytes"),
    [(2, 12_000), (5, 1 << 22)],
    ids=["many tiles", "few tiles"],
)
def test_duplicate_groups_match_brute_force(spark, width, block_bytes):
    rng = random.Random(width)
    texts = [generate_text(seed, 80) for seed in range(30)] * 2
    texts += [
        mutate_text(generate_text(100, 40 * width), rng.randint(1, 7), rng)
        for _ in range(120)
    ]
    texts += itertools.accumulate(
        range(25),
        lambda text, _: mutate_text(text, 3, rng),
        initial=generate_text(101, 40 * width),
    )
    texts += [
        f"{generate_text(102, 60)} {generate_text(200 + seed, rng.randint(3, 30))}"
        for seed in range(50)
    ]
    rng.shuffle(texts)

    actual = find_near_duplicates(
        documents(spark, enumerate(texts)), SimilarityConfig(width), block_bytes
    )
    assert sorted(actual.collect()) == brute_force_duplicate_groups(texts, width)


@pytest.fixture
def tiles(monkeypatch) -> list[int]:
    """Return a list that records the document count of each tile sent for verification."""
    sizes = []
    original_verify = near_dedup._verified_links

    def record_tiles(tile_assignments, *args):
        sizes.extend(Counter(row.tile for row in tile_assignments.collect()).values())
        return original_verify(tile_assignments, *args)

    monkeypatch.setattr(near_dedup, "_verified_links", record_tiles)
    return sizes


def test_shared_passage_takes_linear_work_without_missing_duplicates(spark, tiles):
    rng = random.Random(0)
    passage = generate_text(0, 150)
    texts = [f"{passage} {generate_text(seed, 50)}" for seed in range(1, 801)]
    texts += [mutate_text(text, 3, rng) for text in texts[:20]]
    texts += [
        f"{passage} {generate_text(1000 + num_words, num_words)}"
        for num_words in range(0, 40, 4)
    ]
    rng.shuffle(texts)

    actual = find_near_duplicates(
        documents(spark, enumerate(texts)), block_bytes=30_000
    )
    assert sorted(actual.collect()) == brute_force_duplicate_groups(texts, 5)
    assert max(tiles) < 60 and sum(tiles) < 2.5 * len(texts)


def test_large_duplicate_group_uses_small_tiles_and_linear_work(spark, tiles):
    rng = random.Random(0)
    original = generate_text(0, 200)
    texts = [mutate_text(original, 1, rng) for _ in range(1000)] + [
        mutate_text(original, 20, rng) for _ in range(5)
    ]
    actual = find_near_duplicates(
        documents(spark, enumerate(texts)), SimilarityConfig(2), block_bytes=50_000
    )
    assert sorted(row.doc_id for row in actual.filter("kept").collect()) == [
        0,
        *range(1000, 1005),
    ]
    assert max(tiles) < 60 and sum(tiles) < 2.5 * len(texts)


def test_handles_edge_cases_and_empty_input(spark, no_docs):
    rows = [
        *EDGE_CASE_ROWS,
        (7, "A row without an ID"),
        (8, f"{LONG_TEXT} and more"),
        (9, LONG_TEXT[: len(LONG_TEXT) // 2]),
    ]
    roots = {5: 4, 2**63 - 1: 8}
    expected = [
        (n, len(shingle_set(text, 5)), roots.get(n, n), n not in roots)
        for n, text in rows
    ]
    assert Counter(
        find_near_duplicates(with_conflicting_columns(documents(spark, rows))).collect()
    ) == Counter(expected)
    assert find_near_duplicates(no_docs).collect() == []
