"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest

from repoweave.llm import jaccard
from repoweave.llm.jaccard import drop_near_duplicates, jaccard_components, jaccard_join
from repoweave.llm.linking import find_component_roots
from repoweave.llm.repeats import find_duplicate_values
from repoweave.llm.signatures import PartEnum
from tests import brute_force
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    generate_text,
    split_words,
)


def shingles(text, width):
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[start : start + width])
        for start in range(max(1, len(words) - width + 1))
    } - {()}


def brute_force_similar_pairs(texts, width, threshold):
    sets = [shingles(text, width) for text in texts]
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(range(len(sets)), 2)
    )
    similarities = (
        (a, b, Fraction(common, len(sets[a] | sets[b])))
        for a, b, common in overlaps
        if common
    )
    return [
        (a, b, float(value))
        for a, b, value in similarities
        if value >= Fraction(str(threshold))
    ]


@pytest.fixture(scope="module")
def texts():
    """A dense cluster near the threshold, a long chain, texts sharing a passage, duplicates and edge cases."""
    rng = random.Random(4)
    base = generate_text(rng, 90).split()
    passage = generate_text(rng, 80)
    chain_words = generate_text(rng, 300).split()
    cluster = [
        " ".join(rng.choice("xyz") if rng.random() < 0.02 else word for word in base)
        for _ in range(150)
    ]
    chain = [" ".join(chain_words[start : start + 60]) for start in range(0, 200, 4)]
    overlapping = [
        f"{passage} {generate_text(rng, rng.randint(3, 60))}" for _ in range(60)
    ]
    corpus = [
        *cluster,
        *chain,
        *overlapping,
        *EDGE_CASE_TEXTS * 2,
        "ONE",
        "É",
        "é",
        "a b",
        "a b c",
        LONG_TEXT[20_000:],
    ]
    rng.shuffle(corpus)
    return corpus


@pytest.mark.parametrize(
    "threshold, pieces, left_out",
    [("0.85", 3, 1), ("0.8", 5, 2), ("0.5", 1, 0), ("1", 3, 1)],
)
def test_sets_at_threshold_share_a_signature(threshold, pieces, left_out):
    rng = np.random.default_rng(0)
    scheme = PartEnum(Fraction(threshold), pieces, left_out)
    for union_size in [*range(1, 400), 5000]:
        common = rng.integers(
            0, 2**64, math.ceil(union_size * scheme.threshold), np.uint64
        )
        diff_size = union_size - len(common)
        # Worst case: differences spread evenly over the domain change the most signatures.
        diff = np.arange(diff_size, dtype=np.uint64) * np.uint64(
            2**64 // (diff_size + 1) - 1
        ) + np.uint64(2**40)
        for split in (0, diff_size // 2):
            left, right = (
                scheme.signatures(np.sort(np.append(common, extra)))
                for extra in (diff[:split], diff[split:])
            )
            assert np.intersect1d(left, right).size


def test_unrelated_sets_share_no_signature():
    rng = np.random.default_rng(1)
    scheme = PartEnum(Fraction("0.8"))
    signatures = np.concatenate(
        [
            scheme.signatures(np.sort(rng.integers(0, 2**64, 200, np.uint64)))
            for _ in range(2000)
        ]
    )
    assert len(np.unique(signatures)) == len(signatures)


def test_components_are_exact_when_groups_span_many_tiles(spark, texts):
    adjacency = brute_force.neighbours(brute_force_similar_pairs(texts, 4, 0.85))
    expected = [
        (n, len(shingles(text, 4)), min(brute_force.reachable(adjacency, n)))
        for n, text in enumerate(texts)
    ]
    assert_rows_equal(
        jaccard_components(documents(spark, texts), 4, 0.85, tile_weight=8000), expected
    )


def test_join_finds_all_similar_pairs_of_distinct_sets_without_broadcast(
    spark, texts, monkeypatch
):
    monkeypatch.setattr(jaccard, "_BROADCAST_IDS", -1)
    first_ids = {}
    sets = [frozenset(shingles(text, 5)) for text in texts]
    members = [
        (
            n,
            len(shingle_set),
            first_ids.setdefault(shingle_set, n) if shingle_set else n,
        )
        for n, shingle_set in enumerate(sets)
    ]
    joined = jaccard_join(documents(spark, texts), tile_weight=8000)
    assert_rows_equal(joined.members, members)
    assert_rows_equal(
        joined.links,
        [
            link
            for link in brute_force_similar_pairs(texts, 5, 0.8)
            if set(link[:2]) <= set(first_ids.values())
        ],
    )


def test_large_clusters_and_shared_passage_skip_tiling(spark, monkeypatch):
    tiled_counts, assign_tiles = [], jaccard._seats
    monkeypatch.setattr(
        jaccard,
        "_seats",
        lambda df, weight: tiled_counts.append(df.count()) or assign_tiles(df, weight),
    )
    rng = random.Random(5)
    copied, edited, passage = (generate_text(rng, 60) for _ in range(3))
    texts = [
        text
        for n in range(4000)
        for text in (copied, f"{edited} {n}", passage + f" {n} a {n} b {n} c {n} d" * 2)
    ]
    sizes = Counter(
        row.component_id
        for row in jaccard_components(documents(spark, texts)).collect()
    )
    assert (sizes[0], sizes[1], len(sizes), tiled_counts) == (4000, 4000, 4002, [0])


def test_finds_duplicate_values_within_and_across_batches(spark):
    df = spark.range(0, 6, 1, 3).selectExpr(
        "id", "array(100 + id, if(id < 3, -1, 200 + id), id DIV 5 - 9) AS values"
    )
    duplicates_df = (
        find_duplicate_values(df, 18).selectExpr("id", "explode(values)").distinct()
    )
    assert_rows_equal(
        duplicates_df, [(0, -1), (1, -1), (2, -1), *((n, -9) for n in range(5))]
    )


def test_randomly_ordered_chain_resolves_to_single_root(spark):
    rng = random.Random(6)
    edges = list(pairwise(rng.sample(range(300), 300))) + [
        (900, 901),
        (901, 900),
        (950, 950),
    ]
    roots_df = find_component_roots(
        spark.createDataFrame(rng.sample(edges, len(edges)), "src BIGINT, dst BIGINT")
    )
    assert_rows_equal(roots_df, [*((n, 0) for n in range(1, 300)), (901, 900)])


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    deduplicated_df = drop_near_duplicates(
        docs.union(docs.filter("doc_id = 6").replace(6, 7, "doc_id"))
    )
    assert deduplicated_df.columns == docs.columns and Counter(
        deduplicated_df.collect()
    ) == Counter(set(docs.collect()))
    assert jaccard_components(documents(spark, [])).collect() == []
