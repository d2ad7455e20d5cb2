"""Tests for mixing data sources according to target weights."""

import random
from collections import Counter

import numpy as np
import pytest

from repoweave.llm.mixing import (
    allocate_capped_budget,
    mix_sources,
    permute,
    shard_counts,
)
from tests.compare import assert_rows_equal, to_tuples
from tests.llm.corpus import documents, make_edge_case_documents, split_words

WEIGHTS = {"big": 1, "small": 5, None: 2}
OPTIONS = {"budget": 1.0, "block_words": 16, "shard_blocks": 20}


@pytest.fixture(scope="module")
def docs(spark):
    """Documents in which each word encodes its document ID and position."""
    rng = random.Random(7)
    texts = [
        " ".join(
            f"{doc_id}:{position}" for position in range(rng.choice([0, 3, 20, 70]))
        )
        for doc_id in range(200)
    ]
    return documents(
        spark,
        texts,
        source=rng.choices(["big", "small", None, "unwanted"], [12, 1, 8, 1], k=200),
    )


@pytest.fixture(scope="module")
def mixture(docs):
    return mix_sources(docs, WEIGHTS, **OPTIONS)


def test_redistributes_excess_budget_from_capped_sources():
    assert allocate_capped_budget(
        np.array([3.0, 1, 2, 0]), np.array([10, 500, 55, 9]), 100
    ).tolist() == [10, 35, 55, 0]
    assert allocate_capped_budget(
        np.array([1.0, 1]), np.array([0, 5]), 100
    ).tolist() == [0, 5]


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_different_keys_produce_different_permutations(size):
    first, second = (
        permute(np.arange(size), np.full(size, size), np.full(size, key, np.uint64))
        for key in (1, 99)
    )
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 16 or (first != second).mean() > 0.7


def test_shard_counts_fill_shards_sum_to_quotas_and_have_multinomial_variance():
    quotas = np.array([60_000, 0, 39_990, 17])
    offsets, counts = map(
        np.array,
        zip(*(shard_counts(quotas, shard, 250, seed=3) for shard in range(401))),
    )
    assert (
        counts.sum(axis=1).tolist() == [250] * 400 + [7]
        and (counts.sum(axis=0) == quotas).all()
    )
    assert (offsets == counts.cumsum(axis=0) - counts).all()
    assert 0.7 < counts[:400, 0].std() / np.sqrt(250 * 0.6 * 0.4) < 1.6


def test_blocks_documents_and_usage_are_consistent(docs, mixture):
    blocks = mixture.blocks(docs).collect()
    usage = mixture.usage().collect()
    word_counts = Counter(word for block in blocks for word in block.text.split())
    assert word_counts == Counter(
        word
        for row in mixture.as_documents(docs).collect()
        for word in row.text.split()
    )
    words_per_doc = Counter(int(word.split(":")[0]) for word in word_counts.elements())
    assert (
        len(usage) == 200
        and all(row.taken == words_per_doc[row.doc_id] for row in usage)
        and max(word_counts.values()) == 2
    )

    targets = {row.source: (row.source_size, row.target) for row in usage}
    assert (
        targets["small"][1] == 2 * targets["small"][0] and targets["unwanted"][1] == 0
    )
    assert targets[None][1] == pytest.approx(2 * targets["big"][1])
    for source, (size, target) in targets.items():
        source_words = [
            word
            for block in blocks
            if block.source == source
            for word in block.text.split()
        ]
        assert len(source_words) == round(target) and len(set(source_words)) == min(
            size, len(source_words)
        )
    assert sorted(20 * block.shard + block.slot for block in blocks) == list(
        range(len(blocks))
    )
    assert sum(len(block.text.split()) != 16 for block in blocks) <= 5


def test_mixture_depends_on_seed_but_not_partitioning(docs, mixture):
    spans = to_tuples(mixture.spans)
    assert_rows_equal(mix_sources(docs.repartition(7), WEIGHTS, **OPTIONS).spans, spans)
    assert set(to_tuples(mix_sources(docs, WEIGHTS, seed=1, **OPTIONS).spans)) != set(
        spans
    )


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    mixed_df = mix_sources(docs, {None: 1}, budget=2).as_documents(docs)
    expected = {
        row: 2
        for row in docs.collect()
        if row.doc_id is not None and split_words(row.text)
    }
    assert mixed_df.columns == docs.columns and Counter(mixed_df.collect()) == expected
    assert mix_sources(documents(spark, [], source=[]), WEIGHTS).usage().collect() == []
    assert_rows_equal(
        mix_sources(documents(spark, [None], source=["big"]), WEIGHTS).usage(),
        [(0, "big", 0, 0, 0.0, 0)],
    )
