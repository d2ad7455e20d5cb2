"""Tests for byte-pair encoding against a naive merge implementation and the tokenizers library."""

import os
import random
from itertools import pairwise, product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from repoweave.llm.backtracking import BacktrackingEncoder
from repoweave.llm.bpe import WordBpe, decode, encode, encode_and_decode
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    check_and_collect_by_id,
)


def vocabulary_path(filename="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@pytest.fixture(scope="module")
def vocabulary():
    return WordBpe(vocabulary_path())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(vocabulary_path())


def assert_matches_reference_tokenizer(vocabulary, reference_tokenizer, texts):
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == expected
    assert vocabulary.decode(ids).to_pylist() == [
        reference_tokenizer.decode(token_ids, skip_special_tokens=False)
        for token_ids in expected
    ]


def apply_merges_in_order(tokens, merges):
    ranks = {(left, right): merged for left, right, merged in merges}
    while candidates := [
        (ranks[pair], index)
        for index, pair in enumerate(pairwise(tokens))
        if pair in ranks
    ]:
        merged, index = min(candidates)
        tokens[index : index + 2] = [merged]
    return tokens


@pytest.mark.parametrize("seed", range(8))
def test_backtracking_matches_naive_bpe_for_random_merge_lists(seed):
    rng, pairs = random.Random(seed), {}
    while len(pairs) < 25:
        pairs.setdefault(
            tuple(int(rng.random() ** 2 * (2 + len(pairs))) for _ in "lr"),
            2 + len(pairs),
        )
    merges = [(*pair, merged) for pair, merged in pairs.items()]
    encoder = BacktrackingEncoder({"0": 0, "1": 1}, merges)
    for text in (
        "".join(chars) for length in range(11) for chars in product("01", repeat=length)
    ):
        assert encoder.encode(text) == apply_merges_in_order(
            list(map(int, text)), merges
        )


def test_matches_reference_on_edge_case_texts(vocabulary, library):
    texts = [
        "It's WE'LL 'S !'s 2024",
        "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|>\u0338",
        "x</w> </w>",
        "ΟΔΟΣ İ ǅ",
    ]
    texts += [
        "a\x85b\xa0c\u2028d\x1fe\u200bf",
        " \u0301a A\u030a",
        "a" * 100_001,
        "ab" * 20_000 + "!" * 9_999,
    ]
    assert_matches_reference_tokenizer(vocabulary, library, texts + EDGE_CASE_TEXTS[1:])


def test_matches_reference_on_latin_and_sampled_code_points(vocabulary, library):
    code_points = [*range(0x400), *range(0x400, 0xD800, 7), *range(0xE000, 0x32000, 31)]
    assert_matches_reference_tokenizer(
        vocabulary,
        library,
        [f"A{chr(code_point)}b {chr(code_point)}1" for code_point in code_points],
    )


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(st.text(), max_size=4))
def test_matches_reference_on_arbitrary_texts(vocabulary, library, texts):
    assert_matches_reference_tokenizer(vocabulary, library, texts)


def test_normalised_text_round_trips(spark, vocabulary):
    texts = ["grüße aus 東京 , unpronounceablexyz 😀", "a <|endoftext|> b", ""]
    rows = decode(
        encode(documents(spark, texts), vocabulary), vocabulary, readable=True
    ).collect()
    assert [row.decoded for row in rows] == texts


def test_decode_skips_null_and_unknown_ids(spark, vocabulary):
    token_ids_df = spark.sql(
        "SELECT explode(array(NULL, array(), array(320, NULL, -1, 999999, 321))) AS token_ids"
    )
    assert [row.decoded for row in decode(token_ids_df, vocabulary).collect()] == [
        "",
        "",
        "a</w> b</w>",
    ]


def test_handles_edge_case_documents_and_empty_input(spark, vocabulary, library):
    for row in check_and_collect_by_id(
        encode_and_decode(make_edge_case_documents(spark), vocabulary)
    ).values():
        assert (
            row.token_ids
            == library.encode(row.text or "", add_special_tokens=False).ids
        )
        assert row.decoded == library.decode(row.token_ids)
    assert encode(documents(spark, []), vocabulary).collect() == []


def test_invalid_utf8_bytes_become_replacement_characters(spark, vocabulary, library):
    # The 0xFF byte is intentionally invalid UTF-8.
    encoded_df = encode(spark.sql("SELECT string(X'61FF') AS text"), vocabulary)
    assert encoded_df.first().token_ids == library.encode("a\ufffd").ids


def test_rejects_unsupported_vocabulary_type():
    with pytest.raises(ValueError, match="word-end"):
        WordBpe(vocabulary_path("byte_bpe_50k.json"))
