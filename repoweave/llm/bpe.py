"""Encode documents to token ids and decode them, using a pretrained byte-pair encoding (BPE) vocabulary.

Encoding and decoding each take a single scan. The vocabulary is loaded once, on the driver.
"""

import json
import re
from array import array
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache
from itertools import cycle
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Regex, normalizers, pre_tokenizers

from repoweave.llm.backtracking import BacktrackingEncoder
from repoweave.llm.batches import (
    sizes_to_offsets,
    slice_by_size,
    dictionary_encode_words,
    with_text_batch_columns,
)

_PIECE_CACHE_SIZE = 1 << 18
_DECODE_BATCH_SIZE = 1 << 20

# The only supported normalizer configuration, as it appears in a tokenizer file.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

# Byte-level vocabularies map printable bytes to themselves and all others to characters starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(256 + n): byte for n, byte in enumerate(_NON_PRINTABLE_BYTES)
}

# The encoder represents each byte as the code point of the same value, plus this offset if it ends a word.
_WORD_END = 256
_LINE_END = -1
_NON_LATIN_LINE_PATTERN = re.compile(r"(?m)^([\x00-\x09\x0B-\u024F]*+.+)")


class OffsetTable:
    """Token lookup table that stores all token bytes in one contiguous buffer, with offsets indexed by id."""

    def __init__(self, tokens: list[bytes], separator: bytes):
        offsets = sizes_to_offsets([len(token) for token in tokens]).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(b"".join(tokens))]
        self._spellings = pa.Array.from_buffers(pa.binary(), len(tokens), buffers)
        self._separator = separator

    def join(self, token_ids: pa.ListArray) -> pa.Array:
        """Join the tokens of each id list with the separator, skipping null and unknown ids."""
        flat_ids = token_ids.flatten().fill_null(-1).to_numpy()
        is_known = (flat_ids >= 0) & (flat_ids < len(self._spellings))
        offsets = sizes_to_offsets(is_known)[sizes_to_offsets(_list_lengths(token_ids))]
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._spellings.take(flat_ids[is_known])),
            self._separator,
        )


class WordBpe:
    """Lowercasing byte-level BPE tokenizer with an end-of-word suffix, loaded from a ``tokenizers`` file.

    Token ids match that library's output without added special tokens, truncation or padding.
    """

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        self._suffix = model.get("end_of_word_suffix")
        if (
            not self._suffix
            or (spec["normalizer"] or {}).get("normalizers") != _NORMALIZERS
        ):
            raise ValueError(
                f"{path} is not a lower-casing byte-pair vocabulary with word-end marks"
            )
        self._pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, self._special)) or '(?!)'})"
        )
        token_to_id = model["vocab"] | self._special
        self._spellings = sorted(token_to_id, key=token_to_id.get)
        self._merges = np.array(
            [
                (token_to_id[a], token_to_id[b], token_to_id[a + b])
                for a, b in model["merges"]
            ],
            np.int32,
        )
        self._symbols = {
            chr(byte): token_to_id[char] for char, byte in _CHAR_TO_BYTE.items()
        }
        self._symbols |= {
            chr(byte + _WORD_END): token_to_id[char + self._suffix]
            for char, byte in _CHAR_TO_BYTE.items()
        }

    def __getstate__(self) -> dict:
        """Exclude cached properties from pickling; each task rebuilds them from the vocabulary."""
        return {
            name: value
            for name, value in vars(self).items()
            if not hasattr(type(self), name)
        }

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        words = dictionary_encode_words(texts)
        lines = "\n".join([*words.distinct.to_pylist(), ""])
        token_ids = np.frombuffer(
            b"".join(map(self._encode_piece, self._pieces(lines))), np.int32
        )
        line_ends = np.flatnonzero(token_ids == _LINE_END)
        token_counts = np.diff(line_ends, prepend=-1) - 1
        ids_by_word = pa.ListArray.from_arrays(
            sizes_to_offsets(token_counts), token_ids[token_ids != _LINE_END]
        ).take(words.codes)
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(words.offsets), ids_by_word.values
        )

    def decode(self, token_ids: pa.ListArray, readable: bool = False) -> pa.Array:
        """Decode ids to space-separated vocabulary tokens, or to detokenized words if ``readable`` is set."""
        if not readable:
            return self._spelling_table.join(token_ids).cast(pa.string())
        texts = self._byte_table.join(token_ids).to_pylist()
        return pa.array(
            [text.decode(errors="replace").removesuffix(" ") for text in texts],
            pa.string(),
        )

    def _pieces(self, lines: str) -> list[str]:
        """Normalise and pre-tokenize newline-separated words into pieces, special tokens and newlines.

        Non-Latin text goes through the ``tokenizers`` library: Unicode versions differ for those scripts,
        and the vocabulary is defined by that library's Unicode tables.
        """
        normalizer, pre_tokenizer = self._unicode_rules
        pieces = []
        for segment in self._special_pattern.split(lines):
            if segment in self._special:
                pieces.append(segment)
                continue
            for is_non_latin, chunk in zip(
                cycle((False, True)), _NON_LATIN_LINE_PATTERN.split(segment)
            ):
                if is_non_latin:
                    pieces += [
                        piece
                        for piece, _ in pre_tokenizer.pre_tokenize_str(
                            normalizer.normalize_str(chunk)
                        )
                    ]
                else:
                    pieces += regex.findall(rf"\n|{self._pattern}", chunk.lower())
        return pieces

    @cached_property
    def _unicode_rules(
        self,
    ) -> tuple[normalizers.Normalizer, pre_tokenizers.PreTokenizer]:
        pre_tokenizer = pre_tokenizers.Split(
            Regex(self._pattern), "removed", invert=True
        )
        return (
            normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()]),
            pre_tokenizer,
        )

    @cached_property
    def _encode_piece(self) -> Callable[[str], bytes]:
        encode_symbols = BacktrackingEncoder(
            self._symbols, self._merges.tolist()
        ).encode
        reserved_ids = self._special | {"\n": _LINE_END}

        @lru_cache(_PIECE_CACHE_SIZE)
        def encode_piece(piece: str) -> bytes:
            data = piece.encode()
            symbols = data[:-1].decode("latin-1") + chr(data[-1] + _WORD_END)
            return array(
                "i",
                (
                    [reserved_ids[piece]]
                    if piece in reserved_ids
                    else encode_symbols(symbols)
                ),
            ).tobytes()

        return encode_piece

    @cached_property
    def _spelling_table(self) -> OffsetTable:
        return OffsetTable([token.encode() for token in self._spellings], b" ")

    @cached_property
    def _byte_table(self) -> OffsetTable:
        def token_to_bytes(token: str) -> bytes:
            ends_word = token in self._special or token.endswith(self._suffix)
            return (
                bytes(_CHAR_TO_BYTE[char] for char in token.removesuffix(self._suffix))
                + b" " * ends_word
            )

        return OffsetTable(list(map(token_to_bytes, self._spellings)), b"")


def encode(docs: DataFrame, tokenizer: WordBpe) -> DataFrame:
    """Add a ``token_ids`` column. Null, empty or blank text produces an empty list."""
    return with_text_batch_columns(
        docs,
        lambda texts: {"token_ids": tokenizer.encode(texts)},
        "token_ids ARRAY<INT>",
    )


def decode(df: DataFrame, tokenizer: WordBpe, readable: bool = False) -> DataFrame:
    """Add a ``decoded`` column by applying ``WordBpe.decode`` to ``token_ids``.

    A null list decodes to an empty string. Null and unknown ids are skipped.
    """

    @arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            yield from (
                tokenizer.decode(ids[chunk], readable)
                for chunk in slice_by_size(_list_lengths(ids), _DECODE_BATCH_SIZE)
            )

    return df.withColumn("decoded", decode_udf("token_ids"))


def encode_and_decode(
    docs: DataFrame, tokenizer: WordBpe, readable: bool = False
) -> DataFrame:
    """Apply ``encode`` and then ``decode`` in one round trip to the Python worker instead of two."""

    def encode_and_decode_batch(texts: pa.Array) -> dict:
        token_ids = tokenizer.encode(texts)
        return {
            "token_ids": token_ids,
            "decoded": tokenizer.decode(token_ids, readable),
        }

    return with_text_batch_columns(
        docs, encode_and_decode_batch, "token_ids ARRAY<INT>, decoded STRING"
    )


def _list_lengths(lists: pa.ListArray) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy()
