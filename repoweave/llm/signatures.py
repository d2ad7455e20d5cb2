"""Text shingling and PartEnum signatures for set similarity joins."""

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from repoweave.llm.batches import splitmix64, dictionary_encode_words


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of each text's distinct ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words has a single shingle of all its words, and a text with no words has none.
    """
    words = dictionary_encode_words(pc.ascii_lower(texts))
    vocabulary = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[words.codes]
    shingles = _hash_shingles(word_hashes, width)
    for start, stop in pairwise(words.offsets.tolist()):
        if stop - start < width:
            yield _hash_shingles(word_hashes[start:stop], max(1, stop - start))
        else:
            sorted_shingles = np.sort(shingles[start : stop - width + 1])
            yield sorted_shingles[
                np.concatenate(([True], sorted_shingles[1:] != sorted_shingles[:-1]))
            ]


class _SignatureLayout(NamedTuple):
    """The start of each feature domain partition, a salt for each signature, and the number of signatures to keep."""

    starts: np.ndarray
    keys: np.ndarray
    needed: int


class PartEnum:
    """A signature scheme in which any two sets with Jaccard similarity of at least ``threshold`` share a signature.

    Set sizes are grouped into bands, and a pair belongs to the band of its smaller set, which bounds the pair's
    Hamming distance ``k``. The feature domain is split into groups of ``partitions_per_group`` partitions, with
    enough groups that at least one contains at most ``num_omitted`` differences. Each subset of a group that
    omits ``num_omitted`` partitions yields a signature: the hash of the set's features in that subset.

    Signatures covering few or no features would make unrelated sets collide, so more groups are used than
    strictly necessary. A similar pair is then guaranteed ``d + 1`` shared signatures, so each set can drop the
    ``d`` covering the fewest features: both sets still keep the shared signature that covers the most.
    """

    def __init__(
        self, threshold: Fraction, partitions_per_group: int = 3, num_omitted: int = 1
    ):
        if not 0 < threshold <= 1 or not 0 <= num_omitted < partitions_per_group:
            raise ValueError(
                "threshold must be above 0 and at most 1, and a signature must keep a piece"
            )
        self.threshold = threshold
        self._pieces = partitions_per_group
        self._left_out = num_omitted
        subsets = combinations(
            range(partitions_per_group), partitions_per_group - num_omitted
        )
        self._subsets = np.array(
            [
                [partition in subset for partition in range(partitions_per_group)]
                for subset in subsets
            ],
            np.uint64,
        ).T
        self._bands: dict[int, list[int]] = {}
        self._layouts: dict[int, _SignatureLayout] = {}

    def signatures(self, features: np.ndarray) -> np.ndarray:
        """Return the signatures of a sorted set of uniformly hashed features. The empty set has none."""
        prefix_sums = np.zeros(len(features) + 1, np.uint64)
        np.cumsum(features, out=prefix_sums[1:])
        band_signatures = [features[:0]]
        for band in self._bands_of(len(features)):
            starts, salts, num_signatures = self._layout(band)
            offsets = np.concatenate((features.searchsorted(starts), [len(features)]))
            sums = (prefix_sums[offsets[1:]] - prefix_sums[offsets[:-1]]).reshape(
                -1, self._pieces
            ) @ self._subsets
            sizes = (offsets[1:] - offsets[:-1]).view(np.uint64).reshape(
                -1, self._pieces
            ) @ self._subsets
            band_signatures.append(
                (sums.ravel() + salts)[
                    sizes.ravel().argsort(kind="stable")[-num_signatures:]
                ]
            )
        return np.concatenate(band_signatures)

    def signatures_per_feature(self) -> float:
        """Estimate the number of signatures per feature, based on a set of 1,000 features."""
        return sum(self._layout(band).needed for band in self._bands_of(1000)) / 1000

    def _bands_of(self, size: int) -> list[int]:
        """Return the upper bounds of the one or two size bands covering a set and any smaller set it could match."""
        if size not in self._bands:
            bands = [0]
            while bands[-1] < size:
                bands.append(math.floor((bands[-1] + 1) / self.threshold))
            self._bands[size] = [
                band for band in bands[1:] if band >= size * self.threshold
            ]
        return self._bands[size]

    def _layout(self, band: int) -> _SignatureLayout:
        if band not in self._layouts:
            max_distance = math.floor(band / self.threshold) - band
            num_groups = max_distance // (self._left_out + 1) + 1
            num_groups += num_groups // 4 + 1
            num_partitions = num_groups * self._pieces
            starts = np.arange(num_partitions, dtype=np.uint64) * np.uint64(
                2**64 // num_partitions
            )
            salts = splitmix64(
                np.arange(num_groups * self._subsets.shape[1], dtype=np.uint64)
                + np.uint64(band << 32)
            )
            num_redundant = self._surely_shared(num_groups, max_distance) - 1
            self._layouts[band] = _SignatureLayout(
                starts, salts, len(salts) - num_redundant
            )
        return self._layouts[band]

    def _surely_shared(self, num_groups: int, max_distance: int) -> int:
        """Return the minimum number of shared signatures, reached when differences are spread evenly across groups."""
        per_group, remainder = divmod(max_distance, num_groups)
        subset_size = self._pieces - self._left_out
        return (num_groups - remainder) * math.comb(
            self._pieces - per_group, subset_size
        ) + remainder * math.comb(self._pieces - per_group - 1, subset_size)


def _hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    num_shingles = max(0, len(word_hashes) - width + 1)
    shingle_hashes = word_hashes[:num_shingles].copy()
    for position in range(1, width):
        shingle_hashes *= np.uint64(0x9E3779B97F4A7C15)
        shingle_hashes += word_hashes[position : position + num_shingles]
    return splitmix64(shingle_hashes)
