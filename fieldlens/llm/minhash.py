"""MinHash signatures, LSH banding, and candidate verification within a single task."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa

from fieldlens.llm.shingles import (
    GOLDEN_RATIO_64,
    RaggedArray,
    hash_shingles,
    hash_words,
    mix64,
)
from fieldlens.runtime import SEED

BAND_ROWS = 5
# Maximum probability of missing a pair exactly at the threshold. Applies separately to banding and signature agreement.
FALSE_NEGATIVE_RATE = 1e-7


@dataclass(frozen=True)
class MinHasher:
    """Sketches sets of ``shingle_words``-word shingles to find pairs whose Jaccard similarity meets ``threshold``."""

    shingle_words: int
    threshold: Fraction

    @cached_property
    def n_bands(self) -> int:
        """The minimum number of bands that satisfies ``FALSE_NEGATIVE_RATE``."""
        band_mismatch_prob = 1 - float(self.threshold) ** BAND_ROWS
        return (
            math.ceil(math.log(FALSE_NEGATIVE_RATE) / math.log(band_mismatch_prob))
            if band_mismatch_prob
            else 1
        )

    @cached_property
    def min_agreement(self) -> int:
        """The number of matching signature values to require while satisfying ``FALSE_NEGATIVE_RATE``."""
        n = self.n_bands * BAND_ROWS
        match_prob = float(self.threshold)
        if match_prob == 1:
            return n
        log_binomials = (
            math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
            for k in range(n + 1)
        )
        log_pmf = (
            log_binom + k * math.log(match_prob) + (n - k) * math.log1p(-match_prob)
            for k, log_binom in enumerate(log_binomials)
        )
        return sum(
            cdf <= FALSE_NEGATIVE_RATE for cdf in accumulate(map(math.exp, log_pmf))
        )

    def sets(self, texts: pa.Array) -> RaggedArray:
        """Return each text's distinct shingles. A text shorter than a shingle yields one; a blank text yields none."""
        return hash_shingles(
            hash_words(texts), self.shingle_words, keep_short=True
        ).distinct()

    def signatures(self, sets: RaggedArray) -> np.ndarray:
        """Compute one signature per set with Dietzfelbinger's multiply-add-shift hashing. Empty sets get all zeros."""
        hash_params = np.random.default_rng(SEED).integers(
            1 << 64, size=(self.n_bands * BAND_ROWS, 2), dtype=np.uint64
        )
        non_empty = np.flatnonzero(sets.sizes)
        keys = sets.values >> 32
        starts = sets.offsets[non_empty]
        min_hashes = np.zeros((len(hash_params), len(sets.sizes)), np.uint32)
        hashed = np.empty_like(keys)
        for row, (multiplier, increment) in zip(min_hashes, hash_params, strict=True):
            np.multiply(keys, multiplier, out=hashed)
            hashed += increment
            row[non_empty] = np.minimum.reduceat(hashed, starts) >> 32
        return np.ascontiguousarray(min_hashes.T)

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band of each signature to an LSH bucket, seeded by the band index."""
        bands = signatures.reshape(len(signatures), self.n_bands, BAND_ROWS)
        hashes = np.arange(self.n_bands, dtype=np.uint64) * GOLDEN_RATIO_64
        for row in range(BAND_ROWS):
            hashes = mix64(hashes + bands[:, :, row])
        return hashes.view(np.int64)

    def links(
        self,
        sets: RaggedArray,
        signatures: np.ndarray,
        labels: np.ndarray,
        probes: np.ndarray,
        targets: np.ndarray,
    ) -> list[tuple[int, int]]:
        """Return the edges of a spanning forest over the labels connected by similar probe-target pairs.

        A pair is a candidate if it shares a band. Candidates are filtered by signature agreement and then verified
        against the full shingle sets.
        """
        labels, buckets, sizes, edges = (
            labels.copy(),
            self.buckets(signatures),
            sets.sizes,
            [],
        )
        unique_shingles, shingle_ids = np.unique(sets.values, return_inverse=True)
        encoded_sets = RaggedArray(shingle_ids, sets.offsets)
        in_probe = np.zeros(len(unique_shingles), bool)
        for probe in probes:
            candidates = targets[labels[targets] != labels[probe]]
            candidates = candidates[(buckets[candidates] == buckets[probe]).any(axis=1)]
            agreement = np.count_nonzero(
                signatures[candidates] == signatures[probe], axis=1
            )
            candidates = candidates[
                np.argsort(-agreement)[
                    : np.count_nonzero(agreement >= self.min_agreement)
                ]
            ]
            in_probe[encoded_sets.row(probe)] = True
            # Verify the most likely candidates first, since one edge to a component makes all others to it redundant.
            for chunk in np.split(candidates, [4, 64]):
                if not len(chunk := chunk[labels[chunk] != labels[probe]]):
                    continue
                candidate_sets = encoded_sets.take(chunk)
                intersection = np.add.reduceat(
                    in_probe[candidate_sets.values],
                    candidate_sets.offsets[:-1],
                    dtype=np.int64,
                )
                union = sizes[probe] + sizes[chunk] - intersection
                matches = chunk[
                    intersection * self.threshold.denominator
                    >= union * self.threshold.numerator
                ]
                matched_labels = np.unique(labels[matches])
                edges += [(labels[probe], label) for label in matched_labels]
                labels[np.isin(labels, matched_labels)] = labels[probe]
            in_probe[encoded_sets.row(probe)] = False
        return edges


def compute_fingerprints(sets: RaggedArray) -> np.ndarray:
    """Fingerprint each set with two 64-bit sums. Equal sets always match, and collisions are negligible in practice."""
    terms = np.stack([sets.values, mix64(sets.values + GOLDEN_RATIO_64)], axis=1)
    prefix_sums = np.concatenate(
        [np.zeros((1, 2), np.uint64), np.cumsum(terms, axis=0)]
    )
    return np.diff(prefix_sums[sets.offsets], axis=0)
