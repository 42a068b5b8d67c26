"""Blockwise suffix sorting with a difference cover (Kärkkäinen, "Fast BWT in small space", 2007).

Only a sample of the suffixes is fully ranked: those whose position modulo ``PERIOD`` is in ``COVER``. For any two
positions, some shift smaller than ``PERIOD`` moves both into the sample. Two suffixes that share their first
``PERIOD`` bytes can therefore be ordered with one comparison of sample ranks, however long their common prefix is.
The remaining suffixes are sorted one bucket at a time, so the full suffix array is never materialized.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from fieldlens.llm.batches import run_starts
from fieldlens.llm.shingles import byte_windows

# A perfect difference set: every remainder modulo 31 is the difference of two of these numbers.
PERIOD, COVER = 31, (0, 1, 3, 8, 12, 18)
SUFFIXES_PER_BUCKET = 1 << 16

_IN_COVER = np.isin((np.arange(PERIOD)[:, None] + np.arange(PERIOD)) % PERIOD, COVER)
# For each pair of remainders, the smallest shift that moves both into the cover.
_COVER_SHIFTS = np.argmax(_IN_COVER[:, None, :] & _IN_COVER[None, :, :], axis=2)
_COVER_INDEX = np.searchsorted(COVER, np.arange(PERIOD))
# For each pair of remainders, the sample index of the first after that shift, relative to the start of its period.
_SHIFTED_COVER_INDEX = np.searchsorted(
    [*COVER, *np.add(COVER, PERIOD)], np.arange(PERIOD)[:, None] + _COVER_SHIFTS
)


class SuffixSorter:
    """Sorts the suffixes of the byte array ``text``. A suffix sorts before any longer suffix it is a prefix of."""

    def __init__(self, text: np.ndarray) -> None:
        self._length = len(text)
        self._heads = byte_windows(text, f"S{PERIOD}")
        self._prefixes = byte_windows(text, ">u8")
        # Pad with decreasing ranks past the end of the text so that the shorter of two suffixes sorts first.
        self._ranks = np.append(self._rank_sample(), -1 - np.arange(2 * len(COVER)))

    def buckets(
        self, positions: np.ndarray, size: int = SUFFIXES_PER_BUCKET
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of ``positions`` in consecutive buckets of about ``size`` suffixes.

        Suffixes that share their first eight bytes are always in the same bucket.
        """
        prefixes = self._prefixes[positions].astype(np.uint64)
        stride = max(size // 64, 1)
        splitters = np.unique(
            np.sort(prefixes[::stride])[size // stride :: size // stride]
        )
        bucket_ids = np.searchsorted(splitters, prefixes).astype(
            np.min_scalar_type(len(splitters))
        )
        for indices in np.split(
            np.argsort(bucket_ids, kind="stable"), np.cumsum(np.bincount(bucket_ids))
        ):
            if len(indices):
                yield self._break_ties(*self._sort_by_head(positions[indices]))

    def _sort_by_head(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions sorted by their first ``PERIOD`` bytes, and the start index of each one's tie group."""
        prefixes = self._prefixes[positions].astype(np.uint64)
        order = np.argsort(prefixes)
        suffixes = positions[order]
        starts = run_starts(prefixes[order])
        heads = self._heads[suffixes]
        sizes = np.diff(starts, append=len(order))
        tie_groups = _tie_starts(heads, np.arange(len(order)))
        # Integers sort much faster than strings, so sort full heads only where they differ after an equal prefix.
        unsorted_idx = np.flatnonzero(
            np.repeat(tie_groups[starts + sizes - 1] != starts, sizes)
        )
        _refine_ties(suffixes, tie_groups, unsorted_idx, heads[unsorted_idx])
        return suffixes, tie_groups

    def _rank_sample(self) -> np.ndarray:
        """Rank the sample suffixes by prefix doubling. Shifting by a multiple of ``PERIOD`` stays within the sample."""
        sample = (np.arange(0, self._length, PERIOD)[:, None] + COVER).ravel()
        suffixes, tie_groups = self._sort_by_head(sample[sample < self._length])
        self._ranks = np.empty(len(suffixes), np.int64)
        self._ranks[_sample_index(suffixes)] = tie_groups
        tied_idx = np.arange(len(suffixes))
        prefix_length = PERIOD
        while len(tied_idx := tied_idx[_is_tied(tie_groups[tied_idx])]):
            # Ranks past the end of the text are negative, so the composite key must allow for both signs.
            keys = tie_groups[tied_idx] * (
                len(suffixes) + prefix_length + 1
            ) + self._rank_at(suffixes[tied_idx] + prefix_length)
            _refine_ties(suffixes, tie_groups, tied_idx, keys)
            self._ranks[_sample_index(suffixes[tied_idx])] = tie_groups[tied_idx]
            prefix_length *= 2
        return self._ranks

    def _break_ties(self, suffixes: np.ndarray, tie_groups: np.ndarray) -> np.ndarray:
        """Quicksort all tie groups at once. Each round compares every tied suffix with its group's pivot."""
        tied_idx = np.arange(len(suffixes))
        rng = np.random.default_rng(0)
        while len(tied_idx := tied_idx[_is_tied(tie_groups[tied_idx])]):
            starts = run_starts(tie_groups[tied_idx])
            sizes = np.diff(starts, append=len(tied_idx))
            periods, remainders = np.divmod(suffixes[tied_idx], PERIOD)
            pivots = np.repeat(starts + (rng.random() * sizes).astype(np.int64), sizes)
            sample_base = periods * len(COVER)
            pair_idx = remainders * PERIOD + remainders[pivots]
            suffix_rank = self._ranks[sample_base + _SHIFTED_COVER_INDEX.take(pair_idx)]
            pivot_rank = self._ranks[
                sample_base[pivots] + _SHIFTED_COVER_INDEX.T.take(pair_idx)
            ]
            _refine_ties(
                suffixes,
                tie_groups,
                tied_idx,
                3 * tie_groups[tied_idx] + np.sign(suffix_rank - pivot_rank),
            )
        return suffixes

    def _rank_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the current sample ranks. Positions past the end of the text get decreasing negative ranks."""
        ranks = self._ranks.take(_sample_index(positions), mode="clip")
        return np.where(positions < self._length, ranks, self._length - 1 - positions)


def _sample_index(positions: np.ndarray) -> np.ndarray:
    periods = positions // PERIOD
    return periods * len(COVER) + _COVER_INDEX[positions - periods * PERIOD]


def _refine_ties(
    suffixes: np.ndarray, tie_groups: np.ndarray, indices: np.ndarray, keys: np.ndarray
) -> None:
    """Sort the suffixes at ``indices`` in place and split their tie groups. ``keys`` must increase across groups."""
    order = np.argsort(keys, kind="stable")
    suffixes[indices] = suffixes[indices[order]]
    tie_groups[indices] = _tie_starts(keys[order], indices)


def _tie_starts(sorted_keys: np.ndarray, indices: np.ndarray) -> np.ndarray:
    starts = run_starts(sorted_keys)
    return np.repeat(indices[starts], np.diff(starts, append=len(indices)))


def _is_tied(tie_groups: np.ndarray) -> np.ndarray:
    equals_previous = np.concatenate(
        [[False], tie_groups[1:] == tie_groups[:-1], [False]]
    )
    return (equals_previous[1:] | equals_previous[:-1])[: len(tie_groups)]
