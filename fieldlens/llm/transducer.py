"""Byte-pair encoding (BPE) as a lazily determinized finite-state transducer.

A token sequence is the encoding of its bytes if and only if every adjacent pair is the encoding of its own bytes
(Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). A nondeterministic transducer can therefore walk
the vocabulary trie, hypothesize a token boundary, and accept it if that token may follow the previous one.

A deterministic state is the set of active hypotheses, each with the tokens it has not yet emitted. A token is emitted
as soon as all hypotheses agree on it, so the lookahead is bounded by the vocabulary rather than the text length.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import pairwise

from fieldlens.llm.batches import BoundedCache

MAX_ARCS = 300_000
MAX_PAIRS = 100_000
ID_BYTES = 4


class BpeTransducer:
    """Encodes byte strings using ``ranks``: the lowest-ranked adjacent pair merges first, leftmost on a tie.

    A state is keyed by the bytes read but not yet emitted. Arcs are built on first use, and the cache is cleared when
    it reaches ``max_arcs``, so memory is bounded for any input.
    """

    def __init__(self, ranks: Mapping[bytes, int], max_arcs: int = MAX_ARCS) -> None:
        self._ranks, self._max_arcs = ranks, max_arcs
        self._ids = {
            token: rank.to_bytes(ID_BYTES, "little") for token, rank in ranks.items()
        }
        self._tokens = {packed_id: token for token, packed_id in self._ids.items()}
        self._trie = {
            token[:end] for token in ranks for end in range(1, len(token) + 1)
        }
        self._is_canonical = BoundedCache(self._survives_merging, MAX_PAIRS)
        self._arcs: dict[int, tuple[int, bytes]] = {}
        self._forget_states()

    def encode(self, piece: bytes) -> bytes:
        """Return the token ids of ``piece`` as little-endian 32-bit integers. An in-vocabulary piece is one token."""
        return self._ids.get(piece) or b"".join(self.outputs(piece))

    def outputs(self, piece: bytes) -> list[bytes]:
        """Return the packed ids emitted for each byte of ``piece``, followed by those flushed at the end of input."""
        state, emitted, arcs = 0, [], self._arcs
        for byte in piece:
            state, output = arcs.get(state | byte) or self._add_arc(state, byte)
            emitted.append(output)
        emitted.append(self._states[state >> 8][-1])
        return emitted

    def _forget_states(self) -> None:
        """Reset the cache to the start state. State ids are multiples of 256, so ``state | byte`` identifies an arc."""
        self._arcs.clear()
        self._numbers = {b"": 0}
        # A state is (pending bytes, start, ids, start, ids, ...): for each hypothesis, the start of its partial token
        # and the ids preceding it. The last hypothesis is the one that has just completed a token.
        self._states = [(b"", 0, b"")]

    def _add_arc(self, state: int, byte: int) -> tuple[int, bytes]:
        state_data = self._states[state >> 8]
        pending = state_data[0] + byte.to_bytes()
        hypotheses, completed_ids = [], None
        for start, ids in zip(state_data[1::2], state_data[2::2], strict=True):
            partial_token = pending[start:]
            if partial_token in self._trie:
                hypotheses += (start, ids)
                if (
                    not completed_ids
                    and (token_id := self._ids.get(partial_token))
                    and self._is_canonical[ids[-ID_BYTES:] + token_id]
                ):
                    completed_ids = ids + token_id
        hypotheses += (len(pending), completed_ids)

        common_prefix = hypotheses[1]
        for ids in hypotheses[3::2]:
            while not ids.startswith(common_prefix):
                common_prefix = common_prefix[:-ID_BYTES]
        if common_prefix:
            n_consumed = sum(map(len, self._spell(common_prefix)))
            pending = pending[n_consumed:]
            hypotheses[::2] = [start - n_consumed for start in hypotheses[::2]]
            hypotheses[1::2] = [ids[len(common_prefix) :] for ids in hypotheses[1::2]]

        is_cache_full = len(self._arcs) >= self._max_arcs
        if is_cache_full:
            self._forget_states()
        if pending not in self._numbers:
            self._numbers[pending] = len(self._states) << 8
            self._states.append((pending, *hypotheses))
        arc = self._numbers[pending], common_prefix
        if not is_cache_full:
            self._arcs[state | byte] = arc
        return arc

    def _spell(self, ids: bytes) -> list[bytes]:
        return [
            self._tokens[ids[i : i + ID_BYTES]] for i in range(0, len(ids), ID_BYTES)
        ]

    def _survives_merging(self, ids: bytes) -> bool:
        """Return whether applying BPE to the bytes of one token, or of an adjacent pair, reproduces the same tokens."""
        tokens = self._spell(ids)
        parts = [byte.to_bytes() for byte in b"".join(tokens)]
        while len(parts) > 1:
            ranks = [
                self._ranks.get(left + right, math.inf)
                for left, right in pairwise(parts)
            ]
            if (min_rank := min(ranks)) == math.inf:
                break
            i = ranks.index(min_rank)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts == tokens
