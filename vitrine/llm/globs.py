"""Multi-pattern glob matching with a multiword Shift-And automaton.

Each pattern is assigned a range of bits: one for its start state and one per byte it must match.
The ranges are concatenated into a single bit vector, which is updated for each input byte by

    state = (state << 1) & entered_by[byte] | state & kept_by[byte]

where ``kept_by`` encodes wildcards as self-loops. The update is vectorized over a batch of texts.
"""

import re
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa

from vitrine.llm.arrays import from_binary_array

# Limits the two mask tables to 64 MB, since they are sent to every task.
MAX_STATES = 1 << 20
_STATE_WORDS_PER_BATCH = 1 << 18

_TOKEN_PATTERN = re.compile(rb"\*\*|\\.|.", re.DOTALL)
_ANY_BYTE = np.arange(256)
_NOT_SLASH = np.delete(_ANY_BYTE, ord("/"))
_CONTINUATION = np.arange(0x80, 0xC0)


def escape(literal: str) -> str:
    """Escape glob metacharacters so that the resulting pattern matches only ``literal``."""
    return re.sub(r"[*?\\]", r"\\\g<0>", literal)


class GlobAutomaton:
    """Matches whole texts against glob patterns.

    ``?`` matches one character and ``*`` any sequence of characters, both excluding ``/``.
    ``**`` matches any sequence, including ``/``. A backslash escapes the next character.
    """

    def __init__(self, patterns: Sequence[str]):
        forward, self_loops, starts, ends = [], [], [], []
        state = -1
        for pattern in patterns:
            starts.append(state := state + 1)
            for token in _TOKEN_PATTERN.findall(pattern.encode()):
                if token in (b"*", b"**"):
                    self_loops.append(
                        (state, _NOT_SLASH if token == b"*" else _ANY_BYTE)
                    )
                elif token == b"?":
                    forward.append(
                        (state := state + 1, np.setdiff1d(_NOT_SLASH, _CONTINUATION))
                    )
                    self_loops.append((state, _CONTINUATION))
                else:
                    forward.append((state := state + 1, token[-1]))
            ends.append(state)
            if state >= MAX_STATES:
                raise ValueError(f"the patterns need more than {MAX_STATES} states")
        self._n_words = max(state, 0) // 64 + 1
        self._entered_by, self._kept_by = self._masks(forward), self._masks(self_loops)
        self._initial = self._masks((start, 0) for start in starts)[0]
        self._accepting = self._masks((end, 0) for end in ends)[0]
        self._undecided = ~(self._accepting & np.bitwise_and.reduce(self._kept_by))
        self._ends = np.array(ends)

    def first_match(self, texts: pa.Array) -> np.ndarray:
        """Return the index of the first matching pattern for each text, or -1 if none matches."""
        step = max(1, _STATE_WORDS_PER_BATCH // self._n_words)
        batches = (
            texts[start : start + step] for start in range(0, len(texts) + 1, step)
        )
        return np.concatenate(
            [self._first_accepted(self._run(batch)) for batch in batches]
        )

    def _masks(self, transitions: Iterable[tuple[int, np.ndarray | int]]) -> np.ndarray:
        masks = np.zeros((256, self._n_words), np.uint64)
        for state, byte_values in transitions:
            masks[byte_values, state // 64] |= np.uint64(1 << state % 64)
        return masks

    def _run(self, texts: pa.Array) -> np.ndarray:
        """Return each text's final state, stopping early once further input cannot change it."""
        data, offsets = from_binary_array(texts)
        final_states = np.tile(self._initial, (len(texts), 1))
        rows = np.flatnonzero(np.diff(offsets))
        state = final_states[rows]
        positions = offsets[rows]
        while len(rows):
            shifted, byte = state << 1, data[positions]
            shifted[:, 1:] |= state[:, :-1] >> 63
            state = shifted & self._entered_by[byte] | state & self._kept_by[byte]
            positions += 1
            active = (positions < offsets[rows + 1]) & (state & self._undecided).any(
                axis=1
            )
            if not active.all():
                final_states[rows[~active]] = state[~active]
                rows = rows[active]
                state = state[active]
                positions = positions[active]
        return final_states

    def _first_accepted(self, states: np.ndarray) -> np.ndarray:
        accepted = states & self._accepting
        word_idx = (accepted != 0).argmax(axis=1)
        bits = accepted[np.arange(len(word_idx)), word_idx]
        lowest_set_bit = 64 * word_idx + np.bitwise_count(~bits & (bits - 1))
        return np.where(bits != 0, np.searchsorted(self._ends, lowest_set_bit), -1)
