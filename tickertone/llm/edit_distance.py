"""Banded, bit-parallel edit distance, vectorised over many pairs of lines."""

from collections.abc import Sequence

import numpy as np

COLUMN_BATCH_SIZE = 32
PADDING = np.uint32(0xFFFFFFFF)
MAX_SUPPORTED_EDITS = 15


class Lines:
    """Non-empty strings packed into one array of code points. Pairs are passed as two arrays of line indices."""

    def __init__(self, lines: Sequence[str]):
        self.codes = np.frombuffer("".join(lines).encode("utf-32-le"), np.uint32)
        self.lengths = np.fromiter(map(len, lines), np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.parities = np.bitwise_xor.reduceat(
            np.uint32(1) << (self.codes % np.uint32(31)), self.starts
        )

    def may_be_close(self, a: np.ndarray, b: np.ndarray, max_edits: int) -> np.ndarray:
        """Prefilter pairs cheaply, with no false negatives: an edit changes the counts of at most two characters."""
        return np.bitwise_count(self.parities[a] ^ self.parities[b]) <= 2 * max_edits

    def distances(self, a: np.ndarray, b: np.ndarray, max_edits: int) -> np.ndarray:
        """Return the Levenshtein distance of each pair, capped at ``max_edits + 1``.

        Only the ``2 * max_edits + 1`` diagonals around the main one matter, and they fit into one machine word: bit k
        of ``states[d]`` is set if the current column's cell on diagonal ``k - max_edits`` needs at most d edits. Both
        lines get the same padding, which doesn't affect the distance, so all pairs can advance in equal-width batches.
        """
        result = np.full(len(a), max_edits + 1)
        length_diff = self.lengths[a] - self.lengths[b]
        pending = np.flatnonzero(np.abs(length_diff) <= max_edits)
        states = [
            np.full(len(pending), ((2 << edits) - 1) << max_edits, np.uint32)
            for edits in range(max_edits + 1)
        ]
        offset = 0
        while len(pending):
            left = self._columns(
                a[pending], offset - max_edits, COLUMN_BATCH_SIZE + 2 * max_edits
            )
            right = self._columns(b[pending], offset, COLUMN_BATCH_SIZE)
            band = range(2 * max_edits + 1)
            for match_mask in sum(
                (left[k : k + COLUMN_BATCH_SIZE] == right).astype(np.uint32) << k
                for k in band
            ):
                prev_state, states[0] = states[0], states[0] & match_mask
                for edits in range(1, max_edits + 1):
                    edit_mask = prev_state | prev_state >> 1 | states[edits - 1] << 1
                    prev_state, states[edits] = (
                        states[edits],
                        states[edits] & match_mask | edit_mask,
                    )
            offset += COLUMN_BATCH_SIZE
            finished = self.lengths[b[pending]] <= offset
            last_diagonal = length_diff[pending[finished]] + max_edits
            result[pending[finished]] -= sum(
                bits[finished] >> last_diagonal & 1 for bits in states
            )
            active = ~finished & (states[max_edits] != 0)
            pending, states = pending[active], [bits[active] for bits in states]
        return result

    def _columns(self, lines: np.ndarray, start: int, count: int) -> np.ndarray:
        positions = np.arange(start, start + count)[:, None]
        codes = self.codes.take(self.starts[lines] + positions, mode="clip")
        return np.where(positions < self.lengths[lines], codes, PADDING)
