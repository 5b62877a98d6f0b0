"""A BM25 inverted index with batched threshold search using block-max WAND.

Posting lists are split into blocks aligned on entry id, and each block stores its maximum weight (Ding and
Suel, 2011; aligned blocks follow Dimopulos et al., 2013). A query skips every block whose maxima sum to less than
the threshold. In the remaining blocks, cursors advance from pivot to pivot, and only pivots are scored.
"""

import itertools
from collections.abc import Sequence

import numpy as np

from varve.llm.batches import lengths_to_offsets, concat_ranges

K1 = 1.2
B = 0.75
BLOCK_ENTRIES = 4

# Number of block maxima summed per step. Bounds the memory used by a search.
BOUNDS_PER_STEP = 1 << 18


class Bm25Index:
    """An inverted index of entries, each given as an array of term ids. A query is a set of terms.

    Scores are normalized by the entry's score against its own terms. A score of 1 means the query contains them all,
    so a single threshold works for both short and long entries.
    """

    def __init__(self, entries: Sequence[np.ndarray], n_terms: int):
        self.n_entries = len(entries)
        self.n_blocks = -(-len(entries) // BLOCK_ENTRIES)
        lengths = np.array([len(entry) for entry in entries])
        occurrences = np.concatenate(entries) * np.int64(len(entries)) + np.repeat(
            np.arange(len(entries)), lengths
        )
        self._posting_keys, term_freq = np.unique(occurrences, return_counts=True)
        self.terms, self.entries = np.divmod(self._posting_keys, len(entries))

        doc_freq = np.bincount(self.terms, minlength=n_terms)
        idf = np.log1p((len(entries) - doc_freq + 0.5) / (doc_freq + 0.5))
        length_norm = K1 * (1 - B + B * lengths / lengths.mean())
        weights = (
            idf[self.terms]
            * term_freq
            * (K1 + 1)
            / (term_freq + length_norm[self.entries])
        )
        self.weights = weights / np.bincount(self.entries, weights)[self.entries]

        block_keys, block_starts = np.unique(
            self.terms * self.n_blocks + self.entries // BLOCK_ENTRIES,
            return_index=True,
        )
        block_terms, self._block_numbers = np.divmod(block_keys, self.n_blocks)
        self._block_postings = np.append(block_starts, len(self.terms))
        self._block_maxima = np.maximum.reduceat(self.weights, block_starts)
        self._term_blocks = lengths_to_offsets(
            np.bincount(block_terms, minlength=n_terms)
        )

    def search(
        self, query_ids: np.ndarray, terms: np.ndarray, threshold: float
    ) -> list[np.ndarray]:
        """Return the query ids, entry ids and scores of all matches at or above `threshold`, which must be positive.

        `query_ids` and `terms` are parallel arrays of distinct (query id, term) pairs, sorted by query id.
        """
        n_blocks = np.diff(self._term_blocks)[terms]
        query_starts = np.flatnonzero(np.diff(query_ids, prepend=-1))
        cumulative_cost = (
            lengths_to_offsets(n_blocks)[query_starts]
            + query_ids[query_starts] * self.n_blocks
        )
        step_starts = query_starts[
            np.flatnonzero(np.diff(cumulative_cost // BOUNDS_PER_STEP, prepend=-1))
        ]
        matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for start, stop in itertools.pairwise([*step_starts, len(query_ids)]):
            step = slice(start, stop)
            blocks = concat_ranges(self._term_blocks[terms[step]], n_blocks[step])
            cells = np.repeat(
                (query_ids[step] - query_ids[start]) * self.n_blocks, n_blocks[step]
            )
            cells += self._block_numbers[blocks]
            is_candidate = (
                np.bincount(cells, self._block_maxima[blocks]) >= threshold
            )[cells]
            for cell, entry, score in self._wand(
                cells[is_candidate], blocks[is_candidate], threshold
            ):
                matches.append((cell // self.n_blocks + query_ids[start], entry, score))
        return [np.concatenate(column) for column in zip(*matches)]

    def _wand(self, cells: np.ndarray, blocks: np.ndarray, threshold: float):
        """Run WAND with one cursor per block, vectorized across cells. A cell is a (query, entry range) pair."""
        cell_ids, cell = np.unique(cells, return_inverse=True)
        cursor, end, bound = (
            self._block_postings[blocks],
            self._block_postings[blocks + 1],
            self._block_maxima[blocks],
        )
        while len(cursor):
            # The pivot is the first entry at which the cursors' cumulative upper bound reaches the threshold.
            flat_index = cell * BLOCK_ENTRIES + self.entries[cursor] % BLOCK_ENTRIES
            bounds = np.bincount(
                flat_index, bound, len(cell_ids) * BLOCK_ENTRIES
            ).reshape(-1, BLOCK_ENTRIES)
            meets_threshold = bounds.cumsum(axis=1) >= threshold
            pivot = cell_ids % self.n_blocks * BLOCK_ENTRIES + meets_threshold.argmax(
                axis=1
            )
            cell, cursor, end, bound = (
                values[meets_threshold[cell, -1]]
                for values in (cell, cursor, end, bound)
            )

            before_pivot = self.entries[cursor] < pivot[cell]
            seek_keys = (
                self.terms[cursor[before_pivot]] * self.n_entries
                + pivot[cell[before_pivot]]
            )
            cursor[before_pivot] = np.searchsorted(self._posting_keys, seek_keys)
            on_pivot = (cursor < end) & (
                self.entries.take(cursor, mode="clip") == pivot[cell]
            )
            scores = np.bincount(
                cell[on_pivot], self.weights[cursor[on_pivot]], len(cell_ids)
            )
            yield cell_ids[scores >= threshold], pivot[scores >= threshold], scores[
                scores >= threshold
            ]

            cursor += on_pivot
            cell, cursor, end, bound = (
                values[cursor < end] for values in (cell, cursor, end, bound)
            )
