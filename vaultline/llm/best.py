"""Running selection of the highest scores of many groups."""

from __future__ import annotations

import numpy as np

#: Score of a place that is still free; below every real score.
FREE = np.iinfo(np.int64).min


class Best:
    """The ``k`` best entries of each group so far: highest scores first, equal ones by ascending id."""

    def __init__(self, groups: int, k: int):
        self.score = np.full((groups, k), FREE, dtype=np.int64)
        self.id = np.zeros((groups, k), dtype=np.int64)

    @property
    def last(self) -> np.ndarray:
        """Each group's ``k``-th best score: an entry must reach it to get in."""
        return self.score[:, -1]

    def add(self, group: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        """Offer entries, any number per group."""
        k = self.score.shape[1]
        order = np.lexsort((ids, -score, group))
        group, score, ids = group[order], score[order], ids[order]
        touched, first = np.unique(group, return_index=True)
        place = np.arange(len(group)) - np.repeat(first, np.diff(np.append(first, len(group))))
        near = place < k
        row = np.searchsorted(touched, group[near])
        scores = np.full((len(touched), 2 * k), FREE, dtype=np.int64)
        names = np.zeros((len(touched), 2 * k), dtype=np.int64)
        scores[:, :k], names[:, :k] = self.score[touched], self.id[touched]
        scores[row, k + place[near]], names[row, k + place[near]] = score[near], ids[near]
        order = np.lexsort((names, -np.maximum(scores, FREE + 1)), axis=-1)[:, :k]
        self.score[touched] = np.take_along_axis(scores, order, axis=1)
        self.id[touched] = np.take_along_axis(names, order, axis=1)

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Group, score and id of all entries."""
        group, place = np.nonzero(self.score != FREE)
        return group, self.score[group, place], self.id[group, place]
