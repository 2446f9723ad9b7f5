"""Double-array tries over sequences of small integers, built and walked level by level in numpy."""

from __future__ import annotations

import numpy as np

FREE = -1
#: Free slots tried together when a node's children are placed.
HOLES_AT_ONCE = 1024


class Sequences:
    """Integer sequences of different lengths, end to end."""

    def __init__(self, items: np.ndarray, lengths: np.ndarray) -> None:
        self.items = items
        self.lengths = lengths
        self.starts = np.cumsum(lengths) - lengths

    def __len__(self) -> int:
        return len(self.lengths)

    def levels(self):
        """For each depth from 1: the sequences that are at least so long, and their items there."""
        longest_first = np.argsort(-self.lengths, kind="stable")
        falling = -self.lengths[longest_first]
        for depth in range(1, int(self.lengths.max(initial=0)) + 1):
            rows = longest_first[: np.searchsorted(falling, -depth, side="right")]
            yield rows, self.items[self.starts[rows] + depth - 1]


class DoubleArrayTrie:
    """The trie of ``sequences``: the child of node s by item i is t = BASE[s] + i if CHECK[t] = s.

    Items are numbered anew as they appear, so that siblings mostly have neighbouring
    numbers and the arrays stay dense. Node 0 is the root; ``by_level`` holds the
    nodes of every depth.
    """

    def __init__(self, sequences: Sequences, n_items: int) -> None:
        self.number = np.full(n_items, FREE)
        self.base = np.zeros(64, np.int64)
        self.check = np.full(64, FREE)
        self.check[0] = 0
        self.end = 1  # no slot from here on is taken
        self.by_level = [np.zeros(1, np.int64)]
        self._numbered = 0
        node = np.zeros(len(sequences), np.int64)
        for rows, items in sequences.levels():
            pairs = _unique_pairs(node[rows], items)
            self._number_items(pairs[1])
            self.by_level.append(self._place(pairs[0], self.number[pairs[1]]))
            node[rows] = self.step(node[rows], items)

    def _number_items(self, items: np.ndarray) -> None:
        new = items[self.number[items] == FREE]
        different, first = np.unique(new, return_index=True)
        different = different[np.argsort(first)]
        self.number[different] = self._numbered + np.arange(len(different))
        self._numbered += len(different)

    def _grow(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate((self.base, np.zeros(more, np.int64)))
            self.check = np.concatenate((self.check, np.full(more, FREE)))

    def _place(self, parents: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """Give every parent a base at which all its children's slots are free, and take them."""
        first = np.flatnonzero(np.append(True, parents[1:] != parents[:-1]))
        counts = np.diff(np.append(first, len(parents)))
        slots = np.empty(len(parents), np.int64)
        holes = np.flatnonzero(self.check[: self.end] == FREE)
        largest_first = np.argsort(-counts, kind="stable")[: (counts > 1).sum()]
        for at, count in zip(first[largest_first].tolist(), counts[largest_first].tolist()):
            slots[at : at + count] = self._take(parents[at], numbers[at : at + count], holes)
        single = first[counts == 1]
        free = np.flatnonzero(self.check[: self.end] == FREE)[: len(single)]
        slots[single] = np.concatenate((free, self.end + np.arange(len(single) - len(free))))
        self._grow(self.end + len(single))
        self.base[parents[single]] = slots[single] - numbers[single]
        self.check[slots[single]] = parents[single]
        self.end = max(self.end, int(slots.max(initial=0)) + 1)
        return slots

    def _take(self, parent: int, numbers: np.ndarray, holes: np.ndarray) -> np.ndarray:
        lowest = numbers.min()
        shape = numbers - lowest
        self._grow(self.end + int(shape.max()) + 1)
        start = self.end
        for first in range(0, len(holes), HOLES_AT_ONCE):
            reach = holes[first : first + HOLES_AT_ONCE, None] + shape
            fits = (self.check[np.minimum(reach, len(self.check) - 1)] == FREE).all(1) & (reach < len(self.check)).all(1)
            if fits.any():
                start = int(holes[first + fits.argmax()])
                break
        self.base[parent] = start - lowest
        slots = start + shape
        self.check[slots] = parent
        self.end = max(self.end, int(slots.max()) + 1)
        return slots

    def items_of(self, nodes: np.ndarray) -> np.ndarray:
        """The items that lead to ``nodes`` from their parents."""
        item = np.empty(self._numbered, np.int64)
        used = np.flatnonzero(self.number != FREE)
        item[self.number[used]] = used
        return item[nodes - self.base[self.check[nodes]]]

    def step(self, nodes: np.ndarray, items: np.ndarray) -> np.ndarray:
        """The children of ``nodes`` by ``items``; -1 where there is none, or no node or item."""
        numbers = np.where(items < 0, FREE, self.number[items])
        slots = self.base[nodes] + numbers
        inside = (nodes >= 0) & (numbers >= 0) & (slots > 0) & (slots < len(self.check))
        slots = np.where(inside, slots, 0)
        return np.where(inside & (self.check[slots] == nodes), slots, -1)

    def walk(self, sequences: Sequences):
        """For each depth from 0: the sequences that are at least so long, and the nodes that they reach."""
        node = np.zeros(len(sequences), np.int64)
        yield np.arange(len(sequences)), node.copy()
        for rows, items in sequences.levels():
            node[rows] = self.step(node[rows], items)
            yield rows, node[rows]


def _unique_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    order = np.lexsort((right, left))
    left, right = left[order], right[order]
    new = np.append(True, (left[1:] != left[:-1]) | (right[1:] != right[:-1]))
    return np.stack([left[new], right[new]])
