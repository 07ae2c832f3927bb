"""Context-tree weighting over bytes: the numeric core used by `language_model`.

A byte is eight binary decisions. Decision `level` of a byte is predicted in the context
of the bits already decided and of the 0 to DEPTH bytes before it. Each such context
counts its zeros and ones and predicts by the Krichevsky-Trofimov estimate; a context's
own estimate and those of its longer contexts are mixed by how well each codes the
training data (the context-tree weighting recursion).

A "gram" is a context and the byte after it packed into one integer, the last byte
lowest. A text that meets a context which training did not is predicted by the longest
one that training did meet.

The recursion runs from long contexts to short ones and back. Contexts that end in the
same NEAR + 1 bytes, and all longer ones, form a subtree, which needs nothing of other subtrees:
it passes its sums up to the contexts of NEAR bytes and takes their mixture from them. So subtrees
can be weighed anywhere, and only the contexts of up to NEAR bytes have to be in one place.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

DEPTH = 5
NEAR = 2


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural logarithm of the gamma function for x > 0 (Stirling's series from 8 up)."""
    z, shift = x.astype(np.float64), np.zeros(len(x))
    while (low := z < 8).any():
        shift[low] += np.log(z[low])
        z[low] += 1
    return (z - 0.5) * np.log(z) - z + 0.5 * np.log(2 * np.pi) + 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5) - shift


def log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives to a bit sequence."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - np.log(np.pi) - log_gamma(zeros + ones + 1.0)


def _nodes(grams: np.ndarray, counts: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Contexts of one decision, from sorted grams: node, zeros, ones."""
    node = grams >> (8 - level)
    first = np.flatnonzero(np.concatenate([[True], node[1:] != node[:-1]])) if len(node) else np.zeros(0, np.int64)
    is_one = (grams >> (7 - level)) & 1
    if not len(node):
        return node, np.zeros(0), np.zeros(0)
    total = np.add.reduceat(counts.astype(np.float64), first)
    ones = np.add.reduceat(counts * is_one.astype(np.float64), first)
    return node[first], total - ones, ones


def context_tables(grams: np.ndarray, counts: np.ndarray, depths: range) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each of `depths`, the sorted grams with that many bytes of context and their counts."""
    tables = []
    for depth in depths:
        short, where = np.unique(grams & ((1 << 8 * (depth + 1)) - 1), return_inverse=True)
        tables.append((short, np.bincount(where, counts, len(short))))
    return tables


def _choose(own: np.ndarray, below: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The weight of a context's own estimate against its longer contexts, and the log probability of the mixture."""
    return 1 / (1 + np.exp(np.clip(below - own, -700, 700))), np.logaddexp(own, below) - np.log(2)


def climb(tables: list[tuple[np.ndarray, np.ndarray]], level: int, first: int = 0, beyond: np.ndarray | None = None) -> tuple[list, list[np.ndarray], np.ndarray]:
    """From the longest contexts of `tables` (of `first` bytes and more) to the shortest, for decision `level`: the
    nodes of each depth, the weights of their own estimates, and the log probability that each node of the first depth
    gives to the training data. `beyond` holds the sum of these for the contexts that are longer than all in `tables`."""
    levels = [_nodes(grams, counts, level) for grams, counts in tables]
    own_weight = [np.ones(len(node)) for node, _, _ in levels]
    weighted = log_kt(*levels[-1][1:])
    if beyond is not None:
        own_weight[-1], weighted = _choose(weighted, beyond)
    for at in range(len(levels) - 2, -1, -1):
        node, zeros, ones = levels[at]
        child, child_zeros, child_ones = levels[at + 1]
        parent = np.searchsorted(node, parents(child, first + at + 1, level))
        below = np.bincount(parent, weighted, len(node))
        rare_zeros = np.maximum(zeros - np.bincount(parent, child_zeros, len(node)), 0)
        rare_ones = np.maximum(ones - np.bincount(parent, child_ones, len(node)), 0)
        own_weight[at], weighted = _choose(log_kt(zeros, ones), below + log_kt(rare_zeros, rare_ones))
    return levels, own_weight, weighted


def parents(node: np.ndarray, depth: int, level: int) -> np.ndarray:
    """The same decisions in the context that is one byte shorter than `depth`."""
    return node & ((1 << (8 * (depth - 1) + level)) - 1)


def descend(levels: list, own_weight: list[np.ndarray], level: int, first: int = 0, above: tuple | None = None) -> tuple[list, tuple]:
    """Back from the shortest contexts to the longest: per depth the sorted nodes and the mixed probability of a one
    given that no longer context is known; and what longer contexts take as `above`: the deepest nodes, the
    probability mixed so far and the weight left."""
    result = []
    for depth, (node, zeros, ones), own in zip(range(first, first + len(levels)), levels, own_weight):
        estimate = (ones + 0.5) / (zeros + ones + 1)
        if above:
            parent = np.searchsorted(above[0], parents(node, depth, level))
            before, left = above[1][parent], above[2][parent]
        else:
            before, left = np.zeros(len(node)), np.ones(len(node))
        result.append((node, before + left * estimate))
        above = node, before + left * own * estimate, left * (1 - own)
    return result, above


def weigh_level(tables: list[tuple[np.ndarray, np.ndarray]], level: int, first: int = 0, above: tuple | None = None) -> list[tuple[np.ndarray, np.ndarray]]:
    """The probability of a one for decision `level` in every context of `tables`, which holds the sorted grams with
    `first` bytes of context and their counts, then those with one byte more, and so on."""
    levels, own_weight, _ = climb(tables, level, first)
    return descend(levels, own_weight, level, first, above)[0]


class GramScores:
    """Looks up the scores of grams. `grams` are sorted."""

    def __init__(self, grams: np.ndarray, scores: np.ndarray):
        self.grams, self.scores = grams, scores

    @cached_property
    def _slots(self) -> tuple[int, np.ndarray, np.ndarray]:
        # Made where it is used first, so that it isn't sent to tasks.
        bits = max(10, int(np.ceil(np.log2(len(self.grams) + 1))) + 1)
        at = self._slot(self.grams, bits)
        slot_gram, slot_score = np.full(1 << bits, -1, np.int64), np.zeros(1 << bits)
        slot_gram[at] = self.grams
        kept = slot_gram[at] == self.grams
        slot_score[at[kept]] = self.scores[kept]
        return bits, slot_gram, slot_score

    @staticmethod
    def _slot(grams: np.ndarray, bits: int) -> np.ndarray:
        return ((grams.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)).astype(np.int64)

    def find(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The scores, 0 where there is none, and the positions of the grams without one."""
        bits, slot_gram, slot_score = self._slots
        at = self._slot(grams, bits)
        missed = np.flatnonzero(slot_gram[at] != grams)
        out = slot_score[at]
        out[missed] = 0
        if len(missed) and len(self.grams):  # those whose slot another gram took
            where = np.minimum(np.searchsorted(self.grams, grams[missed]), len(self.grams) - 1)
            found = self.grams[where] == grams[missed]
            out[missed[found]] = self.scores[where[found]]
            missed = missed[~found]
        return out, missed


class ByteModel:
    """Log10 probability of a byte after its context. `levels[level][depth]` is what
    `weigh_level` returns; the scores of `grams`, which are sorted, are kept at hand."""

    def __init__(self, levels: list[list[tuple[np.ndarray, np.ndarray]]], grams: np.ndarray):
        self.levels = levels
        self.known = GramScores(grams, self._by_path(grams))

    def _by_path(self, grams: np.ndarray) -> np.ndarray:
        """Scores by walking the contexts of each decision, longest first."""
        total = np.zeros(len(grams))
        for level, depths in enumerate(self.levels):
            one = (grams >> (7 - level)) & 1
            chance = np.full(len(grams), 0.5)
            open_ = np.arange(len(grams))
            for depth in range(len(depths) - 1, -1, -1):
                node, probability = depths[depth]
                if not len(node) or not len(open_):
                    continue
                wanted = (grams[open_] >> (8 - level)) & ((1 << (8 * depth + level)) - 1)
                at = np.minimum(np.searchsorted(node, wanted), len(node) - 1)
                found = node[at] == wanted
                chance[open_[found]] = probability[at[found]]
                open_ = open_[~found]
            total += np.log10(np.where(one == 1, chance, 1 - chance))
        return total

    def score(self, grams: np.ndarray) -> np.ndarray:
        """Log10 probability of the last byte of each gram given the bytes before it."""
        out, missed = self.known.find(grams)
        if len(missed):
            rare, where = np.unique(grams[missed], return_inverse=True)
            out[missed] = self._by_path(rare)[where]
        return out


def grams_of(flat: np.ndarray, depth: int = DEPTH) -> np.ndarray:
    """The gram that ends at each byte from position `depth` on."""
    out = np.zeros(max(len(flat) - depth, 0), np.int64)
    for k in range(depth + 1):
        out <<= 8
        out |= flat[k : len(flat) - depth + k]
    return out
