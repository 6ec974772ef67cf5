"""Acyclic automata that count phrases: each path from the start spells words, each state has a weight.

States are numbered by depth in the order of their paths, words by their bytes.
An automaton is therefore a few sorted number arrays, and building, union and
lookup work on whole depths at once.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from dimflow.llm.textblocks import hash_sums, mix, span_hashes, string_bytes

Depth = tuple[np.ndarray, np.ndarray, np.ndarray]       # state before, word, weight


def summed(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, the place of each key among them, and the weight sums."""
    distinct, place = np.unique(keys, return_inverse=True)
    totals = np.zeros(len(distinct), np.int64)
    np.add.at(totals, place, weights)
    return distinct, place, totals


def word_hashes(words: pa.Array) -> np.ndarray:
    data, offsets = string_bytes(words)
    return span_hashes(hash_sums(data), offsets[:-1], offsets[1:])


@dataclass
class PhraseAutomaton:
    words: pa.Array                 # distinct, in byte order
    depths: list[Depth]

    @staticmethod
    def of_sequence(words: pa.Array, joined: np.ndarray, longest: int) -> PhraseAutomaton:
        """All phrases of up to ``longest`` words; ``joined[i]`` tells if word ``i + 1`` goes on from word ``i``."""
        words, ids = in_order(words)
        states, depths, at = ids, [], np.arange(len(ids))
        before = np.zeros(len(ids), np.int64)
        for _ in range(longest):
            keys, states, counts = summed(before << 32 | ids[at], np.ones(len(at), np.int64))
            depths.append((keys >> 32, keys & 0xFFFFFFFF, counts))
            on = joined[at]
            at, before = at[on] + 1, states[on]
        return PhraseAutomaton(words, depths)

    @staticmethod
    def union(automata: list[PhraseAutomaton]) -> PhraseAutomaton:
        """One automaton with all paths; weights of equal paths add up."""
        words, ids = in_order(pa.concat_arrays([a.words for a in automata]))
        ids = np.split(ids, np.cumsum([len(a.words) for a in automata])[:-1])
        states = [np.zeros(1, np.int64) for _ in automata]
        depths = []
        for level in zip(*(a.depths for a in automata)):
            keys = [s[before] << 32 | w[word] for s, w, (before, word, _) in zip(states, ids, level)]
            distinct, place, totals = summed(np.concatenate(keys), np.concatenate([weight for *_, weight in level]))
            states = np.split(place, np.cumsum([len(k) for k in keys])[:-1])
            depths.append((distinct >> 32, distinct & 0xFFFFFFFF, totals))
        return PhraseAutomaton(words, depths)

    def states(self) -> int:
        return sum(len(weight) for *_, weight in self.depths)

    def part_hashes(self) -> list[np.ndarray]:
        """A number for each state that its first two words decide, alike in all automata."""
        own, out = word_hashes(self.words), []
        for depth, (before, word, _) in enumerate(self.depths):
            out.append(mix(own[word]) if depth == 0 else mix(out[0][before] + own[word]) if depth == 1 else out[-1][before])
        return out

    def split(self, ranges: list[np.ndarray], number: int) -> list[tuple[int, PhraseAutomaton]]:
        """The automaton cut by prefix: ``ranges`` tells the range of each state's weight.

        States on the way to others are repeated with weight 0.
        """
        orders = [np.argsort(r, kind="stable") for r in ranges]
        edges = [np.searchsorted(r[o], np.arange(number + 1)) for r, o in zip(ranges, orders)]
        out = []
        for i in np.flatnonzero(np.any([np.diff(e) > 0 for e in edges], axis=0)).tolist():
            own = [o[e[i]:e[i + 1]] for o, e in zip(orders, edges)]
            out.append((i, self.keep(own)))
        return out

    def keep(self, own: list[np.ndarray]) -> PhraseAutomaton:
        """Only the weights of the states ``own`` at each depth, and the way to them."""
        kept = [np.zeros(0, np.int64)] * len(own)
        for depth in range(len(own) - 1, -1, -1):
            later = self.depths[depth + 1][0][kept[depth + 1]] if depth + 1 < len(own) else kept[depth]
            kept[depth] = np.union1d(own[depth], later).astype(np.int64)
        used = np.unique(np.concatenate([self.depths[d][1][k] for d, k in enumerate(kept)]))
        depths = []
        for depth, (k, mine) in enumerate(zip(kept, own)):
            before, word, weight = (x[k] for x in self.depths[depth])
            if depth:
                before = np.searchsorted(kept[depth - 1], before)
            depths.append((before, np.searchsorted(used, word), np.where(np.isin(k, mine), weight, 0)))
        return PhraseAutomaton(self.words.take(pa.array(used)), depths)

    def paths(self, depth: int) -> list[np.ndarray]:
        """The words, by number, that lead to each state of a depth (0 for single words)."""
        before, word, _ = self.depths[depth]
        return [word] if depth == 0 else [*(w[before] for w in self.paths(depth - 1)), word]

    def weights(self, phrases: list[pa.Array]) -> np.ndarray:
        """Composition with phrases, one column per word (null past the end): the weight
        at the end of each phrase's path, 0 where there is none."""
        state = np.zeros(len(phrases[0]), np.int64)
        found, out = np.ones(len(state), bool), np.zeros(len(state), np.int64)
        for column, (before, word, weight) in zip(phrases, self.depths):
            label = pc.fill_null(pc.index_in(column, self.words), -1).to_numpy(zero_copy_only=False).astype(np.int64)
            goes_on = column.is_valid().to_numpy(zero_copy_only=False)
            keys, wanted = before << 32 | word, state << 32 | np.maximum(label, 0)
            place = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
            here = goes_on & found & (label >= 0) & (keys[place] == wanted if len(keys) else False)
            found &= here | ~goes_on
            state = np.where(here, place, state)
            out = np.where(here, weight[place] if len(keys) else 0, np.where(goes_on, 0, out))
        return out

    def to_bytes(self) -> bytes:
        depths = [(before.astype(np.uint32), word.astype(np.uint32), weight) for before, word, weight in self.depths]
        return zstandard.compress(pickle.dumps((self.words, depths), pickle.HIGHEST_PROTOCOL), 1)

    @staticmethod
    def from_bytes(data: bytes) -> PhraseAutomaton:
        words, depths = pickle.loads(zstandard.decompress(data))
        return PhraseAutomaton(words, [(b.astype(np.int64), w.astype(np.int64), n) for b, w, n in depths])


def in_order(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The distinct words in byte order, and the number of each word among them."""
    coded = words.dictionary_encode()
    order = pc.sort_indices(coded.dictionary).to_numpy().astype(np.int64)
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    return coded.dictionary.take(pa.array(order)), rank[coded.indices.to_numpy()]
