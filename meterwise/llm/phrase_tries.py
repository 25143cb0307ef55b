"""Tries of word phrases as double arrays, searched from all places of a text at once.

A word is a 64-bit key. The words of a trie are numbered, and a state is a place in two arrays:
from state ``s`` the word with number ``w`` leads to ``t = base[s] + w`` if ``check[t] == s``.
"""

from __future__ import annotations

import numpy as np

#: Places tried at a time for the following words of one state.
TRIES = 64
#: States with at least so many following words are placed one by one.
WIDE = 16


class PhraseTrie:
    """A trie of phrases of up to ``depth`` words; ``states`` gives the state of each phrase that it was built from."""

    def __init__(self, phrases: np.ndarray):
        """``phrases`` has a row of word keys for each phrase, filled up with zeros; a phrase's beginnings may be missing."""
        self.phrases, self.depth = phrases, phrases.shape[1]
        self.words = np.unique(phrases[phrases != 0])
        symbols = np.where(phrases != 0, np.searchsorted(self.words, phrases) + 1, 0)
        self._random = np.random.default_rng(len(phrases))
        self.base = np.zeros(2 * np.count_nonzero(phrases) + len(self.words) + 2, np.int32)
        self.check = np.full(len(self.base), -1, np.int32)
        self.check[0] = 0  # the start, which no word leads to
        self.states = np.zeros(len(phrases), np.int32)
        for level in range(self.depth):
            going = np.flatnonzero(symbols[:, level])
            if not len(going):
                break
            edges, back = np.unique(self.states[going].astype(np.int64) << 32 | symbols[going, level], return_inverse=True)
            parent, symbol = (edges >> 32).astype(np.int32), (edges & 0xFFFFFFFF).astype(np.int32)
            self._place(parent, symbol)
            self.states[going] = (self.base[parent] + symbol)[back]

    def _grow(self, size: int) -> None:
        more = max(size - len(self.base), len(self.base) // 2, len(self.words) + 1)
        self.base = np.concatenate((self.base, np.zeros(more, np.int32)))
        self.check = np.concatenate((self.check, np.full(more, -1, np.int32)))

    def _place(self, parent: np.ndarray, symbol: np.ndarray) -> None:
        """Choose a base for each parent (sorted) so that all its words lead to free places."""
        nodes, first, counts = np.unique(parent, return_index=True, return_counts=True)
        for i in np.flatnonzero(counts >= WIDE)[np.argsort(-counts[counts >= WIDE], kind="stable")].tolist():
            following = symbol[first[i] : first[i] + counts[i]]
            while True:
                bases = self._random.integers(0, len(self.base) - len(self.words), TRIES)
                free = (self.check[bases[:, None] + following] == -1).all(1)
                if free.any():
                    break
                self._grow(0)
            self.base[nodes[i]] = bases[np.argmax(free)]
            self.check[self.base[nodes[i]] + following] = nodes[i]
        # All others propose a place at once; those that meet nobody there stay, the rest propose again.
        small = counts < WIDE
        edge_node = np.repeat(np.flatnonzero(small), counts[small])
        edge_symbol = symbol[np.repeat(small, counts)]
        claims, rounds = np.full(len(self.base), -1, np.int64), 0
        while len(edge_node):
            if rounds % 16 == 15:
                self._grow(0)
                claims = np.full(len(self.base), -1, np.int64)
            proposed = self._random.integers(0, len(self.base) - len(self.words), len(nodes))
            places = proposed[edge_node] + edge_symbol
            claims[places] = edge_node
            fails = (claims[places] != edge_node) | (self.check[places] != -1)
            failed = np.zeros(len(nodes), bool)
            failed[edge_node[fails]] = True
            done = ~failed[edge_node]
            self.base[nodes[edge_node[done]]] = proposed[edge_node[done]]
            self.check[places[done]] = nodes[edge_node[done]]
            edge_node, edge_symbol, rounds = edge_node[~done], edge_symbol[~done], rounds + 1

    def count(self, text: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """How often each state is reached by the words of ``text`` that follow each of ``starts``."""
        reached = np.zeros(len(self.base), np.int64)
        if not len(self.words):
            return reached
        state = np.zeros(len(starts), np.int32)
        for level in range(self.depth):
            inside = starts + level < len(text)
            starts, state = starts[inside], state[inside]
            word = text[starts + level]
            number = np.minimum(np.searchsorted(self.words, word), len(self.words) - 1)
            following = self.base[state] + number.astype(np.int32) + 1
            led = (self.words[number] == word) & (self.check[following] == state)
            starts, state = starts[led], following[led]
            reached += np.bincount(state, minlength=len(reached))
        return reached
