"""A compact lexicon that numbers words: a minimal acyclic transducer in one flat array.

Words share their beginnings and, since equal states are kept once, also their
endings. Every arc adds to the word's number how many words come before those
that take it, so the sum along a word's path is its place in sorted order. The
number leads to the word's output, a list of ids. The array can be written to a
file as it is and mapped into memory, where processes of one machine share it.
"""

from __future__ import annotations

import numpy as np


def _common(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    return next((i for i in range(n) if a[i] != b[i]), n)


def _states(words: list[bytes]) -> list[tuple[bool, tuple[tuple[int, int], ...]]]:
    """The states of the minimal automaton for sorted ``words``, each after those its arcs lead to.

    A state says whether a word ends there and lists its arcs: byte and state.
    """
    register: dict[tuple, int] = {}
    path, before = [[False, []]], b""
    for word in [*words, b""]:
        shared = _common(before, word)
        # What hangs below the shared beginning is complete: keep it, or the equal state kept before.
        while len(path) > shared + 1:
            ends, arcs = path.pop()
            state = register.setdefault((ends, tuple(arcs)), len(register))
            path[-1][1].append((before[len(path) - 1], state))
        path += [[False, []] for _ in word[shared:]]
        path[-1][0] = path[-1][0] or word != b""
        before = word
    register.setdefault((False, tuple(path[0][1]), "start"), len(register))
    return [key[:2] for key in register]


def compile_lexicon(entries: dict[bytes, list[int]]) -> np.ndarray:
    """One array of 32-bit numbers that holds all ``entries``, non-empty words with their ids."""
    words = sorted(entries)
    states = _states(words)
    below, keys, targets, adds = [], [], [], []
    for state, (ends, arcs) in enumerate(states):
        passed = int(ends)
        for byte, target in arcs:
            keys.append(state << 8 | byte)
            targets.append(target)
            adds.append(passed)
            passed += below[target]
        below.append(passed)
    offsets = np.cumsum([0, *(len(entries[word]) for word in words)])
    ids = [i for word in words for i in entries[word]]
    sizes = [len(keys), len(states), len(words), max(map(len, words), default=0)]
    return np.concatenate([np.array(part, dtype=np.int32) for part in (
        sizes, keys, targets, adds, [ends for ends, _ in states], offsets, ids)])


class Lexicon:
    """Looks words up in an array made by ``compile_lexicon``."""

    def __init__(self, table: np.ndarray):
        arcs, states, words, self._longest = table[:4].tolist()
        self._keys, self._targets, self._adds, self._ends, self.offsets, self.ids = np.split(
            table[4:], np.cumsum([arcs, arcs, arcs, states, words + 1]))

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """The number of each word, -1 for words that the lexicon lacks."""
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        starts = np.cumsum(sizes) - sizes
        data = np.frombuffer(b"".join(words), dtype=np.uint8)
        number = np.full(len(words), -1, dtype=np.int64)
        if not len(self._keys):
            return number
        live = np.flatnonzero((sizes > 0) & (sizes <= self._longest))
        state, total = np.full(len(live), len(self._ends) - 1), np.zeros(len(live), dtype=np.int64)
        for at in range(self._longest):
            key = state << 8 | data[starts[live] + at]
            arc = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
            known = self._keys[arc] == key
            live, arc, total = live[known], arc[known], total[known]
            state, total = self._targets[arc].astype(np.int64), total + self._adds[arc]
            done = sizes[live] == at + 1
            whole = done & (self._ends[state] == 1)
            number[live[whole]] = total[whole]
            live, state, total = live[~done], state[~done], total[~done]
            if not len(live):
                break
        return number
