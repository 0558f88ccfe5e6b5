"""A minimal acyclic transducer that numbers the words of a lexicon.

Words with equal endings share states, so the automaton stays small. Every transition carries how
many lexicon words are skipped by taking it; their sum along a word is the word's number, which
indexes its output ids. The tables are plain arrays that workers map into memory, and a whole batch
of words walks through them together, one character at a time.
"""

from __future__ import annotations

import mmap
import tempfile

import numpy as np


def compile_lexicon(words: list[str]) -> tuple[bytes, list[str]]:
    """Compile words into one block of bytes; also returns the words in the order of their numbers."""
    ordered = sorted(set(filter(None, words)))
    letters = sorted({letter for word in ordered for letter in word})
    symbol = {letter: i + 1 for i, letter in enumerate(letters)}
    register: dict[tuple, int] = {}
    states: list[tuple] = []
    path: list[list] = [[False, {}]]

    def freeze(down_to: int) -> None:
        while len(path) > down_to + 1:
            final, edges = path.pop()
            shape = (final, tuple(edges.items()))
            if shape not in register:
                register[shape] = len(states)
                states.append(shape)
            last = path[-1][1]
            last[next(reversed(last))] = register[shape]

    previous = ""
    for word in ordered:
        shared = 0
        while shared < min(len(word), len(previous)) and word[shared] == previous[shared]:
            shared += 1
        freeze(shared)
        for letter in word[shared:]:
            path[-1][1][symbol[letter]] = -1
            path.append([False, {}])
        path[-1][0] = True
        previous = word
    freeze(0)
    states.append((path[0][0], tuple(path[0][1].items())))

    width = len(letters) + 1
    following = np.zeros((len(states) + 1, width), np.int32)
    skipped = np.zeros((len(states) + 1, width), np.int32)
    final = np.zeros(len(states) + 1, np.int32)
    below = [0] * len(states)
    for number, (ends, edges) in enumerate(states):
        passed = int(ends)
        final[number + 1] = ends
        for letter, target in edges:
            following[number + 1, letter] = target + 1
            skipped[number + 1, letter] = passed
            passed += below[target]
        below[number] = passed
    head = np.array([len(states), width, max(map(len, ordered), default=0)], np.int32)
    codes = np.array([ord(letter) for letter in letters], np.int32)
    return b"".join(part.tobytes() for part in (head, codes, following, skipped, final)), ordered


class Lexicon:
    """A compiled lexicon, mapped into memory from an unnamed scratch file of the worker."""

    def __init__(self, compiled: bytes) -> None:
        with tempfile.TemporaryFile() as file:
            file.write(compiled)
            file.flush()
            mapped = np.frombuffer(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ), np.int32)
        n_states, width, self.longest = map(int, mapped[:3])
        codes, tables = mapped[3:2 + width], mapped[2 + width:]
        size = (n_states + 1) * width
        self.width, self.root = width, n_states
        self.following, self.skipped, self.final = tables[:size], tables[size:2 * size], tables[2 * size:]
        self.symbols = np.zeros(0x110000, np.uint16)
        self.symbols[codes] = np.arange(1, width)

    def numbers(self, text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The number of each word ``text[start:end]`` of code points, or -1 if it isn't known."""
        symbols = self.symbols[text].astype(np.int64)
        found = np.full(len(starts), -1, np.int64)
        alive = np.flatnonzero(ends - starts <= self.longest)
        state = np.full(len(alive), self.root, np.int64)
        number = np.zeros(len(alive), np.int64)
        at, stop = starts[alive], ends[alive]
        while len(alive):
            edge = state * self.width + symbols[at]
            number = number + self.skipped[edge]
            state = self.following[edge].astype(np.int64)
            at = at + 1
            done = at == stop
            ended = done & (self.final[state] == 1)
            found[alive[ended]] = number[ended]
            go = ~done & (state > 0)
            alive, state, number, at, stop = alive[go], state[go], number[go], at[go], stop[go]
        return found
