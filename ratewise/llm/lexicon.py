"""Minimal acyclic transducer from words to token ids, read in place from a file.

Words share their common prefixes and, because equal states are stored once,
their common endings. Each arc carries the number of words that sort before
those it leads to, so the sum along a path is the number of the word, and the
ids are looked up by that number. The file is memory-mapped: all processes of
a machine share one copy, and a lookup touches only the states it passes.
"""

from __future__ import annotations

import mmap
import os
from collections.abc import Sequence

import numpy as np

PARTS = ("first_arc", "final", "target", "skip", "offset", "ids")


def compile_lexicon(words: dict[bytes, Sequence[int]]) -> bytes:
    """The file image of a transducer that maps each word to its ids."""
    states: dict[tuple, int] = {}
    path: list[list] = [[False, []]]
    last = b""

    def close(depth: int) -> None:
        """Store the states below ``depth`` of the last word; equal ones once."""
        while len(path) > depth:
            final, arcs = path.pop()
            number = states.setdefault((final, tuple(arcs)), len(states))
            if path:
                path[-1][1].append((last[len(path) - 1], number))

    ordered = sorted(words)
    for word in ordered:
        shared = len(os.path.commonprefix([last, word]))
        close(shared + 1)
        path.extend([False, []] for _ in word[shared:])
        path[-1][0] = True
        last = word
    close(0)

    below: list[int] = []
    labels = bytearray()
    first_arc, final_flags, target, skip = [0], [], [], []
    for final, arcs in states:
        seen = int(final)
        for label, state in arcs:
            labels.append(label)
            target.append(state)
            skip.append(seen)
            seen += below[state]
        below.append(seen)
        final_flags.append(int(final))
        first_arc.append(len(target))
    parts = {
        "first_arc": first_arc,
        "final": final_flags,
        "target": target,
        "skip": skip,
        "offset": np.cumsum([0, *(len(words[w]) for w in ordered)]),
        "ids": [i for w in ordered for i in words[w]],
    }
    sizes = [len(parts[name]) for name in PARTS]
    return b"".join(np.array(x, dtype=np.uint32).tobytes() for x in (sizes, *parts.values())) + bytes(labels)


class Lexicon:
    """A compiled transducer, mapped from its file."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.image = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        head = 4 * len(PARTS)
        start = head
        for name, size in zip(PARTS, memoryview(self.image)[:head].cast("I"), strict=True):
            setattr(self, name, memoryview(self.image)[start : start + 4 * size].cast("I"))
            start += 4 * size
        self.labels = start
        self.root = len(self.final) - 1

    def find(self, word: bytes) -> tuple[int, ...] | None:
        """The ids of a word, or None if the lexicon lacks it."""
        state, number = self.root, 0
        first_arc, labels = self.first_arc, self.labels
        for k in range(len(word)):
            arc = self.image.find(word[k : k + 1], labels + first_arc[state], labels + first_arc[state + 1])
            if arc < 0:
                return None
            number += self.skip[arc - labels]
            state = self.target[arc - labels]
        if not self.final[state]:
            return None
        return tuple(self.ids[self.offset[number] : self.offset[number + 1]])
