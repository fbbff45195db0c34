"""Token ids of whole texts, with each distinct word encoded once.

Tokenizers that never join a visible character with a space after it give a text
the tokens of its parts, cut before each space that follows a visible character.
Such a part is a word here, with the space before it.  Words repeat a lot, so a
worker encodes the new ones of a batch and looks up all others.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words and their characters that a worker remembers before it starts afresh.
REMEMBERED, CHARACTERS = 600_000, 12_000_000

_CUT = re.compile(r"(?<=\S)(?= )")
_LOOSE = r"[\s\v\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}] "


class Lists:
    """Arrays of different lengths, looked up by number all at once."""

    def __init__(self, kind: type = np.int32):
        self.ends, self.flat = np.zeros(1, np.int64), np.empty(0, kind)

    def extend(self, lists: Sequence[Sequence[int]]) -> None:
        ends = np.cumsum(np.fromiter(map(len, lists), np.int64, len(lists)))
        flat = [i for items in lists for i in items]
        self.flat = np.append(self.flat, np.array(flat, self.flat.dtype))
        self.ends = np.append(self.ends, self.ends[-1] + ends)

    def take(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The arrays numbered ``at``, joined, and the length of each."""
        begin = self.ends[at]
        size = self.ends[at + 1] - begin
        return self.flat[spread(begin, size)], size


def spread(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers from each ``begin`` on, ``size`` of them."""
    before = np.cumsum(size) - size
    return np.repeat(begin - before, size) + np.arange(size.sum())


class Numbers:
    """Numbers keys in the order in which they are first asked for."""

    def __init__(self):
        self.known = defaultdict(count().__next__)

    def __call__(self, keys: Iterable) -> tuple[np.ndarray, list]:
        """The numbers of ``keys``, and those keys that are new."""
        before = len(self.known)
        at = np.fromiter(map(self.known.__getitem__, keys), np.int64)
        return at, list(islice(reversed(self.known), len(self.known) - before))[::-1]


def _word(key: str) -> str:
    """The word of a key: words after a space are named without it, others behind one."""
    return key[1:] if key[:1] == " " else " " + key


class WordEncoder:
    """Encodes texts; ``encode`` gives one or more lists of ids for a word, ``lists`` of them."""

    def __init__(self, encode: Callable[[str], tuple[Sequence[int], ...]], lists: int = 1):
        self.encode, self.lists = encode, lists
        self._forget()

    def _forget(self) -> None:
        self.numbers, self.characters, self.ids = Numbers(), 0, [Lists() for _ in range(self.lists)]

    def _learn(self, keys: list[str]) -> np.ndarray:
        at, new = self.numbers(keys)
        if new:
            words = list(map(_word, new))
            self.characters += sum(map(len, words))
            for ids, found in zip(self.ids, zip(*map(self.encode, words))):
                ids.extend(found)
        return at

    def __call__(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each list, the ids of all texts in one array and the number of ids of each text.

        Null texts have none.
        """
        if len(self.numbers.known) > REMEMBERED or self.characters > CHARACTERS:
            self._forget()
        texts = texts.fill_null("")
        loose = pc.match_substring_regex(texts, _LOOSE).to_numpy(zero_copy_only=False)
        cut = pc.split_pattern(pc.if_else(pa.array(loose), "", texts), " ")
        begin = cut.offsets.to_numpy()[:-1] - cut.offsets[0].as_py()
        words = cut.flatten().dictionary_encode()
        at = self._learn(words.dictionary.to_numpy(zero_copy_only=False))[words.indices.to_numpy()]
        at[begin] = self._learn([" " + first for first in words.take(pa.array(begin)).dictionary_decode().to_pylist()])
        size = np.diff(np.append(begin, len(at)))
        if loose.any():
            others = [_CUT.split(text) for text in texts.filter(pa.array(loose)).to_pylist()]
            at = np.append(at, self._learn([" " + word for text in others for word in text]))
            end = np.cumsum(np.fromiter(map(len, others), np.int64))
            begin, size = begin.astype(np.int64), size.astype(np.int64)
            size[loose] = np.diff(end, prepend=0)
            begin[loose] = len(at) - end[-1] + end - size[loose]
            at = at[spread(begin, size)]
        ends = np.append(0, np.cumsum(size))
        out = []
        for ids in self.ids:
            flat, lengths = ids.take(at)
            out.append((flat, np.diff(np.append(0, np.cumsum(lengths))[ends])))
        return out
