"""Texts as joined words: each distinct word is segmented into token ids once.

Tokenizers whose tokens never reach over the start of a word give a text the ids of its words
in turn. So a run of texts is cut into words by array operations, its distinct words are looked
up in a table, only unknown ones are segmented, and the ids are joined back by position.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

SPACE = 32


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of several ranges, one range after another."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def marked_words(texts: list[bytes], gaps: Callable[[np.ndarray], None] | None = None) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, each with the spaces before it, and the number of words of each text.

    Every text gets one more space in front, so each word has at least one; spaces at the end of
    a text are a word of their own. ``gaps`` may turn further white space into spaces, in place.
    """
    data = np.frombuffer(bytearray(b" " + b" ".join(texts)), np.uint8)
    begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
    if gaps:
        gaps(data)
    first = data == SPACE
    first[1:] &= data[:-1] != SPACE
    first[begins[:-1]] = True
    cuts = np.flatnonzero(first)
    offsets = np.append(cuts, len(data)).astype(np.int32)
    words = pa.BinaryArray.from_buffers(pa.binary(), len(cuts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return words, np.diff(np.searchsorted(cuts, begins))


class WordTable:
    """Remembers the token ids of about ``remembered`` marked words, at some 250 bytes each.

    ``segment`` takes new words and returns all their ids and the number of ids of each word.
    """

    def __init__(self, segment: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], remembered: int):
        self.segment, self.remembered = segment, remembered
        self._forget()

    def _forget(self) -> None:
        self.rows: dict[bytes, int] = {}
        self.ids, self.ends = np.empty(1 << 16, np.uint32), np.zeros(1 << 16, np.int64)

    def _learn(self, words: list[bytes]) -> None:
        ids, sizes = self.segment(words)
        known = len(self.rows)
        held = int(self.ends[known])
        if held + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids[:held], np.empty(held + len(ids), np.uint32)])
        if known + len(words) >= len(self.ends):
            self.ends = np.concatenate([self.ends[:known + 1], np.empty(known + len(words), np.int64)])
        self.ids[held:held + len(ids)] = ids
        self.ends[known + 1:known + 1 + len(words)] = held + np.cumsum(sizes)
        self.rows.update(zip(words, range(known, known + len(words)), strict=True))

    def encode(self, texts: list[bytes], gaps: Callable[[np.ndarray], None] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and the number of ids of each text."""
        words, per_text = marked_words(texts, gaps)
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.rows) > self.remembered:
            self._forget()
        if unknown := [w for w in distinct if w not in self.rows]:
            self._learn(unknown)
        row = np.fromiter(map(self.rows.__getitem__, distinct), np.int64, len(distinct))[coded.indices.to_numpy()]
        starts = self.ends[row]
        sizes = self.ends[row + 1] - starts
        ends = np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(per_text))]
        return self.ids[ranges(starts, sizes)], np.diff(ends)
