"""Find edited copies of short reference passages in texts.

Chosen word n-grams of the passages form an inverted index.  An n-gram of a
text that is in it names a passage and how far the two are shifted against each
other; a local alignment in a band around that shift then scores the copy.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from rankscope.llm.words import Words, shingles

GRAM = 3  # words
BAND = 24  # words that may be added or left out within a copy before it counts as two
MATCH, OTHER, GAP = 2, -1, -1
# Bytes that end a word: ASCII other than digits and letters.
PUNCTUATION = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


class Alignment(NamedTuple):
    score: int
    matched: int  # equal words
    begin: int  # words of the text
    end: int


def align(passage: np.ndarray, text: np.ndarray, shift: int) -> Alignment:
    """Best local alignment (Smith-Waterman) of word codes near ``text[i + shift] == passage[i]``."""
    width, n = 2 * BAND + 1, len(passage)
    near = np.zeros(n + width - 1, np.uint64)  # 0 stands for no word
    low = shift - BAND
    a, b = max(low, 0), min(low + len(near), len(text))
    if b > a:
        near[a - low : b - low] = text[a:b]
    equal = np.lib.stride_tricks.sliding_window_view(near, width) == passage[:, None]
    gain = np.where(equal, MATCH, OTHER)
    slope = GAP * np.arange(width)
    score = np.zeros((n + 1, width + 1), np.int64)
    for i in range(n):
        row = np.maximum(score[i, :-1] + gain[i], score[i, 1:] + GAP)
        row = np.maximum(row, 0)
        score[i + 1, :-1] = np.maximum.accumulate(row - slope) + slope  # words of the text left out
    i, k = divmod(int(score.argmax()), width + 1)
    best, matched, end, begin = int(score[i, k]), 0, i + k + low, i + k + low
    while i > 0 and score[i, k] > 0:
        now = score[i, k]
        if now == score[i - 1, k] + gain[i - 1, k]:
            matched += int(equal[i - 1, k])
            i -= 1
            begin = i + k + low
        elif now == score[i - 1, k + 1] + GAP:
            i, k = i - 1, k + 1
        else:
            k -= 1
    return Alignment(best, matched, begin, end)


def windows_best(rank: np.ndarray, width: int) -> np.ndarray:
    """Places that hold the lowest rank of some run of ``width`` places (the last one on a tie)."""
    if len(rank) <= width:
        return np.array([len(rank) - 1 - int(rank[::-1].argmin())]) if len(rank) else np.zeros(0, np.int64)
    runs = np.lib.stride_tricks.sliding_window_view(rank, width)
    return np.unique(np.arange(len(runs)) + width - 1 - runs[:, ::-1].argmin(axis=1))


class PassageIndex:
    """Inverted index of passages; ``seeds[i]`` are the places of the n-grams of passage i to look for."""

    def __init__(self, passages: list[np.ndarray], seeds: list[np.ndarray], least: float):
        self.passages, self.least = passages, least
        codes = [shingles(p, GRAM)[s] for p, s in zip(passages, seeds)]
        owner = np.repeat(np.arange(len(seeds)), [len(s) for s in seeds])
        place, code = np.concatenate([np.zeros(0, np.int64), *seeds]), np.concatenate([np.zeros(0, np.uint64), *codes])
        order = np.argsort(code, kind="stable")
        self.code, self.owner, self.place = code[order], owner[order], place[order].astype(np.int64)
        self.known = np.zeros(1 << 20, bool)
        self.known[(code >> np.uint64(44)).astype(np.int64)] = True
        self.counts = [np.unique(p, return_counts=True) for p in passages]

    def find(self, words: Words) -> Iterator[tuple[int, int, Alignment, int]]:
        """(text, passage, alignment, first word of the text) for every copy, by text.

        A copy's score is at least ``least`` of what the whole passage would score.
        The words of a copy count for no further copy of the same passage.
        """
        if len(words.codes) < GRAM or not len(self.code):
            return
        grams = shingles(words.codes, GRAM)
        at = np.flatnonzero(self.known[(grams >> np.uint64(44)).astype(np.int64)])
        low, high = (np.searchsorted(self.code, grams[at], side) for side in ("left", "right"))
        many = high - low
        entry = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
        at = np.repeat(at, many)
        text = np.searchsorted(words.bounds, at, side="right") - 1
        owner, shift = self.owner[entry], at - self.place[entry]
        order = np.lexsort((shift, owner, text))
        last, again = (-1, -1, 0), False
        for t, p, s, place in zip(*(x[order].tolist() for x in (text, owner, shift, at))):
            first, passage = int(words.bounds[t]), self.passages[p]
            if (t, p) != last[:2]:
                own = words.codes[first : words.bounds[t + 1]]
            elif not own[place - first] or s - last[2] <= BAND // 2 and not again:
                continue  # part of a copy, or covered by the band around the earlier shift
            last, again = (t, p, s), False
            near = own[max(0, s - first - BAND) : max(0, s - first + len(passage) + BAND)]
            need = self.least * MATCH * len(passage)
            if MATCH * self._common(near, p) < need:
                continue
            result = align(passage, own, s - first)
            if result.score >= need and own[result.begin : result.end].all():
                if own.base is not None:  # still a view of the words of all texts
                    own = own.copy()
                again = True
                own[result.begin : result.end] = 0  # no word
                yield t, p, result, first

    def _common(self, near: np.ndarray, passage: int) -> int:
        """Words that the two have in common, with repeats: no alignment matches more."""
        codes, counts = self.counts[passage]
        place = np.searchsorted(codes, near)
        place[place == len(codes)] = 0
        return int(np.minimum(np.bincount(place[codes[place] == near], minlength=len(codes)), counts).sum())


class ExactIndex:
    """Finds passages of a few words where all their words follow each other."""

    def __init__(self, passages: list[np.ndarray]):
        self.passages, self.by_size = passages, {}
        sizes = np.array([len(p) for p in passages])
        for size in np.unique(sizes).tolist():
            owner = np.flatnonzero(sizes == size)
            code = np.concatenate([shingles(passages[i], size) for i in owner])
            order = np.argsort(code, kind="stable")
            self.by_size[size] = code[order], owner[order]

    def find(self, words: Words) -> Iterator[tuple[int, int, Alignment, int]]:
        """Like ``PassageIndex.find``; copies of a passage do not overlap."""
        for size, (code, owner) in self.by_size.items():
            if len(words.codes) < size:
                continue
            grams = shingles(words.codes, size)
            at = np.flatnonzero(code[np.minimum(np.searchsorted(code, grams), len(code) - 1)] == grams)
            text = np.searchsorted(words.bounds, at, side="right") - 1
            inside = at + size <= words.bounds[text + 1]
            at, text = at[inside], text[inside]
            low, high = (np.searchsorted(code, grams[at], side) for side in ("left", "right"))
            ends: dict[int, int] = {}
            for t, place, a, b in zip(text.tolist(), at.tolist(), low.tolist(), high.tolist()):
                first = int(words.bounds[t])
                for p in owner[a:b].tolist():
                    if ends.get(p, 0) <= place:
                        ends[p] = place + size
                        yield t, p, Alignment(MATCH * size, size, place - first, place - first + size), first


def character_span(words: Words, text: int, begin: int, end: int) -> tuple[int, int]:
    """Code points of a text that words ``begin`` to ``end`` (exclusive, counted over the batch) take."""
    start = words.offsets[text]
    head = np.count_nonzero((words.data[start : words.starts[begin]] & 0xC0) != 0x80)
    return int(head), int(head + np.count_nonzero((words.data[words.starts[begin] : words.ends[end - 1]] & 0xC0) != 0x80))
