"""Byte-level BPE vocabularies, and texts cut where none of their tokens reaches across."""

from __future__ import annotations

import json
import re

import tiktoken

# How the vocabulary's texts are split before merging: contractions, words, numbers, signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WIDE_GAP = re.compile(r"\s\s")
SAFE_CUT = re.compile(r"(?<=\S) (?=\S)|(?<=\S)(?=\n\S)")
REMEMBERED = 300_000  # words that a task keeps
LONGEST = 48  # characters of a word worth keeping


def token_bytes(vocabulary: dict) -> dict[bytes, int]:
    """The vocabulary with bytes in place of letters: visible characters stand for themselves, the rest for 256 and up."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    return {bytes(map(letters.__getitem__, token)): number for token, number in vocabulary.items()}


def words_of(text: str) -> list[str]:
    """Cut a text where no token reaches across.

    A part that begins with a line break is whole; every other part but the
    first has lost the blank before it.
    """
    if WIDE_GAP.search(text):
        return SAFE_CUT.split(text)
    return text.replace("\n", " \n").split(" ")


class WordMemory(dict):
    """What a subclass makes of each part of a text, with early parts remembered: many words return."""

    def make(self, part: str):
        raise NotImplementedError

    def __missing__(self, word: str):
        made = self.make(word if word[:1] == "\n" else " " + word)
        if len(self) < REMEMBERED and len(word) <= LONGEST:
            self[word] = made
        return made

    def parts(self, text: str) -> list:
        """``make`` of every part of the text, in order."""
        first, *rest = words_of(text)
        return [*([self.make(first)] if first else []), *map(self.__getitem__, rest)]


def byte_encoding(tokenizer_json: str) -> tiktoken.Encoding:
    """The encoding of a byte-level tokenizer file, given as its JSON text."""
    found = json.loads(tokenizer_json)
    special = {x["content"]: x["id"] for x in found["added_tokens"]}
    return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=token_bytes(found["model"]["vocab"]), special_tokens=special)
