"""Vectorised tokenisation of a batch of texts into arrays of word hashes and offsets.

A word is a case-insensitive sequence of letters, digits and combining marks. Chinese and Japanese are written
without spaces, so each of their characters is treated as a word.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import numpy as np

HASH_MULTIPLIER = 0x9E3779B97F4A7C15
UNSPACED_FROM, UNSPACED_TO = 0x3040, 0x9FFF
SENTENCE_TERMINATORS = ".!?\n。！？"


def _normalize_char(character: str) -> int:
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LMN" else 0
    )


# Lookup tables indexed by code point. Characters outside the Basic Multilingual Plane, such as emoji, are separators.
_NORMALIZED_CODE_POINTS = np.array(
    [_normalize_char(chr(code_point)) for code_point in range(2**16)], np.uint16
)
_ENDS_SENTENCE = np.isin(
    np.arange(2**16), [ord(character) for character in SENTENCE_TERMINATORS]
)


class Words:
    """A tokenised batch of texts with batch-wide word indices. ``firsts[i]`` is the index of text i's first word."""

    def __init__(self, texts: Sequence[str]):
        self._points = np.frombuffer(
            "\n".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
        )
        self._text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        chars = _NORMALIZED_CODE_POINTS.take(self._points, mode="clip")
        is_word_char = chars > 0
        is_joinable = is_word_char & ((chars < UNSPACED_FROM) | (chars > UNSPACED_TO))
        is_boundary = ~(is_joinable[1:] & is_joinable[:-1])
        self._starts = np.flatnonzero(is_boundary & is_word_char[1:]) + 1
        self._ends = np.flatnonzero(is_boundary & is_word_char[:-1]) + 1
        self.firsts = np.searchsorted(self._starts, self._text_starts)

        # Polynomial hash per word, rescaled to be independent of its offset. Separators are zero and add nothing.
        powers = np.cumprod(np.broadcast_to(np.uint64(HASH_MULTIPLIER), len(chars)))
        self._terms = chars * powers
        self._shifts = powers[len(chars) - 1 - self._starts] * np.uint64(
            pow(HASH_MULTIPLIER, -len(chars), 2**64)
        )
        self.hashes = _splitmix64_finalize(
            np.add.reduceat(self._terms, self._starts) * self._shifts
        )

    def stems(self, prefix_length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and prefix hashes of words with at least ``prefix_length`` characters.

        Prefix hashes are bitwise inverted to distinguish them from whole-word hashes.
        """
        word_indices = np.flatnonzero(self._ends - self._starts >= prefix_length)
        term_sums = sum(
            self._terms[self._starts[word_indices] + offset]
            for offset in range(prefix_length)
        )
        return word_indices, ~_splitmix64_finalize(
            term_sums * self._shifts[word_indices]
        )

    def of_text(self, text_index: int) -> np.ndarray:
        return self.hashes[self.firsts[text_index] : self.firsts[text_index + 1]]

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.firsts, word_indices, side="right") - 1

    def span(self, first_word: int, last_word: int) -> tuple[int, int]:
        """Return the zero-based offset and length of an inclusive word range within its text, in code points."""
        start = self._starts[first_word]
        return int(start - self._text_starts[self.text_of(first_word)]), int(
            self._ends[last_word] - start
        )

    def sentence_firsts(self) -> np.ndarray:
        """Return the index of each sentence's first word.

        A full stop immediately followed by a word, as in 3.14, does not end a sentence.
        """
        terminators = np.flatnonzero(_ENDS_SENTENCE.take(self._points, mode="clip"))
        next_word = np.searchsorted(self._starts, terminators)
        terminators = terminators[next_word < len(self._starts)]
        next_word = next_word[next_word < len(self._starts)]
        is_inside_word = (self._points[terminators] == ord(".")) & (
            self._starts[next_word] == terminators + 1
        )
        return np.unique(next_word[~is_inside_word])


def shingle_hashes(word_hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    """Hash each window of ``shingle_size`` consecutive words. The result is empty if there are too few words."""
    hashes = np.zeros(max(len(word_hashes) - shingle_size + 1, 0), np.uint64)
    for offset in range(shingle_size):
        hashes = (
            hashes * np.uint64(HASH_MULTIPLIER)
            + word_hashes[offset : offset + len(hashes)]
        )
    return hashes


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
