"""Lexicon term matching, with each hit classified as direct, reported, quoted or cited."""

import re
import sys
import unicodedata
from collections.abc import Iterator, Mapping
from enum import IntEnum
from functools import cache, lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from linemill.llm.fuzzy_lexicon import FuzzyLexicon
from linemill.llm.workers import iter_chunks

HIT_TYPE = "struct<start: long, end: long, word: string, term: string, edits: int, context: int>"

# Leetspeak substitutions. Digits are always replaced, symbols only between two letters.
_LEET_DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t"}
_LEET_SYMBOLS = {"@": "a", "$": "s", "*": "?"}

# Reported-speech markers and second-person words in English, German, French and Spanish.
_REPORTING_WORDS = frozenset(
    "said says called calls calling wrote writes quoted quotes word term slur insult "
    "sagte nannte schrieb zitiert wort dit traité écrit mot dijo llamó escribió palabra".split()
)
_SECOND_PERSON_WORDS = frozenset(
    "you your yourself du dich dein tu toi vous tú usted eres".split()
)

_WINDOW_WORDS = 6
_WINDOW_CHARACTERS = 160
_OPENING_QUOTE_PATTERN = re.compile(r'(?<![^\s(:])["“„«»][^"“”„«»\n]*\Z')
_CLOSING_QUOTE_PATTERN = re.compile(r'[^"“”„«»\n]*["“”«»]')

_SPACE = ord(" ")
_SYMBOL_FLAG = 1 << 31
_CHUNK_BYTES = 1 << 20


class Context(IntEnum):
    """How a term is used in its context window. ``CITED`` is both reported and quoted."""

    DIRECT = 0
    REPORTED = 1
    QUOTED = 2
    CITED = 3


class Hit(NamedTuple):
    """A normalised word within the allowed edit distance of a term. Offsets are in code points."""

    start: int
    end: int
    word: str
    term: str
    edits: int
    context: Context


def split_normalised_words(text: str) -> list[str]:
    """Split a text into lower-case words, replacing leetspeak characters such as 0 with letters."""
    return _decode_code_points(_normalise_code_points(text)).split()


def find_hits(texts: pa.Array, max_edits: Mapping[str, int]) -> Iterator[list[Hit]]:
    """Yield each text's hits. ``max_edits`` maps each term to its maximum edit distance."""
    lexicon = _get_cached_lexicon(frozenset(max_edits.items()))
    for chunk in iter_chunks(texts, _CHUNK_BYTES):
        strings = chunk.to_pylist()
        joined = "\n".join(strings)
        text_starts = np.cumsum([0, *(len(text) + 1 for text in strings)])
        code_points = _normalise_code_points(joined)
        boundaries = np.flatnonzero(
            np.diff(code_points != _SPACE, prepend=False, append=False)
        )
        starts, ends = boundaries[::2], boundaries[1::2]
        hits = [[] for _ in range(len(chunk))]
        for word_index, term, edits in lexicon.match(code_points, starts, ends):
            start = int(starts[word_index])
            end = int(ends[word_index])
            if not joined[start:end].isdigit():
                text_index = np.searchsorted(text_starts, start, "right") - 1
                offset = int(text_starts[text_index])
                word = _decode_code_points(code_points[start:end])
                context = _classify_context(joined, start, end)
                hits[text_index].append(
                    Hit(start - offset, end - offset, word, term, edits, context)
                )
        yield from hits


def _classify_context(text: str, start: int, end: int) -> Context:
    """Classify a hit from its context window, limited to the same line.

    Outside quotes, a second-person word takes precedence over a reporting word.
    """
    before = text[max(0, start - _WINDOW_CHARACTERS) : start].rpartition("\n")[2]
    after = text[end : end + _WINDOW_CHARACTERS].partition("\n")[0]
    window_words = re.findall(r"\w+", before.lower())[-_WINDOW_WORDS:]
    window_words += re.findall(r"\w+", after.lower())[:_WINDOW_WORDS]
    is_reported = not _REPORTING_WORDS.isdisjoint(window_words)
    if before.startswith(">") or (
        _OPENING_QUOTE_PATTERN.search(before) and _CLOSING_QUOTE_PATTERN.match(after)
    ):
        return Context.CITED if is_reported else Context.QUOTED
    return (
        Context.REPORTED
        if is_reported and _SECOND_PERSON_WORDS.isdisjoint(window_words)
        else Context.DIRECT
    )


def _normalise_code_points(text: str) -> np.ndarray:
    """Map each code point of the text to either a normalised word character or a space."""
    code_points = _build_normalisation_table()[
        np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
    ]
    symbol_indices = np.flatnonzero(code_points >= _SYMBOL_FLAG)
    replacements = code_points[symbol_indices] - _SYMBOL_FLAG
    code_points[symbol_indices] = _SPACE
    is_in_word = (code_points[symbol_indices - 1] != _SPACE) & (
        code_points[symbol_indices + 1] != _SPACE
    )
    code_points[symbol_indices[is_in_word]] = replacements[is_in_word]
    return code_points[1:-1]


def _decode_code_points(code_points: np.ndarray) -> str:
    return code_points.tobytes().decode("utf-32-le")


@cache
def _build_normalisation_table() -> np.ndarray:
    table = np.full(sys.maxunicode + 1, _SPACE, "<u4")
    for character in filter(str.isprintable, map(chr, range(len(table)))):
        if unicodedata.category(character)[0] in "LMN":
            normalised = unicodedata.normalize("NFKC", character)
            letter = (normalised if len(normalised) == 1 else character).lower()[0]
            table[ord(character)] = ord(_LEET_DIGITS.get(letter, letter))
    for symbol, letter in _LEET_SYMBOLS.items():
        table[ord(symbol)] = _SYMBOL_FLAG + ord(letter)
    return table


@lru_cache(maxsize=1)
def _get_cached_lexicon(max_edits: frozenset[tuple[str, int]]) -> FuzzyLexicon:
    """Cache the automaton per worker, so that later tasks reuse the states already built."""
    return FuzzyLexicon(dict(max_edits))
