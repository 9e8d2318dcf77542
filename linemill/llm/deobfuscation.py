"""Transducers that deobfuscate identifiers and map each character back to its source offsets."""

import re
import sys
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

# Cyrillic, Greek and punctuation homoglyphs, mapped to their ASCII equivalents.
_HOMOGLYPHS = {
    "АВЕКМНОРСТУХЅІЈ": "ABEKMHOPCTYXSIJ",
    "аеорсухѕіјһԁ": "aeopcyxsijhd",
    "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ": "ABEZHIKMNOPTYX",
    "αικνορυ": "aikvopu",
    "‐‑‒–−。": "-----.",
}

# The digits from 0 to 9 in English, German, French and Spanish.
_ENGLISH_DIGITS = "zero one two three four five six seven eight nine"
_DIGIT_NAMES = (
    _ENGLISH_DIGITS,
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_WORD_TO_DIGIT = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
_DIGIT_WORD_PATTERN = rf"(?:{'|'.join(_WORD_TO_DIGIT)})\b"

# Digit names such as "un" and "null" are also ordinary words, so only English ones match alone.
_SPELLED_DIGITS_PATTERN = rf"(?:{_DIGIT_WORD_PATTERN}(?:(?:, |[ .-]){_DIGIT_WORD_PATTERN})+|(?:{_ENGLISH_DIGITS.replace(' ', '|')})\b)"

# Common top-level domains. A plain " at " is treated as obfuscation only before one of these.
_TLD_PATTERN = (
    "com|org|net|edu|gov|info|biz|io|co|eu|uk|us|ca|au|de|fr|es|it|nl|ch|ru|cn|jp|br"
)

_DOMAIN_LABEL_PATTERN = "[a-z0-9-]{1,63}"
_OBFUSCATED_AT_PATTERN = (
    r" ?[\[({<] ?(?:at|ät|arobase|arroba|@) ?[\])}>] ?|_at_| (?:arobase|arroba) "
)
_OBFUSCATED_DOT_PATTERN = (
    r" ?[\[({<] ?(?:dot|punkt|point|punto|\.) ?[\])}>] ?|_dot_"
    r"| (?:dot|punkt|punto|point(?= (?:com|org|net|fr)\b)) "
)

# Require an uppercase AT, an @ or an obfuscated dot to avoid matching "look at example.com".
_SPACED_AT_PATTERN = (
    rf" at (?=(?:{_DOMAIN_LABEL_PATTERN}\.){{0,8}}(?:{_DOMAIN_LABEL_PATTERN}(?:{_OBFUSCATED_DOT_PATTERN})){{1,8}}(?:{_TLD_PATTERN})\b)"
    rf"| (?-i:AT|@) (?=(?:{_DOMAIN_LABEL_PATTERN}(?:\.|{_OBFUSCATED_DOT_PATTERN})){{1,8}}(?:{_TLD_PATTERN})\b)"
)


class Edit(NamedTuple):
    """A span of rewritten text and the source span it replaces."""

    start: int
    end: int
    source_start: int
    source_end: int


@dataclass(frozen=True)
class Rewritten:
    """Rewritten text with the edit history of each rewrite pass."""

    text: str
    history: tuple[list[Edit], ...] = ()

    def rewrite(
        self, pattern: re.Pattern, replacement: Callable[[re.Match], str]
    ) -> "Rewritten":
        """Replace every match and record the edits."""
        edits: list[Edit] = []

        def replace_and_record(match: re.Match) -> str:
            new_text = replacement(match)
            start = match.start() + (
                edits[-1].end - edits[-1].source_end if edits else 0
            )
            edits.append(Edit(start, start + len(new_text), *match.span()))
            return new_text

        text = pattern.sub(replace_and_record, self.text)
        return Rewritten(text, (*self.history, edits)) if edits else self

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span back to its offsets in the original text."""
        for edits in reversed(self.history):
            start = _get_source_span(edits, start)[0]
            end = _get_source_span(edits, end - 1)[1]
        return start, end


def deobfuscate(text: str) -> Rewritten:
    """Normalize homoglyphs, then spelled-out "at" and "dot", then spelled-out digits to ASCII."""
    rewritten = Rewritten(text)
    for pattern, replacement in _build_transducers():
        rewritten = rewritten.rewrite(pattern, replacement)
    return rewritten


def _get_source_span(edits: list[Edit], offset: int) -> tuple[int, int]:
    """Return the source span that produced the character at ``offset``."""
    num_preceding = bisect_right(edits, offset, key=lambda edit: edit.start)
    if not num_preceding:
        return offset, offset + 1
    edit = edits[num_preceding - 1]
    if offset < edit.end:
        return edit.source_start, edit.source_end
    offset += edit.source_end - edit.end
    return offset, offset + 1


@cache
def _build_transducers() -> list[tuple[re.Pattern, Callable[[re.Match], str]]]:
    ascii_map = _build_ascii_map()
    rewrite_rules = {
        f"{_OBFUSCATED_AT_PATTERN}|{_SPACED_AT_PATTERN}": lambda _: "@",
        _OBFUSCATED_DOT_PATTERN: lambda _: ".",
        rf"\b(?:plus|más) ?(?=[0-9]|{_SPELLED_DIGITS_PATTERN})": lambda _: "+",
        rf"\b(?=[a-z]){_SPELLED_DIGITS_PATTERN}": _convert_spelled_digits,
    }
    return [
        (
            _compile_char_class(ascii_map),
            lambda match: ascii_map.get(match[0], match[0]),
        ),
        *(
            (re.compile(pattern, re.IGNORECASE | re.ASCII), repl)
            for pattern, repl in rewrite_rules.items()
        ),
    ]


def _convert_spelled_digits(match: re.Match) -> str:
    """Convert spelled-out digits to numerals, dropping all separators except dots."""
    return "".join(
        _WORD_TO_DIGIT.get(token, token)
        for token in re.findall(r"\w+|\.", match[0].lower())
    )


def _compile_char_class(char_map: dict[str, str]) -> re.Pattern:
    """Match the mapped characters plus all above U+FFFF, which are slow to match individually."""
    bmp_chars = "".join(character for character in char_map if character <= "\uffff")
    return re.compile(f"[{bmp_chars}\U00010000-\U0010ffff]")


def _build_ascii_map() -> dict[str, str]:
    """Map styled letters, Unicode digits and homoglyphs to ASCII, and drop format characters."""
    ascii_map = {}
    for character in map(chr, range(128, sys.maxunicode + 1)):
        category = unicodedata.category(character)
        if category == "Cf":
            ascii_map[character] = ""
        elif category == "Nd":
            ascii_map[character] = str(unicodedata.decimal(character))
        elif category[0] != "C":
            normalized = unicodedata.normalize("NFKC", character)
            if len(normalized) == 1 and normalized.isascii():
                ascii_map[character] = normalized
    for homoglyphs, ascii_chars in _HOMOGLYPHS.items():
        ascii_map.update(zip(homoglyphs, ascii_chars, strict=True))
    return ascii_map
