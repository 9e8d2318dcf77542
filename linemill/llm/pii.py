"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

Detection runs twice: on the original text and on the text normalized by ``deobfuscation``. Spans
from the second pass are mapped back to offsets in the original text.
"""

import re
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.llm.deobfuscation import deobfuscate
from linemill.llm.documents import clean_text
from linemill.llm.workers import arrow_batch_udf, prepare_workers

_SPAN_TYPE = "struct<kind: string, start: long, end: long, disguised: boolean>"

_EMAIL_LOCAL_PART_PATTERN = re.compile(r"[A-Za-z0-9._%+-]*")
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The lookbehind does not affect matches. It avoids retrying at every position of a long digit run.
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """The location of a PII match as code point offsets, with ``end`` exclusive."""

    kind: str
    start: int
    end: int
    disguised: bool


def find_pii(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` detected by :func:`find_spans` for every row.

    A null or empty text has no spans. Runs in time linear in the text length, with no shuffle.
    """
    prepare_workers(docs.sparkSession)

    @arrow_batch_udf(f"array<{_SPAN_TYPE}>")
    def detect_spans(texts: pa.Array) -> Iterator[list[Span]]:
        return (find_spans(text.as_py()) for text in texts)

    return docs.select("doc_id", detect_spans(clean_text()).alias("spans"))


def redact_pii(docs: DataFrame) -> DataFrame:
    """Replace each PII match in ``text`` with a placeholder for its kind, such as ``<EMAIL>``.

    Overlapping spans are merged into one placeholder, using the kind of the span that starts
    first. Nulls are preserved.
    """
    prepare_workers(docs.sparkSession)

    @arrow_batch_udf("string")
    def redact(texts: pa.Array) -> Iterator[str]:
        return (_redact_text(text.as_py()) for text in texts)

    return docs.withColumn("text", F.when(F.isnotnull("text"), redact(clean_text())))


def find_spans(text: str) -> list[Span]:
    """Return the PII spans in ``text``, sorted by kind in ``PII_KINDS`` order, then by start.

    Each detector finds leftmost non-overlapping matches. A match that fails validation (IP: octets
    up to 255; card: 16 to 19 digits passing the Luhn check; phone: 8 to 15 digits) is discarded,
    and its substrings are not retried. Deobfuscation can only add spans.
    """
    normalized = deobfuscate(text)
    spans = []
    for kind, detect in _DETECTORS.items():
        raw_spans = set(detect(text))
        mapped_spans = (
            {normalized.source_span(*span) for span in detect(normalized.text)}
            if normalized.history
            else ()
        )
        spans += (
            Span(kind, *span, span not in raw_spans)
            for span in sorted({*raw_spans, *mapped_spans})
        )
    return spans


def _redact_text(text: str) -> str:
    parts, cursor = [], 0
    for span in sorted(find_spans(text), key=lambda span: span.start):
        if span.start >= cursor:
            parts += (text[cursor : span.start], f"<{span.kind.upper()}>")
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans in linear time by matching the domain, then the local part backwards."""
    search_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        local_part = _EMAIL_LOCAL_PART_PATTERN.match(
            text[search_start : domain.start()][::-1]
        )[0]
        search_start = domain.end() if local_part else domain.start()
        if local_part:
            yield domain.start() - len(local_part), domain.end()


def _find_valid_matches(
    pattern: re.Pattern, is_valid: Callable[[str], bool], text: str
) -> Iterator[tuple[int, int]]:
    return (match.span() for match in pattern.finditer(text) if is_valid(match[0]))


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0").zfill(3) for octet in match.split("."))
    return all(len(octet) == 3 and octet <= "255" for octet in octets)


def _is_card(match: str) -> bool:
    digits = [int(digit) for digit in match if digit.isdigit()]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 16 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _is_phone(match: str) -> bool:
    return 8 <= sum(map(str.isdigit, match)) <= 15


_DETECTORS = {
    "email": _find_emails,
    "ip": partial(_find_valid_matches, _IP_PATTERN, _is_ip),
    "card": partial(_find_valid_matches, _CARD_PATTERN, _is_card),
    "phone": partial(_find_valid_matches, _PHONE_PATTERN, _is_phone),
}
PII_KINDS = tuple(_DETECTORS)
