"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

Each text is scanned as is, and again after ``disguises`` has normalized homoglyphs, spelled-out
digits and "at" or "dot" forms. New matches from the second scan are mapped back to offsets in the
original text.
"""

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from hazecast.llm.corpus import sanitize_text
from hazecast.llm.disguises import PII_CANDIDATE_PATTERN, DeobfuscatedText

PII_KINDS = ("email", "ip", "card", "phone")

_SPANS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, disguised: boolean>>"
)
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "disguised": "bool",
        }
    )
)

# In the first two patterns, the second alternative consumes a non-matching run in one step. No
# match can start inside it, and retrying at each character would take quadratic time.
_EMAIL_PATTERN = (
    r"([A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+"
)
_IP_PATTERN = r"([0-9]+(?:\.[0-9]+){3})|[0-9]+"
_CARD_PATTERN = r"([0-9](?:[ -]?[0-9])+)"
_PHONE_PATTERN = r"(\+[0-9][ ().0-9-]+[0-9])"

_Span = tuple[str, int, int]


def personal_data_spans(text: Column | str) -> Column:
    """Return a text's PII spans as structs of ``kind``, ``start``, ``end`` and ``disguised``.

    Offsets are in code points of the original text, and ``end`` is exclusive. Spans are sorted by
    kind, in ``PII_KINDS`` order, then by position. Unobfuscated spans are each kind's leftmost
    non-overlapping matches that pass validation: four octets up to 255 (IP), 16 to 19 digits that
    pass the Luhn check (card), or a plus sign and 8 to 15 digits (phone). An obfuscated span may
    extend an unobfuscated one. A null or empty text has no spans.
    """
    return F.arrow_udf(_find_spans_batch, _SPANS_SCHEMA)(sanitize_text(text))


def redacted(text: Column | str) -> Column:
    """Replace each PII span with a placeholder for its kind, such as ``<EMAIL>``.

    Overlapping spans are merged into one placeholder, named after the first. Nulls are preserved.
    """
    return F.arrow_udf(_redact_texts, "string")(F.make_valid_utf8(text))


def _find_spans_batch(texts: pa.Array) -> pa.Array:
    candidate_mask = pc.match_substring_regex(texts, PII_CANDIDATE_PATTERN).to_pylist()
    spans = [
        _find_spans(text.as_py()) if is_candidate else []
        for text, is_candidate in zip(texts, candidate_mask)
    ]
    return pa.array(spans, _SPANS_ARROW_TYPE)


def _redact_texts(texts: pa.Array) -> pa.Array:
    candidate_mask = pc.match_substring_regex(texts, PII_CANDIDATE_PATTERN).fill_null(
        False
    )
    redacted_texts = pa.array(
        (_redact(text.as_py()) for text in texts.filter(candidate_mask)), texts.type
    )
    return pc.replace_with_mask(texts, candidate_mask, redacted_texts)


def _redact(text: str) -> str:
    parts, position = [], 0
    for kind, start, end, _ in sorted(_find_spans(text), key=lambda span: span[1]):
        if start >= position:
            parts += [text[position:start], f"<{kind.upper()}>"]
        position = max(position, end)
    return "".join([*parts, text[position:]])


def _find_spans(text: str) -> list[tuple[str, int, int, bool]]:
    is_obfuscated = dict.fromkeys(_find_identifiers(text), False)
    deobfuscated = DeobfuscatedText(text)
    if deobfuscated.text != text:
        for kind, start, end in _find_identifiers(deobfuscated.text):
            is_obfuscated.setdefault(
                (kind, *deobfuscated.original_span(start, end)), True
            )
    sorted_spans = sorted(
        is_obfuscated, key=lambda span: (PII_KINDS.index(span[0]), span)
    )
    return [(*span, is_obfuscated[span]) for span in sorted_spans]


def _find_identifiers(text: str) -> Iterator[_Span]:
    if "@" in text:
        yield from _find_valid_matches("email", _EMAIL_PATTERN, bool, text)
    if re.search("[0-9]", text):
        yield from _find_valid_matches("ip", _IP_PATTERN, _is_valid_ipv4, text)
        yield from _find_valid_matches(
            "card", _CARD_PATTERN, _is_valid_card_number, text
        )
        yield from _find_valid_matches(
            "phone", _PHONE_PATTERN, _is_valid_phone_number, text
        )


def _find_valid_matches(
    kind: str, pattern: str, is_valid: Callable, text: str
) -> Iterator[_Span]:
    return (
        (kind, *m.span()) for m in re.finditer(pattern, text) if m[1] and is_valid(m[1])
    )


def _is_valid_ipv4(found: str) -> bool:
    octets = (octet.lstrip("0") for octet in found.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_valid_card_number(found: str) -> bool:
    digits = re.sub("[ -]", "", found)
    if not 16 <= len(digits) <= 19:
        return False
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def _is_valid_phone_number(found: str) -> bool:
    return 8 <= sum(map(str.isdigit, found)) <= 15
