"""PII deobfuscation with offset mapping back to the original text."""

import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Callable

# Cyrillic, Greek and punctuation homoglyphs, mapped to their ASCII equivalents.
_HOMOGLYPHS = {
    **dict(zip("АВЕКМНОРСТХЅІЈаеорсухѕіј", "ABEKMHOPCTXSIJaeopcyxsij")),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧαινορ", "ABEZHIKMNOPTYXaivop")),
    **dict.fromkeys("‐‑‒–—−", "-"),
    **dict.fromkeys("。｡", "."),
}
# The digits 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_WORD_TO_DIGIT = {"oh": "0"} | {
    word: str(digit)
    for words in _DIGIT_NAMES
    for digit, word in enumerate(words.split())
}
# Common top-level domains, and words after which "at example.com" is not an email address.
_TLD_PATTERN = "biz|co|com|de|edu|es|eu|fr|gov|info|io|net|org|uk"
_WEBSITE_CONTEXT_WORDS = (
    "available found here hosted it look looked looking me more online us".split()
)

_NON_LATIN_PATTERN = "[^\x01-\x7f\xc0-\u024f]"
_INVISIBLE_CHARS_PATTERN = "[\xad\u200b-\u200f\u2060\ufeff]+"
_DIGIT_NAME_PATTERN = f"(?:{'|'.join(_WORD_TO_DIGIT)})"
# Match standalone digit words only in English, since others, like "un", are common words.
_SPELLED_DIGITS_PATTERN = rf"\b(?:{_DIGIT_NAME_PATTERN}(?:[ -]{_DIGIT_NAME_PATTERN})+|{_DIGIT_NAMES[0].replace(' ', '|')})\b"
_OBFUSCATED_AT_PATTERN = (
    r"(?: ?[\[({<] ?(?:at|@) ?[\])}>] ?|_at_|-at-| @ |&#0?64;|&commat;|%40)"
)
_OBFUSCATED_DOT_PATTERN = (
    r"(?: ?[\[({<] ?(?:dot|\.) ?[\])}>] ?|_dot_|-dot-| (?:dot|punkt|punto|\.) |&#0?46;)"
)
_HOST_PATTERN = (
    rf"(?:[a-z0-9-]+(?:\.|{_OBFUSCATED_DOT_PATTERN})){{1,8}}"
    rf"(?:{_TLD_PATTERN}|(?<=[ \])}}])(?<! \. )[a-z]{{2,}})(?![\w@/-]|\.\w)"
)
_BARE_AT_PATTERN = (
    " at "
    + "".join(rf"(?<!\b{word} at )" for word in _WEBSITE_CONTEXT_WORDS)
    + r"(?!www\b)"
)

# RE2 prefilter that matches any text containing a personal identifier, obfuscated or not.
PII_CANDIDATE_PATTERN = rf"(?i)[0-9@]|{_NON_LATIN_PATTERN}|{_SPELLED_DIGITS_PATTERN}|{_OBFUSCATED_AT_PATTERN}|{_OBFUSCATED_DOT_PATTERN}|\.(?:{_TLD_PATTERN})\b"


class DeobfuscatedText:
    """Deobfuscated text whose spans can be mapped back to code point offsets in the original."""

    def __init__(self, original: str):
        self.text = original
        # One list per rewrite pass, with (new_start, new_end, old_start, old_end) per replacement.
        self._edits: list[list[tuple[int, int, int, int]]] = []
        non_latin_chars = set(re.findall(_NON_LATIN_PATTERN, original))
        if non_latin_chars:
            self.text = original.translate(
                {ord(c): _normalize_homoglyph(c) for c in non_latin_chars}
            )
            self._rewrite(_INVISIBLE_CHARS_PATTERN, lambda _: "")
        self._rewrite(_SPELLED_DIGITS_PATTERN, _words_to_digits)
        self._rewrite(r"\bplus ?(?=[0-9])", lambda _: "+")
        self._rewrite(
            f"{_BARE_AT_PATTERN}(?={_HOST_PATTERN})|{_OBFUSCATED_AT_PATTERN}",
            lambda _: "@",
        )
        self._rewrite(_OBFUSCATED_DOT_PATTERN, lambda _: ".")

    def original_span(self, start: int, end: int) -> tuple[int, int]:
        """Return the smallest span of the original text that produced ``text[start:end]``."""
        for edits in reversed(self._edits):
            if index := bisect_right(edits, start, key=lambda edit: edit[0]):
                _, new_end, old_start, old_end = edits[index - 1]
                start = old_start if start < new_end else old_end + start - new_end
            if index := bisect_left(edits, end, key=lambda edit: edit[0]):
                _, new_end, _, old_end = edits[index - 1]
                end = old_end + max(0, end - new_end)
        return start, end

    def _rewrite(self, pattern: str, replace_fn: Callable[[str], str]) -> None:
        edits = []

        def replace_match(match: re.Match) -> str:
            replacement = replace_fn(match[0])
            start = match.start() + (edits[-1][1] - edits[-1][3] if edits else 0)
            edits.append((start, start + len(replacement), *match.span()))
            return replacement

        self.text = re.sub(
            pattern, replace_match, self.text, flags=re.ASCII | re.IGNORECASE
        )
        self._edits.append(edits)


def _normalize_homoglyph(character: str) -> str:
    """Return the single-character ASCII equivalent, or ``character`` if there is none."""
    if character.isdecimal():
        return str(int(character))
    normalized = _HOMOGLYPHS.get(character) or unicodedata.normalize("NFKC", character)
    return normalized if len(normalized) == 1 and normalized.isascii() else character


def _words_to_digits(names: str) -> str:
    return "".join(_WORD_TO_DIGIT[word] for word in re.split("[ -]", names.lower()))
