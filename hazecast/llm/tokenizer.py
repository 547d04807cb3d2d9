"""A common interface for byte-pair encoding (BPE) tokenizers, with support for chunked encoding.

Splitting a text changes the tokens near the boundary, so chunks overlap. Two chunks can be merged
if their token IDs, offsets and word starts match across a window at least ``GUARD_MARGIN``
characters from both boundaries. The result equals the encoding of the full text, for two reasons:

- Normalisers and pre-tokenizer patterns scan left to right with a lookahead shorter than
  ``GUARD_MARGIN``, so both chunks find the correct word boundaries in the window and in the text
  they contribute beyond it.
- Within a word, a token sequence is the BPE encoding if and only if each adjacent pair is the
  encoding of its own text (Berglund and van der Merwe, 2023). Since the chunks share a token,
  every adjacent pair in the merged sequence comes from one of them.
"""

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import SparkSession

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
CHUNK_CHARS = 16_384
OVERLAP_CHARS = 512
GUARD_MARGIN = 64

# Pre-tokenization pattern that byte-level tokenizers use to split text into words.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"(?>'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)
# Matches all but Latin, Greek, Cyrillic, punctuation, kana, Han and Hangul of old Unicode versions.
_UNCOMMON_CHAR_PATTERN = (
    "[^\x00-\u04ff\u2000-\u205f\u3000-\u30ff\u4e00-\u9fa5\uac00-\ud7a3]"
)
_LONG_RUN_THRESHOLD = 1024


@dataclass(frozen=True)
class Chunk:
    """Tokens for the character range from ``start`` to ``end`` of a text."""

    start: int
    end: int
    ids: np.ndarray
    offsets: np.ndarray
    starts_word: np.ndarray

    def seam(self, boundary: int) -> tuple[int, bytes]:
        """Return the first token index and serialized tokens of the window before ``boundary``.

        If the window has no tokens, the bytes are empty and cannot confirm that two chunks align.
        """
        token_start, token_end = np.searchsorted(
            self.offsets, [boundary - 3 * GUARD_MARGIN, boundary - GUARD_MARGIN]
        )
        columns = self.ids, self.offsets - boundary, self.starts_word
        return (
            int(token_start),
            np.array(
                [column[token_start:token_end] for column in columns], "<i4"
            ).tobytes(),
        )


class Tokenizer:
    """Wraps a ``tokenizers`` file (``.json``) or ``sentencepiece`` model (``.model``) for executors.

    Token IDs match the underlying library's, without added special tokens, truncation or padding.
    The file is read on the driver, by default from the ``TOKENIZER_DIR`` directory.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        path = str(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
        if path.endswith(".model"):
            backend, tiktoken_state = (
                sentencepiece.SentencePieceProcessor(model_file=path),
                (None,) * 3,
            )
            self._specials = []
        else:
            backend = tokenizers.Tokenizer.from_file(path)
            backend.no_truncation()
            backend.no_padding()
            self._specials = [
                t.content for t in backend.get_added_tokens_decoder().values()
            ]
            if not isinstance(backend.model, tokenizers.models.BPE):
                raise ValueError(f"{path} is not a byte-pair tokenizer")
            tiktoken_state = _build_tiktoken_encoding(backend)
        # Broadcast separately so that workers load each tokenizer lazily, on first use.
        self._library, self._twin = map(
            spark.sparkContext.broadcast, (backend, tiktoken_state)
        )

    def ids(
        self, text: str, chunk_chars: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS
    ) -> np.ndarray:
        """Return the token IDs of the full text, encoding long texts in chunks of ``chunk_chars``."""
        if len(text) <= chunk_chars + overlap and self._suits_twin(text):
            return self._twin.value[0].encode_to_numpy(text, disallowed_special=())
        return np.concatenate(list(self._splice(text, chunk_chars, overlap)))

    def chunk(self, text: str, start: int, end: int) -> Chunk:
        """Encode ``text[start:end]`` independently. Offsets point to each token's first character."""
        tiktoken_encoding, char_counts, starts_mid_char = self._twin.value
        chunk_text = text[start:end]
        if self._suits_twin(chunk_text):
            ids = tiktoken_encoding.encode_to_numpy(chunk_text, disallowed_special=())
            offsets = (
                np.cumsum(char_counts[ids]) - char_counts[ids] - starts_mid_char[ids]
            )
            word_ids = np.zeros(len(ids))
        elif isinstance(backend := self._library.value, tokenizers.Tokenizer):
            encoded = backend.encode(chunk_text, add_special_tokens=False)
            ids = encoded.ids
            offsets = [offset for offset, _ in encoded.offsets]
            word_ids = encoded.word_ids
        else:
            encoded = backend.encode(chunk_text, return_type="offset_mapping")
            ids = encoded["ids"]
            offsets = [offset for offset, _ in encoded["offsets"]]
            word_ids = np.zeros(len(ids))
        offsets = np.maximum.accumulate(np.asarray(offsets, np.int64)) + start
        return Chunk(
            start,
            end,
            np.asarray(ids, np.uint32),
            offsets,
            np.diff(word_ids, prepend=0) > 0,
        )

    def _splice(
        self, text: str, chunk_chars: int, overlap: int
    ) -> Iterator[np.ndarray]:
        left = self.chunk(text, 0, chunk_chars + overlap)
        token_start = 0
        current_overlap = overlap
        while left.end < len(text):
            right = self.chunk(text, left.end - current_overlap, left.end + chunk_chars)
            (token_end, left_tail), (next_start, right_head) = left.seam(
                left.end
            ), right.seam(left.end)
            if left_tail and left_tail == right_head:
                yield left.ids[token_start:token_end]
                left = right
                token_start = next_start
                current_overlap = overlap
            else:
                current_overlap *= 4
                left = self.chunk(text, left.start, left.end + current_overlap)
        yield left.ids[token_start:]

    def _suits_twin(self, text: str) -> bool:
        """Return whether the ``tiktoken`` fast path can encode ``text``.

        Special tokens, characters with an ambiguous Unicode category and very long runs require
        the original tokenizer.
        """
        if self._twin.value[0] is None or re.search(_UNCOMMON_CHAR_PATTERN, text):
            return False
        segments = (
            text[end - _LONG_RUN_THRESHOLD : end]
            for end in range(_LONG_RUN_THRESHOLD, len(text), _LONG_RUN_THRESHOLD)
        )
        has_long_run = any(
            " " not in segment or segment.isspace() for segment in segments
        )
        return not has_long_run and not any(token in text for token in self._specials)


def _build_tiktoken_encoding(tokenizer: tokenizers.Tokenizer) -> tuple:
    """Convert a plain byte-level BPE tokenizer to ``tiktoken``, which is four times as fast.

    Returns the encoding and two arrays indexed by token ID: the number of characters that start in
    the token, and whether the token starts mid-character. All three are None if the tokenizer is
    unsupported. Merging by rank is equivalent to applying the merge rules if IDs increase in rule
    order and every token encodes to itself; both conditions are checked here.
    """
    config = json.loads(tokenizer.to_str())
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    pre_tokenizer_settings = [
        pre_tokenizer.get(key) for key in ("type", "add_prefix_space", "use_regex")
    ]
    is_plain_bpe = not config["normalizer"] and not any(
        map(model.get, unsupported_options)
    )
    if not is_plain_bpe or pre_tokenizer_settings != ["ByteLevel", False, True]:
        return None, None, None

    alphabet = sorted(tokenizers.pre_tokenizers.ByteLevel.alphabet())
    remapped_chars = (char for char in alphabet if ord(char) > 255)
    char_to_byte = {
        chr(b) if chr(b) in alphabet else next(remapped_chars): b for b in range(256)
    }
    vocabulary = model["vocab"]
    merged_tokens = ["".join(pair) for pair in model["merges"]]
    if (
        not vocabulary.keys() >= char_to_byte.keys()
        or any(
            vocabulary[a] >= vocabulary[b]
            for a, b in zip(merged_tokens, merged_tokens[1:])
        )
        or any(len(tokenizer.model.tokenize(token)) > 1 for token in merged_tokens)
    ):
        return None, None, None

    ranks = {
        bytes(map(char_to_byte.get, token)): vocabulary[token]
        for token in [*char_to_byte, *merged_tokens]
    }
    char_counts, starts_mid_char = np.zeros((2, max(ranks.values()) + 1), np.int16)
    continuation_bytes = bytes(range(0x80, 0xC0))
    for token, rank in ranks.items():
        char_counts[rank] = len(token.translate(None, continuation_bytes))
        starts_mid_char[rank] = token[0] in continuation_bytes
    tiktoken_encoding = tiktoken.Encoding(
        "twin",
        pat_str=_BYTE_LEVEL_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    return tiktoken_encoding, char_counts, starts_mid_char
