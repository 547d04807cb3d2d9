import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazecast.llm.fingerprints import fingerprint, fingerprint_similarity, parse_phrases
from hazecast.sources.small import create_small_dataframe
from tests.llm.helpers import documents, make_text

PARTS = [b"a", b"b", b"ab" * 40, b"a" * 99, bytes(range(256))]


def extract_phrases(text: bytes, shift: int = 0) -> set[tuple[int, int, int]]:
    """Return ``(hash, start, end)`` for every phrase at every parse level."""
    phrases = set()
    for _, hashes, lengths, _ in parse_phrases(
        np.frombuffer(text, np.uint8), np.zeros(len(text), int)
    ):
        assert lengths.sum() == len(text)
        ends = np.cumsum(lengths) - shift
        phrases |= set(zip(hashes.tolist(), (ends - lengths).tolist(), ends.tolist()))
    return phrases


@pytest.mark.parametrize("shift", [1, 2, 7, 1000])
def test_interior_phrases_are_shift_invariant(shift):
    passage = make_text(3000, 1).encode()
    shifted = extract_phrases(
        make_text(400, 2).encode()[:shift] + passage + b"tail", shift
    )
    original = extract_phrases(passage)
    assert {
        p for p in original if p[2] - p[1] < 50 and 1000 < p[1] < len(passage) - 1000
    } <= shifted
    assert len(original - shifted) < 60 < len(original) / 100


@settings(deadline=None)
@given(st.lists(st.sampled_from(PARTS), min_size=1))
def test_phrase_count_at_least_halves_per_level_until_single_root(parts):
    text = np.frombuffer(b"".join(parts), np.uint8)
    counts = [
        len(hashes) for _, hashes, _, _ in parse_phrases(text, np.zeros(len(text), int))
    ]
    assert counts[-1] == 1 and all(
        2 * after <= before for before, after in zip(counts, counts[1:])
    )


def exact_jaccard_similarity(*texts: str | None) -> float:
    """Return the Jaccard similarity of the full phrase sets that fingerprints sample from."""
    left, right = (
        {
            phrase_hash
            for phrase_hash, start, end in extract_phrases(text)
            if end - start >= min(12, len(text))
        }
        or {None}
        for text in ((text or "").encode() for text in texts)
    )
    return len(left & right) / len(left | right)


def test_fingerprint_similarity_approximates_jaccard(spark):
    first, second, third = (make_text(800, seed) for seed in range(3))
    cases = [
        (first, first, 1, 1),
        (None, "", 1, 1),
        (first, f"x{first}", 0.9, 1),
        (first + second, second + first, 0.9, 1),
        (first + second, third + first, 0.25, 0.4),
        (first, second, 0, 0.05),
        ("a", "aa", 0, 0),
        (first, None, 0, 0),
    ]
    estimate_col, exact_col = (
        fingerprint_similarity(fingerprint("a", n), fingerprint("b", n), n)
        for n in (64, 9999)
    )
    df = create_small_dataframe(
        spark, cases, "a string, b string, low double, high double"
    )
    for a, b, low, high, estimate, exact in df.select(
        "*", estimate_col, exact_col
    ).collect():
        assert low <= exact == exact_jaccard_similarity(a, b) <= high
        assert abs(estimate - exact) <= 3 * (exact * (1 - exact) / 64) ** 0.5


def test_fingerprint_is_deterministic_and_covers_full_text(spark):
    long_text = make_text(400_000, 4)
    texts = [
        None,
        "",
        "a",
        "é𝄞",
        long_text,
        long_text + "!",
        *(make_text(50, seed) for seed in range(9)),
    ]
    df = documents(spark, enumerate(texts * 2)).select("text", fingerprint("text"))
    pairs = {(text or "", signature) for text, signature in df.collect()}
    assert len(pairs) == len({signature for _, signature in pairs}) == len(texts) - 1
    assert documents(spark, []).select(fingerprint("text")).collect() == []
