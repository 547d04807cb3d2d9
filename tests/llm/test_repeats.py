import random
import re
from collections import Counter
from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazecast.llm import repeats
from hazecast.llm.collection_bwt import longest_repeats
from hazecast.llm.repeats import remove_repeats
from tests.llm.helpers import documents, sort_rows, make_text

STRINGS = st.lists(st.text("ab\0", min_size=1, max_size=12), min_size=1)


def brute_force(rows, min_length):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[i : i + min_length]
        for text in texts
        for i in range(len(text) - min_length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        repeat_mask = bytearray(len(text))
        for i in range(len(text) - min_length + 1):
            if counts[text[i : i + min_length]] > 1:
                repeat_mask[i : i + min_length] = b"x" * min_length
        deduplicated = bytes(
            byte for byte, is_repeat in zip(text, repeat_mask) if not is_repeat
        )
        yield doc_id, len(text), [
            match.span() for match in re.finditer(b"x+", repeat_mask)
        ], deduplicated


def assert_matches_brute_force(spark, rows, min_length, **options):
    result = remove_repeats(documents(spark, rows), min_length, **options).collect()
    actual = [
        (r.doc_id, r.n_bytes, list(map(tuple, r.spans)), bytes(r.kept)) for r in result
    ]
    assert sort_rows(actual) == sort_rows(brute_force(rows, min_length))


@settings(deadline=None, max_examples=40)
@given(st.lists(STRINGS, min_size=1, max_size=3))
def test_longest_repeats_match_brute_force_common_prefixes(
    tmp_path_factory, string_lists
):
    scratch_dir = tmp_path_factory.mktemp("rounds")
    string_lists = [
        sorted(map(str.encode, strings), key=len, reverse=True)
        for strings in string_lists
    ]
    for actual, strings in zip(
        list(longest_repeats(string_lists, 5, scratch_dir.as_uri())),
        string_lists,
        strict=True,
    ):
        suffixes = {(i, j): s[j:] for i, s in enumerate(strings) for j in range(len(s))}
        for position, suffix in suffixes.items():
            prefix_lengths = (
                len(commonprefix([suffix, s]))
                for p, s in suffixes.items()
                if p != position
            )
            assert actual[position] == min(5, max(prefix_lengths, default=0))
    assert not list(scratch_dir.iterdir())


def test_handles_boundary_length_repeats_and_edge_case_rows(spark):
    passage = make_text(90, 0)
    duplicate = make_text(100, 1)
    texts = [f"{make_text(60, i)}{i}{passage[: 197 + i]}{i}" for i in range(2, 6)]
    texts += [
        None,
        "",
        "x" * 200,
        "y" * 201,
        "ab" * 101,
        "é" * 5000,
        make_text(20, 7) * 3,
    ]
    texts += [
        make_text(70, 8)[:150],
        make_text(70, 8)[150:300],
        make_text(70, 8),
        duplicate,
        duplicate,
    ]
    texts += [f"{prefix}{make_text(50, 9)}{suffix}" for prefix, suffix in ("éé", "©è")]
    texts += [f"{make_text(50, 10)} {make_text(60_000, 11)} {make_text(50, 10)}"]
    rows = [
        *enumerate(texts),
        *[(50, make_text(80, 12))] * 2,
        (50, passage),
        (None, make_text(80, 13)),
    ]
    assert_matches_brute_force(spark, rows, 200)


def test_handles_skewed_anchors_and_multi_chunk_texts(spark, monkeypatch):
    monkeypatch.setattr(repeats, "_PORTION_BYTES", 32)
    rng, passage = random.Random(1), make_text(12, 0)
    rows = [
        (i, make_text(rng.randrange(200), i) + passage + make_text(9, i % 40))
        for i in range(90)
    ]
    rows += [
        (i, "".join(rng.choices(["a" * 9, "ab" * 8, "b"], k=40)))
        for i in range(100, 130)
    ]
    assert_matches_brute_force(spark, rows, 40, max_variants=4)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert_matches_brute_force(spark, rows, 200)
