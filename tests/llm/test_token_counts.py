import os
import random
from pathlib import Path

import pytest
import sentencepiece
import tokenizers

from hazecast.llm.queries import token_report
from hazecast.llm.token_counts import count_tokens
from hazecast.llm.tokenizer import DEFAULT_TOKENIZER, Tokenizer
from tests.llm.helpers import documents, sort_rows, make_text, collect_sorted

TOKENIZER_FILES = [DEFAULT_TOKENIZER, "word_bpe_49k.json", "piece_bpe_32k.model"]
COMMON_FRAGMENTS = [
    *"  \n\t'.1é漢\xa0\x1c\x85",
    "'ll",
    "'s",
    "the",
    "ing",
    "\r\n",
    "1234567",
    "=" * 70,
]
EXTENDED_FRAGMENTS = [
    *COMMON_FRAGMENTS,
    "<|endoftext|>",
    "</s>",
    "🜁",
    "e\N{COMBINING ACUTE ACCENT}",
    "\0",
    "İ",
]

# Synthetic texts that put edge-case characters and long runs on chunk boundaries.
TEXTS = [
    "",
    " ",
    make_text(3000, 1),
    *(
        "".join(random.Random(seed).choices(COMMON_FRAGMENTS, k=1500))
        for seed in range(8)
    ),
    *(
        "".join(random.Random(seed).choices(EXTENDED_FRAGMENTS, k=1500))
        for seed in range(8)
    ),
    *(
        f"x{fragment * 3001} {make_text(300, 2)}{fragment * 777}"
        for fragment in ("a", " ", "-", "ab", "漢", "0", "\n")
    ),
]


def load_reference_encoder(name):
    path = str(Path(os.environ["TOKENIZER_DIR"], name))
    if name.endswith(".model"):
        return path, sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return path, lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_chunked_encoding_matches_full_text_encoding(spark, name):
    path, encode = load_reference_encoder(name)
    tokenizer = Tokenizer(spark, path)
    for text in TEXTS:
        assert tokenizer.ids(text, 301, 256).tolist() == encode(text)
    rows = [*enumerate([*TEXTS, None]), (2, TEXTS[2]), (2, TEXTS[3]), (None, TEXTS[-1])]
    expected = [
        (i, len((text or "").encode()), len(encode(text or ""))) for i, text in rows
    ]
    counts_df = count_tokens(
        documents(spark, rows), tokenizer, chunk_chars=301, overlap=256
    )
    assert collect_sorted(counts_df) == sort_rows(expected)


def test_chunk_boundary_within_repeated_characters_is_unstable(spark):
    tokenizer, text = Tokenizer(spark), "a" * 2000
    left = tokenizer.chunk(text, 0, 557)
    right = tokenizer.chunk(text, 301, 858)
    assert left.seam(557)[1] != right.seam(557)[1]


def test_unicode_tokenization_matches_reference_encoder(spark):
    tokenizer, (_, encode) = Tokenizer(spark), load_reference_encoder(DEFAULT_TOKENIZER)
    for start in [*range(0, 0x3200, 16), *range(0x4E00, 0xD800, 528)]:
        characters = map(chr, range(start, start + 16))
        text = "".join(f"a{c}'s 1{c}1 ?{c}'t {c} \n\n{c}x " for c in characters)
        assert tokenizer.ids(text).tolist() == encode(text)


def test_report_matches_reference_and_empty_input_has_no_counts(spark, sample_tables):
    _, encode = load_reference_encoder(DEFAULT_TOKENIZER)
    rows = spark.read.parquet(f"{sample_tables}/documents.parquet").collect()
    counts = [
        (row.doc_id, len(row.text.encode()), len(encode(row.text))) for row in rows
    ]
    expected = sort_rows((*row, row[2] > 512) for row in counts)
    assert collect_sorted(token_report(spark, sample_tables)) == expected
    assert count_tokens(documents(spark, []), Tokenizer(spark)).collect() == []
