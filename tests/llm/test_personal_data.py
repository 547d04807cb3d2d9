"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import re

from hazecast.llm.personal_data import PII_KINDS, personal_data_spans, redacted
from hazecast.llm.queries import personal_data_report
from tests.llm.helpers import documents, make_text

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
OBFUSCATED_CASES = [
    ("email", "jo.doe [at] example [dot] com"),
    ("email", "jo(AT)mail(DOT)example(DOT)museum"),
    ("email", "jo dot doe at mail dot example dot org"),
    ("email", "jo.doe at example.com"),
    ("email", "j\N{CYRILLIC SMALL LETTER O}\N{FULLWIDTH COMMERCIAL AT}example.com"),
    ("email", "jo\N{ZERO WIDTH SPACE}@exam\N{SOFT HYPHEN}ple.com"),
    ("email", "jo&#64;example&#46;com"),
    ("ip", "one nine two dot zero dot two dot One Seven"),
    ("ip", "192[.]0[.]2[.]17"),
    ("ip", "１９２．０．２．１７"),
    ("card", " ".join(["four", *["one"] * 15])),
    ("card", "4111 eins eins eins eins 1111-𝟏𝟏𝟏𝟏"),
    ("phone", "plus one five five five zero one two three four"),
    ("phone", "+1 (555) 010-\N{ZERO WIDTH JOINER}nine nine"),
]
CLEAN_TEXTS = [
    "Meet at one. Two of us look at example.com at noon, at www.example.org at 3.15.",
    "The dot at the end . Next at home. Net gains, un deux trois, version 1.2.3.",
    "Привет, это просто текст. 4111 1111 1111 1112 and 256.1.1.1 and +1 555",
]


def reference_spans(text):
    """Yield the expected ``(kind, start, end)`` PII spans using the unmodified patterns."""
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text or ""):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])]
            luhn_sum = sum(
                d if i % 2 == 0 else 2 * d - 9 * (d > 4)
                for i, d in enumerate(digits[::-1])
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 16 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 8 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


def apply(spark, column_func, texts):
    result_df = documents(spark, enumerate(texts)).select("doc_id", column_func("text"))
    return [value for _, value in sorted(result_df.collect())]


def test_unobfuscated_spans_match_reference_on_random_texts(spark):
    fragments = [
        *"@@..--+ (é𝄞a7",
        "255",
        "0256",
        "a@b.c",
        "1.2.3.4",
        "4" + "1" * 15,
        " one",
        "+1555",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=14)) for _ in range(4000)]
    for text, spans in zip(texts, apply(spark, personal_data_spans, texts)):
        assert [span[:3] for span in spans if not span.disguised] == list(
            reference_spans(text)
        ), text


def test_obfuscated_spans_map_to_original_offsets(spark):
    texts = [
        f"𝄞 one (at) two\N{WORD JOINER}, so: {obfuscated}; done"
        for _, obfuscated in OBFUSCATED_CASES
    ]
    for text, spans, expected in zip(
        texts, apply(spark, personal_data_spans, texts), OBFUSCATED_CASES
    ):
        assert [(s.kind, text[s.start : s.end]) for s in spans if s.disguised] == [
            expected
        ]


def test_finds_no_pii_in_clean_null_empty_or_long_texts(spark):
    long_texts = [
        "a" * 300_000 + "@",
        "1" * 300_000,
        "1 " * 100_000,
        " at a" * 50_000 + " 1",
    ]
    texts = [*CLEAN_TEXTS, None, "", make_text(100_000, 1), *long_texts]
    assert apply(spark, personal_data_spans, texts) == [[]] * len(texts)
    assert apply(spark, redacted, texts) == texts
    assert apply(spark, personal_data_spans, []) == []


def test_redaction_merges_overlapping_spans(spark):
    text = "To j\N{CYRILLIC SMALL LETTER O}e@example.com, +1.55.50.100 or 10 dot 0 dot 0 dot 1."
    assert apply(spark, redacted, [text, text]) == ["To <EMAIL>, <PHONE> or <IP>."] * 2


def test_report_counts_and_hashes_unobfuscated_spans(spark, sample_tables):
    texts_df = spark.read.parquet(f"{sample_tables}/documents.parquet").select(
        "doc_id", "text"
    )
    rows = personal_data_report(spark, sample_tables).join(texts_df, "doc_id").collect()
    assert any(row.spans for row in rows)
    for row in rows:
        serialized_spans = ",".join(
            "{}:{}:{}".format(*span) for span in reference_spans(row.text)
        )
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in PII_KINDS] == [
            serialized_spans.count(kind) for kind in PII_KINDS
        ]
