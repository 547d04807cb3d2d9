"""End-to-end tests of the chained corpus pipeline stages. The email address is synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from hazecast.llm.corpus import DOCUMENT_COLUMNS
from hazecast.llm.tokenizer import DEFAULT_TOKENIZER
from tests.llm.helpers import documents, make_text, words
from tests.llm.test_packing import validate_and_count_sequences
from tests.llm.test_token_counts import load_reference_encoder

OTHER_LANGUAGE = "zu vo xe qi wy".split()
ROWS = [
    *((i, make_text(200, i), "aa", "big") for i in range(20)),
    *((i, " ".join(words(100, i, OTHER_LANGUAGE)), "zz", None) for i in range(20, 60)),
    (60, make_text(2000, 60), None, "big"),
    (61, f"{make_text(99, 61)} jo [at] example [dot] com", "zz", "big"),
    (70, make_text(200, 1).upper(), "aa", "big"),
    (71, make_text(195, 2), "aa", None),
    (3, make_text(200, 3), "aa", "big"),
    (None, make_text(50, 72), "aa", "big"),
    *(
        (i, text, None, "big")
        for i, text in enumerate([None, "", "1 2 3", "ξψζ θλ"], 80)
    ),
]


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a function that runs the pipeline on the given rows and collects each stage's output."""
    stage_inputs = []

    def capture_input(stage):
        def wrapper(session, df, tables):
            stage_inputs.append(df.collect())
            assert len(stage_inputs) == 1 or tuple(df.columns) == DOCUMENT_COLUMNS
            return stage(session, df, tables)

        return wrapper

    def run_pipeline(rows):
        documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
        packed_df = corpus_pipeline.run(spark, str(tmp_path))
        return *stage_inputs[1:], packed_df.collect()

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    return run_pipeline


def test_each_stage_produces_expected_output(run):
    language_filtered, deduplicated, redacted, mixed, packed = run(ROWS)
    assert Counter(row.doc_id for row in language_filtered) == Counter(
        row[0] for row in ROWS[:-4]
    )
    assert {row.lang for row in language_filtered if row.doc_id in (60, 61)} == {"aa"}
    assert Counter(row.doc_id for row in deduplicated) == Counter([*range(62), None])
    (changed_row,) = set(redacted) - set(deduplicated)
    assert (changed_row.text, len(redacted)) == (f"{make_text(99, 61)} <EMAIL>", 63)

    words_per_source = Counter()
    copies_per_doc = Counter(row.doc_id for row in mixed)
    for row in mixed:
        assert row.n_chars == len(row.text)
        words_per_source[row.source] += len(row.text.split())
    assert words_per_source == {
        "big": int(10_150 * 1.5 * 3 / 4),
        None: int(10_150 * 1.5 / 4),
    }
    assert max(copies_per_doc.values()) == 2 and len(copies_per_doc) < 63

    _, encode = load_reference_encoder(DEFAULT_TOKENIZER)
    n_tokens = sum(len(encode(row.text)) + 1 for row in mixed)
    assert sum(row.length for row in packed) == n_tokens
    assert validate_and_count_sequences(packed, 1024) < len(packed)


def test_handles_empty_input(run):
    assert run([]) == ([],) * 5
