import random
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pytest

from hazecast.llm.packing import assemble_sequences, tokenize_and_split, pack
from hazecast.llm.tokenizer import DEFAULT_TOKENIZER, Tokenizer
from hazecast.sources.small import create_small_dataframe
from tests.llm.helpers import documents, sort_rows, make_text
from tests.llm.test_token_counts import load_reference_encoder


def best_fit_decreasing(lengths, capacity):
    """Return the number of sequences used by sequential best-fit-decreasing bin packing."""
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def validate_and_count_sequences(packed_rows, capacity):
    """Assert that each sequence is contiguous and within capacity, then return the sequence count."""
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert all(length <= capacity for length in sequence_lengths.values())
    return len(sequence_lengths)


@pytest.mark.parametrize(
    "lengths",
    [
        pytest.param(random.Random(1).choices(range(1, 129), k=3000), id="uniform"),
        pytest.param(
            [40] * 1000 + random.Random(2).choices(range(1, 100), k=2000), id="hot"
        ),
        pytest.param([1] * 500, id="tiny"),
        pytest.param([128, 64, 64, 64], id="exact"),
        pytest.param([], id="empty"),
    ],
)
def test_packing_efficiency_matches_sequential_best_fit(spark, side_by_side, lengths):
    def run_packing(lengths):
        rows = [(length, "extra", "extra", "extra") for length in lengths]
        df = create_small_dataframe(
            spark, rows, "length int, id string, row string, offset string"
        )
        return pack(df, 128).collect()

    packed_rows = side_by_side(run_packing)
    assert sorted(
        row.length for row in packed_rows if row.id == row.row == "extra"
    ) == sorted(lengths)
    assert validate_and_count_sequences(
        packed_rows, 128
    ) <= 1.005 * best_fit_decreasing(lengths, 128)


def test_documents_round_trip_through_packed_sequences(spark):
    rows = [
        (1, make_text(900, 1)),
        (2, None),
        (3, ""),
        (None, "a b"),
        (5, " a" * 63),
        (5, " a" * 64),
    ]
    rows += [(6, make_text(9, 2))] * 2
    packed_df = pack(
        tokenize_and_split(documents(spark, rows), Tokenizer(spark), 2, 64), 64
    )
    sequences = assemble_sequences(packed_df).collect()
    tokens_by_sequence = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in sequences
    }
    actual = [
        (
            row.doc_id,
            row.piece,
            row.start,
            tokens_by_sequence[row.sequence_id][row.offset :][: row.length],
        )
        for row in packed_df.collect()
    ]
    expected, (_, encode) = [], load_reference_encoder(DEFAULT_TOKENIZER)
    for doc_id, text in rows:
        token_ids = [*encode(text or ""), 2]
        for chunk_index, end in enumerate(range(len(token_ids), 0, -64)[::-1]):
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    max(0, end - 64),
                    token_ids[max(0, end - 64) : end],
                )
            )
    assert sort_rows(actual) == sort_rows(expected)


def test_null_and_zero_length_chunks_are_unassigned(spark):
    packed_rows = pack(
        create_small_dataframe(spark, [(None,), (0,), (5,), (3,)], "length int"), 8
    ).collect()
    unassigned_rows = [tuple(row) for row in packed_rows if not row.length]
    assert sort_rows(unassigned_rows) == [(0, None, None), (None, None, None)]
    assert (
        validate_and_count_sequences([row for row in packed_rows if row.length], 8) == 1
    )


@pytest.mark.parametrize("length", [-1, 9])
def test_out_of_range_chunk_length_raises(spark, length):
    with pytest.raises(Exception, match="lengths must be from 0 to 8"):
        pack(create_small_dataframe(spark, [(length,)], "length int"), 8)
