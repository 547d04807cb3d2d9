"""Language identification with a single bit-sliced Bloom filter.

Each slot of the filter holds one bit per language. The AND of an n-gram's slots therefore gives
all languages that contain it in a single lookup. A language's score is the fraction of a text's
n-grams that have its bit set, corrected for the expected false-positive rate.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazecast.llm.arrays import GOLDEN_RATIO_64, group_start_mask, slice_texts_by_bytes
from hazecast.llm.corpus import sanitize_text
from hazecast.llm.steps import pin_and_clean_shuffle
from hazecast.sources.scratch import temporary_pins
from hazecast.sources.small import create_small_dataframe

UNDETERMINED = "und"
MAX_LANGUAGES = 512

_MAX_NGRAM_LENGTH = 5
# With 512 languages, the filter takes 64 MiB.
_SLOT_BITS = 20
_NUM_PROBES = 2
_SLICE_CHARS = 1 << 16
_SPACE = ord(" ")


@dataclass(frozen=True)
class LanguageFilter:
    """A Bloom filter over ``languages`` (most frequent first), with their false-positive rates."""

    languages: tuple[str, ...]
    false_positives: np.ndarray
    _slots: Broadcast

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        sample_documents: int = 5_000,
        max_grams: int = 50_000,
        max_freq_ratio: float = 8.0,
    ) -> "LanguageFilter":
        """Fit the filter on ``text`` and ``lang``, dropping rows in which either is null.

        About ``sample_documents`` rows per language are sampled by text hash and deduplicated.
        Each language keeps its ``max_grams`` most frequent n-grams of one to five letters. N-grams
        over ``max_freq_ratio`` times as frequent in another language are excluded, as they come
        from quotations and mislabelled rows. With no labelled rows, every text is undetermined.
        """
        spark = labelled.sparkSession
        labelled = labelled.select("lang", "text").dropna()
        counts = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang")
        counts = counts.take(MAX_LANGUAGES + 1)
        if len(counts) > MAX_LANGUAGES:
            raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
        fractions = [
            (lang, bit, sample_documents / n) for bit, (lang, n) in enumerate(counts)
        ]
        fractions = F.broadcast(
            create_small_dataframe(
                spark, fractions, "lang string, bit int, share double"
            )
        )
        is_sampled = F.pmod(F.xxhash64("text"), 2**40) < F.col("share") * 2**40
        sample = labelled.join(fractions, "lang").where(is_sampled).distinct()

        slots = np.zeros((-(-len(counts) // 8), 1 << _SLOT_BITS), np.uint8)
        fill_ratios = np.zeros(len(counts))
        with temporary_pins():
            grams = _select_profile_ngrams(sample, max_grams, max_freq_ratio).groupBy(
                "bit"
            )
            for bit, packed in grams.applyInArrow(
                _slice, "bit int, slots binary"
            ).collect():
                is_set = np.unpackbits(np.frombuffer(packed, np.uint8))
                slots[bit // 8] |= is_set << bit % 8
                fill_ratios[bit] = is_set.mean()
        languages = tuple(lang for lang, _ in counts)
        return cls(
            languages, fill_ratios**_NUM_PROBES, spark.sparkContext.broadcast(slots)
        )

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the best ``lang`` for the whole text and its ``score``, from 0 to 1.

        Ties go to the more frequent language. A text that is null or has no letters is ``und``,
        with score 0. Only the text is read, so ids, duplicates and other columns have no effect.
        """
        languages = self.languages
        slots = self._slots
        fp_rates = self.false_positives

        def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            letter_table = _build_letter_table()
            labels = pa.array([*languages, UNDETERMINED], pa.string())
            for texts in batches:
                chunks = (
                    texts[rows] for rows in slice_texts_by_bytes(texts, _SLICE_CHARS)
                )
                scores = np.concatenate(
                    [
                        _score_languages(c, letter_table, slots.value, fp_rates)
                        for c in chunks
                    ]
                )
                predictions = [labels.take(scores.argmax(axis=1)), scores.max(axis=1)]
                yield pa.StructArray.from_arrays(predictions, ["lang", "score"])

        return F.arrow_udf(predict_batches, "lang string, score double")(
            sanitize_text(text)
        )


def _score_languages(
    texts: pa.Array, letter_table: np.ndarray, planes: np.ndarray, fp_rates: np.ndarray
) -> np.ndarray:
    """Return a score matrix with one row per text and one column per language.

    An extra last column of zeros stands for ``und`` and is the maximum for texts without letters.
    Each plane of the filter holds the bits of eight languages.
    """
    hits = np.zeros((len(texts), len(fp_rates)))
    total = np.zeros((len(texts), 1))
    for text_idx, grams in _extract_ngrams(texts, letter_table):
        probes, starts = _bloom_filter_slots(grams), np.flatnonzero(
            group_start_mask(text_idx)
        )
        total[text_idx[starts], 0] += np.diff(starts, append=len(text_idx))
        for bit in range(len(fp_rates)):
            if bit % 8 == 0:
                masks = np.bitwise_and.reduce(
                    [planes[bit // 8].take(probe) for probe in probes]
                )
            hits[text_idx[starts], bit] += np.add.reduceat(
                masks >> bit % 8 & 1, starts, dtype="i4"
            )
    scores = (hits / np.maximum(total, 1) - fp_rates) / (1 - fp_rates)
    return np.column_stack(
        [np.where(total, scores.clip(0, 1), -1), np.zeros(len(texts))]
    )


def _select_profile_ngrams(
    sample: DataFrame, max_grams: int, max_freq_ratio: float
) -> DataFrame:
    counts = pin_and_clean_shuffle(
        sample.select("bit", sanitize_text().alias("text"))
        .mapInArrow(_count_ngrams, "bit int, gram bigint, count bigint")
        .groupBy("bit", "gram")
        .agg(F.sum("count").alias("count"))
    )
    totals = F.broadcast(counts.groupBy("bit").agg(F.sum("count").alias("total")))
    frequency = F.col("count") / F.col("total")
    rank_window = Window.partitionBy("bit").orderBy(F.desc("count"), "gram")
    return (
        counts.join(totals, "bit")
        # This leaves at most 100 times max_grams rows for the task that ranks a language.
        .where(frequency * 100 * max_grams >= 1)
        .withColumn("highest", F.max(frequency).over(Window.partitionBy("gram")))
        .where(frequency * max_freq_ratio >= F.col("highest"))
        .withColumn("rank", F.row_number().over(rank_window))
        .where(F.col("rank") <= max_grams)
        .select("bit", "gram")
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    letter_table = _build_letter_table()
    for batch in batches:
        for bit in batch["bit"].unique():
            texts = batch["text"].filter(pc.equal(batch["bit"], bit))
            for rows in slice_texts_by_bytes(texts, 8 * _SLICE_CHARS):
                for _, grams in _extract_ngrams(
                    texts[rows], letter_table, 16 * _SLICE_CHARS
                ):
                    grams, counts = np.unique(grams.view(np.int64), return_counts=True)
                    columns = {
                        "bit": pa.repeat(bit, len(grams)),
                        "gram": grams,
                        "count": counts,
                    }
                    yield pa.record_batch(columns)


def _slice(grams: pa.Table) -> pa.Table:
    """Build one language's bit slice of the Bloom filter."""
    is_set = np.zeros(1 << _SLOT_BITS, bool)
    is_set[
        np.concatenate(_bloom_filter_slots(grams["gram"].to_numpy().view(np.uint64)))
    ] = True
    return pa.table({"bit": grams["bit"][:1], "slots": [np.packbits(is_set).tobytes()]})


def _bloom_filter_slots(grams: np.ndarray) -> list[np.ndarray]:
    return [
        (grams << i * _SLOT_BITS >> 64 - _SLOT_BITS).view(np.int64)
        for i in range(_NUM_PROBES)
    ]


def _build_letter_table() -> np.ndarray:
    """Build a code point lookup table that keeps letters and maps everything else to a space."""
    code_points = np.arange(0x110000, dtype=np.uint32)
    return np.where(np.strings.isalpha(code_points.view("U1")), code_points, _SPACE)


def _extract_ngrams(
    texts: pa.Array, letter_table: np.ndarray, chunk_size: int = 2 * _SLICE_CHARS
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield arrays of text indices and n-gram hashes. Spaces may occur only at an n-gram's ends."""
    padded = [f" {text.lower()}{' ' * _MAX_NGRAM_LENGTH}" for text in texts.to_pylist()]
    offsets = np.cumsum([0, *map(len, padded)])
    joined = "".join(padded)
    for start in range(0, len(joined) - _MAX_NGRAM_LENGTH, chunk_size):
        chunk = joined[start : start + chunk_size + _MAX_NGRAM_LENGTH]
        code_points = letter_table.take(
            np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
        )
        is_letter = code_points != _SPACE
        count = len(code_points) - _MAX_NGRAM_LENGTH
        text_idx = np.repeat(
            np.arange(len(texts)), np.diff(offsets.clip(start, start + count))
        )
        hashes = np.zeros(count, np.uint64)
        is_valid = is_letter[:count]
        for pos in range(_MAX_NGRAM_LENGTH):
            hashes = (
                hashes ^ hashes >> 32 ^ code_points[pos : pos + count]
            ) * GOLDEN_RATIO_64
            if pos == 1:
                is_valid = is_valid | is_letter[1 : 1 + count]
            elif pos > 1:
                is_valid = is_valid & is_letter[pos - 1 : pos - 1 + count]
            valid_idx = np.flatnonzero(is_valid)
            yield text_idx.take(valid_idx), hashes.take(valid_idx)
