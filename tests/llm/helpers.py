"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.sources.small import create_small_dataframe

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
SYLLABLES = "ba de ki lo mu na re si".split()

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "anchor block count digest end found group id key label length lines offset position range "
    "row score sequence_id shingles spans start tag taken target unit words"
).split()


def words(n_words: int, seed: int, syllables: Sequence[str] = SYLLABLES) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def make_text(n_words: int, seed: int) -> str:
    return " ".join(words(n_words, seed))


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text[, lang[, source]])`` rows.

    The result has three partitions and extra columns to expose column name collisions.
    """
    padded_rows = [(*row, None, None)[:4] + (len(row[1] or ""),) for row in rows]
    df = create_small_dataframe(spark, padded_rows, SCHEMA).repartition(3)
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def collect_sorted(df: DataFrame) -> list[tuple]:
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InArrow", "InPandas"))
