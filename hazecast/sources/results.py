"""Writers that publish batch job results as plain folders readable by any tool.

A result is written to a hidden staging folder and renamed on completion, so readers never see
partial output and an interrupted job can be rerun. Output from earlier runs is never deleted: a
replaced result remains as the sibling ``_<name>.before-<random>``, and an interrupted write as
``_<name>.draft-<random>``, until they are cleaned up manually.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from hazecast.sources.files import Folder

_SUCCESS_MARKER = "_SUCCESS"


def store(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Publish ``df`` as Parquet at ``path`` and return a DataFrame that reads it back."""
    spark = df.sparkSession
    with publishing(spark, path) as staging_path:
        df.write.partitionBy(*partition_by).parquet(staging_path)
    return spark.read.schema(df.schema).parquet(str(path)).select(*df.columns)


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path and rename it to ``path`` if the block succeeds."""
    target = Folder(spark, path)
    if not target.has(_SUCCESS_MARKER) and target.names():
        raise FileExistsError(f"{path} holds something other than an earlier result")
    staging = target.sibling(f"draft-{uuid.uuid4().hex}")
    yield staging.path
    if not staging.has(_SUCCESS_MARKER):
        staging.create_text(_SUCCESS_MARKER, "")
    if target.exists():
        target.move_to(target.sibling(f"before-{uuid.uuid4().hex}"))
    staging.move_to(target)
