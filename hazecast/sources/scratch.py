"""Checkpoints of intermediate results, kept on shared storage to survive executor loss."""

import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.sources.files import ScratchFolder

LOCAL_SCRATCH_ENV_VAR = "HAZECAST_LOCAL_SCRATCH"

# Write options for checkpoints that are always read in full. Computing page-level min/max
# statistics takes a fifth of the write time and only benefits readers that skip pages.
NO_STATISTICS_OPTIONS = {
    "parquet.column.statistics.enabled": False,
    "parquet.size.statistics.enabled": False,
}

_scoped_checkpoints: ContextVar[list[ScratchFolder] | None] = ContextVar(
    "scoped_pins", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """This library's corner of ``spark.checkpoint.dir``.

    Only a local session may leave the setting out. It then uses the folder that the environment
    names in ``LOCAL_FOLDER_VARIABLE``, or else its warehouse.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder and sc.master.partition("[")[0] == "local":
        folder = os.environ.get(LOCAL_SCRATCH_ENV_VAR) or spark.conf.get(
            "spark.sql.warehouse.dir"
        )
    if not folder:
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"{folder.rstrip('/')}/hazecast"


def resolve_output_folder(
    spark: SparkSession, output: str | None, job_name: str
) -> str:
    """Return ``output`` if given, otherwise a unique shared path named after the job."""
    return (
        str(output)
        if output
        else f"{get_shared_folder(spark)}/{job_name}-{uuid.uuid4().hex}"
    )


def create_scratch_folder(spark: SparkSession) -> ScratchFolder:
    """Create a scratch folder on shared storage.

    It is deleted at the end of the enclosing ``temporary_pins`` block, or on application exit if
    there is no such block.
    """
    folder = ScratchFolder(spark, get_shared_folder(spark))
    scope = _scoped_checkpoints.get()
    if scope is None:
        folder.remove_on_exit()
    else:
        scope.append(folder)
    return folder


def pin(
    rows: DataFrame, folder: ScratchFolder | None = None, **write_options
) -> DataFrame:
    """Checkpoint ``rows`` to a scratch folder and return them with their lineage truncated.

    The checkpoint is stored as Parquet, so later reads benefit from column pruning.
    """
    path = f"{(folder or create_scratch_folder(rows.sparkSession)).path}/rows"
    rows.write.options(**write_options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint_with_revisions(
    rows: DataFrame, needs_revision: Column, revise: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Checkpoint ``rows``, replacing those matching ``needs_revision`` with ``revise``'s output.

    ``needs_revision`` must not be null, and ``revise`` must preserve the schema. Only the matching
    rows are written twice.
    """
    spark, flag_col = rows.sparkSession, "_is_draft"
    folder = create_scratch_folder(spark)
    options = NO_STATISTICS_OPTIONS | {
        f"parquet.column.statistics.enabled#{flag_col}": True
    }
    initial_df = pin(rows.withColumn(flag_col, needs_revision), folder, **options)
    revised_df = revise(initial_df.where(flag_col).drop(flag_col)).withColumn(
        flag_col, F.lit(False)
    )
    revised_df.write.options(**options).parquet(f"{folder.path}/revised")
    combined_df = spark.read.schema(initial_df.schema).parquet(
        f"{folder.path}/rows", f"{folder.path}/revised"
    )
    return combined_df.where(~F.col(flag_col)).drop(flag_col)


@contextmanager
def temporary_pins() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the checkpoints created in a block or decorated function when it exits.

    Yields a function that checkpoints a DataFrame in the outer scope, so it outlives the block.
    """
    outer_scope = _scoped_checkpoints.get()
    folders = []

    def checkpoint_in_outer_scope(rows: DataFrame) -> DataFrame:
        with _use_checkpoint_scope(outer_scope):
            return pin(rows)

    try:
        with _use_checkpoint_scope(folders):
            yield checkpoint_in_outer_scope
    finally:
        for folder in folders:
            folder.remove()


@contextmanager
def _use_checkpoint_scope(scope: list[ScratchFolder] | None) -> Iterator[None]:
    token = _scoped_checkpoints.set(scope)
    try:
        yield
    finally:
        _scoped_checkpoints.reset(token)
