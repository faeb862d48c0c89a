"""Intermediate tables stored in the shared checkpoint folder so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pactline.session import run_concurrently
from pactline.sources.files import TemporaryFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch", default=None
)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a temporary folder accessible to all executors and return its path.

    It is deleted when the enclosing ``scratch_scope`` exits, or else when the application ends.
    """
    folder = TemporaryFolder(spark, _shared_folder(spark))
    if (scope_folders := _scoped_folders.get()) is not None:
        scope_folders.append(folder)
    return folder.path


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back, so it is computed only once.

    This truncates the lineage. Unlike ``DataFrame.checkpoint``, Parquet supports column pruning
    and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several DataFrames concurrently."""
    return run_concurrently(dfs[0].sparkSession, materialize, dfs)


def materialize_with_counts(
    rows: DataFrame, *conditions: Column
) -> tuple[DataFrame, list[int]]:
    """Materialize ``rows`` and return the result with the row count matching each condition."""
    materialized_df = materialize(rows)
    return materialized_df, list(
        materialized_df.agg(*map(F.count_if, conditions)).first()
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the block on exit.

    Write results inside the block: DataFrames backed by these folders are invalid afterwards.
    """
    folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if checkpoint_dir := spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir():
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that all executors can reach."
        )
    return tempfile.gettempdir()
