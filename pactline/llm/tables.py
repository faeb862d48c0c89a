"""Helpers for corpus operators to prepare their input and limit intermediate storage."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pactline.functions.columns import ColumnOrName, alias_columns
from pactline.llm.batches import use_small_batches
from pactline.session import shuffle_partitions
from pactline.sources.scratch import create_scratch_folder, scratch_scope

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_REPEATS_PER_CHUNK = 65_536

ROW_KEY = ["doc_id", "row_hash"]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce("text", F.lit(""))


def row_key() -> list[Column]:
    """Return ``doc_id`` and a ``row_hash`` that distinguishes rows with null or duplicate ids."""
    doc_id = F.col("doc_id").cast("long")
    return alias_columns(doc_id=doc_id, row_hash=F.xxhash64(doc_id, text_or_empty()))


def keyed_texts(documents: DataFrame) -> DataFrame:
    """Select only the row key and the text."""
    return documents.select(*row_key(), text_or_empty().alias("text"))


def keyed_rows(documents: DataFrame, **extra_cols: ColumnOrName) -> DataFrame:
    """Select the row key and nest the input columns in a ``row`` struct to avoid name clashes."""
    return documents.select(*row_key(), *alias_columns(row=F.struct("*"), **extra_cols))


def repeat_rows(df: DataFrame, count_col: str, *, spread: bool = False) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, which must be at least 1.

    With ``spread``, a row's copies are generated across many tasks, at the cost of a shuffle.
    """

    def explode_range(count: Column, step: int) -> Column:
        return F.explode(F.sequence(F.lit(0), count - 1, F.lit(step)))

    # Explode in two steps to keep arrays small, even for a row that makes up much of the corpus.
    chunks = df.withColumn("_done", explode_range(F.col(count_col), _REPEATS_PER_CHUNK))
    if spread:
        chunks = chunks.repartition(shuffle_partitions(df.sparkSession))
    chunk_size = F.least(F.col(count_col) - F.col("_done"), F.lit(_REPEATS_PER_CHUNK))
    return chunks.withColumn("_repeat", explode_range(chunk_size, 1)).drop(
        "_done", "_repeat"
    )


def leaves_only_its_result(
    operator: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Decorate an operator to run eagerly and write its result to the shared checkpoint directory.

    Its intermediate tables and shuffle files, which are much larger, are cleaned up as it runs.
    """

    @wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        use_small_batches(spark)
        path = f"{create_scratch_folder(spark)}/rows"
        previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            with scratch_scope():
                result = operator(df, *args, **kwargs)
                result.write.parquet(path)
        finally:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
        return spark.read.schema(result.schema).parquet(path)

    return wrapper
