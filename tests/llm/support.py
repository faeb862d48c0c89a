"""Helpers for building small synthetic corpora."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pactline.llm.batches import to_batch

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "row row_hash size score count copies id hub band block part group shard slot start end "
    "spans words keys digest weight target rank length piece ids offset labels payload toxic"
).split()


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    batch = to_batch(list(rows), to_arrow_schema(spark_schema))
    return spark.createDataFrame(pa.table(batch) if len(batch) else [], spark_schema)


def make_corpus(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, rows, "doc_id long, text string").coalesce(2)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    names = [name for name in [*CLASHING_COLUMNS, "a.b"] if name not in df.columns]
    return df.withColumns({name: F.lit("extra") for name in names})


def words(count: int, rng: random.Random, vocab_size: int = 50_000) -> list[str]:
    return [_word(rng.randrange(vocab_size)) for _ in range(count)]


def random_text(count: int, rng: random.Random, vocab_size: int = 50_000) -> str:
    return " ".join(words(count, rng, vocab_size))


def connected_component_ids(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component."""
    labels = {doc_id: doc_id for doc_id in ids}
    for left, right in edges:
        low, high = sorted((labels[left], labels[right]))
        if low != high:
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return labels


def _word(word_id: int) -> str:
    syllables = "ba ke li mo nu pa re si to vu zé ñi".split()
    quotient, remainder = divmod(word_id, len(syllables))
    return (_word(quotient) if quotient else "") + syllables[remainder]
