"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the source table
directory. All stages except the last preserve the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pactline.llm.jaccard import drop_near_duplicates
from pactline.llm.mixing import mix_documents
from pactline.llm.passages import remove_repeated_passages
from pactline.llm.queries import (
    read_table,
    rotating_weights,
    train_toxicity_model,
    pack_training_documents,
)
from pactline.llm.toxicity import drop_toxic
from pactline.sources.scratch import materialize


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or higher. Null and empty texts are kept."""
    return drop_toxic(
        docs, train_toxicity_model(docs, read_table(spark, sf_dir, "labels")), 0.7
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, plus all rows with no words or no id."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of 35 or more words and drop documents left empty as a result."""
    removed_count_col = "n_removed" + "_" * max(map(len, docs.columns))
    cleaned_df = remove_repeated_passages(
        docs, window=35, count_column=removed_count_col
    )
    is_unchanged = F.col(removed_count_col) == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    filtered_df = cleaned_df.withColumn("n_chars", n_chars).filter(
        is_unchanged | (F.col("n_chars") > 0)
    )
    return filtered_df.drop(removed_count_col)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to match the source weights, dropping those with no words."""
    return mix_documents(docs, rotating_weights(docs), share=1.0, max_copies=3)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row, including duplicates, into 2,048-token sequences. Return one row per chunk."""
    return pack_training_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("substring_dedup", without_repeated_passages),
    ("source_mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
