"""Queries that run the corpus operators on a folder of tables with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pactline.functions.columns import alias_columns
from pactline.llm.jaccard import jaccard_classes
from pactline.llm.license_templates import TEMPLATES
from pactline.llm.licenses import scan_licenses
from pactline.llm.mixing import plan_mix
from pactline.llm.packing import pack_documents
from pactline.llm.passages import remove_repeated_passages
from pactline.llm.search import quantize, top_inner_products
from pactline.llm.sharding import assign_shards
from pactline.llm.tables import repeat_rows, text_or_empty
from pactline.llm.toxicity import ToxicityModel, fit_toxicity, toxicity_score
from pactline.llm.warc import (
    assemble_captures,
    metadata_field,
    read_records,
    write_archives,
)
from pactline.llm.words import extract_words
from pactline.operators.ordered import SumBefore, with_window_values
from pactline.sources.scratch import create_scratch_folder

_BASE_LICENSES = ("mit", "apache-2", "cc-by-nc")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def rotating_weights(documents: DataFrame) -> DataFrame:
    """Assign weights 1, 2, 3 round-robin to sources ordered by name, nulls last."""
    sources = documents.select("source", F.lit(0).alias("corpus")).distinct()
    order_by = [F.asc_nulls_last("source")]
    ranked = with_window_values(
        sources, ["corpus"], order_by, True, place=SumBefore(F.lit(1))
    )
    return ranked.select("source", (F.col("place") % 3 + 1).alias("weight"))


def is_held_out() -> Column:
    """Return whether a document is in the one-third holdout set used to evaluate accuracy."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def train_toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train the toxicity model on the labels outside the holdout set."""
    return fit_toxicity(documents, labels.filter(~is_held_out()))


def pack_training_documents(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences of up to 2,048 tokens using the word-level vocabulary."""
    vocab_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    pieces = pack_documents(
        documents, vocab_path, capacity=2048, end_id=0, by_word=True
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled word count in a corpus-sized mix, capped at three copies."""
    documents = read_table(spark, folder, "documents")
    plan = plan_mix(documents, rotating_weights(documents), share=1.0, max_copies=3)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document license labels and offsets of verbatim MIT, Apache 2 or CC BY-NC hits."""
    base_template_ids = [
        template_id
        for template_id, template in enumerate(TEMPLATES)
        if template.verbatim and template.label in _BASE_LICENSES
    ]
    base_matches = F.filter(
        "matches", lambda match: match["template"].isin(base_template_ids)
    )
    scanned = scan_licenses(read_table(spark, folder, "documents")).withColumn(
        "base", base_matches
    )
    return scanned.select(
        "doc_id",
        "n_words",
        *alias_columns(
            n_base=F.size("base").cast("long"),
            first_word=F.array_min("base.start"),
            last_word=F.array_max("base.start"),
            base_labels=F.array_join(F.array_sort(F.array_distinct("base.label")), ","),
            labels=F.array_join("labels", ","),
        ),
        "score",
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 10 other embeddings by quantized inner product for every 100th embedding."""
    embeddings = read_table(spark, folder, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 1024).alias("vector"))
    return top_inner_products(vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and its predicted label at a threshold of 0.7."""
    documents = read_table(spark, folder, "documents")
    model = train_toxicity_model(documents, read_table(spark, folder, "labels"))
    scores = alias_columns(held_out=is_held_out(), score=toxicity_score("text", model))
    predicted = (F.col("score") >= 0.7).cast("int")
    return documents.select("doc_id", *scores).withColumn("predicted", predicted)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeats of 35+ words and return each document's word counts and cleaned-text hash."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    cleaned = remove_repeated_passages(documents, window=35)
    return cleaned.withColumn("kept", extract_words(text_or_empty())).select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.array_join("kept", " "), 256).alias("kept_sha256"),
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate class and link count (word 3-gram Jaccard >= 0.9)."""
    documents = read_table(spark, folder, "documents")
    classes = jaccard_classes(
        documents, shingle_words=3, threshold=0.9, count_links=True
    )
    return classes.drop("row_hash", "is_first")


def archived_pages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write pages to WARC archives with payload deduplication and list the resulting captures."""
    output = output or f"{create_scratch_folder(spark)}/archives"
    write_archives(read_table(spark, folder, "pages"), output, min_revisit_bytes=0)
    captures = assemble_captures(read_records(spark, output, payloads=False))
    payload_record = F.coalesce("original.response", "response")
    return repeat_rows(captures, "copies").select(
        *alias_columns(
            page_id=metadata_field("metadata", "page-id").cast("long"),
            payload_bytes=payload_record["payload_bytes"],
            payload_digest=payload_record["payload_digest"],
            record_type="response.type",
            refers_to=metadata_field("original.metadata", "page-id").cast("long"),
            n_requests=F.size("requests"),
        )
    )


def shard_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 40 shards balanced by byte size, colocating identical texts."""
    manifest = assign_shards(
        read_table(spark, folder, "documents"), shards=40, row_overhead=16
    )
    strategy, grown_shard = alias_columns(
        law=F.lit("bytes"), grown_shard=F.lit(None).cast("int")
    )
    return manifest.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in the training sequences and its checksum."""
    return pack_training_documents(read_table(spark, folder, "documents")).drop("ids")
