"""License detection using an exact set-similarity join between text blocks and templates.

A block matches a template if it contains a given fraction of the template's distinct words. Words
are ordered by ascending corpus frequency, and the prefix, length and positional filters of Xiao et
al. ("Efficient Similarity Joins for Near Duplicate Detection", 2008) prune candidate pairs with no
false negatives. Documents are processed with built-in Spark functions only.
"""

import math
import re
import string
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pactline.functions.columns import is_true, alias_columns, zero_if_null
from pactline.llm.license_templates import TEMPLATES, Template
from pactline.llm.tables import ROW_KEY, repeat_rows, row_key, text_or_empty

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_MAX_TEMPLATE_WORDS = 100_000


def template_words(text: str) -> list[str]:
    """Tokenize text into runs of ASCII alphanumeric or non-ASCII characters, lowercasing A-Z."""
    return re.findall(_WORD_PATTERN, text.translate(_LOWER_CASE))


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    *,
    threshold: float = 0.8,
    stride: int = 32,
) -> DataFrame:
    """Find all document blocks that contain at least ``threshold`` of a template's words.

    Blocks start every ``stride`` words (raised to the longest template's length if needed) and are
    two strides long, so any copy of a template fits entirely in one block. Line breaks are ignored.

    Returns ``doc_id``, ``n_words``, the sorted ``labels``, the maximum containment as ``score`` (0
    if nothing matches) and ``matches``: structs of ``start``, ``template`` (its index), ``label``
    and ``containment``. ``start`` is the word offset of the block, or of the phrase itself for a
    verbatim template. Null text is treated as empty. Each input row produces one output row, even
    if its id is null or duplicated.
    """
    word_lists = [template_words(template.text) for template in templates]
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    if (
        not word_lists
        or not all(word_lists)
        or sum(map(len, word_lists)) > _MAX_TEMPLATE_WORDS
    ):
        raise ValueError(f"Templates need words, at most {_MAX_TEMPLATE_WORDS} in all")
    lowercased = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    words = F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0)
    texts = documents.select(*row_key(), words.alias("words"))
    word_order = _sort_words_by_frequency(
        texts, {word for tokens in word_lists for word in tokens}
    )
    index = _build_prefix_index(
        documents.sparkSession, templates, word_order, Fraction(str(threshold))
    )
    candidates = _find_candidate_pairs(
        _split_into_blocks(texts, max(stride, *map(len, word_lists)), word_order), index
    )

    matches = F.array_sort(F.array_distinct(F.flatten(F.collect_set("matches"))))
    by_doc = candidates.withColumn("matches", _verified_matches()).groupBy(
        *ROW_KEY, "n_words"
    )
    scanned = repeat_rows(
        by_doc.agg(*alias_columns(matches=matches, rows=F.count_if("is_marker"))),
        "rows",
    )
    labels = F.array_sort(F.array_distinct("matches.label"))
    score = zero_if_null(F.array_max("matches.containment"))
    return scanned.select(
        "doc_id", "n_words", *alias_columns(labels=labels, score=score), "matches"
    )


def _sort_words_by_frequency(texts: DataFrame, vocabulary: set[str]) -> list[str]:
    """Sort template words by ascending corpus frequency. Other words cannot affect the overlap."""
    words = texts.select(F.explode_outer("words").alias("word"))
    counts_df = (
        words.filter(F.col("word").isin(sorted(vocabulary))).groupBy("word").count()
    )
    counts = dict(counts_df.collect())
    return sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))


def _build_prefix_index(
    spark: SparkSession,
    templates: Sequence[Template],
    word_order: list[str],
    threshold: Fraction,
) -> DataFrame:
    """Index each template by its prefix: its rarest words, one of which any match must contain."""
    rank = {word: position for position, word in enumerate(word_order)}
    entries = []
    for template_id, (label, text, verbatim) in enumerate(templates):
        words = template_words(text)
        tokens = sorted(set(words), key=rank.get)
        entry = {
            "template": template_id,
            "label": label,
            "verbatim": verbatim,
            "wording": words,
            "template_tokens": tokens,
            "needed": len(tokens) if verbatim else math.ceil(threshold * len(tokens)),
        }
        entries.append(
            F.struct(*(F.lit(value).alias(name) for name, value in entry.items()))
        )
    prefix = F.slice(
        "template_tokens", 1, F.size("template_tokens") - F.col("needed") + 1
    )
    templates_df = spark.range(1, numPartitions=1).select(F.inline(F.array(*entries)))
    return templates_df.select(
        "*", F.posexplode(prefix).alias("template_place", "template_token")
    )


def _split_into_blocks(
    texts: DataFrame, stride: int, word_order: list[str]
) -> DataFrame:
    """Split each text into one or more overlapping blocks, with template words in global order."""
    starts = F.sequence(
        F.lit(0), F.greatest(F.size("words") - stride - 1, F.lit(0)), F.lit(stride)
    )
    slices = F.transform(starts, lambda start: F.slice("words", start + 1, 2 * stride))
    counted = texts.withColumn("n_words", F.size("words").cast("long"))
    blocks = counted.select(
        *ROW_KEY, "n_words", F.posexplode_outer(slices).alias("number", "block")
    )
    tokens = F.array_intersect(F.lit(word_order), "block")
    return blocks.withColumns(
        {"start": F.col("number").cast("long") * stride, "tokens": tokens}
    )


def _find_candidate_pairs(blocks: DataFrame, index: DataFrame) -> DataFrame:
    """Return the block-template pairs that pass the filters, plus one marker row per text."""
    is_first = F.col("number") == 0
    tokens = F.when(is_first, F.array_append("tokens", F.lit(None))).otherwise(
        F.col("tokens")
    )
    probes = blocks.select("*", F.posexplode_outer(tokens).alias("place", "token"))
    prefix_filter = F.col("token") == F.col("template_token")
    length_filter = F.size("tokens") >= F.col("needed")
    max_overlap = F.least(
        F.size("tokens") - F.col("place"),
        F.size("template_tokens") - F.col("template_place"),
    )
    join_condition = prefix_filter & length_filter & (max_overlap >= F.col("needed"))
    pairs = probes.join(F.broadcast(index), join_condition, "left")
    pairs = pairs.withColumn("is_marker", is_first & F.col("token").isNull())
    return pairs.filter(F.col("template").isNotNull() | F.col("is_marker"))


def _verified_matches() -> Column:
    """Return a candidate's matches, or null. A pair is counted only at its rarest shared word."""
    overlap = F.array_intersect("tokens", "template_tokens")
    is_match = is_true(
        (F.size(overlap) >= F.col("needed")) & (F.get(overlap, 0) == F.col("token"))
    )
    verbatim_offsets = F.filter(
        F.sequence(F.lit(0), F.size("block") - 1),
        lambda offset: F.slice("block", offset + 1, F.size("wording"))
        == F.col("wording"),
    )
    offsets = F.when(F.col("verbatim"), verbatim_offsets).otherwise(F.array(F.lit(0)))
    containment = (F.size(overlap) / F.size("template_tokens")).alias("containment")

    def build_match(offset: Column) -> Column:
        return F.struct(
            (F.col("start") + offset).alias("start"), "template", "label", containment
        )

    return F.when(is_match, F.transform(offsets, build_match))
