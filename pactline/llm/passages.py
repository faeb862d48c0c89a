"""Substring deduplication with sharded Aho-Corasick automata of repeated passages.

1. Fingerprint each word window with an anchor, its minimum n-gram hash (winnowing; Schleimer et
   al., 2003). Identical windows have identical anchors, so only text segments around a repeated
   anchor can be duplicates. The anchor also determines the segment's shard.
2. Within each shard, verify which windows repeat and merge those that always occur consecutively
   into passages.
3. Compile each shard's passages into automata and use them to locate every occurrence.

This matches all documents against all passages, but each segment is scanned only by the shard that
can match it. The cost scales with corpus size, not with corpus size times shard count.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pactline.functions.columns import is_true, alias_columns, zero_if_null
from pactline.llm.batches import chunk_by_weight, chunk_text_batches, to_batch
from pactline.llm.tables import ROW_KEY, keyed_rows, keyed_texts, leaves_only_its_result
from pactline.llm.words import Words, ngram_hashes, split_words, extract_words
from pactline.operators.joins import join_groups, with_group_aggregates
from pactline.operators.ordered import preceding_rows_frame
from pactline.session import shuffle_partitions
from pactline.sources.scratch import materialize

_SPAN_SCHEMA = pa.schema(dict.fromkeys([*ROW_KEY, "start", "end"], pa.int64()))
_ANCHOR_SCHEMA = _SPAN_SCHEMA.append(pa.field("anchor", pa.int64()))
_WINDOW_SCHEMA = pa.schema(dict.fromkeys(["shard", "owner", "window"], pa.int64()))
_PASSAGE_SCHEMA = pa.schema(
    {"shard": pa.int64(), "passage": pa.string(), "elsewhere": pa.bool_()}
)

_SEGMENT_WORDS = 4096
_SHARDS_PER_TASK = 4
_COPIES_PER_SLICE = 128
_AUTOMATON_CHARACTERS = 500_000


@leaves_only_its_result
def find_repeated_spans(
    documents: DataFrame, window: int = 35, *, shard_words: int = 200_000
) -> DataFrame:
    """Find the spans covered by any run of ``window`` words that occurs more than once.

    Words are split on ASCII whitespace and compared without normalization. The other occurrence
    may be in the same document, overlap the first, or be in a duplicate row. Returns ``doc_id``,
    ``row_hash`` and ``spans`` (sorted, disjoint ``[start, end)`` word ranges) for documents with
    at least one span. Null and short texts have none. Null or duplicate ids do not affect matching.

    ``shard_words`` is roughly how many words a task holds in memory. It never changes the result.
    """
    if window < 1 or shard_words < 1:
        raise ValueError("window and shard_words must be positive")
    texts = keyed_texts(documents)
    anchors = texts.mapInArrow(
        partial(_find_anchors, window), from_arrow_schema(_ANCHOR_SCHEMA)
    )
    candidates = materialize(
        _find_candidate_ranges(materialize(anchors), window, shard_words)
    )
    segments = _with_shards(
        materialize(_extract_segments(texts, candidates)), shard_words
    )
    passages = _find_repeated_passages(segments, window)
    shards = segments.groupBy("shard").cogroup(passages.groupBy("shard"))
    return _merge_spans(
        shards.applyInArrow(_locate_passages, from_arrow_schema(_SPAN_SCHEMA))
    )


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 35,
    *,
    count_column: str = "n_removed",
    **options,
) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans`` from each row's ``text``.

    All occurrences are removed, including the first. The remaining text keeps its whitespace, and
    null texts and texts without repeats are unchanged. ``count_column`` is set to the number of
    words removed.
    """
    spans = find_repeated_spans(documents, window, **options)
    with_spans = join_groups(keyed_rows(documents), spans, ROW_KEY, "left")
    affected = F.when(F.col("spans").isNotNull(), F.col("row.text"))
    # Mark the UDF nondeterministic so that the optimizer does not inline it into downstream
    # filters, each of which would need another Python worker.
    cleaned = F.arrow_udf(_remove_spans_batch, "string").asNondeterministic()(
        affected, F.col("spans")
    )
    n_removed = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    columns = {name: F.col("row")[name] for name in documents.columns}
    columns |= {
        "text": F.coalesce(cleaned, "row.text"),
        count_column: zero_if_null(n_removed),
    }
    return with_spans.select(*alias_columns(**columns))


def _find_anchors(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per anchor occurrence, with the word range of the windows that selected it."""
    anchor_words = (window + 1) // 2
    for chunk in chunk_text_batches(batches):
        words = split_words(chunk["text"])
        if not len(starts := words.window_starts(window)):
            continue
        hashes = ngram_hashes(words.hashes(), anchor_words)
        anchors = _sliding_minimum(hashes, window - anchor_words + 1)[starts]
        same_anchor = (
            (np.diff(starts) == 1)
            & (np.diff(anchors) == 0)
            & (hashes[starts] != anchors)[:-1]
        )
        first = np.flatnonzero(np.append(True, ~same_anchor))
        last = np.flatnonzero(np.append(~same_anchor, True))
        rows = words.text_of(starts[first])
        keys = [chunk[name].take(rows) for name in ROW_KEY]
        ranges = [
            starts[first] - words.offsets[rows],
            starts[last] - words.offsets[rows] + window,
        ]
        yield pa.record_batch(
            [*keys, *ranges, anchors[first].view(np.int64)], schema=_ANCHOR_SCHEMA
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _find_candidate_ranges(
    anchors: DataFrame, window: int, shard_words: int
) -> DataFrame:
    """Return each document's word ``ranges`` around repeated anchors.

    Each anchor is assigned an owner, one of the documents containing it, which is the shard key.
    Anchors in a long duplicate mostly share an owner, so the duplicate is not fragmented. Skewed
    owners with too many duplicates for one shard are split into ``slices`` (salt buckets).
    """
    n_words = F.sum(F.col("end") - F.col("start"))
    anchor_stats = anchors.groupBy("anchor").agg(
        *alias_columns(owner=F.min("row_hash"), places=F.count("*"), words=n_words)
    )
    by_owner = Window.partitionBy("owner")
    loads = (
        F.sum("words").over(by_owner) / shard_words,
        F.max("places").over(by_owner) / _COPIES_PER_SLICE,
    )
    n_slices = F.ceil(F.greatest(*loads))
    repeated = anchor_stats.where(F.col("places") > 1).select(
        "anchor", "owner", n_slices.alias("slices")
    )
    candidates = join_groups(anchors, repeated, ["anchor"]).drop("anchor").distinct()

    by_doc = Window.partitionBy(*ROW_KEY).orderBy("start")
    segment_key = F.struct("owner", F.floor(F.col("start") / _SEGMENT_WORDS))
    is_adjacent = F.lag("end").over(by_doc) == F.col("start") + window - 1
    continues_range = is_true(
        is_adjacent & (F.lag(segment_key).over(by_doc) == segment_key)
    )
    flagged = candidates.withColumn("opens", (~continues_range).cast("int"))
    numbered = flagged.withColumn("number", F.sum("opens").over(by_doc))
    ranges = numbered.groupBy(*ROW_KEY, "number", "owner", "slices").agg(
        *alias_columns(start=F.min("start"), end=F.max("end"))
    )
    range_list = F.collect_list(F.struct("start", "end", "owner", "slices"))
    return ranges.groupBy(*ROW_KEY).agg(range_list.alias("ranges"))


def _extract_segments(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Extract each candidate range as single-spaced text, salted across its owner's slices."""
    tokenized = join_groups(texts, candidates, ROW_KEY).withColumn(
        "words", extract_words("text")
    )
    segments = F.transform(
        "ranges",
        lambda r: r.withField(
            "text",
            F.array_join(F.slice("words", r["start"] + 1, r["end"] - r["start"]), " "),
        ),
    )
    salt = F.pmod(F.xxhash64(F.monotonically_increasing_id()), "slices")
    return tokenized.select(*ROW_KEY, F.inline(segments)).withColumn("slice", salt)


def _with_shards(stretches: DataFrame, shard_words: int) -> DataFrame:
    n_words = stretches.agg(zero_if_null(F.sum(F.col("end") - F.col("start")))).first()[
        0
    ]
    n_tasks = shuffle_partitions(stretches.sparkSession)
    n_shards = max(_SHARDS_PER_TASK * n_tasks, n_words // shard_words)
    return stretches.withColumn(
        "shard", F.pmod(F.xxhash64("owner", "slice"), F.lit(n_shards))
    )


def _find_repeated_passages(stretches: DataFrame, window: int) -> DataFrame:
    """Find each shard's repeated passages, including windows shared across an owner's slices."""

    def list_windows(shard: pa.Table) -> pa.Table:
        return _distinct_windows(shard, window)

    def merge_windows(shard: pa.Table, shared_windows: pa.Table) -> pa.Table:
        return _merge_repeated_windows(shard, shared_windows, window)

    salted = stretches.where(F.col("slices") > 1).groupBy("shard")
    windows = materialize(
        salted.applyInArrow(list_windows, from_arrow_schema(_WINDOW_SCHEMA))
    )
    window_counts = with_group_aggregates(
        windows, ["owner", "window"], holders=F.count("*")
    )
    cross_shard_windows = window_counts.where(F.col("holders") > 1).select(
        "shard", "window"
    )
    shards = stretches.groupBy("shard").cogroup(cross_shard_windows.groupBy("shard"))
    return shards.applyInArrow(merge_windows, from_arrow_schema(_PASSAGE_SCHEMA))


def _hash_windows(
    stretches: pa.Table, window: int
) -> tuple[Words, np.ndarray, np.ndarray]:
    words = split_words(stretches["text"])
    starts = words.window_starts(window)
    return words, starts, ngram_hashes(words.hashes(), window)[starts].view(np.int64)


def _distinct_windows(stretches: pa.Table, window: int) -> pa.Table:
    words, starts, hashes = _hash_windows(stretches, window)
    unique_hashes, first = np.unique(hashes, return_index=True)
    origins = stretches.select(["shard", "owner"]).take(words.text_of(starts[first]))
    return origins.append_column("window", pa.array(unique_hashes))


def _merge_repeated_windows(
    stretches: pa.Table, shared_windows: pa.Table, window: int
) -> pa.Table:
    """Merge repeated windows that always occur consecutively into passages."""
    words, starts, hashes = _hash_windows(stretches, window)
    unique_hashes, first, inverse, counts = np.unique(hashes, True, True, True)
    in_other_shard = np.isin(unique_hashes, shared_windows["window"].to_numpy())
    repeats = in_other_shard | (counts > 1)

    next_ids = np.append(
        np.where(np.diff(words.text_of(starts)) == 0, inverse[1:], -1), -1
    )
    successor = next_ids[first]
    one_successor = np.bincount(inverse, next_ids == successor[inverse]) == counts
    can_merge = (
        repeats
        & one_successor
        & (successor >= 0)
        & repeats[successor]
        & (counts[successor] == counts)
    )
    is_head = repeats.copy()
    is_head[successor[can_merge]] = False

    heads = np.sort(first[is_head])
    tails = np.sort(first[repeats & ~can_merge])
    bounds = zip(words.starts[starts[heads]], words.ends[starts[tails] + window - 1])
    passages = pa.array([words.data[start:end] for start, end in bounds], pa.string())
    shard_ids = np.full(len(passages), stretches["shard"][0].as_py())
    return pa.table(
        [shard_ids, passages, in_other_shard[inverse[heads]]], schema=_PASSAGE_SCHEMA
    )


def _locate_passages(stretches: pa.Table, passages: pa.Table) -> pa.Table:
    """Scan a shard's segments with its automata and return the matching word ranges."""
    texts = [f" {text} " for text in stretches["text"].to_pylist()]
    patterns = [f" {passage} " for passage in passages["passage"].to_pylist()]
    in_other_shard = passages["elsewhere"].to_pylist()
    origins = list(zip(*stretches.select([*ROW_KEY, "start"]).to_pydict().values()))
    spans = []
    for pattern_id, occurrences in _find_occurrences(patterns, texts).items():
        # Skip false positives: a window hash collision yields a passage that occurs only once.
        if len(occurrences) > 1 or in_other_shard[pattern_id]:
            length = patterns[pattern_id].count(" ") - 1
            for text_index, end in occurrences:
                *key, offset = origins[text_index]
                spans.append((*key, offset + end - length, offset + end))
    return pa.table(to_batch(spans, _SPAN_SCHEMA))


def _find_occurrences(
    patterns: list[str], texts: list[str]
) -> dict[int, list[tuple[int, int]]]:
    """Map each pattern index to its occurrences as (text index, exclusive end word offset)."""
    occurrences = defaultdict(list)
    for chunk in chunk_by_weight(
        enumerate(patterns), lambda entry: len(entry[1]), _AUTOMATON_CHARACTERS
    ):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for pattern_id, pattern in chunk:
            automaton.add_word(pattern, pattern_id)
        automaton.make_automaton()
        for text_index, text in enumerate(texts):
            n_words, cursor = 0, 1
            for last_char, pattern_id in automaton.iter(text):
                n_words += text.count(" ", cursor, last_char + 1)
                cursor = last_char + 1
                occurrences[pattern_id].append((text_index, n_words))
    return occurrences


def _merge_spans(spans: DataFrame) -> DataFrame:
    by_doc = Window.partitionBy(*ROW_KEY).orderBy("start", "end")
    is_new_span = ~is_true(
        F.col("start") <= F.max("end").over(preceding_rows_frame(by_doc))
    )
    flagged = spans.withColumn("opens", is_new_span.cast("int"))
    numbered = flagged.withColumn("number", F.sum("opens").over(by_doc))
    span = F.struct(*alias_columns(start=F.min("start"), end=F.max("end")))
    disjoint = numbered.groupBy(*ROW_KEY, "number").agg(span.alias("span"))
    return disjoint.groupBy(*ROW_KEY).agg(
        F.array_sort(F.collect_list("span")).alias("spans")
    )


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    cleaned = [
        _remove_spans(text.as_py(), ranges.as_py()) if text.is_valid else None
        for text, ranges in zip(texts, spans)
    ]
    return pa.array(cleaned, pa.string())


def _remove_spans(text: str, spans: list[dict[str, int]]) -> bytes:
    """Remove each span and its trailing whitespace, plus leading whitespace if it ends the text."""
    words = split_words([text])
    parts, position = [], words.text_starts[0]
    for span in spans:
        parts.append(words.data[position : words.starts[span["start"]]])
        if span["end"] == len(words.starts):
            return b"".join(parts).rstrip()
        position = words.starts[span["end"]]
    return b"".join([*parts, words.data[position : words.text_starts[1] - 1]])
