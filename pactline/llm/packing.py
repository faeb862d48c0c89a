"""Pack tokenized documents into training sequences using bounded-space online best fit.

Each partition is tokenized and packed in one pass, so no text or tokens are shuffled. A task keeps
a bounded number of sequences open and closes the fullest when it needs another (Csirik and Johnson,
"Bounded Space On-Line Bin Packing: Best Is Better than First", 2001).
"""

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pactline.functions.columns import alias_columns
from pactline.llm.batches import (
    BATCH_BYTES,
    chunk_text_batches,
    to_batch,
    use_small_batches,
)
from pactline.llm.tables import keyed_texts
from pactline.llm.tokens import ID_TYPE, TextEncoder, WordEncoder

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
    }
)
_SEQUENCE_BITS = 36


class OpenBins:
    """Best-fit bin packer with at most ``max_open`` open bins.

    A bitmask indexes free space: bit ``n`` is set while an open bin has exactly ``n`` free slots.
    """

    def __init__(self, capacity: int, max_open: int):
        self._capacity = capacity
        self._limit = max_open
        self._bits = 0
        self._by_free: dict[int, list[int]] = defaultdict(list)
        self._open = 0
        self._made = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the best-fit bin and return the bin id and the item's offset."""
        if fit_mask := self._bits >> length:
            free = length + _lowest_set_bit(fit_mask)
            bin_id = self._take(free)
        else:
            free, bin_id = self._capacity, self._made
            self._made += 1
        if free > length:
            if self._open == self._limit:
                self._take(_lowest_set_bit(self._bits))
            self._by_free[free - length].append(bin_id)
            self._bits |= 1 << (free - length)
            self._open += 1
        return bin_id, self._capacity - free

    def _take(self, free: int) -> int:
        bins = self._by_free[free]
        if len(bins) == 1:
            self._bits ^= 1 << free
        self._open -= 1
        return bins.pop()


def pack_documents(
    documents: DataFrame,
    vocabulary_file: str,
    *,
    capacity: int = 2048,
    end_id: int = 0,
    open_bins: int = 1024,
    by_word: bool = False,
) -> DataFrame:
    """Pack each document, followed by ``end_id``, into sequences of at most ``capacity`` tokens.

    Only documents that exceed the capacity are split, into full pieces and a remainder. Returns
    one row per piece with ``doc_id``, ``piece``, ``start`` (token offset in the document),
    ``length``, ``ids`` (little-endian 32-bit), ``sequence_id`` and ``offset``. The vocabulary file
    must be readable on every executor. Set ``by_word`` for a tokenizer that drops whitespace; see
    ``WordEncoder``.

    Null or empty text produces only the end token. Every row is packed, including duplicates and
    rows with a null id. Partitions are sorted first so that task retries are deterministic.
    """
    if capacity < 1 or open_bins < 1:
        raise ValueError("capacity and open_bins must be positive")
    use_small_batches(documents.sparkSession)
    # Python workers keep broadcast values across tasks, so the encoder's word cache is reused.
    encoder_cache = documents.sparkSession.sparkContext.broadcast([])

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not encoder_cache.value:
            encoder_cache.value.append(
                (WordEncoder if by_word else TextEncoder)(vocabulary_file)
            )
        encoder = encoder_cache.value[0]
        bins = OpenBins(capacity, open_bins)
        base_id = TaskContext.get().partitionId() << _SEQUENCE_BITS
        for chunk in chunk_text_batches(batches, BATCH_BYTES):
            pieces = _split_into_pieces(
                chunk["doc_id"], encoder.encode(chunk["text"]), capacity, end_id
            )
            packed_rows = []
            # Pack each chunk's pieces longest first so that the short ones fill the gaps.
            for doc_id, start, ids in sorted(pieces, key=lambda piece: -len(piece[2])):
                length = len(ids) // ID_TYPE.itemsize
                bin_id, offset = bins.place(length)
                piece = start // capacity
                packed_rows.append(
                    (doc_id, piece, start, length, ids, base_id + bin_id, offset)
                )
            yield to_batch(packed_rows, _PIECE_SCHEMA)

    sorted_texts = keyed_texts(documents).sortWithinPartitions("row_hash", "doc_id")
    return sorted_texts.mapInArrow(pack_partition, from_arrow_schema(_PIECE_SCHEMA))


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one training row per ``sequence_id``, with ``ids``, ``doc_ids`` and ``offsets``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, part_ids: F.concat(acc, part_ids)
    )
    sequences = pieces.groupBy("sequence_id").agg(parts)
    return sequences.select(
        "sequence_id",
        *alias_columns(ids=ids, doc_ids="parts.doc_id", offsets="parts.offset"),
    )


def _split_into_pieces(
    doc_ids: pa.Array, encoded: pa.LargeListArray, capacity: int, end_id: int
) -> Iterator[tuple[int | None, int, bytes]]:
    values = encoded.values.to_numpy()
    offsets = encoded.offsets.to_pylist()
    id_width = ID_TYPE.itemsize
    for doc_id, doc_start, doc_end in zip(doc_ids.to_pylist(), offsets, offsets[1:]):
        ids = values[doc_start:doc_end].tobytes() + end_id.to_bytes(id_width, "little")
        for start in range(0, len(ids) // id_width, capacity):
            yield doc_id, start, ids[start * id_width : (start + capacity) * id_width]


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
