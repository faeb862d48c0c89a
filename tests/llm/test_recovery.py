"""Test that the pipeline produces the same pieces after executors lose shuffle output."""

import os

import corpus_pipeline
from tests.support.compare import to_multiset
from tests.support.losses import losing_shuffles
from tests.support.settings import LARGE_SCALE_SETTINGS, session_with

PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]


def test_pipeline_recovers_from_lost_shuffle_output(spark):
    session = session_with(spark, LARGE_SCALE_SETTINGS)
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    expected = to_multiset(corpus_pipeline.run(spark, data_dir).select(PIECE_COLUMNS))
    with losing_shuffles(session):
        pieces = corpus_pipeline.run(session, data_dir)
    assert to_multiset(pieces.select(PIECE_COLUMNS)) == expected

    sequence_lengths = {}
    for piece in pieces.orderBy("offset").collect():
        assert piece.offset == sequence_lengths.get(piece.sequence_id, 0)
        sequence_lengths[piece.sequence_id] = piece.offset + piece.length
    assert max(sequence_lengths.values()) <= 2048
