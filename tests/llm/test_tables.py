"""Tests for the DataFrame helpers shared by the corpus operators."""

from pactline.llm.tables import repeat_rows
from tests.llm.support import table


def test_repeats_each_row_by_its_count_column(spark):
    counts = [1, 2, 65_535, 65_536, 65_537, 200_000]
    repeated_df = repeat_rows(table(spark, zip(counts), "times long"), "times")
    assert repeated_df.columns == ["times"]
    assert dict(repeated_df.groupBy("times").count().collect()) == dict(
        zip(counts, counts)
    )
