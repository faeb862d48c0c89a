"""Tests for column functions and rule setting parsing."""

from datetime import date, datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from pactline.functions.contracts import contract_number, is_within_grace_period
from pactline.functions.dates import is_unreadable, lenient_date, strict_date
from pactline.functions.text import blank_to_null, first_non_blank, label_blank
from pactline.rules import DEFAULT_RULES, Rules

# Synthetic malformed dates. A plain cast would accept all but the first four.
UNPARSEABLE_DATES = [
    "TBD",
    " ",
    "2021-02-30",
    "٢٠٢١-٠٣-٠٤",
    "2021",
    "2021-3-4",
    " 2021-03-04",
    "2021-03-04\n",
    "2021-03-04T10:00",
    "0000-01-01",
]


def evaluate(spark, column_fn, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [result for (result,) in df.select(column_fn("value")).collect()]


def test_parses_only_valid_iso_dates(spark):
    values = ["2020-02-29", "", None, *UNPARSEABLE_DATES]
    assert evaluate(spark, lenient_date, values) == [date(2020, 2, 29)] + [None] * (
        len(values) - 1
    )
    assert evaluate(spark, is_unreadable, values) == [False] * 3 + [True] * len(
        UNPARSEABLE_DATES
    )


def test_strict_date_accepts_blanks_and_raises_on_malformed_input(spark):
    def parse_date(column):
        return strict_date(column, F.lit("row 7"))

    assert evaluate(spark, parse_date, ["2021-03-04", "", None]) == [
        date(2021, 3, 4),
        None,
        None,
    ]
    with pytest.raises(SparkRuntimeException, match="Unreadable date 'TBD' in row 7"):
        evaluate(spark, parse_date, ["TBD"])


def test_whitespace_is_not_blank(spark):
    values = [None, "", " ", "a"]
    assert evaluate(spark, blank_to_null, values) == [None, None, " ", "a"]
    assert evaluate(spark, label_blank, values) == ["Unknown", "Unknown", " ", "a"]
    assert evaluate(
        spark, lambda column: first_non_blank(column, F.lit("b")), values
    ) == list("bb a")


def test_contract_number_is_untrimmed_name_suffix(spark):
    names = ["Vertrag № 00000042", "42", "00000042 ", None]
    assert evaluate(spark, contract_number, names) == [
        "00000042",
        "42",
        "0000042 ",
        None,
    ]


def test_grace_period_ends_at_midnight_clamped_to_month_end(spark):
    load_times = [(datetime(2021, 2, 28),), (datetime(2021, 2, 28, 0, 0, 1),)]
    df = spark.createDataFrame(load_times, "cds_insert_ts timestamp_ntz")
    in_grace_period = df.select(
        is_within_grace_period(F.lit(date(2020, 12, 31)), DEFAULT_RULES)
    ).collect()
    assert in_grace_period == [(True,), (False,)]


def test_settings_are_parsed_by_field_type():
    settings = "grace_months=3 as_of=2022-01-31 strict_dates=True expired_loss_reasons=A,".split()
    assert DEFAULT_RULES.with_settings(settings) == Rules(
        grace_months=3,
        as_of=date(2022, 1, 31),
        strict_dates=True,
        expired_loss_reasons=("A", ""),
    )


@pytest.mark.parametrize(
    "setting", ["grace=3", "partner_type", "as_of=soon", "strict_dates=maybe"]
)
def test_invalid_setting_is_rejected(setting):
    with pytest.raises(ValueError, match=setting.rpartition("=")[2]):
        DEFAULT_RULES.with_settings([setting])
