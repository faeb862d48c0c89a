"""Source validation that fails a job before it writes any output."""

from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pactline.functions.columns import ColumnOrName
from pactline.functions.dates import strict_date
from pactline.sources.crm import read_raw_table
from pactline.sources.schemas import Table


class SourceError(Exception):
    """A source table is missing or does not match its declared schema."""


def validate_source_schemas(
    spark: SparkSession, source: str, tables: Iterable[Table]
) -> None:
    """Raise one error that lists every missing table, missing column and type mismatch.

    Reading with a declared schema would silently fill a missing column with nulls.
    Extra columns are allowed, and column names are matched case-insensitively.
    """
    errors = [
        error for table in tables for error in _find_schema_errors(spark, source, table)
    ]
    if errors:
        raise SourceError("; ".join(errors))


def validate_date_strings(
    df: DataFrame, key: str, date_columns: Mapping[str, ColumnOrName]
) -> None:
    """Fail if a populated date string cannot be parsed, reporting its label and record key.

    This runs as a separate pass so that the outcome doesn't depend on which rows and columns the
    optimizer prunes from a report.
    """
    parsed_dates = [
        strict_date(column, F.concat(F.lit(f"{label} of "), key))
        for label, column in date_columns.items()
    ]
    df.agg(*map(F.count, parsed_dates)).collect()


def _find_schema_errors(spark: SparkSession, source: str, table: Table) -> list[str]:
    try:
        dtypes = read_raw_table(spark, source, table).dtypes
    except AnalysisException as error:
        return [f"{table.name} cannot be read ({error.getCondition()})"]
    actual_types = {name.lower(): type_name for name, type_name in dtypes}
    errors = []
    for field in table.schema:
        expected_type = field.dataType.simpleString()
        actual_type = actual_types.get(field.name)
        if actual_type is None:
            errors.append(f"{table.name}.{field.name} is missing")
        elif actual_type != expected_type:
            errors.append(
                f"{table.name}.{field.name} is {actual_type}, not {expected_type}"
            )
    return errors
