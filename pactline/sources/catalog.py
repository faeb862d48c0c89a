"""Publish stored tables to the catalog so any Spark session can read them without this library.

Each published version is an external table over exactly that version's folders. Consumers query a
view that points to the latest version, so switching versions is atomic.
"""

import re
import uuid

from pactline.sources.stored import StoredTable

_TABLE_NAME_PATTERN = re.compile(r"\w+(\.\w+)+")
_COPY_NAME_TEMPLATE = "{name}__copy_{id}"


def publish_table(table: StoredTable, name: str) -> None:
    """Publish the current version as ``database.table``, preserving its partitioning."""
    spark = table.spark
    df = table.read(with_folder_columns=True)
    version_table = _COPY_NAME_TEMPLATE.format(
        name=_validate_table_name(name), id=uuid.uuid4().hex
    )
    partitions = table.partitions()
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partitions[0])})" if partitions else ""
    )
    location = _quote_sql_string(
        table.data_folder if partitions else f"{table.path}/no_rows"
    )
    schema_ddl = df.schema.toNullable().toDDL()
    spark.sql(
        f"CREATE TABLE {version_table} ({schema_ddl}) USING parquet {partition_clause} LOCATION {location}"
    )
    if partitions:
        specs = (
            ", ".join(f"{key} = '{value}'" for key, value in p.items())
            for p in partitions
        )
        spark.sql(
            f"ALTER TABLE {version_table} ADD "
            + " ".join(f"PARTITION ({spec})" for spec in specs)
        )
    view_columns = ", ".join(table.read().columns)
    view_definition = f"TBLPROPERTIES ('copy' = '{version_table}') AS SELECT {view_columns} FROM {version_table}"
    spark.sql(f"CREATE OR REPLACE VIEW {name} {view_definition}")


def drop_replaced_versions(table: StoredTable, name: str) -> list[str]:
    """Drop superseded versions of a published table from the catalog without deleting files.

    Returns the folders no longer referenced by either the published view or the stored table.
    """
    sql = table.spark.sql
    database = _validate_table_name(name).rpartition(".")[0]
    current_table = sql(f"SHOW TBLPROPERTIES {name} ('copy')").first().value
    version_pattern = re.compile(
        _COPY_NAME_TEMPLATE.format(name=re.escape(name), id="[0-9a-f]{32}"),
        re.IGNORECASE,
    )
    for entry in sql(f"SHOW TABLES IN {database}").collect():
        if (
            version_pattern.fullmatch(table_name := f"{database}.{entry.tableName}")
            and table_name != current_table
        ):
            sql(f"DROP TABLE {table_name}")
    has_rows = "write" in table.spark.table(current_table).columns
    partitions = sql(f"SHOW PARTITIONS {current_table}").collect() if has_rows else []
    published_folders = {f"{table.data_folder}/{row.partition}" for row in partitions}
    return [
        folder for folder in table.unused_folders() if folder not in published_folders
    ]


def _validate_table_name(name: str) -> str:
    if not _TABLE_NAME_PATTERN.fullmatch(name):
        raise ValueError(f"'{name}' is not a name like database.table")
    return name.lower()


def _quote_sql_string(text: str) -> str:
    return "'" + re.sub(r"(['\\])", r"\\\1", text) + "'"
