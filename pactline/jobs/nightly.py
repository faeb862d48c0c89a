"""Nightly job that writes both reports to storage and optionally registers them in a catalog."""

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pactline.functions.columns import alias_columns
from pactline.jobs.landing import landed_table, with_landed_history
from pactline.jobs.reports import Report, published_reports, row_counts
from pactline.operators.multisets import union_by_name
from pactline.rules import DEFAULT_RULES, Rules
from pactline.session import aggregation_task_count, run_concurrently
from pactline.sources.catalog import publish_table, drop_replaced_versions
from pactline.sources.checks import validate_source_schemas
from pactline.sources.crm import CATALOG_PREFIX, read_raw_table, open_crm, table_path
from pactline.sources.schemas import HISTORY_TABLES, REPORT_TABLES, Table
from pactline.sources.scratch import scratch_scope
from pactline.sources.stored import StoredTable, resolve_output_folder

RUN_RECORD = "run_record"


def nightly_run(
    spark: SparkSession,
    source: str,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
    month_ends: bool = False,
    landing: str | None = None,
) -> DataFrame:
    """Validate the sources, write both reports under ``output``, and record a run summary.

    A run is identified by its source files and rules. Rerunning with the same inputs skips
    completed reports. A report's previous version stays readable until the new one is complete.
    ``month_ends`` adds the month-end history as a third table. If ``landing`` is set, history is
    read from the landed or repaired tables in that directory.
    """
    tables = [table for table in REPORT_TABLES if not (landing and table.is_history)]
    validate_source_schemas(spark, source, tables)
    landed_paths = [
        landed_table(spark, landing, table).folders()
        for table in HISTORY_TABLES
        if landing
    ]
    output, run_id = resolve_output_folder(spark, output), _compute_run_id(
        spark, source, tables, (rules, landed_paths)
    )
    crm = with_landed_history(open_crm(spark, source), landing)

    def publish(report: Report) -> DataFrame:
        table = report.table(spark, f"{output}/{report.name}")
        report_df = _read_or_build(
            table, run_id, lambda: report.build(spark, crm, rules)
        )
        date_range_cols = alias_columns(
            first_day=F.min(report.day), last_day=F.max(report.day)
        )
        name_col = F.lit(report.name).alias("output_name")
        return report_df.coalesce(aggregation_task_count(spark)).agg(
            name_col, *row_counts(), *date_range_cols
        )

    summary_dfs = run_concurrently(spark, publish, published_reports(month_ends))
    run_record_table = StoredTable(spark, f"{output}/{RUN_RECORD}")
    return _read_or_build(
        run_record_table,
        f"{run_id} of {len(summary_dfs)}",
        lambda: union_by_name(summary_dfs),
    )


def publish_to_catalog(
    spark: SparkSession,
    source: str,
    database: str,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
    month_ends: bool = False,
    landing: str | None = None,
) -> DataFrame:
    """Run the nightly job, register its tables in ``database``, and return daily row counts.

    Files are written under ``output``, by default within the database location. The catalog is
    updated only after all tables are written, so a failed run leaves published data readable.
    """
    output = output or _get_default_output_path(spark, database)
    nightly_run(spark, source, rules, output, month_ends, landing)
    count_dfs = []
    for report in published_reports(month_ends):
        publish_table(
            report.table(spark, f"{output}/{report.name}"), f"{database}.{report.name}"
        )
        group_cols = alias_columns(table_name=F.lit(report.name), report_day=report.day)
        count_dfs.append(
            spark.table(f"{database}.{report.name}")
            .groupBy(*group_cols)
            .agg(*row_counts())
        )
    return union_by_name(count_dfs)


def drop_replaced_tables(
    spark: SparkSession, database: str, output: str | None = None
) -> list[str]:
    """Drop superseded table versions from ``database`` and return the paths safe to delete."""
    output = output or _get_default_output_path(spark, database)
    obsolete_paths = []
    for report in published_reports(month_ends=True):
        if spark.catalog.tableExists(table_name := f"{database}.{report.name}"):
            obsolete_paths += drop_replaced_versions(
                report.table(spark, f"{output}/{report.name}"), table_name
            )
    return obsolete_paths


def _get_default_output_path(spark: SparkSession, database: str) -> str:
    return f"{spark.catalog.getDatabase(database).locationUri}/pactline"


def _read_or_build(
    table: StoredTable, run_id: str, build: Callable[[], DataFrame]
) -> DataFrame:
    if table.steps()[-1:] != [run_id]:
        with scratch_scope():
            table.replace(build(), run_id)
    return table.read()


def _compute_run_id(
    spark: SparkSession, source: str, tables: list[Table], settings: tuple
) -> str:
    """Hash the settings and the paths, sizes and modification times of all source files.

    If a catalog table reports no input files, changes cannot be detected, so a random ID is used.
    """
    paths = [table_path(source, table) for table in tables]
    if source.startswith(CATALOG_PREFIX):
        files_by_table = [
            read_raw_table(spark, source, table).inputFiles() for table in tables
        ]
        if not all(files_by_table):
            return uuid.uuid4().hex
        paths = [path for files in files_by_table for path in files]
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(paths)
    )
    fingerprint = files_df.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]
    return hashlib.sha256(f"{fingerprint} {settings}".encode()).hexdigest()[:16]
