"""Full-refresh jobs that rebuild a table and replace its previous version."""

from pyspark.sql import DataFrame, SparkSession

from pactline.functions.dates import is_month_end_or_current_month
from pactline.jobs.reports import DAILY, MONTH_ENDS, NET_NEW, Report
from pactline.plans.changes.accounts import account_versions
from pactline.rules import DEFAULT_RULES, Rules
from pactline.sources.crm import Source, open_crm
from pactline.sources.scratch import scratch_scope
from pactline.sources.stored import resolve_output_folder, overwrite_table


def publish_net_new_report(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
    view: str = "net_new_churn_report",
) -> DataFrame:
    """Register the net-new and churn report as a temp view, and write it to ``output`` if set."""
    if output:
        report_df = _publish_report(NET_NEW, spark, source, rules, output)
    else:
        report_df = NET_NEW.build(spark, source, rules)
    report_df.createOrReplaceTempView(view)
    return spark.table(view)


def publish_daily_history(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Write the full daily contract history, partitioned by day."""
    return _publish_report(DAILY, spark, source, rules, output)


def publish_month_end_history(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Write the contract history for month ends and the current month, partitioned by day."""
    return _publish_report(MONTH_ENDS, spark, source, rules, output)


def publish_account_versions(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the account snapshots as versions with validity periods (SCD Type 2)."""
    return overwrite_table(account_versions(spark, source), output)


def thin_account_snapshots(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Write a copy of the account history, retaining only month ends and the ``as_of`` month.

    Exact duplicates are dropped. The source is not modified.
    """
    history_df = open_crm(spark, source).account_history
    retained_df = history_df.filter(
        is_month_end_or_current_month("snapshot_day", rules.as_of)
    )
    return overwrite_table(
        retained_df.drop("load_day").distinct(), output, "snapshot_day"
    )


def _publish_report(
    report: Report,
    spark: SparkSession,
    source: Source,
    rules: Rules,
    output: str | None,
) -> DataFrame:
    table = report.table(spark, resolve_output_folder(spark, output))
    with scratch_scope():
        table.replace(report.build(spark, source, rules))
    return table.read()
