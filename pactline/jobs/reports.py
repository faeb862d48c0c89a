"""Published report definitions and their storage layouts."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pactline.functions.columns import alias_columns
from pactline.plans.daily.history import (
    HISTORY_DAY,
    daily_contract_history,
    month_end_contract_history,
)
from pactline.plans.net_new.report import net_new_churn_report
from pactline.rules import Rules
from pactline.sources.crm import Source
from pactline.sources.stored import StoredTable


@dataclass(frozen=True)
class Report:
    """A report partitioned by its date column ``day``, or bucketed by ``key`` if one is set.

    For a report partitioned by day, ``build`` must return rows already laid out for that write.
    """

    build: Callable[[SparkSession, Source, Rules], DataFrame]
    day: str
    key: str | None = None

    @property
    def name(self) -> str:
        """The name of the report's output folder and catalog table."""
        return self.build.__name__

    def table(self, spark: SparkSession, path: str) -> StoredTable:
        """Return the report's stored table at ``path``."""
        if self.key:
            return StoredTable(spark, path, key=self.key)
        return StoredTable(spark, path, self.day, laid_out=True)


NET_NEW = Report(net_new_churn_report, "effective_startdate", key="sf_account_id")
DAILY = Report(daily_contract_history, HISTORY_DAY)
MONTH_ENDS = Report(month_end_contract_history, HISTORY_DAY)


def published_reports(month_ends: bool) -> list[Report]:
    """Return the net-new and daily reports, plus the month-end history if requested."""
    return [NET_NEW, DAILY, MONTH_ENDS] if month_ends else [NET_NEW, DAILY]


def row_counts() -> list[Column]:
    """Return the count aggregates that summarize a run's published output."""
    return alias_columns(
        row_count=F.count("*"),
        account_count=F.count_distinct("sf_account_id"),
        uncontracted_rows=F.count_if(F.col("contract_id").isNull()),
    )
