"""Approximate distinct partner counts for any period, using daily HyperLogLog sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pactline.functions.columns import alias_columns
from pactline.functions.contracts import is_active, is_non_test_snapshot
from pactline.functions.dates import month_start
from pactline.functions.text import is_filled
from pactline.rules import DEFAULT_RULES, Rules
from pactline.sources.crm import Source, open_crm
from pactline.sources.stored import StoredTable, resolve_output_folder

# 2 ** 14 registers give a standard error of 0.8 percent.
_HLL_PRECISION = 14


def approx_distinct_partners(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Estimate distinct non-test accounts with an active contract per day, per month and overall.

    The source's daily sketches are merged into those stored at ``output``, from which all
    estimates are computed. Incremental runs need only new snapshots, and reruns are idempotent.
    """
    history = open_crm(spark, source).contract_history
    active = history.filter(
        is_active(rules) & is_non_test_snapshot() & is_filled("accountid")
    )
    new_sketches = active.groupBy("snapshot_day").agg(
        F.hll_sketch_agg("accountid", _HLL_PRECISION).alias("accounts")
    )
    sketch_table = StoredTable(spark, resolve_output_folder(spark, output))
    by_day = sketch_table.with_stored(new_sketches).groupBy("snapshot_day")
    sketch_table.replace(by_day.agg(F.hll_union_agg("accounts").alias("accounts")))
    return estimates_by_period(sketch_table.read())


def estimates_by_period(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into estimates at the ``day``, ``month`` and ``all`` grains."""
    period_starts = {
        "day": "snapshot_day",
        "month": month_start("snapshot_day"),
        "all": F.lit(None),
    }
    periods = [
        F.struct(alias_columns(period_kind=F.lit(kind), start=start))
        for kind, start in period_starts.items()
    ]
    exploded = sketches.select("*", F.inline(F.array(periods)))
    estimates = exploded.groupBy("period_kind", "start").agg(
        *alias_columns(
            period_start=F.coalesce("start", F.min("snapshot_day")),
            approx_accounts=F.hll_sketch_estimate(F.hll_union_agg("accounts")),
        )
    )
    return estimates.drop("start")
