"""Checks for contracts that violate the reports' assumption that contracts are sequential."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pactline.functions.columns import is_true, alias_columns
from pactline.functions.contracts import (
    CONTRACT_NUMBER_LENGTH,
    contract_number,
    effective_end_text,
    is_active,
)
from pactline.functions.dates import lenient_date
from pactline.functions.text import is_filled
from pactline.operators.intervals import with_overlap_count
from pactline.operators.ordered import MaxBefore, has_large_group, with_window_values
from pactline.rules import DEFAULT_RULES, Rules
from pactline.sources.crm import Source, open_crm


def overlapping_contracts(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return activated contracts that overlap others on the same account, with an overlap count.

    The daily history shows only one of them at a time.
    """
    end_date = lenient_date(
        F.coalesce(effective_end_text(), F.lit(rules.open_end.isoformat()))
    )
    contracts = open_crm(spark, source).distinct_contracts(
        "accountid",
        "status",
        *alias_columns(start_date=lenient_date("startdate"), end_date=end_date),
    )
    active_terms = contracts.filter(
        is_active(rules)
        & is_filled("accountid")
        & (F.col("start_date") <= F.col("end_date"))
    )
    return with_overlap_count(active_terms.drop("status"), "accountid").filter(
        F.col("overlap_count") > 0
    )


def contract_number_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return contracts whose number is unreliable as a chronological sort key, one row per issue.

    A number is ``malformed`` unless it is eight digits, ``shared`` if it is duplicated within the
    account, and ``out_of_order`` if a lower-numbered contract on the account starts later.
    """
    crm = open_crm(spark, source)
    contracts = crm.distinct_contracts(
        "accountid",
        *alias_columns(
            contract_number=contract_number("name"), start=lenient_date("startdate")
        ),
    ).filter(is_filled("accountid"))
    is_well_formed = is_true(
        F.col("contract_number").rlike(f"[0-9]{{{CONTRACT_NUMBER_LENGTH}}}")
    )
    keys = ["accountid", "contract_number"]
    number_stats = with_window_values(
        contracts.filter(is_well_formed)
        .groupBy(keys)
        .agg(*alias_columns(holders=F.count("*"), last_start=F.max("start"))),
        ["accountid"],
        ["contract_number"],
        has_large_group(crm.contracts, ["accountid"]),
        last_start_below=MaxBefore("last_start"),
    )
    issues = F.array(
        F.when(~is_well_formed, "malformed"),
        F.when(F.col("holders") > 1, "shared"),
        F.when(F.col("last_start_below") > F.col("start"), "out_of_order"),
    )
    findings = contracts.join(number_stats, keys, "left").select(
        "contract_id", F.explode(issues).alias("issue"), *keys
    )
    return findings.filter(F.col("issue").isNotNull())
