"""Company hierarchy derived from parent-child account relationships."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pactline.functions.columns import first_match, alias_columns, zero_if_null
from pactline.functions.contracts import is_active
from pactline.functions.text import blank_to_null, is_filled
from pactline.operators.hierarchy import find_roots, sum_over_descendants
from pactline.operators.joins import lookup
from pactline.rules import DEFAULT_RULES, Rules
from pactline.sources.crm import Source, open_crm


def account_ultimate_parent(spark: SparkSession, source: Source) -> DataFrame:
    """Return each account's root account and its depth in the hierarchy.

    ``chain_state`` is ``dangling`` if the root references a parent that doesn't exist, and ``loop``
    if the parent chain contains a cycle and so has no root.
    """
    accounts = open_crm(spark, source).accounts
    roots = find_roots(
        accounts.select("id", blank_to_null("parentid").alias("parentid"))
    )
    enriched_roots = lookup(
        roots, accounts, "root", top_account_name="name", dangles=is_filled("parentid")
    )
    chain_state = first_match(
        [(F.col("root").isNull(), "loop"), (F.col("dangles"), "dangling")], "ok"
    )
    return enriched_roots.select(
        *alias_columns(account_id="id", top_account_id="root"),
        "top_account_name",
        "depth",
        chain_state.alias("chain_state"),
    )


def hierarchy_contract_rollup(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Roll up account and activated contract counts over each account and its descendants.

    Accounts in a cycle are descendants of each other, so they share the same totals.
    """
    crm = open_crm(spark, source)
    active_contracts = crm.distinct_contracts("accountid", "status").filter(
        is_active(rules)
    )
    contract_counts = active_contracts.groupBy(F.col("accountid").alias("id")).count()
    measures = {
        "accounts": F.lit(1).cast("long"),
        "contracts": zero_if_null("count"),
        "active_accounts": F.col("count").isNotNull().cast("long"),
    }
    nodes = crm.accounts.join(contract_counts, "id", "left").select(
        "id", *alias_columns(parentid=blank_to_null("parentid"), **measures)
    )
    return sum_over_descendants(nodes, list(measures)).select(
        *alias_columns(
            account_id="id",
            family_accounts="total_accounts",
            own_contracts="contracts",
            family_contracts="total_contracts",
            family_active_accounts="total_active_accounts",
        )
    )
