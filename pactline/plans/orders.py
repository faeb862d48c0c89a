"""The first activated orders of each contract, used by both reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pactline.functions.accounts import is_partner
from pactline.functions.dates import lenient_date
from pactline.operators.joins import join_groups, semi_join_by_id
from pactline.rules import DEFAULT_RULES, Rules
from pactline.session import shuffle_partitions
from pactline.sources.crm import Crm, Source, open_crm

_PARTS_PER_TASK = 8


def first_activated_orders(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the earliest activated new order per partner account and contract, keeping ties.

    Orders without a parseable activation date are used only if the group has no other order.
    Test accounts and accounts with a null test flag are excluded.
    """
    crm = open_crm(spark, source)
    partners = crm.accounts.filter(is_partner(rules) & ~F.col("test_account"))
    new_orders = crm.orders.filter(
        (F.col("status") == rules.active_order_status)
        & (F.col("type") == rules.new_order_type)
    )
    orders = semi_join_by_id(new_orders, partners, "accountid").select(
        F.col("id").alias("orderid"),
        "accountid",
        "contract_id",
        lenient_date("activateddate").alias("activated_date"),
    )
    earliest = orders.groupBy("accountid", "contract_id").agg(
        F.min("activated_date").alias("activated_date")
    )
    return join_groups(orders, earliest, earliest.columns, "left_semi")


def with_first_orders(contracts: DataFrame, crm: Crm, rules: Rules) -> DataFrame:
    """Add ``orderid``, with one row per first order of the contract, or null if it has none.

    Orders without a contract all have an empty join key, and Spark cannot split skewed partitions
    on the right side of a left join. These orders are therefore salted, and a contract with an
    empty id is replicated across all salt values.
    """
    num_salts = shuffle_partitions(crm.spark) * _PARTS_PER_TASK
    is_empty = F.col("contract_id") == ""
    salt = F.when(is_empty, F.pmod(F.hash("orderid"), F.lit(num_salts))).otherwise(0)
    all_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_empty, num_salts - 1).otherwise(0))
    )
    orders = first_activated_orders(crm.spark, crm, rules)
    salted_orders = orders.select("contract_id", salt.alias("_part"), "orderid")
    salted_contracts = contracts.withColumn("_part", all_salts)
    return salted_contracts.join(salted_orders, ["contract_id", "_part"], "left").drop(
        "_part"
    )
