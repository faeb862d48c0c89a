"""Value-level checks for unparseable dates, picklist variants and orphaned foreign keys."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pactline.functions.columns import first_match, alias_columns, sum_if
from pactline.functions.dates import is_unreadable, lenient_date
from pactline.functions.text import is_filled
from pactline.operators.joins import drop_matching
from pactline.operators.multisets import labels, union_by_name
from pactline.sources.crm import Source, open_crm
from pactline.sources.schemas import (
    ACCOUNTS,
    CONTRACTS,
    CRM_TABLES,
    OPPORTUNITIES,
    ORDERS,
    USERS,
    Table,
)

# The columns whose values the rules compare exactly.
PICKLISTS = {
    CONTRACTS: ["status", "sub_status", "mspbillingtype"],
    OPPORTUNITIES: ["stagename", "type"],
    ACCOUNTS: ["partner_type", "mspbillingtype"],
    ORDERS: ["status", "type"],
}

# Each table's foreign key columns, mapped to the tables they reference.
FOREIGN_KEYS = {
    CONTRACTS: {"accountid": ACCOUNTS, "sbqq__opportunity": OPPORTUNITIES},
    OPPORTUNITIES: {"accountid": ACCOUNTS, "ownerid": USERS},
    ACCOUNTS: {"parentid": ACCOUNTS, "ownerid": USERS},
    ORDERS: {
        "accountid": ACCOUNTS,
        "contract_id": CONTRACTS,
        "opportunityid": OPPORTUNITIES,
    },
}

_COLUMN_KEY = ["table_name", "column_name"]


def date_text_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the null, empty, parseable and unparseable values in each string-typed date column.

    Values are aggregated first, so that each distinct string is parsed only once.
    """
    crm = open_crm(spark, source)
    tables = [table for table in CRM_TABLES if table.date_texts]
    unpivoted = union_by_name(
        _unpivot_columns(crm[table], table, table.date_texts) for table in tables
    )
    audited_cols = [
        (table.name, column) for table in tables for column in table.date_texts
    ]
    value_counts = unpivoted.groupBy(*_COLUMN_KEY, "value").count()
    padded_counts = union_by_name(
        [value_counts, labels(spark, audited_cols, _COLUMN_KEY)]
    )
    raw_value = F.col("value")
    parsed_date = lenient_date("value")
    return padded_counts.groupBy(_COLUMN_KEY).agg(
        *alias_columns(
            null_rows=sum_if(raw_value.isNull(), "count"),
            empty_rows=sum_if(raw_value == "", "count"),
            readable_rows=sum_if(parsed_date.isNotNull(), "count"),
            unreadable_rows=sum_if(is_unreadable(raw_value), "count"),
            earliest=F.min(parsed_date),
            latest=F.max(parsed_date),
        )
    )


def picklist_variants(spark: SparkSession, source: Source) -> DataFrame:
    """Find picklist values that differ from the most common spelling only in case or padding.

    The rules require exact matches, so records with these values are silently dropped from reports.
    """
    crm = open_crm(spark, source)
    unpivoted = union_by_name(
        _unpivot_columns(crm[table].select("id", *columns).distinct(), table, columns)
        for table, columns in PICKLISTS.items()
    )
    spelling_counts = (
        unpivoted.filter(F.trim("value") != "")
        .groupBy(*_COLUMN_KEY, F.col("value").alias("spelling"))
        .agg(F.count("*").alias("record_count"))
    )
    variant_window = Window.partitionBy(*_COLUMN_KEY, F.lower(F.trim("spelling")))
    frequency_window = variant_window.orderBy(F.desc("record_count"), "spelling")
    with_most_common = spelling_counts.withColumns(
        {
            "usual_spelling": F.first("spelling").over(frequency_window),
            "usual_count": F.first("record_count").over(frequency_window),
        }
    )
    return with_most_common.filter(F.col("spelling") != F.col("usual_spelling"))


def orphan_references(spark: SparkSession, source: Source) -> DataFrame:
    """Return unmatched non-empty foreign keys in the current tables, with the referencing record."""
    crm = open_crm(spark, source)
    references = union_by_name(
        _unpivot_columns(crm[table], table, list(foreign_keys)).withColumn(
            "target",
            first_match(
                [
                    (F.col("column_name") == column, target.name)
                    for column, target in foreign_keys.items()
                ],
                None,
            ),
        )
        for table, foreign_keys in FOREIGN_KEYS.items()
    )
    primary_keys = union_by_name(
        crm[table].select(*alias_columns(target=F.lit(table.name), value="id"))
        for table in (ACCOUNTS, CONTRACTS, OPPORTUNITIES, USERS)
    )
    orphans = drop_matching(references.filter(is_filled("value")), primary_keys)
    return orphans.select(
        *_COLUMN_KEY, *alias_columns(record_id="id", missing_id="value")
    ).distinct()


def _unpivot_columns(df: DataFrame, table: Table, columns: list[str]) -> DataFrame:
    """Unpivot ``columns`` into ``(id, column_name, value, table_name)`` rows."""
    unpivoted = df.unpivot("id", columns, "column_name", "value")
    return unpivoted.withColumn("table_name", F.lit(table.name))
