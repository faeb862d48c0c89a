"""Schema definitions for the CRM tables."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Snapshot time (row copied to history) and load time (row loaded from the CRM).
SNAPSHOT_TS = "cds_history_insert_ts"
LOAD_TS = "cds_insert_ts"
_TIMESTAMPS = tuple(
    StructField(name, TimestampNTZType()) for name in (SNAPSHOT_TS, LOAD_TS)
)

# String columns that contain dates, across all tables.
_DATE_TEXTS = {
    "startdate",
    "enddate",
    "date_of_cancellation",
    "createddate",
    "closedate",
    "activateddate",
    "effectivedate",
    "partner_consultant_assigned_date",
}


@dataclass(frozen=True)
class Table:
    """A source table definition: string columns followed by columns of other types."""

    name: str
    texts: tuple[str, ...]
    typed: tuple[StructField, ...] = ()

    @property
    def schema(self) -> StructType:
        """The schema used to read the table."""
        return StructType(
            [*(StructField(name, StringType()) for name in self.texts), *self.typed]
        )

    @property
    def columns(self) -> list[str]:
        """The names of all columns, in order."""
        return self.schema.fieldNames()

    @property
    def date_texts(self) -> list[str]:
        """The names of the string columns that contain dates."""
        return [name for name in self.texts if name in _DATE_TEXTS]

    @property
    def is_history(self) -> bool:
        """Whether the table holds daily snapshots rather than the current state."""
        return SNAPSHOT_TS in self.columns


def _table(name: str, texts: str, *typed_fields: StructField) -> Table:
    return Table(name, tuple(texts.split()), typed_fields)


CONTRACTS = _table(
    "sf_contract_cds",
    "id accountid name status sub_status mspbillingtype startdate enddate date_of_cancellation "
    "sbqq__opportunity",
)
OPPORTUNITIES = _table(
    "sf_opportunity_cds", "id accountid ownerid name stagename type po closedate"
)
ACCOUNTS = _table(
    "sf_account_cds",
    "id parentid name ownerid partner_type mspbillingtype",
    StructField("test_account", BooleanType()),
)
USERS = _table("sf_user_cds", "id name")
ORDERS = _table(
    "sf_order_cds",
    "id accountid contract_id opportunityid status type activateddate effectivedate",
)
CONTRACT_HISTORY = _table(
    "sf_contract_cds_history",
    "id accountid name status sub_status startdate enddate date_of_cancellation createddate "
    "currencyisocode paymentmethod paymentterms mspbillingtype test_account",
    *_TIMESTAMPS,
)
ACCOUNT_HISTORY = _table(
    "sf_account_cds_history",
    "id parentid name ownerid partner_type msp_type dynamicusage_tier partner_tier1 geo "
    "nebula_account_id mspbillingtype partner_consultant partner_consultant_assigned_date",
    *_TIMESTAMPS,
)
OPPORTUNITY_HISTORY = _table(
    "sf_opportunity_cds_history", "id type stagename closedate", *_TIMESTAMPS
)
ORDER_HISTORY = _table(
    "sf_order_cds_history",
    "id accountid opportunityid status effectivedate currencyisocode payment_method "
    "sbqq__paymentterm msp_billing_type",
    *_TIMESTAMPS,
)
USER_HISTORY = _table("sf_user_cds_history", "id name", *_TIMESTAMPS)
OVERRIDES = _table(
    "manual_overrides", "record_id kind", StructField("override_date", DateType())
)
FIELD_CHANGES = _table(
    "sf_field_changes",
    "table_name record_id field old_value new_value",
    StructField("change_id", LongType()),
    StructField("changed_ts", TimestampNTZType()),
)

CURRENT_TABLES = (CONTRACTS, OPPORTUNITIES, ACCOUNTS, USERS, ORDERS)
HISTORY_TABLES = (
    CONTRACT_HISTORY,
    ACCOUNT_HISTORY,
    OPPORTUNITY_HISTORY,
    ORDER_HISTORY,
    USER_HISTORY,
)
CRM_TABLES = (*CURRENT_TABLES, *HISTORY_TABLES)
REPORT_TABLES = (*CRM_TABLES, OVERRIDES)
ALL_TABLES = (*REPORT_TABLES, FIELD_CHANGES)
