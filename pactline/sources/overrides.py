"""Manual overrides for individual records, maintained in a table to avoid hardcoding ids."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pactline.sources.schemas import ACCOUNT_HISTORY, ACCOUNTS, CONTRACTS, Table


@dataclass(frozen=True)
class OverrideKind:
    """A kind of override that either sets a date for a record in ``table`` or flags the record."""

    name: str
    table: Table
    sets_date: bool

    @property
    def column(self) -> str:
        """The column added by ``with_override``: the date, or true for a flagged record."""
        return f"{self.name}_override"

    def entries(self, overrides: DataFrame) -> DataFrame:
        """Filter the overrides table to this kind."""
        return overrides.filter(F.col("kind") == self.name)


# The start date reported for an account.
EFFECTIVE_START = OverrideKind("effective_start", ACCOUNTS, sets_date=True)
# A contract that counts as net-new even though it matches no rule.
NET_NEW_CONTRACT = OverrideKind("net_new_contract", CONTRACTS, sets_date=False)
# A parent account whose children default to Strategic unless their type indicates otherwise.
STRATEGIC_PARENT = OverrideKind("strategic_parent", ACCOUNTS, sets_date=False)
# The end date assumed for an account's dated contracts when comparing end dates.
MAX_END = OverrideKind("max_end", ACCOUNT_HISTORY, sets_date=True)

OVERRIDE_KINDS = (EFFECTIVE_START, NET_NEW_CONTRACT, STRATEGIC_PARENT, MAX_END)


def with_override(
    df: DataFrame, overrides: DataFrame, kind: OverrideKind, join_key: str
) -> DataFrame:
    """Add ``kind.column`` with a left join on ``join_key``; null for records without an override.

    A record has at most one override of each kind, so the join cannot fan out.
    """
    value = F.col("override_date") if kind.sets_date else F.lit(True)
    lookup_df = (
        kind.entries(overrides).select("record_id", value).toDF(join_key, kind.column)
    )
    return df.join(lookup_df, join_key, "left")
