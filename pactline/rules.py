"""Business rule configuration for all jobs: picklist values, cutoff dates and periods."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import asdict, dataclass, replace
from datetime import date

_PARSERS = {
    str: str,
    int: int,
    bool: lambda text: {"true": True, "false": False}[text.lower()],
    date: date.fromisoformat,
    tuple: lambda text: tuple(text.split(",")),
}


@dataclass(frozen=True)
class Rules:
    """Report parameters. Picklist values must match exactly, including case and whitespace."""

    # Account picklists.
    partner_type: str = "MSP"
    billing_types: tuple[str, ...] = ("Usage", "Upfront")
    usage_billing_type: str = "Usage"
    strategic_types: tuple[str, ...] = ("Strategic Master", "Strategic Child")
    direct_types: tuple[str, ...] = (
        "Direct",
        "Non-Strategic Master",
        "Non-Strategic Child",
    )
    child_type_phrase: str = "child"
    default_child_tier: str = "Registered"
    tiers_ascending: tuple[str, ...] = ("Registered", "Silver", "Gold", "Platinum")

    # Contract statuses, and the sub-statuses that indicate how a contract began or ended.
    active_status: str = "Activated"
    cancelled_status: str = "Cancelled"
    expired_status: str = "Expired"
    conversion_sub_status: str = "Converted to Evergreen"
    renewal_sub_status: str = "Renewed"
    migration_sub_status: str = "Migration"
    transfer_sub_statuses: tuple[str, ...] = (
        "Moved to Direct to 2-Tier",
        "Moved to 2-Tier to Direct",
        "2-Tier Parent Switch",
    )
    cancelled_loss_reasons: tuple[str, ...] = (
        "Terminated via API",
        "Termination",
        "Refunded",
        "Collections",
        "Master Contract Cancelled",
        "Non-renewal",
        "Suspended Via API",
        "",
    )
    expired_loss_reasons: tuple[str, ...] = ("Non-renewal", "")

    # Deal picklists, and the phrases to match in a deal's name and purchase order.
    won_stages: tuple[str, ...] = ("Closed Won", "Closed Won-Finance")
    open_stages: tuple[str, ...] = (
        "Prospecting",
        "Qualification",
        "Proposal",
        "Negotiation",
    )
    new_deal_type: str = "New Business"
    renewal_deal_type: str = "Renewal"
    migration_deal_phrase: str = "Evergreen Migration"
    usage_po_phrase: str = "usage"

    # Order picklists.
    active_order_status: str = "Activated"
    new_order_type: str = "New"

    # Contracts that ended before this date are not reported.
    earliest_contract_end: date = date(2020, 7, 1)
    # An order without a contract is included only if it takes effect after this date.
    orders_effective_after: date = date(2021, 1, 31)
    # Sentinel end date for open-ended contracts, used when comparing end dates.
    open_end: date = date(2100, 1, 1)
    # A partner that returns after at least this many days counts as new business again.
    return_gap_days: int = 90
    # A cancelled or expired contract can stay current for this many months.
    grace_months: int = 2
    # Lookahead window for the list of expiring partners.
    expiry_notice_days: int = 90
    # Longest gap in a record's snapshots that a repair will fill.
    max_gap_days: int = 3
    # Used instead of the current date, so that results don't depend on the system clock.
    as_of: date = date(2021, 5, 12)
    # Fail on unparseable contract dates instead of treating them as null.
    strict_dates: bool = False

    @property
    def ended_statuses(self) -> tuple[str, ...]:
        """Statuses of contracts that have ended."""
        return (self.cancelled_status, self.expired_status)

    @property
    def signed_statuses(self) -> tuple[str, ...]:
        """Statuses of currently or previously active contracts."""
        return (self.active_status, *self.ended_statuses)

    def with_settings(self, settings: Iterable[str]) -> Rules:
        """Return a copy with the ``name=value`` settings applied. Lists are comma-separated."""
        current_values, updates = asdict(self), {}
        for setting in settings:
            name, separator, raw_value = setting.partition("=")
            if not separator or name not in current_values:
                raise ValueError(
                    f"'{setting}' doesn't set one of: {', '.join(current_values)}"
                )
            try:
                updates[name] = _PARSERS[type(current_values[name])](raw_value)
            except (KeyError, ValueError):
                raise ValueError(
                    f"'{raw_value}' is not a value like {name}={current_values[name]}"
                ) from None
        return replace(self, **updates)


DEFAULT_RULES = Rules()
