"""Reports. Each takes a session and a source (a directory or ``Crm``) and returns a DataFrame."""

from pactline.plans.accounts.classes import account_class, first_filled_account_type
from pactline.plans.accounts.hierarchy import (
    account_ultimate_parent,
    hierarchy_contract_rollup,
)
from pactline.plans.changes.accounts import (
    account_as_of_contract_start,
    account_versions,
    partner_transfers,
    tier_migration_matrix,
)
from pactline.plans.changes.contracts import (
    contract_age_quantiles,
    contract_change_feed,
    contract_status_changes,
    grace_period_contracts,
)
from pactline.plans.changes.deals import close_date_slips, opportunity_stage_funnel
from pactline.plans.daily.candidates import (
    current_contract_candidates,
    daily_exclusion_reasons,
    latest_open_end,
)
from pactline.plans.daily.figures import (
    active_partners_daily,
    current_contract_spells,
    partner_base_rollforward,
)
from pactline.plans.daily.history import (
    current_contract_daily,
    daily_contract_history,
    month_end_contract_history,
    pending_orders_daily,
)
from pactline.plans.daily.pending import pending_order_outcomes
from pactline.plans.lifecycle.coverage import (
    account_coverage_periods,
    cohort_retention,
    contracts_in_force_daily,
)
from pactline.plans.lifecycle.renewals import (
    contract_survival_curve,
    evergreen_conversion_origins,
    expiring_partners,
    monthly_renewal_rate,
)
from pactline.plans.net_new.chain import contract_attributes, contract_chain
from pactline.plans.net_new.contracts import (
    churn_flags,
    contract_base,
    contract_effective_dates,
    uncontracted_deals,
)
from pactline.plans.net_new.figures import (
    churn_reasons_by_tier,
    monthly_net_new_churn,
    net_new_gap_sensitivity,
    owner_net_new_ranking,
    parent_company_scorecard,
)
from pactline.plans.net_new.past import net_new_report_as_of, net_new_restatements
from pactline.plans.net_new.report import net_new_churn_report, net_new_flags
from pactline.plans.orders import first_activated_orders
from pactline.plans.quality.contracts import (
    contract_number_audit,
    overlapping_contracts,
)
from pactline.plans.quality.drift import account_history_drift, contract_history_drift
from pactline.plans.quality.loads import (
    account_snapshot_gaps,
    backfilled_contracts,
    snapshot_join_coverage,
    snapshot_load_health,
)
from pactline.plans.quality.overrides import override_audit, override_impact
from pactline.plans.quality.reconciliation import (
    backdated_churn,
    churned_but_still_active,
    net_new_of_known_companies,
)
from pactline.plans.quality.values import (
    date_text_audit,
    orphan_references,
    picklist_variants,
)

__all__ = [
    "account_as_of_contract_start",
    "account_class",
    "account_coverage_periods",
    "account_history_drift",
    "account_snapshot_gaps",
    "account_ultimate_parent",
    "account_versions",
    "active_partners_daily",
    "backdated_churn",
    "backfilled_contracts",
    "churn_flags",
    "churn_reasons_by_tier",
    "churned_but_still_active",
    "close_date_slips",
    "cohort_retention",
    "contract_age_quantiles",
    "contract_attributes",
    "contract_base",
    "contract_chain",
    "contract_change_feed",
    "contract_effective_dates",
    "contract_history_drift",
    "contract_number_audit",
    "contract_status_changes",
    "contract_survival_curve",
    "contracts_in_force_daily",
    "current_contract_candidates",
    "current_contract_daily",
    "current_contract_spells",
    "daily_contract_history",
    "daily_exclusion_reasons",
    "date_text_audit",
    "evergreen_conversion_origins",
    "expiring_partners",
    "first_activated_orders",
    "first_filled_account_type",
    "grace_period_contracts",
    "hierarchy_contract_rollup",
    "latest_open_end",
    "month_end_contract_history",
    "monthly_net_new_churn",
    "monthly_renewal_rate",
    "net_new_churn_report",
    "net_new_flags",
    "net_new_gap_sensitivity",
    "net_new_of_known_companies",
    "net_new_report_as_of",
    "net_new_restatements",
    "opportunity_stage_funnel",
    "orphan_references",
    "overlapping_contracts",
    "override_audit",
    "override_impact",
    "owner_net_new_ranking",
    "parent_company_scorecard",
    "partner_base_rollforward",
    "partner_transfers",
    "pending_order_outcomes",
    "pending_orders_daily",
    "picklist_variants",
    "snapshot_join_coverage",
    "snapshot_load_health",
    "tier_migration_matrix",
    "uncontracted_deals",
]
