"""Jobs that persist their results and can be safely restarted at any point.

If an optional ``output`` is omitted, the job writes to a scratch directory for trial runs.
"""

from pactline.jobs.export import daily_history_sorted_export
from pactline.jobs.landing import land_snapshots
from pactline.jobs.nightly import nightly_run
from pactline.jobs.publish import (
    publish_account_versions,
    publish_daily_history,
    publish_month_end_history,
    publish_net_new_report,
    thin_account_snapshots,
)
from pactline.jobs.repair import repair_snapshots
from pactline.jobs.sketches import approx_distinct_partners
from pactline.jobs.validation import validate_source_keys

__all__ = [
    "approx_distinct_partners",
    "daily_history_sorted_export",
    "land_snapshots",
    "nightly_run",
    "publish_account_versions",
    "publish_daily_history",
    "publish_month_end_history",
    "publish_net_new_report",
    "repair_snapshots",
    "thin_account_snapshots",
    "validate_source_keys",
]
