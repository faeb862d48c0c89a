"""Generate a small random CRM dataset with every edge case that the table constraints allow.

All values are synthetic, including the malformed dates and spellings. Value pools are small so
that ties, conflicts and collisions are common. The data is skewed: one account holds a third of
the records.
"""

import random
from datetime import date, datetime, timedelta

from pactline.sources import schemas
from pactline.sources.schemas import LOAD_TS, SNAPSHOT_TS, Table

_SNAPSHOT_DAYS = (
    "2021-01-30 2021-01-31 2021-02-01 2021-02-27 2021-02-28 2021-03-01 2021-03-17 2021-03-18 "
    "2021-03-31 2021-04-27 2021-04-30 2021-05-01 2021-05-12"
).split()
_EARLY_DAYS = [
    "2019-02-28",
    "2020-06-30",
    "2020-07-01",
    "2020-11-01",
    "2020-11-02",
    "2020-12-31",
]
_LATE_DAYS = ["2021-05-13", "2021-08-10", "2021-08-11", "2100-01-01"]
_MALFORMED_DATES = [
    "TBD",
    "2021-02-30",
    "2021-3-1",
    " 2021-03-01",
    "2021-03-01 08:00",
    "2021-03-01\n",
]

_IDS = {
    "account": [f"A{n}" for n in range(30)],
    "contract": [f"C{n}" for n in range(200)],
    "opportunity": [f"D{n}" for n in range(40)],
    "order": [f"O{n}" for n in range(150)],
    "user": [f"U{n}" for n in range(5)],
}
_VALUE_POOLS = {
    "accountid": _IDS["account"] + ["A0"] * 15,
    "parentid": _IDS["account"] + [""] * 4,
    "ownerid": _IDS["user"],
    "contract_id": _IDS["contract"][:40] + [""] * 20,
    "opportunityid": _IDS["opportunity"],
    "sbqq__opportunity": _IDS["opportunity"],
    "status": ["Activated"] * 4 + ["Cancelled"] * 2 + ["Expired", "Draft"],
    "sub_status": ["", "", "Non-renewal", "Refunded", "Renewed", "Migration"]
    + ["Converted to Evergreen"] * 2
    + ["2-Tier Parent Switch"],
    "mspbillingtype": ["Usage", "Usage", "Upfront", "Upfront", "Trial"],
    "partner_type": ["MSP"] * 9 + ["Reseller"],
    "msp_type": [
        "",
        "",
        "Direct",
        "Strategic Master",
        "Strategic Child",
        "Non-Strategic Child",
    ],
    "dynamicusage_tier": [""] * 20 + ["Silver", "Gold"],
    "partner_tier1": ["Registered", "Silver", "Gold"],
    "stagename": ["Closed Won"] * 3 + ["Closed Won-Finance", "Proposal", "Closed Lost"],
    "po": ["PO-1", "PO-2", "PO-3", "PO-4", "monthly USAGE"],
    "nebula_account_id": [""] * 900 + [f"platform-{n}" for n in range(100)],
    "startdate": _EARLY_DAYS * 3 + _SNAPSHOT_DAYS + _LATE_DAYS[:1],
    "createddate": _EARLY_DAYS * 6 + _SNAPSHOT_DAYS,
    "enddate": [""] * 4 + _EARLY_DAYS + _SNAPSHOT_DAYS + _LATE_DAYS * 2,
    "date_of_cancellation": [""] * 50 + _EARLY_DAYS + _SNAPSHOT_DAYS,
    "closedate": _EARLY_DAYS + _SNAPSHOT_DAYS,
    "activateddate": _SNAPSHOT_DAYS[-4:],
    "effectivedate": _SNAPSHOT_DAYS + _LATE_DAYS,
    "partner_consultant_assigned_date": _EARLY_DAYS,
    "contract.name": [f"{prefix}{n:08d}" for prefix in ("", "№ ") for n in range(12)]
    + ["7", "😀"],
    "contract.test_account": ["false"] * 12 + ["true"],
    "account.name": [
        f"Øst {n}{suffix}" for n in range(40) for suffix in (", Inc.", " inc")
    ],
    "opportunity.name": ["First deal", "An Evergreen Migration", "evergreen migration"],
    "opportunity.type": ["New Business"] * 3 + ["Renewal"],
    "order.type": ["New"] * 4 + ["Renewal"],
}


def generate_messy_tables(seed: int) -> dict[Table, list[dict]]:
    """Generate rows for all source tables. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    tables = {table: _generate_records(rng, table) for table in schemas.CURRENT_TABLES}
    for record in tables[schemas.ACCOUNTS]:
        record["test_account"] = rng.choice([False] * 8 + [True, None])
    tables[schemas.ACCOUNTS][0] |= {"partner_type": "MSP", "test_account": False}
    tables[schemas.CONTRACTS] += rng.choices(tables[schemas.CONTRACTS], k=20)
    tables |= {
        table: _generate_snapshots(rng, table) for table in schemas.HISTORY_TABLES
    }
    tables[schemas.OVERRIDES] = _generate_overrides(rng)
    tables[schemas.FIELD_CHANGES] = _generate_field_changes(rng)
    return tables


def _entity_name(table: Table) -> str:
    return table.name.split("_")[1]


def _random_value(rng: random.Random, table: Table, column: str) -> str | None:
    pool = _VALUE_POOLS.get(f"{_entity_name(table)}.{column}") or _VALUE_POOLS.get(
        column, ["x", "y", "Ž"]
    )
    clean_value = rng.choice(pool)
    if rng.random() > 0.12:
        return clean_value
    if column in table.date_texts:
        return rng.choice([None, "", rng.choice(_MALFORMED_DATES)])
    return rng.choice(
        [None, "", clean_value.lower(), clean_value and f"{clean_value} "]
    )


def _generate_records(rng: random.Random, table: Table) -> list[dict]:
    return [
        {column: _random_value(rng, table, column) for column in table.texts}
        | {"id": record_id}
        for record_id in _IDS[_entity_name(table)]
    ]


def _generate_snapshots(rng: random.Random, table: Table) -> list[dict]:
    rows = []
    for record in _generate_records(rng, table):
        for day in _SNAPSHOT_DAYS:
            for _ in range(rng.choice([0, 1, 1, 1, 1, 2, 3])):
                if rng.random() < 0.4:
                    column = rng.choice(table.texts[1:])
                    record = record | {column: _random_value(rng, table, column)}
                snapshot_ts = datetime.fromisoformat(day) + timedelta(
                    hours=rng.choice([4, 4, 23])
                )
                load_ts = snapshot_ts - timedelta(
                    hours=rng.choice([1] * 8 + [4, 4, 28, 76])
                )
                rows.append(record | {SNAPSHOT_TS: snapshot_ts, LOAD_TS: load_ts})
    rng.shuffle(rows)
    return rows


def _generate_overrides(rng: random.Random) -> list[dict]:
    ids_by_kind = {
        "effective_start": rng.sample(_IDS["account"], 6),
        "max_end": rng.sample(_IDS["account"], 6),
        "strategic_parent": rng.sample(_IDS["account"], 8) + [""],
        "net_new_contract": rng.sample(_IDS["contract"], 30) + ["gone"],
        "Max_End": ["A0"],
    }
    override_dates = [None, date(2021, 3, 31), date(2021, 8, 10)]
    return [
        {
            "kind": kind,
            "record_id": record_id,
            "override_date": rng.choice(override_dates),
        }
        for kind, record_ids in ids_by_kind.items()
        for record_id in record_ids
    ]


def _generate_field_changes(rng: random.Random) -> list[dict]:
    fields = [
        (schemas.ORDERS, name) for name in ("contract_id", "type", "activateddate")
    ]
    fields.append((schemas.CONTRACTS, "sbqq__opportunity"))
    changes = []
    for change_id, (table, field) in enumerate(rng.choices(fields, k=600)):
        is_creation = rng.random() < 0.05
        changes.append(
            {
                "change_id": change_id,
                "table_name": table.name,
                "record_id": rng.choice(_IDS[_entity_name(table)]),
                "field": "created" if is_creation else field,
                "old_value": None if is_creation else _random_value(rng, table, field),
                "changed_ts": datetime.fromisoformat(rng.choice(_SNAPSHOT_DAYS[:5])),
            }
        )
    return rng.sample(changes, len(changes)) + changes[:20]
