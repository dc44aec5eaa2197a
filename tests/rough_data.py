"""Generate a small customer warehouse of dirty data that still satisfies its key constraints.

All values are synthetic. They are sampled from small pools, so ties, duplicates, reverted values
and exact boundary matches are common. One hot customer accounts for a third of every log and
history table. Type 2 validity intervals are random, so they can overlap, nest, invert or leave gaps.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from chronodim.customers.model import (
    ATTRIBUTES,
    AUDIT_TIME,
    TABLE_SCHEMAS,
    SNAPSHOT_TIME,
)
from tests.support import arrow_table, plain_hash

CUSTOMERS = range(-1, 40)
HOT_CUSTOMER = 7

VALUES = {
    "email": [
        "a@example.com",
        " A@example.com",
        "b@example.com",
        "b@example.com|",
        "",
        None,
    ],
    "city": [
        "Oslo",
        "Oslo",
        "|Oslo",
        "oslo ",
        'Süd, "\\\n',
        "Süd",
        "x" * 101,
        "",
        None,
    ],
    "plan_tier": [
        "free",
        "free",
        "starter",
        "professional",
        "enterprise",
        "Free",
        "",
        None,
    ],
    "account_status": ["active", "active", "suspended", "churned", "deleted", None],
}

# Includes report and load boundaries (+/- 1 microsecond) and a time in the New York DST gap.
TIMES = sorted(
    {
        boundary + timedelta(microseconds=offset)
        for boundary in (
            datetime(2023, 1, 1, 12),
            datetime(2023, 10, 1),
            AUDIT_TIME,
            SNAPSHOT_TIME,
        )
        for offset in (-1, 0, 1)
    }
    | {datetime(2021, 11, 5, 12) + timedelta(days=53 * step) for step in range(18)}
    | {datetime(2023, 4, 1), datetime(2024, 4, 1), datetime(2024, 3, 10, 2, 30)}
)
EXTRACT_TIMES = [
    datetime(2024, 4, 3, 0, 0, 1),
    *(datetime(2024, 4, d, 12) for d in (4, 5, 6)),
]


def write_warehouse(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every warehouse table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema_ddl in TABLE_SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema_ddl),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


class DirtyDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.usual = {
            customer_id: {
                name: self.random.choice(pool) for name, pool in VALUES.items()
            }
            for customer_id in [*CUSTOMERS, None]
        }

    def tables(self) -> dict[str, list[dict]]:
        return {
            "src_customers": [
                self.save(customer_id) for customer_id in self.most_customers()
            ],
            "src_customers_daily": self.redelivered(self.extracts()),
            "src_customer_updates": self.redelivered(
                self.numbered("update_id", self.update, 240)
            ),
            "src_customers_stream": self.redelivered(
                self.numbered("change_id", self.record, 240)
            ),
            "src_customer_lines": self.numbered("line_id", self.line, 120),
            "src_subscriptions": self.numbered("revision_id", self.revision, 200),
            "usage_charges": self.redelivered(
                self.numbered("charge_id", self.charge, 400)
            ),
            "dim_customer_scd1": self.overwritten(),
            "dim_customer_scd2": self.numbered("customer_key", self.version, 180),
            "dim_customer_scd3": self.overwritten(),
            "dim_customer_scd4_current": self.overwritten(),
            "dim_customer_scd4_history": self.numbered(
                "history_key", self.logged_change, 120
            ),
            "fct_invoices": self.numbered("invoice_id", self.invoice, 600),
        }

    def pick(self, *choices):
        return self.random.choice(choices)

    def time(self) -> datetime:
        return self.pick(*TIMES)

    def customer(self) -> int:
        return self.pick(HOT_CUSTOMER, self.pick(*CUSTOMERS), self.pick(*CUSTOMERS))

    def mostly(self, value):
        return value if self.random.random() < 0.9 else None

    def most_customers(self) -> list[int]:
        return self.random.sample(CUSTOMERS, 32)

    def numbered(self, id_column: str, make_row, count: int) -> list[dict]:
        return [
            {id_column: n, **make_row()}
            for n in self.random.sample(range(1, 2 * count), count)
        ]

    def redelivered(self, rows: list[dict]) -> list[dict]:
        return rows + self.random.choices(rows, k=len(rows) // 5)

    def state(self, customer_id: int | None) -> dict:
        state = {"customer_id": customer_id, **self.usual[customer_id]}
        if self.pick(True, False):
            name = self.pick(*ATTRIBUTES)
            state[name] = self.pick(*VALUES[name])
        return state

    def save(self, customer_id: int) -> dict:
        return {
            **self.state(customer_id),
            "updated_at": self.pick(self.time(), *TIMES[-8::3]),
        }

    def extracts(self) -> list[dict]:
        ids_per_extract = [
            CUSTOMERS[1:],
            CUSTOMERS[:-2],
            self.most_customers(),
            CUSTOMERS[1:],
        ]
        return [
            {**self.save(customer_id), "extracted_at": extracted_at}
            for extracted_at, customer_ids in zip(EXTRACT_TIMES, ids_per_extract)
            for customer_id in customer_ids
        ]

    def update(self) -> dict:
        timestamps = {
            "updated_at": self.mostly(self.time()),
            "received_at": self.time(),
        }
        return {**self.state(self.mostly(self.customer())), **timestamps}

    def record(self) -> dict:
        return {
            **self.save(self.customer()),
            "change_action": self.pick(*["INSERT", "DELETE"] * 5, "insert"),
            "is_update": self.pick(True, False),
            "committed_at": self.pick(*TIMES[-7:]),
        }

    def line(self) -> dict:
        fields = self.save(self.customer())
        fields["updated_at"] = f"{fields['updated_at']:%Y-%m-%d %H:%M:%S}"
        target_field = self.pick(*fields)
        incomplete = {
            name: value for name, value in fields.items() if name != target_field
        }
        corrupted = {
            **fields,
            target_field: self.pick(None, 1.0, "7", "2024-02-30 00:00:00", [], 2**63),
        }
        renamed = {**incomplete, target_field.upper(): fields[target_field]}
        text = json.dumps(
            self.pick(*[fields] * 4, incomplete, corrupted, corrupted, renamed)
        )
        malformed = self.pick(
            text[:-4], f"[{text}]", f"{text} x", text[:-1] + ',"k":1,"k":2}', ""
        )
        file_name = f"part-{self.pick(*range(25))}"
        return {"file_name": file_name, "raw_line": self.mostly(text) or malformed}

    def revision(self) -> dict:
        billing_terms = dict.fromkeys(["cadence", "currency", "net_days"])
        variations = {
            "seats": self.pick(1, 2),
            "monthly_fee": Decimal("9.50"),
            "renews_on": date(2025, 1, 1),
            "auto_renew": False,
            "add_ons": self.pick([], [None], ["a", "b"], ["b", "a"]),
            "billing": self.pick(billing_terms, {**billing_terms, "net_days": 30}),
        }
        column = self.pick(*variations)
        return {
            "customer_id": self.customer(),
            "product_code": self.pick("core", "Core"),
            "updated_at": self.time(),
            column: variations[column],
        }

    def charge(self) -> dict:
        return {
            "customer_id": self.mostly(self.customer()),
            "charge_type": self.pick("usage", "refund", None),
            "amount": self.mostly(Decimal(self.random.randint(-500, 5000)) / 100),
            "charged_at": self.time(),
            "posted_at": self.time(),
        }

    def invoice(self) -> dict:
        timestamps = {"invoiced_at": self.time(), "loaded_at": self.time()}
        return {
            **self.charge(),
            "customer_key": self.mostly(self.pick(*range(360))),
            **timestamps,
        }

    def overwritten(self) -> list[dict]:
        return [
            {
                **self.state(customer_id),
                "customer_key": 3 * index + 1,
                "dbt_updated_at": self.pick(*TIMES[:-7]),
                "prev_plan_tier": self.pick(*VALUES["plan_tier"]),
                "plan_changed_at": self.mostly(self.time()),
            }
            for index, customer_id in enumerate(self.most_customers())
        ]

    def version(self) -> dict:
        state = self.state(self.customer())
        start = self.random.randrange(len(TIMES))
        end = start + self.pick(-1, 0, 1, 1, 1, 1, 2, 3, 8, 15, 40)
        valid_to = TIMES[end] if end < len(TIMES) else None
        return {
            **state,
            "hashdiff": self.mostly(plain_hash(*(state[name] for name in ATTRIBUTES)))
            or "0" * 32,
            "valid_from": TIMES[start],
            "valid_to": valid_to,
            "is_current": (valid_to is None) == bool(self.mostly(True)),
            "dbt_created_at": self.pick(TIMES[start], self.time()),
        }

    def logged_change(self) -> dict:
        changed_by = self.pick("pipeline", "manual", None)
        return {
            **self.state(self.customer()),
            "changed_at": self.time(),
            "changed_by": changed_by,
        }
