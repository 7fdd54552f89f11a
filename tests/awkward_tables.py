"""Random low-cardinality tables in which ties, boundary values and hot keys are common.

All data is synthetic, including the deliberately malformed JSON.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta, timezone
from random import Random

from tests.rows import NOW, staged
from wattledger.functions.dates import periods_between

_TARIFFS = [
    ("FIX_2024", "0.145001", "9.90", "ES", None),
    ("FIX_PROMO", "0.15", "10", "ES", "10"),
    ("FIX_TWIN", "0.15", "10", "ES", "10"),
    ("FIX_WILD", "9999.999999", "99999999.99", "FR", "999.99"),
    ("FIX_INDEX", "0.139999", "8.25", "PT", "-12.5"),
    ("FIX_DRAFT", None, "1", "PT", "100"),
    ("INDEX_PT", "0.12", "5", "PT", "7"),
    ("INDEX_FIX", "0.13", "7", "ES", None),
    ("POOL_INDEX", None, "7", "ES", None),
    ("FLAT_RATE", "0", "45", "PT", None),
    ("FLAT_RATE_XL", None, "90", "ES", None),
    ("NOCTURNA", "0.09", None, "ES", None),
    ("BIHORARIA", "0.09", "3", "ES", None),
    ("ECO_FIX", "0.16", "4", "ES", None),
    ("", "0.1", "1", "ES", None),
]
_BOUNDARY_DATES = """
    2000-01-31 2024-02-29 2024-08-31 2024-09-01 2024-12-31 2025-01-01 2025-02-28 2025-03-01
    2025-03-02 2025-03-09 2025-09-15 2025-09-16 2025-11-02 2025-12-31 2026-01-01 2026-01-31
    2026-02-01 2026-02-14 2026-02-28 2026-03-01 2026-03-15 2026-03-16 2026-12-31 2027-01-01
""".split()
_WALL_TIMES = [
    None,
    "1969-12-31 23:59:59.999999",
    "2025-03-09 02:30:00",
    "2025-12-15 00:00:00",
    "2026-01-14 23:59:59",
    "2026-01-31 23:59:59.999999",
    "2026-02-01 00:00:00",
    "2026-02-12 08:00:00",
    "2026-02-13 08:00:00",
    "2026-03-01 03:00:00",
    "2026-03-01 03:00:00.000001",
    "2026-03-20 00:00:00",
]
_KWH = [
    "0",
    "0.001",
    "-0.001",
    "1.005",
    "7",
    "7",
    "100",
    "250",
    "400",
    "500",
    "500.001",
    "-120.5",
]
_PERIODS = [
    *periods_between("2025-08", "2026-03"),
    *["2026-02"] * 3,
    *["", "other", "2026-2", "2025-13", "2026/02", "2026-02 ", "../x", "2000-01"],
]
_TEXTS = [
    None,
    "",
    " ",
    'a "b", c',
    "x\\",
    "two\nlines\r\n",
    "007",
    "é😀\t",
    "null",
    "#",
]
_CONTRACT_IDS = [-3, *range(1, 80), 2**63 - 1]


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    gen = _RowGenerator(seed)
    requests = [
        gen.sync_request(request_id)
        for request_id in gen.sample(range(1000, 1500), 500)
    ]
    sync_log = [
        gen.attempt(attempt_id) for attempt_id in [*range(1, 200), *range(1000, 1020)]
    ]
    sent = [(row["request_id"], row["requested_at"]) for row in requests]
    sent += [(row["id"], row["created_at"]) for row in sync_log[:150]]
    return {
        "energy_clients": [gen.client(client_id) for client_id in range(1, 41)],
        "tariffs": [gen.tariff(*fields) for fields in _TARIFFS],
        "contracts": [gen.contract(contract_id) for contract_id in _CONTRACT_IDS],
        "meter_readings": [
            gen.reading(2**33 + n) for n in gen.sample(range(9000), 3000)
        ],
        "invoices": [gen.invoice() for _ in range(300)],
        "sync_log": sync_log,
        "spot_documents": [
            gen.spot(month) for month in periods_between("2024-12", "2026-02")
        ],
        "vat_rates": [
            {"country": "ES", "valid_from": "2025-01-01", "rate": "0.1"},
            {"country": "ES", "valid_from": "2025-07-02", "rate": "0.05"},
            {"country": "ES", "valid_from": "2025-07-20", "rate": "0.2125"},
            {"country": "PT", "valid_from": "2025-03-01", "rate": "0"},
        ],
        "billing_requests": gen.with_copies(
            [gen.billing_request(n) for n in range(400)]
        ),
        "sync_requests": gen.with_copies(requests),
        "sync_responses": gen.with_copies(
            [gen.reply(*s) for s in sent if gen.random() < 0.85]
        ),
        "staged_rows": gen.with_copies(
            [gen.record(record_id) for record_id in range(900)]
        ),
    }


class _RowGenerator(Random):
    def one(self, *values: object):
        return self.choice(values)

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 5) + rows[:1] * 30
        return self.sample(rows, len(rows))

    def contract_id(self) -> int:
        return (
            1
            if self.random() < 1 / 3
            else self.one(*_CONTRACT_IDS[:65], 2**63 - 1, 999)
        )

    def day(self) -> str:
        random_date = date(2024, 11, 1) + timedelta(days=self.randrange(510))
        return self.one(
            str(random_date), str(random_date), self.choice(_BOUNDARY_DATES)
        )

    def instant(self) -> datetime:
        base_time = self.one(NOW, datetime(2026, 3, 1, tzinfo=timezone.utc))
        jitter = timedelta(microseconds=self.one(0, 0, 0, 1, -1))
        return base_time + timedelta(minutes=self.randrange(-45, 15)) + jitter

    def client(self, client_id: int) -> dict:
        shared_email = f"{self.one('a', 'A', ' a')}{self.randrange(25)}@mail.example"
        return {
            "fiscal_id": f"NIF{client_id}",
            "full_name": self.one("Alex Silva", "alex silva", "Alex Silva ", "é" * 201),
            "email": self.one(None, "", " ", shared_email, shared_email, shared_email),
            "country": (
                "PT" if client_id == 1 else self.one("ES", "ES", "PT", "PT", "pt", "FR")
            ),
            "created_at": self.choice(_WALL_TIMES),
        }

    def tariff(
        self, code: str, price: str, fee: str, country: str, discount: str
    ) -> dict:
        return {
            "code": code,
            "description": self.choice(_TEXTS),
            "price_per_kwh": price,
            "fixed_monthly": fee,
            "country": country,
            "active": self.random() < 0.85,
            "discount_pct": discount,
        }

    def contract(self, contract_id: int) -> dict:
        row = {
            "id": contract_id,
            "client_id": self.one(1, self.randrange(1, 43), self.randrange(1, 43)),
            "tariff_id": self.randrange(1, len(_TARIFFS) + 2),
            "cups": self.one(
                "HOT", "HOT", "", *(f"C{self.randrange(25)}" for _ in range(3))
            ),
            "start_date": self.day(),
            "end_date": self.one(None, self.day()),
            "status": self.one(*["active"] * 6, "Active", "cancelled", "pending"),
            "created_at": self.choice(_WALL_TIMES),
            "street": self.choice(_TEXTS),
            "city": self.choice(_TEXTS),
            "postal_code": self.choice(_TEXTS),
            "estimated_annual_kwh": self.one(
                None, "0", "-5", "0.001", "2000", "3000.5"
            ),
        }
        return (
            {**row, "client_id": 1, "tariff_id": 7, "status": "active"}
            if contract_id == 1
            else row
        )

    def reading(self, reading_id: int) -> dict:
        return {
            "id": reading_id,
            "contract_id": self.contract_id(),
            "reading_date": self.day(),
            "kwh_consumed": (
                "999999999.999" if self.random() < 0.01 else self.choice(_KWH)
            ),
            "source": self.one(
                "smart_meter", "manual", "estimate", "estimate", " Manual ", ""
            ),
            "created_at": self.choice(_WALL_TIMES),
        }

    def invoice(self) -> dict:
        return {
            "contract_id": self.contract_id(),
            "billing_period": self.choice(_PERIODS),
            "total_kwh": self.one(None, "0", "0", "105", "475", "525", "-114.475"),
            "total_amount": self.one(
                None, "0", "11.98", "10.89", "-5.57", "99999999.99"
            ),
            "status": self.one("draft", "draft", "issued", "paid", "overdue", "PAID"),
            "issued_at": self.choice(_WALL_TIMES[:1] * 4 + _WALL_TIMES),
            "created_at": self.choice(_WALL_TIMES),
        }

    def attempt(self, attempt_id: int) -> dict:
        return {
            "id": attempt_id,
            "contract_id": self.contract_id(),
            "external_id": self.one(None, "", "E1", "e1", f"E{attempt_id}", "E" * 51),
            "status": self.one(
                "pending", "pending", "success", *["failed"] * 4, "Success"
            ),
            "response_payload": self.choice(_TEXTS),
            "created_at": self.instant(),
            "updated_at": self.instant(),
            "http_status": self.one(None, 201, 400, 499, 500, 599, 600),
        }

    def spot(self, month: str) -> dict:
        price = self.one(
            "0.120625", '"0.1234565"', "-0.01", "0", "1.5e-1", "null", "1e4", '"n/a"'
        )
        body = f'{{"zones": [{{"avg_price": 1}}], "avg_price": {price}}}'
        return {
            "spot_month": month,
            "body": '{"avg_price": 0.11}' if month == "2026-02" else body,
        }

    def billing_request(self, request_id: int) -> dict:
        return {
            "request_id": request_id,
            "contract_id": self.contract_id(),
            "billing_period": self.choice(_PERIODS),
            "requested_at": self.instant(),
        }

    def sync_request(self, request_id: int) -> dict:
        body = f'{{"contract_id": {self.contract_id()}}}'
        if self.random() < 0.15:
            value = self.one(
                "0", '"1"', "1.0", "1e0", "true", "null", "[1]", str(2**63)
            )
            body = self.one(
                None, "", body[:-1], f"[{body}]", f'{{"contract_id": {value}}}'
            )
        return {"request_id": request_id, "requested_at": self.instant(), "body": body}

    def reply(self, request_id: int, sent_at: datetime) -> dict:
        latency = self.one(
            -301, -300, -1, 0, 0, 1, 60, 60, 120, 299.999999, 300, 300.000001, 4000
        )
        return {
            "request_id": request_id,
            "responded_at": sent_at + timedelta(seconds=latency),
            "http_status": self.one(None, 200, 201, 201, 409, 400, 500, 503, 599),
            "body": self.one(
                *[
                    None,
                    "",
                    "502 Bad Gateway",
                    '"text"',
                    "[]",
                    "{}",
                    "{} x",
                    '{"erse_id": 17}',
                ],
                *[
                    '{"erse_id": "E1", "existing_id": "X1"}',
                    '{"erse_id": null}',
                    '{"erse_id": "E',
                ],
            ),
            "error": self.one(*[None] * 7, "", 'Timed "out"'),
        }

    def record(self, record_id: int) -> dict:
        target_table, row = self.one(
            (
                "energy_clients",
                {**self.client(self.randrange(30, 90)), "full_name": "Ana"},
            ),
            ("tariffs", self.tariff(*self.choice(_TARIFFS))),
            ("contracts", self.contract(self.one(1, self.randrange(70, 95)))),
            ("meter_readings", self.reading(record_id)),
            ("invoices", self.invoice()),
            ("sync_log", {"contract_id": self.contract_id(), "status": "failed"}),
            ("unknown_table", {"status": "x"}),
        )
        row["created_at"] = self.one(None, "2026-03-08 02:30:00")
        for column in self.sample(sorted(row), self.one(0, 1, 1, 2)):
            corrupt_value = self.one(
                *[
                    None,
                    "",
                    " 1",
                    "7",
                    7,
                    True,
                    "1e2",
                    "1,5",
                    "x" * 21,
                    "😀" * 20,
                    str(2**63),
                ],
                *[
                    "999999999.9995",
                    "99999999.995",
                    "-0.0005",
                    "2026-02-30",
                    "2026-3-1",
                ],
            )
            row = (
                {**row, column: corrupt_value}
                if self.random() < 0.6
                else _drop_key(row, column)
            )
        row_json = json.dumps(row)
        body = (
            self.one(None, "", row_json[:-1], f"[{row_json}]")
            if self.random() < 0.06
            else row_json
        )
        received_at = f"2026-03-14 0{self.randrange(3)}:00:00"
        return staged(target_table, body, record_id=record_id, received_at=received_at)


def _drop_key(row: dict, key_to_drop: str) -> dict:
    return {key: value for key, value in row.items() if key != key_to_drop}
