"""Generate a small synthetic retail dataset covering the edge cases the schemas allow.

The data is skewed: one account has a third of all orders and contacts. Timestamps include ties and
boundary values, and nullable columns include nulls. Raw rows and uploads contain deliberately
malformed text.
"""

import random
import shutil
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from buyerscope.operators.labels import SEGMENTS

EDGE_CASE_IDS = [
    "",
    " CU7",
    "CU7 ",
    "cu7",
    "ＣＵ7",
    "\U0001f600",
    "\uffee",
    'C"U,8',
    "#9",
    "null",
    None,
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "soon",
    "2025-02-30",
    "03/04/2025",
    "31/02/2025",
    "2025-01-01 25:00:00",
]
INVALID_AMOUNTS = [
    None,
    "",
    "NaN",
    "inf",
    "1e999",
    "12,50",
    "-3,1",
    "1,249.00",
    "€5",
    "1d",
    "0",
    "-4",
]
EDGE_CASE_AMOUNTS = [
    "0.004",
    "0.005",
    "10.125",
    "+7.",
    ".5",
    " 1e2 ",
    "12345678.9",
    "20",
    "20",
]
NOTES = [None] * 20 + [
    "",
    " a ",
    'say "hi", twice',
    "back\\",
    "one\ntwo\r\nthree\r",
    "é" * 30_000,
]

HEADER = "CustomerID,OrderDate,TransactionAmount"
UPLOADS = [
    None,
    "",
    "\n\r\n",
    HEADER,
    f"\ufeff\r\n{HEADER}\r\n\r\nCU1,2025-01-01,5\r\n{HEADER}\r\n CU2 , 2025-01-02 , 6 ",
    f'{HEADER}\n"CU""3","2025-01-03","7"\n"CU4,2025-01-04,8\nCU"5,2025-01-05,9\n"",2025-01-06,1\n',
    f"{HEADER}\nCU1,2025-01-01\nCU1,2025-01-01,5,\n,,\n \nCU1,2025-01-01,-5\n",
    'Remark,TransactionAmount,CustomerID,OrderDate,CustomerID\n"a, b",3,CU6,2025-06-01,CU7\n',
    "customerid,OrderDate, TransactionAmount\nCU1,2025-01-01,5\n",
    f'"{HEADER}\nCU1,2025-01-01,5\n',
    f",{HEADER}\n" + "".join(f",CU{n % 9},2025-03-01,{n}\n" for n in range(4500)),
]

COPIED_TABLES = (
    "persona_centres",
    "start_centres",
    "run_settings",
    "orders",
    "lineitem",
    "events",
)


def write_edge_case_tables(output_dir: Path, template_dir: Path, seed: int = 1) -> None:
    """Write edge-case tables with the schemas in ``template_dir``; copy ``COPIED_TABLES`` as is."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_customer_id() -> str | None:
        if rng.random() < 1 / 3:
            return "CU0"
        return (
            choice(EDGE_CASE_IDS)
            if rng.random() < 0.1
            else f"CU{int(150 * rng.random() ** 2) + 1}"
        )

    def random_timestamp() -> datetime:
        if rng.random() < 0.3:
            day = datetime(
                choice([2024, 2025, 2025, 2026]), choice([1, 1, 4, 7, 10, 12]), 1
            )
            day += timedelta(choice([0, 0, 14, -14, 30, -30, 90, 180]))
        else:
            day = datetime(2024, 1, 1) + timedelta(rng.randrange(740))
        return day + timedelta(
            microseconds=choice([0, 0, 0, 1, -1, rng.randrange(86_400_000_000)])
        )

    def random_ingestion_time(event_ts: datetime) -> datetime:
        return event_ts + timedelta(
            hours=choice([0, 0, 1, -5, 168, 2000]), microseconds=choice([0, 0, 1])
        )

    def maybe_inject(edge_cases: list, default):
        return choice(edge_cases) if rng.random() < 0.08 else default

    def random_amount() -> str:
        return (
            choice(EDGE_CASE_AMOUNTS[:6])
            if rng.random() < 0.2
            else f"{rng.randrange(1, 40) * 5}.99"
        )

    def make_raw_transaction() -> tuple:
        order_ts = random_timestamp()
        timestamp_text = choice(
            [
                str(order_ts),
                f"{order_ts.isoformat()}Z",
                f" {order_ts}-05:00",
                str(order_ts.date()),
            ]
        )
        amount = maybe_inject(INVALID_AMOUNTS + EDGE_CASE_AMOUNTS, random_amount())
        channel = choice(["store", "STORE", "unknown", "", None])
        return (
            random_customer_id(),
            maybe_inject(INVALID_TIMESTAMPS, timestamp_text),
            amount,
            channel,
            choice(NOTES),
            random_ingestion_time(order_ts),
        )

    def make_purchase(purchase_id: int) -> tuple:
        order_ts = random_timestamp()
        amount = maybe_inject(
            [None, *map(float, ["nan", "inf", "-inf", "0", "-3"])],
            float(random_amount()),
        )
        channel = choice(["web", "unknown", None])
        return (
            purchase_id,
            random_customer_id(),
            maybe_inject([None], order_ts),
            amount,
            channel,
            random_ingestion_time(order_ts),
        )

    def make_contact(contact_id: int) -> tuple:
        return (
            contact_id,
            rng.randrange(14),
            random_customer_id(),
            maybe_inject([None], random_timestamp()),
            rng.random() < 0.3,
        )

    def make_shopper(customer_id: str) -> tuple:
        market = maybe_inject(
            [None, "unknown", "all", f"island {customer_id}"],
            choice(["North", "North", "Süd"]),
        )
        channel = choice(["web", "all", None])
        group = choice([None, -1, 0, 3, 2**40])
        return (
            customer_id,
            None,
            market,
            channel,
            choice([True, True, False, None]),
            group,
        )

    def make_campaign(campaign_id: int) -> tuple:
        start_date = date(2026, 1, 1) + timedelta(choice([-1, 0, 0, 14, 30]))
        target_segment = maybe_inject(["Nobody"], choice(SEGMENTS))
        market = choice([None, None, "North", "unknown"])
        return (
            campaign_id,
            "Offer",
            target_segment,
            market,
            start_date,
            choice([None, 0.25]),
        )

    def add_duplicates(rows: list) -> list:
        return rng.sample(rows + rows[:40] + rows[:1] * 60, len(rows) + 100)

    customer_ids = [f"CU{n}" for n in range(0, 170) if n % 11] + EDGE_CASE_IDS[:3]
    tables = {
        "raw_transactions": add_duplicates(
            [make_raw_transaction() for _ in range(1500)]
        ),
        "purchases": add_duplicates([make_purchase(n) for n in range(1200)]),
        "campaign_contacts": add_duplicates([make_contact(n) for n in range(900)]),
        "shoppers": [make_shopper(customer_id) for customer_id in customer_ids],
        "campaigns": [make_campaign(n) for n in range(2, 18)],
        "transaction_files": [
            (n, "stall.csv", random_timestamp(), text) for n, text in enumerate(UPLOADS)
        ],
        "segment_strategies": [
            ("Champions", 1, "Thank"),
            ("At-Risk", 3, "Ask"),
            ("Other", 5, ""),
        ],
    }
    for name, rows in tables.items():
        schema = pq.read_schema(template_dir / f"{name}.parquet")
        table = pa.table(list(map(list, zip(*rows, strict=True))), schema=schema)
        pq.write_table(table, output_dir / f"{name}.parquet")
    for name in COPIED_TABLES:
        shutil.copyfile(
            template_dir / f"{name}.parquet", output_dir / f"{name}.parquet"
        )
