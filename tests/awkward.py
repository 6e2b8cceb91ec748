"""Generate small input tables in which nearly every row is an edge case.

All names and addresses are synthetic, and the malformed values and payloads are intentional.
"""

import csv
import io
import json
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import arrow_table
from tillstar.model import DIMENSIONS, EVENT_FIELDS, FACT, NUMERIC_FIELDS
from tillstar.sources.tables import SCHEMAS, STORED_TABLE_NAMES

IDS = [1, 1, 1, 1, 2, 3, 4, 5, 0, -7, 2**63 - 1, -(2**63), None]
NAMES = ["Acme", "Acme", "acme", "Acme ", " Acme", "", "Café", "Cafe\u0301", "🐈", None]
DATES = ["1/31/2024", "02/01/2024", "2/2/2024", "2/29/2024", "3/1/2024"]
DATES += ["2/30/2024", "1/1/0001", "12/31/9999", "", None]
DAYS = [date(2023, month, day) for month in (1, 6, 7, 10, 12) for day in (1, 28)] + [
    date(2022, 1, 2),
    date(1970, 1, 1),
]
NUMBER_TEXTS = [
    "007",
    " 3.9\t",
    "-3.9",
    "5.",
    ".5",
    "+1e1",
    "30E-1",
    "2.675",
    "\u00a0",
    "",
]
INVALID_NUMBERS = ["nan", "1d", "0x1p3", "12,50", "1e30", "٣", "1 0"]
PAYLOADS = [None, b"", b" ", b"{}", b"null", b"[{}]", b"{} {}"]
PAYLOADS += [b'{"id": "1"}', b'{"id": 1.0}', b'{"a": NaN}', b"\xff{}"]
LENGTH_LIMITS = {
    column.field: column.limit for table in DIMENSIONS for column in table.limited
}
VALUES_BY_FIELD = {
    "sale_customer_id": IDS,
    "sale_seller_id": IDS,
    "sale_product_id": IDS,
    "store_name": NAMES,
    "supplier_name": NAMES,
    "sale_date": DATES,
    "customer_first_name": ["Ann", "ann", "Anne", "Änn", "An🐈", ""],
    "customer_last_name": ["Lee", "Lee", "Le"],
    "customer_country": ["X"],
    "customer_postal_code": ["1", "1", "1", "1", None],
    "customer_email": [
        "a@x.example",
        "A@X.example",
        "b@x.example",
        *["none@mail.INVALID", "", None] * 12,
    ],
}
VALUES_BY_TYPE = {
    "string": ["a", "a", "b", "A", "", " a\u3000", 'x,"y"\nz\\', "Ж🐈", None],
    "int": [1, 1, 2, 3, 0, -1, 2**31 - 1, None],
    "bigint": [1, 2, None],
    "decimal(10,2)": [
        *map(Decimal, ["10.00", "12.00", "11.99", "0.00", "-10.00", "99999999.99"]),
        None,
    ],
    "decimal(12,2)": [
        *map(
            Decimal, ["5.00", "5.00", "5.00", "0.01", "0.00", "-5.00", "9999999999.99"]
        ),
        None,
    ],
    "decimal(3,1)": [Decimal("4.5"), Decimal("-99.9"), None],
}


def generate_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    sales = [_random_event(rng) for _ in range(150)]
    payloads = [
        _encode_payload(
            _random_event(rng)
            | rng.choice([{}, {}, {"Store_City": "x", "extra": {"id": []}}])
        )
        for _ in range(60)
    ]
    file_names = [
        "MOCK_DATA.csv",
        "mock_data (0).csv",
        "_mock_data [1]* (02).CSV",
        "a (x) mock_data (10) (1).csv",
    ]
    file_names += [
        "mock_data+%20 é.csv",
        f"mock_data ({10**25}).csv",
        "old/mock_data.csv",
        "mock_data.txt",
        "other.csv",
    ]
    file_contents = {name: _random_csv_text(rng) for name in file_names} | {
        "mock_data (5).csv": "",
        "mock_data (6).csv": "id\n",
    }
    file_contents |= {
        "mock_data (7).csv": file_contents["MOCK_DATA.csv"],
        "mock_data (8).csv": "",
    }
    stored_facts = [
        {column.name: _random_value(rng, column.field) for column in FACT.columns}
        | {"sale_date": rng.choice([*DAYS, None])}
        for _ in range(900)
    ]
    tables = {
        "sale_events": _add_seq_and_timestamps(
            rng, sales + rng.sample(sales, 30) + [{}, {}]
        ),
        "topic_messages": _add_seq_and_timestamps(
            rng,
            [{"payload": payload} for payload in payloads + payloads[:5] + PAYLOADS],
        ),
        "raw_rows": _add_seq_and_timestamps(
            rng, [_random_raw_row(rng) for _ in range(60)] + [{}]
        ),
        "csv_files": [
            {
                "file_path": name,
                "file_text": text,
                "modified_at": datetime(2024, rng.choice([3, 4]), 1, tzinfo=UTC),
            }
            for name, text in file_contents.items()
        ],
        "stored_facts": stored_facts + stored_facts[:20] + [{}, {}],
    }
    for dimension in DIMENSIONS:
        rows = [
            {
                column.name: _random_value(rng, column.field)
                for column in dimension.columns
            }
            for _ in range(12)
        ]
        rows_by_key = {row[dimension.key.name]: row for row in rows}
        tables[STORED_TABLE_NAMES[dimension.name]] = [
            row for key, row in rows_by_key.items() if key is not None
        ]
    return tables


def write_tables(output_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write all input tables as Parquet; omitted tables are empty. Schema parsing requires an active SparkSession."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, rows_by_table.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _random_value(rng: random.Random, field: str):
    return rng.choice(VALUES_BY_FIELD.get(field) or VALUES_BY_TYPE[EVENT_FIELDS[field]])


def _random_event(rng: random.Random) -> dict:
    event = {field: _random_value(rng, field) for field in EVENT_FIELDS}
    field, limit = rng.choice(list(LENGTH_LIMITS.items()))
    return event | {
        field: rng.choice(
            ["🐈" * limit, "x" * limit + "  ", "x" * (limit + 1), event[field]]
        )
    }


def _add_seq_and_timestamps(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Add out-of-order sequence numbers, and timestamps at or near month, window and session boundaries."""
    month_starts = [datetime(2024, month, 1, tzinfo=UTC) for month in (2, 2, 3, 6)]

    def random_timestamp() -> datetime:
        return rng.choice(month_starts) + timedelta(
            minutes=10 * rng.randint(-4, 4), microseconds=rng.randint(-1, 1)
        )

    seqs = rng.sample(range(-50, 1000), len(rows))
    return [
        {"seq": seq, "sent_at": random_timestamp(), **row}
        for seq, row in zip(seqs, rows)
    ]


def _encode_payload(event: dict) -> bytes:
    return json.dumps(event, default=float).encode()


def _random_raw_row(rng: random.Random) -> dict:
    row = {
        field: None if value is None else str(value)
        for field, value in _random_event(rng).items()
    }
    row[rng.choice(list(NUMERIC_FIELDS))] = rng.choice(NUMBER_TEXTS)
    if rng.random() < 0.2:
        row |= dict.fromkeys(
            rng.sample(list(NUMERIC_FIELDS), 2), rng.choice(INVALID_NUMBERS)
        )
    return row


def _random_csv_text(rng: random.Random) -> str:
    header = rng.sample([*EVENT_FIELDS, "id", "ID", "note", "note"], 51)
    buffer = io.StringIO()
    writer = csv.writer(
        buffer,
        lineterminator=rng.choice(["\n", "\r\n"]),
        quoting=rng.choice([0, csv.QUOTE_ALL]),
    )
    writer.writerow(header)
    for _ in range(8):
        row = _random_raw_row(rng)
        values = [row.get(name, "?") for name in header]
        writer.writerow(
            rng.choice([values] * 5 + [values[:20], [*values, "surplus"], [""] * 3, []])
        )
    return rng.choice(["", "\ufeff"]) + buffer.getvalue().removesuffix(
        rng.choice(["", "\r\n"])
    )
