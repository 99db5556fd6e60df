"""Generate small edge-case datasets. All names, addresses, emails and phone numbers are synthetic.

Values have low cardinality to force collisions, and keys are skewed so that one hot key holds a third of the rows.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_TEXT = pa.string()
_LONG = pa.int64()
_TIME = pa.timestamp("us")
_IDENTITY_FIELDS = dict.fromkeys(
    ["id", "phone_number", "name", "address", "email"], _TEXT
)
_USER_FIELDS = dict.fromkeys(["name", "email", "category", "section"], _TEXT)
_INVOICE_LINE_FIELDS = {
    "invoiceno": _LONG,
    "stockcode": _TEXT,
    "description": _TEXT,
    "quantity": pa.int32(),
    "invoicedate": _TIME,
    "unitprice": _TEXT,
    "customerid": pa.float64(),
    "country": _TEXT,
}
SCHEMAS = {
    "invoice_lines": _INVOICE_LINE_FIELDS,
    "invoice_csv_lines": {"file_name": _TEXT, "line_no": _LONG, "line_text": _TEXT},
    "consumer_identities": _IDENTITY_FIELDS,
    "partner_identities": _IDENTITY_FIELDS,
    "match_reviews": {
        "review_id": _LONG,
        "omni_id": _TEXT,
        "partner_id": _TEXT,
        "is_match": pa.int32(),
    },
    "user_accounts": {"id": _LONG, **_USER_FIELDS},
    "user_changes": {
        "change_id": _LONG,
        "id": _LONG,
        "changed_at": _TIME,
        "change_kind": _TEXT,
        **_USER_FIELDS,
    },
    "staff_members": {"id": _LONG, "name": _TEXT, "age": _LONG},
    "staff_departments": {"name": _TEXT, "department": _TEXT},
    "invoice_arrivals": {"arrived_at": _TIME, **_INVOICE_LINE_FIELDS},
    "consumer_signups": _IDENTITY_FIELDS,
    "partner_signups": _IDENTITY_FIELDS,
}
HEADER = (
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
)

_DAYS = [
    datetime(2023, 12, 30),
    datetime(2024, 1, 2),
    datetime(2024, 3, 4),
    datetime(2024, 3, 10),
]
_COUNTRIES = [
    "Arn",
    "arn",
    "Arn ",
    "Fen/Arn",
    "d'Ombrel, Isle",
    "50%: a=b",
    "007",
    None,
]
_NAMES = [
    "Ana Lo",
    "ana lo",
    " Ana Lo ",
    'Bo "B", Jr.',
    "Zoë\\",
    "two\nlines",
    "#first",
    "",
    None,
]


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every dataset to `data_dir` as Parquet. Datasets missing from `tables` are written empty."""
    for name, columns in SCHEMAS.items():
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    choice = rng.choice
    changes = [
        (
            change_id,
            _skewed_choice(rng, 3, range(90)),
            choice(_DAYS),
            choice(["upsert", "delete", "DELETE"]),
            *_random_user_fields(rng),
        )
        for change_id in range(120)
    ]
    reviews = [
        (f"c{rng.randrange(55)}", f"p{rng.randrange(55)}", choice([0, 1, 1, 2, None]))
        for _ in range(300)
    ]
    return {
        "invoice_lines": _with_duplicates(
            rng, [_random_invoice_line(rng) for _ in range(500)]
        ),
        "invoice_csv_lines": [
            (file_name, line_no, HEADER if line_no == 1 else _random_csv_line(rng))
            for file_name, first_line_no in (
                ("a.csv", 1),
                ("b [2]+50%.csv", 1),
                ("_no header.csv", 2),
                ("d=é.CSV", 1),
            )
            for line_no in range(first_line_no, 80)
        ],
        "consumer_identities": _with_duplicates(
            rng, [_random_identity_record(rng, "c") for _ in range(90)]
        ),
        "partner_identities": _with_duplicates(
            rng, [_random_identity_record(rng, "p") for _ in range(90)]
        ),
        "match_reviews": [
            (review_id, *review) for review_id, review in enumerate(reviews)
        ],
        "user_accounts": [
            (user_id, *_random_user_fields(rng)) for user_id in range(60)
        ],
        "user_changes": _with_duplicates(rng, changes),
        "staff_members": _with_duplicates(
            rng,
            [(staff_id, choice(_NAMES), choice([30, None])) for staff_id in range(30)],
        ),
        "staff_departments": _with_duplicates(
            rng, [(choice(_NAMES), choice(["Till", "", None])) for _ in range(20)]
        ),
        "invoice_arrivals": _with_duplicates(
            rng,
            [
                (
                    choice(_DAYS) + timedelta(hours=choice([0, 23, 24, 48, 95])),
                    *_random_invoice_line(rng),
                )
                for _ in range(300)
            ],
        ),
        "consumer_signups": _with_duplicates(
            rng, [_random_identity_record(rng, "c") for _ in range(90)]
        ),
        "partner_signups": _with_duplicates(
            rng, [_random_identity_record(rng, "p") for _ in range(90)]
        ),
    }


def _skewed_choice(rng: random.Random, hot_value, other_values):
    return hot_value if rng.random() < 1 / 3 else rng.choice(other_values)


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows_with_duplicates = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows_with_duplicates)
    return rows_with_duplicates


def _random_invoice_line(rng: random.Random) -> tuple:
    choice = rng.choice
    # 02:30 on 2024-03-10 falls in the DST gap of the test session's time zone.
    invoice_ts = choice(_DAYS) + timedelta(
        hours=choice([0, 2, 23]),
        minutes=choice([1, 30]),
        microseconds=choice([0, 1, 999_999]),
    )
    return (
        _skewed_choice(rng, 7, [None, 0, -1, *range(1, 70)]),
        _skewed_choice(
            rng, "A", [None, "", "a", "A ", "é", "Ａ", "\U0001f6d2", *"BCDEFGH"]
        ),
        choice(
            [
                None,
                "",
                "LAYERED CUP",
                "BLUE AND RED",
                "red pen",
                "Pink-grey",
                "GREYS",
                "éRED",
                ' a,"b"\\\n',
            ]
        ),
        choice([None, 0, 1, 1, 2, 9, 9, -2, -9, 2**31 - 1, -(2**31)]),
        choice([invoice_ts] * 9 + [None]),
        choice(
            [
                "2.5",
                " 2.5 ",
                "-3",
                "0.004",
                "1.0000005",
                "1e2",
                "2,50",
                "$2",
                "N/A",
                "NaN",
                "inf",
                "",
                None,
            ]
        ),
        _skewed_choice(
            rng,
            20007.0,
            [None, float("nan"), 0.0, -0.0, -4.0, 1.5, *map(float, range(1, 25))],
        ),
        _skewed_choice(rng, "Arn", _COUNTRIES),
    )


def _random_csv_line(rng: random.Random) -> str:
    choice = rng.choice
    fields = [
        choice(["7"] * 6 + ["-8", "", "C12", " 7", "99999999999999999999"]),
        choice(["A", "b ", "", '""', "#1"]),
        choice(["RED CUP", '"12\\" BLUE, RUG"', "", " WHITE ", "é\\x", "MUG, GREEN"]),
        choice(["3"] * 6 + ["1440", "-2", "", "2.5", "6 pcs", "2147483648"]),
        choice(
            ["2024-03-10 02:30:00", "2024-01-05 08:01:09"] * 4
            + [
                "2024-01-06",
                "2024-01-06T09:00:00",
                "3/10/2024 2:30",
                "2024-13-05 08:01:09",
            ]
            + ["2024-02-30 00:00:00", "0000-00-00 00:00:00", ""]
        ),
        choice(["2.5"] * 6 + [" 2.5 ", '"2,50"', "N/A", ""]),
        choice(["30405", "30405.0", " 5 ", "NaN", "guest", ""]),
        choice(["Arn", "Arn ", '"Isle, The"', ""]),
    ]
    return ",".join(
        choice(
            [fields] * 20
            + [fields[:4], fields[:7], [*fields, "x"], [""] * 8, [""], ["  "], [HEADER]]
        )
    )


def _random_identity_record(rng: random.Random, id_prefix: str) -> tuple:
    choice = rng.choice
    name = {
        "first_name": choice(
            ["Ana", "ANA", " ana", "Anna", "Ana-Lu", "José", "Jos", "Яна", "", None]
        ),
        "last_name": choice(
            ["Neth", "neth", "O'Neth", "St. Varo", "Varo", "Varo Jr.", "Nëth", "", None]
        ),
    }
    address = {
        "address1": choice(
            [
                "1 Oru St",
                "21 Oru Street",
                "1 Oru St Apt. 5",
                "1 Oru St 1 Oru St",
                "1 Oru\nSt",
                "Oru",
                "1",
            ]
            + ["7 Oru Stile", "Unknown", " ", "-", None]
        ),
        "city": _skewed_choice(rng, "Belport", ["belport ", "Bel", "Ask", "", None]),
        "state": choice(["Fen", "Fen", "portFen", " FEN", "", None]),
        "zip": choice(["11478", 11478, "11478-2840", " 11478", "00012", "", None]),
    }
    shared_phones = [
        "5551234567",
        "+1-555-123-4567x89",
        "(555) 123-4567 x8",
        "1234567",
        "55",
        "0000000000",
        "000000",
    ]
    random_phone = f"900{rng.randrange(150):07d}"
    random_email = f"n{rng.randrange(150)}@mail.example"
    return (
        f"{id_prefix}{rng.randrange(50)}",
        choice(
            [random_phone] * 14 + shared_phones + [" 5551234567", "no phone", "", None]
        ),
        _random_json_or_malformed(rng, name),
        _random_json_or_malformed(rng, address),
        choice(
            [random_email] * 10
            + [
                "a@mail.example",
                " a@mail.example ",
                "A@mail.example",
                "\t",
                "  ",
                "",
                None,
            ]
        ),
    )


def _random_json_or_malformed(rng: random.Random, fields: dict) -> str | None:
    payload = json.dumps(fields, ensure_ascii=rng.random() < 0.5)
    upper_keys_payload = json.dumps(
        {key.upper(): value for key, value in fields.items()}
    )
    # Deliberately corrupted JSON.
    malformed = [
        payload[:-1],
        payload[:25],
        payload + " x",
        payload.replace('"', "'"),
        f"[{payload}]",
        "Lo, Ana",
        "null",
        "",
        None,
    ]
    return rng.choice([payload] * 30 + [upper_keys_payload] * 3 + ["{}", *malformed])


def _random_user_fields(rng: random.Random) -> tuple:
    return (
        rng.choice(_NAMES),
        rng.choice(["u@mail.example", "", None]),
        _skewed_choice(rng, "household", ["trade/export", "", None]),
        rng.choice(["007", "7", "outlet: off=50%", "it's [a] ${b}", "", None]),
    )
