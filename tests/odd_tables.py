"""Generate small versions of the standard tables, populated with edge-case values.

All data is synthetic, including the malformed JSON and CSV. Keys have low cardinality, so ties,
duplicates and hot keys are common.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NAN, INF = float("nan"), float("inf")
JANUARY = datetime(2024, 1, 1)
JANUARY_MS = 1_704_067_200_000
HOUR_MS = 3_600_000
UUID = "0f8fad5b-d9cb-469f-a165-70867728950e"

TEXTS = [
    None,
    "",
    " ",
    "ann",
    "Ann",
    "ann ",
    "ann\n",
    'a,"b"',
    "back\\slash",
    "NULL",
    "ゾヌ",
    "\U0001f600",
    "\uffee",
]
USER_IDS = [
    "hot",
    "hot",
    "hot",
    "hot",
    None,
    "",
    "a",
    "A",
    "a ",
    "\U0001f600",
    "\uffee",
    "b",
    "c",
    "d",
]
AMOUNTS = [None, 0, 1, 50, 100, 101, -7, 1050, 2**31 - 1, -(2**31)]

INTEGERS = ["0", "-0", "+12", "007", "2147483647", "-2147483648", "0" * 31 + "1"]
BIG_INTEGERS = [
    "2147483648",
    "-2147483649",
    "9223372036854775807",
    "-9223372036854775808",
]
FLOATS = [
    "1.1",
    ".5",
    "7.",
    "-2.5E-2",
    "1e3",
    "9223372036854775808",
    "1" * 32,
    "1" * 15 + "e" + "0" * 16,
    "9" * 300,
]
NOT_NUMBERS = [
    " 1",
    "1 ",
    "1\n",
    *"1d 0x1F 1_000 ٤٢ . + 1e e3 1.2.3 NaN Infinity 1e999".split(),
]
DATES = [
    "2024-02-29",
    "2006/01/02",
    "01/02/2006",
    "0001-01-02",
    "1582-10-10",
    "9999-12-31",
    "2000-02-29",
]
NOT_DATES = "2023-02-29 1900-02-29 0001-01-01 01/01/0001 0000-06-01 2006-13-02 2021-3-7 13/01/2020".split()
TIMESTAMPS = [
    "2024-03-10 02:30:00",
    "2024-01-05T23:59:59.999999999",
    "2024/01/05 00:00:00.5",
    "1800-01-01 00:00:00",
]
ZONED_TIMESTAMPS = [
    "2024-01-05T01:02:03Z",
    "2024-01-01T00:00:00.1234567+18:00",
    "2024-12-31T23:30:00-00:45",
]
NOT_TIMESTAMPS = [
    "2024-01-05 24:00:00",
    "2024-01-05 10:00:60",
    "2024/01/05T10:00:00",
    "2024-01-05 10:00:00Z",
    "2024-01-05T10:00:00+18:01",
    "2024-01-05T10:00:00.1234567890",
    "2024-02-30T10:00:00Z",
    "01/05/2024 10:00:00",
    "2024-01-05\n",
]
TIMES = ["00:00", "23:59:59", "12:00:00.123456789"]
UUIDS = [UUID, UUID.upper(), UUID.replace("-", ""), f"{{{UUID}}}", f"URN:uuid:{UUID}"]
OTHER_CELLS = [
    *TEXTS,
    *(
        "24:00",
        "9:30",
        "True",
        "yes",
        "nUlL",
        " null",
        f"{UUID}\n",
        f"{{{UUID}",
        f"urn:uuid:{{{UUID}}}",
    ),
    *("é" * 255, "\U0001f600" * 255, "x" * 256),
]
CELLS = [
    *(INTEGERS + BIG_INTEGERS + FLOATS + NOT_NUMBERS + DATES + NOT_DATES),
    *(TIMESTAMPS + ZONED_TIMESTAMPS + NOT_TIMESTAMPS + TIMES + UUIDS + OTHER_CELLS),
]

MALFORMED_JSON = [
    *(
        None,
        "",
        "17",
        "[]",
        "[{}]",
        "null",
        '"x"',
        '""',
        "{",
        "{}",
        '{"op":"c"} x',
        '{"op":"c"}{}',
        '{"op":"c"}}',
    ),
    *(
        "{},{}",
        '{},"seal":1}',
        '{},"more":1',
        "{'op':'c'}",
        '{"op":"c","x":"\\q"}',
        '{"op":"c","x":01}',
    ),
    *(
        '{"op" : 5}',
        '{"\\u006fp":true}',
        '{"\\u006fp":"\\u0063"}',
        '{"op":"c","after":""}',
        '{"op":"c","after":[]}',
    ),
]
JSON_EDGE_CASES = [
    None,
    "",
    "12",
    12,
    12.0,
    1.5,
    2**31,
    -(2**31),
    2**70,
    True,
    [],
    {"a": 1},
    "é" * 255,
    "x" * 256,
]

UPLOADED_FILES = [
    (
        "Data.v1.csv",
        "text/csv",
        "id,Order,a,A,a1,,1st",
        ["1,x,1,1.5,true,,2024-01-01", "", "1,x,1,2,,,01/02/2024"],
    ),
    (
        "data v1.CSV",
        "text/csv",
        "ID,order,a,a,a1,#,1st!",
        ['2,"a,""b""\r\nc",-3,4e0,false,"",0001-01-02'] * 3,
    ),
    ("DATA_V1", "text/csv", "id,Order,a,A,a1,,1st", ["1,x,1,1,true,,2024-01-01"]),
    (
        "Größe ².csv",
        "text/csv",
        "when,zoned,at,ref",
        [f"{TIMESTAMPS[3]},1500-01-01T00:00:00Z,10:00,{UUID}"],
    ),
    (
        "long.csv",
        "text/csv",
        "n" * 70 + "," + "n" * 64,
        ['"' + 'ab""' * 9000 + '",' + "9" * 400],
    ),
    (
        "stray.csv",
        "text/csv",
        "a,b",
        '1,2|x"y,2|"x"y,2|"open,2|1|1,2,3|1\n,2|1,2\r|,| "a",b'.split("|"),
    ),
    ("stray.csv", "text/csv", "other", ['""', "7"]),
    ("header.csv", "text/csv", 'a"b', ["1"]),
    ("blank.csv", "text/csv", "", ["1"]),
    ("empty.csv", "text/csv", "a,b", [""]),
    (".csv", "text/csv", "a", ["1"]),
    ("notes.csv", "TEXT/CSV", "a", ["1"]),
]


def write_edge_case_tables(output_dir: Path, sample_dir: str, seed: int = 0) -> str:
    """Write all tables to ``output_dir``, using the schemas of the tables in ``sample_dir``."""
    draw = random.Random(seed)
    tables = {
        "user_changes": _generate_change_log(draw, 120, _generate_user),
        "payment_changes": _generate_change_log(draw, 300, _generate_payment),
        "topic_messages": _messages(draw),
        "member_sheet": _generate_sheet(draw),
        **_generate_shop_tables(draw),
        **_generate_upload_tables(),
        **_generate_monitoring_tables(draw),
    }
    for name, rows in tables.items():
        if name not in ("uploads", "upload_records", "member_sheet"):
            rows = (
                rows
                + draw.choices(rows, k=len(rows) // 10)
                + rows[:1] * (len(rows) // 3)
            )
        draw.shuffle(rows)
        schema = pq.read_schema(f"{sample_dir}/{name}.parquet")
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema),
            output_dir / f"{name}.parquet",
            write_statistics=False,
        )
    return str(output_dir)


def _generate_user(draw: random.Random) -> dict:
    contact_values = [
        None,
        "",
        " ",
        "x@example.org",
        " X@example.org",
        "É",
        "é",
        *(f"place {n}" for n in range(400)),
    ]
    return {
        "id": draw.choice(USER_IDS[:-1] + [f"user {draw.randrange(30)}"] * 6),
        "name": draw.choice(TEXTS[:5]),
        "email": draw.choice(
            contact_values[:3] if draw.random() < 0.9 else contact_values[:7]
        ),
        "address": draw.choice(
            contact_values[:1] if draw.random() < 0.7 else contact_values
        ),
    }


def _generate_payment(draw: random.Random) -> dict:
    ids = USER_IDS + [f"{number:032x}" for number in range(25)]
    return {
        "id": draw.choice(ids),
        "user_id": draw.choice(USER_IDS),
        "amount": draw.choice(AMOUNTS),
    }


def _generate_change_log(
    draw: random.Random, num_records: int, generate_row
) -> list[tuple]:
    def maybe_null(value):
        return value if draw.random() < 0.92 else None

    records, last_image = [], None
    for position in draw.sample(range(num_records * 2), num_records):
        timestamp_ms = (
            JANUARY_MS
            + draw.randrange(-3, 66) * 12 * HOUR_MS
            + draw.choice([0, 0, -1, HOUR_MS])
        )
        lag_ms = draw.choice([0] * 20 + [300_000, 300_001, -5])
        source = {
            "lsn": maybe_null(draw.randrange(40)),
            "ts_ms": maybe_null(timestamp_ms - lag_ms),
        }
        before = draw.choice([None, last_image, generate_row(draw)])
        last_image = maybe_null(generate_row(draw))
        op = draw.choice(["c", "c", "c", "u", "u", "u", "d", "d", "r", "t", "C", None])
        envelope = {
            "before": before,
            "after": last_image,
            "source": maybe_null(source),
            "op": op,
        }
        records.append(
            (
                position // 3 + 65_500,
                position % 3,
                timestamp_ms,
                None,
                maybe_null(envelope),
            )
        )
    return records


def _messages(draw: random.Random) -> list[tuple]:
    def maybe_corrupt(fields: dict) -> dict:
        if draw.random() < 0.35:
            fields[draw.choice([*fields, "Extra", "a.b", "ID"])] = draw.choice(
                JSON_EDGE_CASES
            )
        if draw.random() < 0.1:
            del fields[draw.choice(list(fields))]
        return fields

    messages = []
    for offset in range(400):
        topic, generate_row = draw.choice(
            [
                ("cdc.public.user", _generate_user),
                ("cdc.public.payment", _generate_payment),
                ("cdc.other", _generate_user),
            ]
        )
        filled_row = {
            name: "x" if value is None and name != "amount" else value
            for name, value in generate_row(draw).items()
        }
        envelope = {
            "before": maybe_corrupt(generate_row(draw)),
            "after": maybe_corrupt(filled_row),
            "source": maybe_corrupt({"lsn": 2**60 + offset}),
        }
        envelope = maybe_corrupt({**envelope, "op": draw.choice("cccudrC")})
        payload = draw.choice(["", " \n"]) + json.dumps(
            envelope, indent=draw.choice([None, 1]), ensure_ascii=offset % 2
        )
        value = (
            MALFORMED_JSON[offset % len(MALFORMED_JSON)]
            if offset < 4 * len(MALFORMED_JSON)
            else payload
        )
        messages.append(
            (
                offset // 2,
                offset % 2,
                topic,
                JANUARY_MS + draw.randrange(9),
                None,
                value,
            )
        )
    return messages


def _generate_shop_tables(draw: random.Random) -> dict[str, list[tuple]]:
    def sample_key(cardinality: int) -> int | None:
        return draw.choice([None, 1, 1, *[draw.randrange(cardinality)] * 7])

    order_dates = [None, date(2023, 12, 31), date(2024, 1, 1), date(1500, 3, 1)]
    statuses = [
        None,
        "",
        "Placed",
        "placed",
        "shipped",
        "completed",
        "returned",
        "return_pending",
    ]
    methods = [
        None,
        "",
        "coupon ",
        "coupon",
        "coupon",
        "gift_card",
        "credit_card",
        "bank_transfer",
    ]
    return {
        "raw_customers": [
            (sample_key(40), draw.choice(TEXTS), draw.choice(TEXTS)) for _ in range(40)
        ],
        "raw_orders": [
            (
                sample_key(120),
                sample_key(50),
                draw.choice(order_dates),
                draw.choice(statuses),
            )
            for _ in range(90)
        ],
        "raw_payments": [
            (
                sample_key(900),
                sample_key(140),
                draw.choice(methods),
                draw.choice(AMOUNTS + [None]),
            )
            for _ in range(150)
        ],
    }


def _generate_upload_tables() -> dict[str, list[tuple]]:
    uploads, records = [], [(0, 999, "a record of no upload")]
    for file_index, (name, content_type, header, lines) in enumerate(UPLOADED_FILES):
        uploads.append((file_index * 3, name, content_type, JANUARY, header))
        records += [
            (len(records) * 200_000 + index * 7_000, file_index * 3, line)
            for index, line in enumerate(lines)
        ]
    return {"uploads": uploads, "upload_records": records}


def _generate_sheet(draw: random.Random) -> list[tuple]:
    blanks = [None, ""]
    value_pools = [
        UUIDS + OTHER_CELLS,
        [f"name {number}" for number in range(40)],
        INTEGERS * 5 + blanks + ["2147483648", " 1"],
        TEXTS,
        ["constant"],
        ["free", "plus", "pro", "pro\n", "Free", "freeplus", *blanks],
        ["true", "false"] * 20 + blanks + ["TRUE"],
        (FLOATS + INTEGERS) * 3 + NOT_NUMBERS,
        INTEGERS + BIG_INTEGERS + blanks,
        DATES + TIMESTAMPS,
        CELLS,
        DATES * 4 + NOT_DATES + blanks,
        ZONED_TIMESTAMPS + blanks,
        TIMES + blanks,
        CELLS,
        [None],
    ]
    columns = [
        draw.sample(pool * len(CELLS), len(CELLS)) if pool is not CELLS else CELLS
        for pool in value_pools
    ]
    return [
        (row_index * 5_000 - 70_000, *cells)
        for row_index, cells in enumerate(zip(*columns, strict=True))
    ]


def _generate_monitoring_tables(draw: random.Random) -> dict[str, list[tuple]]:
    def sample_float(*typical_values: float) -> float | None:
        return draw.choice([None, NAN, INF, -INF, 0.0, -0.0, *typical_values * 10])

    def sample_timestamp(first_day: int, last_day: int) -> datetime:
        hours = draw.randrange(first_day * 6, last_day * 6 + 1) * 4
        return JANUARY + timedelta(
            hours=hours, microseconds=draw.choice([0, 0, -1, 123_456])
        )

    predictions = []
    for row_id in range(500):
        model, day_range = draw.choice(
            [("fraud_detection_model", (20, 31))] * 4
            + [("steady", (26, 30)), ("new", (29, 30))]
        )
        model, day_range = ("retired", (0, 1)) if row_id < 9 else (model, day_range)
        ts = sample_timestamp(*day_range)
        has_constant_score = model == "steady" and ts.day < 30
        score = (
            0.5
            if has_constant_score
            else sample_float(draw.randrange(11) / 10, draw.random(), 1.5)
        )
        features = (
            sample_float(draw.gauss(50, 30)),
            draw.choice([None, 1, 7, 400]),
            3,
            sample_float(1e6 + draw.random()),
        )
        categories = (
            draw.choice(["phone", "web", "app", "Phone"]),
            draw.choice(TEXTS),
            draw.choice("xyz"),
        )
        outputs = (score, draw.choice([None, 0, 0, 1, 1, 2]))
        predictions.append(
            (
                row_id,
                model,
                draw.choice([None, "v1", "v2"]),
                ts,
                "u",
                *features,
                *categories,
                *outputs,
            )
        )
    check_results = []
    for row_id in draw.sample(range(1000), 400):
        table, column = draw.choice(
            [("hot", None), ("hot", None), ("hot", ""), ("flat", "a")]
        )
        metric = (
            sample_float(0.1)
            if table == "flat"
            else sample_float(draw.random(), draw.random(), 9 * draw.random())
        )
        status = draw.choice(["pass", "pass", "fail", "error", "skipped", "FAIL"])
        check_results.append(
            (
                row_id,
                sample_timestamp(22, 31),
                table,
                column,
                "check",
                status,
                metric,
                *draw.choices(TEXTS, k=2),
            )
        )
    labeled_ids = (7 if index % 5 == 0 else draw.randrange(520) for index in range(700))
    labels = [
        (row_id, draw.choice([None, 0, 1, 2]), sample_timestamp(30, 31))
        for row_id in labeled_ids
    ]
    return {
        "predictions": predictions,
        "ground_truth": labels,
        "check_results": check_results,
    }
