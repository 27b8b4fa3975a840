"""Generate a small dataset that is much dirtier than real data. All values, including the corrupt ones, are synthetic.

Low-cardinality values and coarse-grained timestamps make ties, boundary values and duplicates common.
"""

import csv
import io
import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from signalmill.schemas import (
    LOG_COLUMNS,
    LOG_HEADER,
    LOG_MEASURES,
    MEASURES,
    RECORD_FIELDS,
)

NAN, INF = float("nan"), float("inf")
EDGE_CASE_OPERATORS = [
    "Alpha",
    " alpha",
    "Zu\u0301r\xa0",
    "\uff21",
    "\U0001f4f6",
    "",
    "\t",
]
OPERATORS = ["alpha"] * 12 + ["beta", "Z\xfar"] * 4 + EDGE_CASE_OPERATORS
EDGE_CASE_POSTAL_CODES = [
    "4471",
    "4471.0",
    " 4471 ",
    "4471.0.0",
    "123456",
    "nan",
    "",
    "  ",
    "\t",
]
POSTAL_CODES = ["04471"] * 10 + ["08001"] * 5 + EDGE_CASE_POSTAL_CODES
STATUSES = ["up"] * 5 + ["down"] * 5 + ["off", "UP", "", '"NaN"']
MEASURE_VALUES = [10.0, 20.0, 20.0, 21.0, 22.5, 35.0] * 4 + [
    0.0,
    -0.0,
    -1.0,
    -104.0,
    0.1,
    99.0,
    NAN,
    None,
]
NUMERIC_CELLS = ["10", "007", "20.5"] * 12 + [
    " 24 ",
    "+7",
    "2.4e+01",
    ".5",
    "5.",
    "NaN",
    "empty_values",
    None,
]
INVALID_NUMERIC_CELLS = [
    "weak",
    "35,0",
    "Infinity",
    "nan",
    "1d",
    "0x10",
    "\t5",
    "1e999",
    "\u0663",
    " ",
]
DELAYS = [0, 0, 1, 30, 31, 300, 600, 601, 1800, 3600, 3601, 86400, 86401, -60, -61]
OUT_OF_RANGE_TIMESTAMPS = ["2036-01-01 00:00:00", "1969-12-31 23:59:59"]
EDGE_CASE_TIMESTAMPS = [
    None,
    "10:00:00",
    "2024-02-30 10:00:00",
    "2024-12-20T10:00:00",
    *OUT_OF_RANGE_TIMESTAMPS,
]

TEXT = pa.string()
LONG = pa.int64()
TIME = pa.timestamp("us")
STORAGE_METADATA_FIELDS = {"object_id": LONG, "row_no": LONG, "written_at": TIME}
SCHEMAS = {
    "measurements": {"record_id": LONG, "arrived_at": TIME}
    | {name: pa.float32() if name in MEASURES else TEXT for name in RECORD_FIELDS},
    "stream_messages": {
        "message_id": LONG,
        "message_key": TEXT,
        "arrived_at": TIME,
        "payload": pa.binary(),
    },
    "log_lines": {"file_id": LONG, "line_no": LONG, "line_text": TEXT},
    "log_rows": {"row_id": LONG} | dict.fromkeys(LOG_COLUMNS, TEXT),
    "lake_operator_rows": STORAGE_METADATA_FIELDS
    | {
        "operator": TEXT,
        "postal_code": TEXT,
        "avg_signal_strength": pa.float64(),
        "avg_precision": pa.float64(),
    },
    "lake_status_rows": STORAGE_METADATA_FIELDS
    | {"postal_code": TEXT, "status": TEXT, "status_count": LONG},
    "lake_objects": {
        "object_id": LONG,
        "path": TEXT,
        "size_bytes": LONG,
        "modified_at": TIME,
        "storage_class": TEXT,
    },
    "documents": {"doc_id": LONG, "text": TEXT},
    "embeddings": {"vec_id": LONG, "embedding": pa.list_(pa.float32())},
}


def _generate_timestamp(rng: random.Random, *base_times: datetime) -> datetime:
    offset = timedelta(
        minutes=10 * rng.randint(-12, 12),
        microseconds=rng.choice([0, 0, 0, 1, -1, 30_000_000]),
    )
    return rng.choice(base_times) + offset


def _record(rng: random.Random, arrived_at: datetime) -> dict:
    measured_at = arrived_at - timedelta(seconds=rng.choice(DELAYS))
    operator = rng.choice([*OPERATORS, None])
    measure_values = (
        [*MEASURE_VALUES, INF, -INF] if operator == "Alpha" else MEASURE_VALUES
    )
    return {
        "timestamp": rng.choice(
            [measured_at.strftime("%Y-%m-%d %H:%M:%S")] * 30 + EDGE_CASE_TIMESTAMPS
        ),
        "operator": operator,
        "network": rng.choice(["4G", "5G", None]),
        "provider": rng.choice(["gps", "gps", "fused", "GPS", None]),
        "activity": rng.choice(["STILL", "ON_FOOT", None]),
        "postal_code": rng.choice([*POSTAL_CODES, None]),
        "signal": rng.choice(measure_values),
        "precision": rng.choice(measure_values),
        "status": rng.choice([*STATUSES, None]),
    }


def _generate_measurements(rng: random.Random) -> list[dict]:
    rows = []
    for record_id in rng.sample(range(-50, 10_000), 1500):
        arrived_at = _generate_timestamp(
            rng,
            datetime(2024, 12, 16, 6),
            datetime(2024, 12, 23),
            datetime(2024, 12, 23, 18),
        )
        record = (
            rng.choice(rows)
            if rows and rng.random() < 0.1
            else _record(rng, arrived_at)
        )
        rows.append({**record, "record_id": record_id, "arrived_at": arrived_at})
    return rows + rng.choices(rows, k=150)


def _generate_payload(rng: random.Random, arrived_at: datetime) -> bytes:
    record = {
        name: value
        for name, value in _record(rng, arrived_at).items()
        if value not in (INF, -INF)
    }
    schema_drift = [
        {"postal_code": 4471.0},
        {"status": NAN},
        {"signal": "12"},
        {"signal": "NaN"},
        {"x": {"status": ["}"]}},
    ]
    payload = json.dumps(
        record | rng.choice(schema_drift + [{}] * 20), ensure_ascii=rng.random() < 0.5
    ).encode()
    edge_cases = [
        b"",
        b"{}",
        b"null",
        b"\xff\xfe",
        payload[:40],
        b"[" + payload + b"]",
        payload + b" x",
        payload * 2,
        b" " + payload + b"\n",
    ]
    return rng.choice(edge_cases + [payload] * 30)


def _generate_messages(rng: random.Random) -> list[dict]:
    rows = []
    for message_id in rng.sample(range(10_000), 800):
        arrived_at = _generate_timestamp(
            rng, datetime(2025, 1, 1), datetime(2025, 1, 1, 12)
        )
        payload = (
            rng.choice(rows)["payload"]
            if rows and rng.random() < 0.3
            else _generate_payload(rng, arrived_at)
        )
        key = rng.choice(OPERATORS)
        rows.append(
            {
                "message_id": message_id,
                "message_key": key,
                "arrived_at": arrived_at,
                "payload": payload,
            }
        )
    return rows


def _generate_log_cells(rng: random.Random) -> dict:
    record = _record(rng, datetime(2024, 12, 1))
    measures = {
        name: rng.choice(
            INVALID_NUMERIC_CELLS if rng.random() < 0.03 else NUMERIC_CELLS
        )
        for name in LOG_MEASURES
    }
    description = rng.choice(
        [
            "ok",
            'a "b", c',
            "back\\slash",
            '"',
            "#1",
            "empty_values",
            " empty_values",
            None,
        ]
    )
    cells = (
        record | measures | {"hour": record["timestamp"], "description": description}
    )
    return {name: cells[name] for name in LOG_COLUMNS}


def _generate_log_line(rng: random.Random) -> str:
    cells = [*_generate_log_cells(rng).values(), "surplus"][
        : rng.choice([10] * 20 + [3, 7, 11])
    ]
    line = io.StringIO()
    csv.writer(
        line, lineterminator="", quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    ).writerow(cells)
    return rng.choice([line.getvalue()] * 40 + ["", "   ", "\t", ",,,", LOG_HEADER])


def _generate_log_lines(rng: random.Random) -> list[dict]:
    files = [
        [_generate_log_line(rng) for _ in range(length)]
        for length in (0, 0, 1, 2, 5, 5, 20, 40, 300)
    ]
    files += [files[4], files[5][::-1], files[-1]]
    return [
        {"file_id": file_id, "line_no": 1 + position * step, "line_text": text}
        for file_id, lines in enumerate(files, -2)
        for step in [rng.choice([1, 1000])]
        for position, text in enumerate([LOG_HEADER, *lines])
    ]


def _generate_stored_rows(
    rng: random.Random, first_id: int, batches: list[list[dict]]
) -> list[dict]:
    boundary_times = [
        datetime(2024, 12, day, hour)
        for day, hour in ((23, 18), (25, 6), (27, 0), (28, 0), (29, 18))
    ]
    rows = []
    for object_id in range(first_id, first_id + 300):
        file_metadata = {
            "object_id": object_id,
            "written_at": _generate_timestamp(rng, *boundary_times),
        }
        batch = rng.choice(batches)
        rows += [
            file_metadata | row | {"row_no": i}
            for i, row in enumerate(rng.sample(batch, len(batch)), 1)
        ]
    return rows


def _generate_operator_row(rng: random.Random) -> dict:
    return {
        "operator": rng.choice(OPERATORS),
        "postal_code": rng.choice(POSTAL_CODES),
        "avg_signal_strength": rng.choice([10.0, 20.5, 31.0, -3.0, 0.0, 900.0, NAN]),
        "avg_precision": rng.choice([4.0, 7.5, NAN, INF, None]),
    }


def _generate_status_row(rng: random.Random) -> dict:
    return {
        "postal_code": rng.choice([*POSTAL_CODES, "99999"]),
        "status": rng.choice(STATUSES),
        "status_count": rng.randint(0, 3),
    }


def _generate_lake_object(rng: random.Random, object_id: int) -> dict:
    table_prefix = rng.choice(
        ["processed-data/a/"] * 4
        + ["processed-data/é b/", "processed-data/", "x/processed-data/a/"]
    )
    edge_case_days = ["year=2023/month=02/day=29/", "year=2024/month=2/day=1/", ""]
    day_partition = rng.choice(["year=2024/month=02/day=29/"] * 4 + edge_case_days)
    hour_partition = rng.choice(["hour=00/", "hour=23/deeper/", "hour=24/", "hour=01"])
    return {
        "object_id": object_id,
        "path": f"{table_prefix}{day_partition}{hour_partition}{object_id}{rng.choice(['.parquet', '.parquet', '.PARQUET', '.parquet.crc'])}",
        "size_bytes": rng.choice([0, 10, 2**40]),
        "modified_at": _generate_timestamp(
            rng, datetime(2024, 12, 1), datetime(2024, 12, 30)
        ),
        "storage_class": rng.choice(["standard", "archive", None]),
    }


def _generate_documents(rng: random.Random) -> list[dict]:
    passages = [
        rng.choices(["ka", "Ka", "lo,", "m\xed", "nu\xa0pe"], k=num_words)
        for num_words in (1, 5, 19, 20, 21, 45)
    ]
    texts = [None, "", " ", "\t\n"]
    for _ in range(80):
        words = [
            word
            for passage in rng.choices(passages, k=rng.randint(1, 3))
            for word in passage
        ]
        texts.append(
            rng.choice([" ", "  ", "\r\n", "\x0b"]).join(words)
            + rng.choice(["", "", " "])
        )
    return [{"doc_id": 3 * i - 9, "text": text} for i, text in enumerate(texts)]


def _generate_embeddings(rng: random.Random) -> list[dict]:
    edge_cases = {
        1: None,
        2: [1.0, None, 1.0],
        3: [INF, 1.0, 1.0],
        100: [NAN, 1.0, 1.0],
        200: [0.0, -0.0, 0.0],
    }
    vectors = {
        i: rng.choices([-1.0, 0.0, 0.5, 1.0, 2.0], k=3) for i in range(501)
    } | edge_cases
    return [{"vec_id": i, "embedding": vector} for i, vector in vectors.items()]


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write one Parquet file per table to ``data_dir``. Tables missing from ``tables`` are written empty."""
    for name, columns in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), pa.schema(columns)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def write_dirty_tables(data_dir: Path, seed: int = 1) -> str:
    """Generate and write all tables, each in random row order."""
    rng = random.Random(seed)
    batch_sizes = [1, 1, 2, 2, 3, 3, 5, 5, 8, 8]
    tables = {
        "measurements": _generate_measurements(rng),
        "stream_messages": _generate_messages(rng),
        "log_lines": _generate_log_lines(rng),
        "log_rows": [{"row_id": 3 * i, **_generate_log_cells(rng)} for i in range(800)],
        "lake_operator_rows": _generate_stored_rows(
            rng,
            0,
            [[_generate_operator_row(rng) for _ in range(n)] for n in batch_sizes],
        ),
        "lake_status_rows": _generate_stored_rows(
            rng,
            300,
            [[_generate_status_row(rng) for _ in range(n)] for n in batch_sizes],
        ),
        "lake_objects": [
            _generate_lake_object(rng, object_id) for object_id in range(20, 700)
        ],
        "documents": _generate_documents(random.Random(seed)),
        "embeddings": _generate_embeddings(random.Random(seed)),
    }
    return write_tables(
        data_dir, {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
    )
