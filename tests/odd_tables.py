"""Small synthetic input tables sampled from lists of edge-case values.

The tables satisfy only the invariants that jobs may rely on: required columns are never null,
first columns are unique, and rows with the same seq or log_id are exact duplicates.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import build_job_json

IDS = [
    -(2**62),
    -101,
    -1,
    0,
    1,
    7,
    99,
    100,
    1000,
    1001,
    100_000,
    2**62,
    *range(100_001, 100_040),
]
NAMES = ["ann", "Ann", "ANN  ", " ann", "ánn", "ánn", "ÁNN", "", " ", "NULL", "ø", "o"]
NAMES += ["😀" * 50, "😀" * 51, "x" * 101, *(f"user{number}" for number in range(30))]
TEXTS = [
    None,
    "",
    " ",
    "007",
    'say "hi", twice',
    "a\nb",
    "a\r\nb",
    "\\N",
    "é" * 21,
    "名" * 101,
]
# The second timestamp falls in a daylight saving gap in the tests' time zone.
TIMES = [
    datetime(1969, 12, 31, 23, 59, 59, 500_000),
    datetime(2024, 3, 10, 2, 30, 0, 999_999),
    datetime(2023, 1, 1),
    datetime(2023, 1, 1, 0, 0, 0, 1),
    datetime(2024, 1, 1),
    datetime(2024, 11, 3, 1, 30, 0, 250_000),
]
AGES = [None, "41", "007", "41.5", " 27", "-3", "", "1234567890", "٤١", "5\n"]
NOTES = [None, b"", "é ".encode(), b"\xff\xfe", b"\xed\xa0\x80", b"a\x00b"]
KINDS = [
    "read",
    "read",
    "written",
    "written",
    "failed",
    "read_error",
    "write_error",
    "queued",
    "?",
]
CSV_FIELDS = [
    ["1", "001", '"7"', "100001", "9" * 18] * 3 + ["9" * 19, "", "-1", " 1"],
    ["ann", '"a,""b"""', "😀" * 50, " "] * 4 + ["😀" * 51, '""', 'a"b', '"a"b'],
    ["a@example.com", '"a@example.com"'] * 8 + ["", '"' + 'x""' * 5_000 + '"'],
    ["", '""', "NULL", "名 前"] * 4 + ["a,b", '"open'],
    ["", "41", '"007"'] * 4 + ["4.5", "1234567890"],
    ["2024-03-10 02:30:00", '"2024-02-29 23:59:59"'] * 8
    + [
        "2025-02-29 10:00:00",
        "2025-1-01 10:00:00",
        "2025-01-01 24:00:00",
        "2025-01-01 10:00:00 ",
    ],
]
START_TIME = datetime(2024, 3, 10, 1, 58)
DELAYS = [-1, 0, 5, 5.000001, 10, 299, 300, 305, 310, 4_000]


def write(tables: dict[str, list[dict]], like: Path, to: Path) -> None:
    """Write each table in `like` to `to`, reusing its schema with the rows in `tables`, if any."""
    for path in like.glob("*.parquet"):
        table = pa.Table.from_pylist(tables.get(path.stem, []), pq.read_schema(path))
        pq.write_table(table, to / path.name)


def generate_edge_case_rows(like: Path, seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    choice = rng.choice

    def generate_rows(count: int, **candidates) -> list[dict]:
        return [
            {name: choice(values) for name, values in candidates.items()}
            for _ in range(count)
        ]

    def generate_keyed_rows(key_column: str, keys, /, **candidates) -> list[dict]:
        return [
            {**row, key_column: key}
            for key, row in zip(keys, generate_rows(len(keys), **candidates))
        ]

    def add_duplicates(rows: list[dict]) -> list[dict]:
        all_rows = rows + rng.choices(rows, k=len(rows) // 4)
        return rng.sample(all_rows, len(all_rows))

    def get_column_candidates(table: str) -> dict[str, list]:
        schema = pq.read_schema(like / f"{table}.parquet")
        return {field.name: _get_candidate_values(field.type) for field in schema}

    required_fields = dict(
        username=NAMES,
        email=NAMES,
        password=TEXTS[1:],
        created_at=TIMES,
        updated_at=TIMES,
    )
    optional_fields = dict(
        full_name=TEXTS, phone=TEXTS, status=[None, 0, 1, 1, 2], age=[None, 0, 41]
    )
    source = generate_keyed_rows(
        "id", rng.sample(IDS, 40), **required_fields, **optional_fields
    )
    target = [
        {**row, **choice([{}, {}, {"phone": choice(TEXTS)}])} for row in source[:25]
    ]
    target += generate_keyed_rows(
        "id",
        [row["id"] for row in source[25:30]] + [-5, 555],
        **required_fields,
        **optional_fields,
    )
    required_with_nulls = {
        name: [*values, None] for name, values in required_fields.items()
    }
    change_fields = dict(
        run_id=[1, 2, 99], batch_id=range(1, 9), id=[7] * 8 + rng.sample(IDS, 16)
    )
    changes = generate_keyed_rows(
        "seq", range(-3, 60), **change_fields, **required_with_nulls, **optional_fields
    )

    consumer_fields = get_column_candidates("consumers")
    consumer_fields.update(
        cust_id=[None, *IDS], status_code=[None, "0", "1", "9", "9 "]
    )
    consumer_fields.update(
        org_no=[None, "", "6440", "64407", "6440701", " 64407", "Z", "é", "😀", "ｚ"]
    )
    consumers = generate_keyed_rows(
        "cons_id", [*range(-5, 125), 2**62, 2**62 + 1], **consumer_fields
    )
    mutations = [{}, {}, {}, {"cons_no": "x"}, {"holiday": None}, {"cons_id": 999}]

    lines = [
        {
            "file_id": file_id,
            "line_no": line_no,
            "line": ",".join(map(choice, CSV_FIELDS)),
        }
        for file_id, line_count in [
            (1, 60),
            (2, 1),
            (3, 20),
            *((number, 2) for number in range(4, 12)),
        ]
        for line_no in range(1, line_count + 1)
    ]
    lines += [
        {"file_id": 12, "line_no": n, "line": text}
        for n, text in [(2, ""), (5, ",,,,,")]
    ]

    log_times = [START_TIME + timedelta(seconds=delay) for delay in DELAYS]
    tables = {
        "src_users": source,
        "dst_users": target,
        "user_changes": add_duplicates(changes),
        "legacy_users": generate_keyed_rows(
            "row_no",
            range(-4, 160, 2),
            id=[None, *IDS],
            name=[None, *NAMES],
            email=[None, *NAMES],
            age=AGES,
            note=NOTES,
            joined_on=[None, date(2024, 2, 29)],
            seen_at=[None, *TIMES],
        ),
        "user_csv_lines": lines,
        "consumers": consumers,
        "consumers_copy": add_duplicates(
            [{**row, **choice(mutations)} for row in consumers[10:]]
        ),
        "sync_runs": generate_keyed_rows(
            "run_id",
            range(1, 14),
            job_id=[1],
            started_at=[START_TIME, START_TIME, START_TIME, datetime(2025, 1, 24)],
            writer_name=["mysqlwriter", "oraclewriter", ""],
            write_mode=[None, "insert", "replace", "Update"],
            column_count=[None, 0, 7, 2**31 - 1],
            batch_size=[None, 0, 100],
            total_records=[None, 0, 100, 200, 2**40],
            record_limit=[None, -1, -1, 0, 100],
            percent_limit=[None, 0.0, 0.5, 1.0],
            target_before=[None, 0, 100],
            target_after=[None, 0, 100, 200],
        ),
        "batch_log": add_duplicates(
            generate_keyed_rows(
                "log_id",
                range(200),
                run_id=[*range(1, 11), 1, 1, 1, 99],
                batch_id=range(1, 6),
                kind=KINDS,
                attempt=[1],
                records=[0, 100, 100, 100, 2**31 - 1],
                last_key=[None, -1, 5, 9],
                duration_ms=[None, 0, 3, 70, 2**31 - 1],
                logged_at=log_times,
            )
        ),
        "documents": generate_keyed_rows(
            "doc_id", range(9), text=[None, "", "é" * 2_000_000], n_chars=[None, 1]
        ),
        **{
            name: add_duplicates(generate_rows(12, **get_column_candidates(name)))
            for name in ("lineitem", "events")
        },
    }
    return {**tables, **_generate_fleet_tables(rng)}


def _get_candidate_values(data_type: pa.DataType) -> list:
    if pa.types.is_string(data_type):
        return TEXTS
    if pa.types.is_timestamp(data_type):
        return [None, *TIMES]
    if pa.types.is_date(data_type):
        return [None, date(2022, 12, 31), date(2023, 1, 1)]
    return (
        [None, Decimal("7.99"), Decimal(8)]
        if pa.types.is_decimal(data_type)
        else [None, 0, 3]
    )


def _generate_fleet_tables(rng: random.Random) -> dict[str, list[dict]]:
    schemas = {
        "a": {1: "id", 4: "name"},
        "A": {2: "NAME", 1: "Id"},
        "b": {1: "x", 2: "y", 10: "z"},
    }
    schemas.update({f"t{number}": {1: "p", 2: "q"} for number in range(6)})

    def generate_connector_config() -> tuple[str, dict]:
        database_options = rng.choice(
            [{"database": "d"}] * 4 + [{"serviceName": "d"}, {"service": "e"}, {}]
        )
        column_options = rng.choice(
            [{}, *({"columns": names} for names in ([], ["x", "*"], ["ID", "q"]))]
        )
        query_options = rng.choice([{}] * 6 + [{"selectSql": ""}, {"selectSql": " "}])
        return "mysql", {
            "table": rng.choice("aaAbc"),
            **database_options,
            **column_options,
            **query_options,
        }

    bodies = [
        build_job_json(generate_connector_config(), generate_connector_config())
        for _ in range(60)
    ]
    bodies += ["", "null", "[]", "{}", bodies[0][:-1], bodies[0] + "x"]
    key_positions = [[], [1], [2, 1], [1, 1], [0], [1, None], [1, 3], [10, 2]]
    return {
        "job_files": [
            {"job_id": job_id, "file_name": "f", "body": body}
            for job_id, body in enumerate(bodies)
        ],
        "catalog_columns": [
            dict(
                db_name="d",
                table_name=table,
                ordinal_position=position,
                column_name=name,
                data_type="",
            )
            for table, schema in schemas.items()
            for position, name in schema.items()
        ],
        "catalog_indexes": [
            dict(
                index_id=index_id,
                db_name="d",
                table_name=rng.choice([*schemas, "unknown"]),
                is_primary=rng.random() < 0.25,
                is_unique=rng.random() < 0.6,
                key_positions=rng.choice(key_positions),
            )
            for index_id in range(40)
        ],
    }
