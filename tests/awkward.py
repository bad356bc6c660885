"""A small set of input tables in which nearly every row is an edge case.

All data is synthetic, including the corrupted messages and malformed values. Keys have very low
cardinality, so they frequently repeat, disappear, reappear and collide.
"""

import hashlib
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from varve.layout import END_OF_TIME, START_OF_TIME
from varve.plans.inputs import SCHEMAS

SECOND = timedelta(seconds=1)

# 02:30 on 10 March 2024 falls in a daylight saving gap in the test session's time zone.
BATCH_SCHEDULE = [
    (datetime(2024, 1, 31, 22), "INITIAL", 0),
    (datetime(2024, 3, 1), "delta", 2),
    (datetime(2024, 3, 10, 2, 30), "Full", None),
    (datetime(2024, 3, 10, 2, 30, 1), "full", -1),
    (datetime(2024, 4, 6, 14), "FULL", 1),
    (datetime(2024, 5, 10, 22), "Delta", 0),
]
BATCH_TIMES = [batch_at for batch_at, _, _ in BATCH_SCHEDULE]

SYSTEMS = ["eam", "eam", "eam", "gis", "gis", "EAM", "eam ", "pilot", None]
NUMBERS = [
    *[f"A{n}" for n in range(9)],
    "a1",
    "A1 ",
    " A1",
    "É1",
    "é1",
    "😀",
    "ｚ",
    "",
    None,
]
TEXTS = ["a", "a", "A", "a ", "a~", "~", "", "Zoë", "Zoë", 'it\'s\t"😀"\n', None, None]
FLOATS = [
    1.0,
    1.00004,
    1.00005,
    -1.00005,
    -0.00004,
    0.0,
    1.9,
    2e-7,
    123456789012345.6,
    None,
]
AMOUNTS = [Decimal(text) for text in ("0", "1.50", "-1.50", "999.99")] + [None]
SITES = [1, 1, 1, 2, 3, 4, 5, 6, 7, 8, 9, -1]
BOUNDARY_TIMES = [
    START_OF_TIME,
    datetime(2024, 1, 1),
    datetime(2024, 2, 15, 12),
    datetime(2024, 2, 29, 23, 59, 59),
    datetime(2024, 3, 1),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 4, 6, 14),
    datetime(2024, 5, 1),
    datetime(2024, 5, 29),
    datetime(2024, 6, 1),
]
DATE_STRINGS = [
    "2024-02-29",
    " 2024-02-29 ",
    "2023-02-29",
    "0000-01-01",
    "0001-01-01",
    "1582-10-10",
]
DATE_STRINGS += [
    "2024-2-9",
    "2024-02-29\n",
    "2024-02-29T00:00:00",
    "٢٠٢٤-٠١-٠١",
    "  ",
    None,
]
PRICES = [
    "1",
    " -0.005 ",
    "9999999999.994",
    "9999999999.995",
    "1.",
    ".5",
    "1e3",
    "+1",
    "1\n",
]
PRICES += ["00000000000012.5", "", None]
SETTINGS = [
    '{"loadType":"full","skipExisting":"TRUE","version":2,"extra":{"a":[1,null]}}',
    '{"loadType":null,"dwCurrentDate":"2024-03-10T02:30:00","skipExisting":true,"version":"1"}',
    '{"loadType":" Full","dwCurrentDate":"2024-04-01T03:00:02","skipExisting":1,"separator":"~"}',
    ' {"LoadType":"Full","dwCurrentDate":"2024-02-30T00:00:00","version":null} ',
    '{"loadType":7,"dwCurrentDate":"2024-04-01 03:00:00"}',
    '{"dwCurrentDate":"2024-04-01T24:00:00"}',
    '{"loadType":"Full"} trailing',
    '{"loadType":"Full"}}',
    "{'loadType':'Full'}",
    '[{"loadType":"Full"}]',
    '{"loadType":"Fu',
    "{}",
    "null",
    "",
    None,
]
OUTPUTS = [
    *[
        f'{{"output":{{"rowsRead":{rows_read},"rowsWritten":5}}}}'
        for rows_read in (
            5,
            5,
            0,
            10**12,
            10**12 + 1,
            10**30,
            -1,
            5.0,
            "5e0",
            '"5"',
            "null",
            "true",
        )
    ],
    '{"output":{"rowsread":5,"rowsWritten":5}}',
    '{"output":{"rowsRead":5,"rowsWritten":5}',
    '{"output":[5]}',
    None,
]
CHECK_MESSAGES = [
    "TEST PASSED: row_count",
    "TEST FAILED: row_count 1 of 2",
    "TEST FAILED: deleted_rows",
]
CHECK_MESSAGES += [
    "TEST FAILED: ",
    "TEST FAILED:  gap",
    "TEST FAILED: a\tb",
    "test failed: x",
    None,
]

SHARED_SCHEMAS = {
    "orders": "o_orderkey bigint, o_custkey bigint, o_totalprice double, o_orderdate timestamp_ntz",
    "customer": "c_custkey bigint, c_name string, c_nationkey int",
    "nation": "n_nationkey int, n_name string",
}
CONTROL_TABLES = ("load_batches", "source_systems", "key_domains")


def key_hash(text: str) -> str:
    """Return the key hash in the format stored in key registries."""
    return hashlib.sha256(text.encode("utf-16-le")).hexdigest()[:40].upper()


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> Path:
    """Write each table to ``<name>.parquet`` using its declared schema."""
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL((SCHEMAS | SHARED_SCHEMAS)[name]))
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return data_dir


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)

    def sample_values(*choices: list) -> tuple:
        return tuple(map(rng.choice, choices))

    def generate_landing_rows(count: int, *choices: list) -> list[tuple]:
        rows = [(row_id, *sample_values(*choices)) for row_id in range(count)]
        rows += rng.sample(rows, count // 10)
        return rng.sample(rows, len(rows))

    offsets = [timedelta(microseconds=n) for n in (0, -1, -500_000, 999_999, 1_000_000)]
    timestamps = [
        boundary + offset for boundary in BOUNDARY_TIMES for offset in offsets
    ] + [None]
    sites = [*SITES, 77, None]
    models = [1, 1, 2, 3, 4, 5, 6, -1, None]
    times_missing_full_load = BATCH_TIMES[:3] + BATCH_TIMES[4:]
    serials = [*[f"sn{n}" for n in range(25)], " SN1 ", "N/A", " ", "g1", None]
    guids = [*[f"g{n}" for n in range(40)], "G1", "n/a", None]
    names = [*TEXTS[:2], "😀" * 50, "x" * 51]
    notes = [None] * 6 + ["", "y" * 4001]
    return {
        "load_batches": [
            (
                batch_at,
                load_type,
                f"S{98 + n}",
                "nightly",
                None if lag is None else batch_at + lag * SECOND,
            )
            for n, (batch_at, load_type, lag) in reversed(
                list(enumerate(BATCH_SCHEDULE))
            )
        ],
        "source_systems": [("eam", 10, None), ("gis", 20, "Maps")],
        "key_domains": [
            (1, "asset", "1"),
            (7, "asset", "2"),
            (3, "catalog", "1"),
            (4, "finance", "1"),
        ],
        "key_registry": _generate_registry(rng),
        "posting_extracts": generate_landing_rows(
            300,
            BATCH_TIMES[:4] + BATCH_TIMES[5:],
            [*range(-1, 70), None],
            SYSTEMS,
            NUMBERS,
            sites,
            timestamps,
            TEXTS,
            FLOATS,
            AMOUNTS,
            TEXTS,
        ),
        "asset_extracts": generate_landing_rows(
            400,
            BATCH_TIMES,
            SYSTEMS,
            NUMBERS,
            names,
            [1, 1, 1, -1, None],
            [1, 1, 1, 2, -1, None],
            FLOATS,
            serials,
            guids,
            DATE_STRINGS,
            PRICES,
            notes,
        ),
        "status_extracts": generate_landing_rows(
            400, BATCH_TIMES, SYSTEMS, NUMBERS, ["on", "on", None], ["a", None]
        ),
        "link_extracts": generate_landing_rows(
            400,
            times_missing_full_load,
            SYSTEMS[2:],
            NUMBERS[6:],
            NUMBERS[6:],
            ["a"],
            AMOUNTS[3:],
            FLOATS[:3],
        ),
        "model_extracts": [
            *generate_landing_rows(
                40,
                BATCH_TIMES[2:5],
                SYSTEMS,
                models,
                [1, None],
                ["a"],
                [None],
                ["kg"],
                AMOUNTS[3:],
                FLOATS[:2],
            ),
            (100, BATCH_TIMES[1], "eam", 1, 1, "a", None, "kg", AMOUNTS[1], None),
            (101, BATCH_TIMES[5], "eam", -1, 1, "a", None, "kg", AMOUNTS[3], None),
        ],
        "site_versions": _generate_site_versions(rng),
        "site_stage": generate_landing_rows(
            40,
            [*sites, *range(10, 40)],
            ["a"],
            ["NTH", "NTH", None],
            ["a", None],
            ["a", None],
            FLOATS[:3],
            [date(1980, 1, 1), date(2024, 6, 1), date(2030, 1, 1), None],
            ["S1"],
            ["upstream"],
            BATCH_TIMES,
        ),
        "load_log": _generate_load_log(rng),
        "orders": [
            (n, *sample_values([1, 2, 3, 9, None], FLOATS, timestamps))
            for n in range(20)
        ],
        "customer": [(1, "one", 0), (2, None, 5), (3, "three", None)],
        "nation": [(0, "north")],
    }


def _generate_registry(rng: random.Random) -> list[tuple]:
    entries = [
        (key_hash(f"{system}~{key}"), domain, name, rng.randint(1, max_key))
        for system in ("eam", "gis", "pilot")
        for domain, name, keys, max_key in (
            (7, "AssetMK", NUMBERS[3:16], 12),
            (7, "MeterMK", NUMBERS[:9], 900),
            (1, "AssetMK", NUMBERS[:9], 5),
            (3, "ModelMK", [1, 2, 3], 3),
        )
        for key in keys
    ]
    return entries + entries[::3]


def _generate_site_versions(rng: random.Random) -> list[tuple]:
    areas = [Decimal(1)] * 3 + [None]
    attribute_choices = (
        ["a"],
        ["NTH", "NTH", "U", None],
        ["a", None],
        ["a", None],
        areas,
    )
    rows = []
    for site_sk in rng.sample(range(1, 900), 160):
        start_index = rng.randrange(len(BOUNDARY_TIMES))
        end_boundary = rng.choice(
            [
                *BOUNDARY_TIMES[max(0, start_index - 1) : start_index + 4],
                END_OF_TIME + SECOND,
            ]
        )
        valid_to = (
            end_boundary
            - rng.choice([1, 1, 1, 2] if end_boundary > END_OF_TIME else [0, 1, 1, 2])
            * SECOND
        )
        rows.append(
            (
                site_sk,
                rng.choice([*SITES * 3, *range(10, 35)]),
                *map(rng.choice, attribute_choices),
                rng.randint(1, 9),
                BOUNDARY_TIMES[start_index],
                valid_to,
                rng.random() < 0.3,
                rng.random() < 0.2,
                "S1",
            )
        )
    return rows


def _generate_load_log(rng: random.Random) -> list[tuple]:
    tables = [f"t{n}" for n in range(9)] + ["T1", "ｚ", "😀"]
    statuses = [
        "Running",
        "Running",
        "Succeeded",
        "Succeeded",
        "Failed",
        "Ready",
        "failed",
        None,
    ]
    messages = {
        "status": OUTPUTS,
        "settings": SETTINGS,
        "check": CHECK_MESSAGES,
        "source": [*tables, None],
    }
    rows = []
    for entry_id in range(900):
        entry_type = rng.choices(list(messages), [40, 12, 6, 1])[0]
        base_time = datetime(2024, 4, rng.choice([1, 1, 6, 25]), 3)
        rows.append(
            (
                entry_id,
                base_time
                + timedelta(
                    microseconds=rng.choice([0, 0, 999, 900_000, 3_999_999, 4_000_000])
                ),
                rng.choice(["N1", "N2", "n1"]),
                rng.choice(["ingest", "mart"]),
                rng.choice(tables),
                entry_type,
                rng.choice(statuses),
                rng.choice([0, 5, 6, 2**63 - 1, -1, None]),
                rng.choice([None, None, None, "INITIAL", "İnitial", ""]),
                rng.choice(messages[entry_type]),
            )
        )
    rows += rows[::7]
    return rng.sample(rows, len(rows))
