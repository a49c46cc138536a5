"""Small test tables full of data quality issues. All data, including corrupted text, is synthetic.

Only the loader's guarantees hold here. In particular, ingestion order is independent of both the
sale date and the load date.
"""

import random
from collections.abc import Mapping
from pathlib import Path

import pyarrow.parquet as pq

from shelfcast.sources import schemas
from tests.rows import make_arrow_table, day, sunday

TABLES = (
    *schemas.EXTRACT_TABLES,
    schemas.DEMAND_PLAN,
    schemas.PLAN_ARCHIVE,
    schemas.DELIVERED_LINES,
)

DAYS = 130
HOT_SKU = "GEN-0000000"
EDGE_CASE_SKUS = [
    "cmp-01",
    "CMP-01 ",
    " ",
    "",
    "NA",
    'a,"b"',
    "two\nlines",
    "cr\r",
    "back\\",
    "Ａ",
    "😀",
]
SKUS = [HOT_SKU, *(f"CMP-{number:02d}" for number in range(12)), *EDGE_CASE_SKUS]
CATEGORIES = [
    *["Camping"] * 6,
    " cAMPING\t",
    "camping\N{NO-BREAK SPACE}",
    "do-it-YOURSELF",
    "3d printing",
    "children's  play",
    "CAFÉ",
    " ",
    "",
    None,
]
CSV_VALUES = {
    "date": [
        "2024-02-30",
        "2024-1-05",
        "20240105",
        " 2024-01-05",
        "0000-01-01",
        "1500-03-01",
    ],
    "double": [
        "-0",
        "2.50",
        "1e3",
        ".5",
        "5.",
        "+1",
        " 1",
        "1,5",
        "inf",
        "9" * 400,
        "١٢",
    ],
    "int": ["3.0", "-3.000", "2.5", "007", "2147483647", "2147483648", "12 pcs"],
    "bigint": ["12.0", "2.5", "-9223372036854775808", "9223372036854775808"],
    "string": [" ", " padded ", 'say "hi"', "a,b", "\t", '""', "na", "long, " * 3000],
}


def generate_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every table, keyed by table name."""
    rng = random.Random(seed)
    rows = {
        schemas.SALES.name: _simulate_ingestion(rng, _generate_sales(rng)),
        schemas.PRODUCTS.name: _simulate_ingestion(rng, _generate_products(rng)),
        schemas.STOCK.name: _simulate_ingestion(rng, _stock(rng)),
        schemas.CALENDAR.name: _generate_calendar(rng),
        schemas.DEMAND_PLAN.name: _generate_plan(rng, DAYS // 7),
        schemas.PLAN_ARCHIVE.name: _generate_plan_archive(rng),
        schemas.DELIVERED_LINES.name: _generate_csv_lines(rng),
    }
    # Ensure a few camping SKUs are at risk for any seed, some with tied amounts.
    for i, sku in enumerate(["CMP-20", "cmp-21", "CMP-28", "CMP-29", "CMP-22 "]):
        ingest_metadata = (10**15 + i, day(1))
        rows[schemas.PRODUCTS.name].append(
            (*ingest_metadata, sku, "Camping", "Tents", day(1), None, 10.0)
        )
        rows[schemas.STOCK.name].append(
            (*ingest_metadata, day(8), sku, 50 * (i % 2), 0, 7, 5)
        )
        rows[schemas.DEMAND_PLAN.name].append((sku, sunday(20), 4.5))
    return rows


def write(folder: Path, rows_by_table: Mapping[str, list[tuple]]) -> str:
    """Write every table to `folder` as Parquet. Tables missing from `rows_by_table` are empty."""
    for table in TABLES:
        arrow_table = make_arrow_table(table.ddl, rows_by_table.get(table.name, []))
        pq.write_table(arrow_table, folder / f"{table.name}.parquet")
    return str(folder)


def _simulate_ingestion(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    with_nulls = [
        tuple(None if rng.random() < 0.06 else value for value in row) for row in rows
    ]
    with_duplicates = with_nulls + rng.sample(with_nulls, len(with_nulls) // 8)
    ingest_seqs = rng.sample(range(-(10**15), 10**15), len(with_duplicates))
    return [
        (ingest_seq, day(rng.randint(1, DAYS + 5)), *row)
        for ingest_seq, row in zip(ingest_seqs, with_duplicates, strict=True)
    ]


def _generate_sales(rng: random.Random) -> list[tuple]:
    rows = [(day(-900), "CMP-03", 1.0, 5.0, 5.0, 0)]
    rows += [
        (day(9), sku, 1.0, 5.0, 5.0, 0)
        for sku in ["cmp-20", " CMP-21", "CMP-28|4711"] * 2
    ]
    for sku in SKUS:
        first_day = 1 if sku == HOT_SKU else rng.choice([1, 1, 30, DAYS - 20])
        last_day = (
            DAYS
            if sku == HOT_SKU
            else rng.choice([DAYS, DAYS, first_day + 9, first_day + 40])
        )
        for _ in range(700 if sku == HOT_SKU else rng.choice([2, 15, 120])):
            units = rng.choice([-2.5, -0.0, 0, 0.5, 1, 1, 2, 3.75, 40])
            price = rng.choice([None, -5.0, 0.0, 9.95, 20.0, 2000.0])
            revenue = rng.choice([None, -10.0, 0.0, 19.9, 100.0, 100.0])
            sale_date = day(rng.randint(first_day, min(last_day, DAYS)))
            rows.append(
                (sale_date, sku, units, revenue, price, rng.choice([0, 0, 0, 1, 2]))
            )
    # These SKUs have a price only if one specific row is present and survives deduplication.
    for i in range(25):
        sku = f"UNPRICED-{i}"
        rows += [
            (day(day_number), sku, 0.0, 0.0, None, 0) for day_number in (3, 3, 20, 60)
        ]
        rows.append((day(3), sku, rng.choice([None, 1.0]), 4.0, 4.0, 0))
    return rows


def _generate_products(rng: random.Random) -> list[tuple]:
    return [
        (
            sku,
            rng.choice(CATEGORIES),
            rng.choice(["Tents", "tents", 'Tyres 26"', "", "long " * 500]),
            day(rng.randint(-50, DAYS + 20)),
            rng.choice([None, 0.0, 6.0, 7.25]),
            rng.choice([None, -1.0, 10.0, 10.0, 12.5]),
        )
        for sku in [*SKUS, "NEVER-SOLD"]
        for _ in range(rng.choice([0, 1, 1, 1, 3]))
    ]


def _stock(rng: random.Random) -> list[tuple]:
    return [
        (
            day(rng.choice([1, 1, 1, 4, 7]) + 7 * rng.randint(0, DAYS // 7)),
            sku,
            rng.choice([-4, 0, 0, 2, 3, 12, 24, 500]),
            rng.choice([-600, 0, 0, 0, 12]),
            rng.choice([-1, 0, 14]),
            rng.choice([-1, 5]),
        )
        for sku in SKUS
        for _ in range(300 if sku == HOT_SKU else rng.choice([0, 2, 30, 30]))
    ]


def _generate_calendar(rng: random.Random) -> list[tuple]:
    return [
        (
            day(day_number),
            rng.choice([None, 1, 53]),
            rng.choice([None, 1, 12]),
            rng.choice([None, "Winter", "Spring", ""]),
            rng.choice([None, 0, 0, 0, 1, 2]),
            rng.choice([None, None, None, None, "Sale", ""]),
        )
        for day_number in range(3, DAYS - 2)
        if rng.random() < 0.9
    ]


def _generate_plan(rng: random.Random, week: int) -> list[tuple]:
    return [
        (sku, sunday(week + horizon), base_units * rng.choice([1, 1, 1, 1, 0.25, -0.5]))
        for sku in rng.sample([*SKUS, "ONLY-PLANNED"], len(SKUS) - 2)
        for base_units in [rng.choice([0.0, 2.0, 2.0, 30.0])]
        for horizon in range(rng.choice([0, 1, 1, 1]), 7)
    ]


def _generate_plan_archive(rng: random.Random) -> list[tuple]:
    rows = [
        (sunday(week), *row)
        for week in (2, 9, 10, 11, 16)
        for row in _generate_plan(rng, week)
    ]
    return rows + rng.sample(rows, len(rows) // 5)


def _generate_csv_lines(rng: random.Random) -> list[tuple]:
    files = {
        "returns/a.csv": ["date", "x"],
        "sales": ["date"],
        "sales/blank.csv": ["", "x", ""],
    }
    for feed, table in schemas.FEEDS.items():
        columns = list(table.columns)
        headers = [
            columns,
            rng.sample(columns, len(columns)),
            ["remark", *columns, columns[0]],
            columns[:-1],
            [name.upper() for name in columns],
        ]
        for i, header in enumerate(headers):
            body = [
                _generate_csv_line(rng, table, header)
                for _ in range(70 if i < 3 else 4)
            ]
            files[f"{feed}/{i}.csv"] = [",".join(header), *body, "", ",".join(header)]
        crlf_lines = [f"{line}\r" for line in files[f"{feed}/0.csv"]]
        files[f"{feed}/marked.csv"] = [
            "\N{BYTE ORDER MARK}" + crlf_lines[0],
            *crlf_lines[1:],
            "\r\r",
        ]
        files[f"{feed}/only/header.csv"] = [",".join(f'"{name}"' for name in columns)]
        files[f"{feed}/broken.csv"] = [",".join(columns) + ',"', "x"]
    file_names = [name for name, lines in files.items() for _ in lines]
    rng.shuffle(file_names)
    ids = sorted(rng.sample(range(-(10**7), 10**7), len(file_names)))
    return [
        (line_id, name, files[name].pop(0))
        for line_id, name in zip(ids, file_names, strict=True)
    ]


def _generate_csv_line(
    rng: random.Random, table: schemas.TableSchema, header: list[str]
) -> str:
    line = ",".join(
        _generate_csv_field(rng, table.columns.get(name, "string")) for name in header
    )
    malformed_lines = [
        line + ",",
        line.partition(",")[2],
        line + '"',
        '"' + line,
        f'"a"b,{line}',
    ]
    return rng.choice(malformed_lines) if rng.random() < 0.12 else line


def _generate_csv_field(rng: random.Random, data_type: str) -> str:
    valid_values = {
        "date": str(day(rng.choice([1, 8, 15, 200]))),
        "string": rng.choice(SKUS[:5]),
    }
    text = valid_values.get(data_type, rng.choice(["0", "-4", "12"]))
    if rng.random() < 0.15:
        text = rng.choice(
            [*CSV_VALUES[data_type], "", "NA", "N/A", "NaN", "null", "NULL"]
        )
    if '"' in text or "," in text or rng.random() < 0.1:
        return '"' + text.replace('"', '""') + '"'
    return text
