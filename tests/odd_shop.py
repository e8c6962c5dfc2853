"""A small synthetic shop archive with nulls, duplicates, hot keys and deliberately corrupted CSV."""

import csv
import io
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.schemas import BRONZE_SCHEMAS, RAW_SCHEMAS
from tillhouse.sources.archive import LANDING_LINES_SCHEMA

HISTORY_DATES = [
    f"2025-{day}"
    for day in ("01-31", "03-10", "03-31", "04-30", "05-31", "06-01", "06-09", "06-11")
]
LANDING_DATES = ["2025-06-11", "2025-06-12"]
MISSING_DELIVERIES = {
    ("2025-01-31", "products"),
    ("2025-06-11", "inventory_updates"),
    ("2025-06-01", "order_items"),
}

# 02:30 on this date falls in New York's daylight saving gap, so it does not exist in local time.
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30)


def write_edge_case_dataset(
    output_dir: Path, seed: int = 7, rows_per_file: int = 40
) -> str:
    rng = random.Random(seed)
    history = {table: [] for table in RAW_SCHEMAS}
    lines = []
    for table in RAW_SCHEMAS:
        for day in HISTORY_DATES:
            if (day, table) not in MISSING_DELIVERIES:
                for line_no in range(rows_per_file):
                    history[table] += [
                        (*_random_row(rng, table, day), 3 * line_no, day)
                    ] * rng.choice([1, 1, 1, 1, 3])
        for day in LANDING_DATES:
            if (day, table) not in MISSING_DELIVERIES:
                header = ",".join(RAW_SCHEMAS[table].names)
                inject_errors = day == LANDING_DATES[-1]
                body = [
                    _to_csv_line(
                        rng, _random_row(rng, table, day), header, inject_errors
                    )
                    for _ in range(rows_per_file)
                ]
                header += ",weight_g" if inject_errors and table == "products" else ""
                lines += [
                    (day, table, 5 + 2 * index, text)
                    for index, text in enumerate([header, *body])
                ]
    for rows in (lines, *history.values()):
        rng.shuffle(rows)
    return write_shop_dataset(output_dir, lines, **history)


def write_shop_dataset(output_dir: Path, landing_lines=(), **history) -> str:
    """Write a Parquet archive with the given rows and return its path. Unspecified tables are written empty."""
    tables = {
        f"shop_{table}": (schema, history.get(table, ()))
        for table, schema in BRONZE_SCHEMAS.items()
    }
    for name, (schema, rows) in {
        **tables,
        "landing_lines": (LANDING_LINES_SCHEMA, landing_lines),
    }.items():
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _random_row(rng: random.Random, table: str, day: str) -> tuple:
    def pick_or_null(*values):
        return None if rng.random() < 0.08 else rng.choice(values)

    def make_skewed_key(prefix: str, count: int) -> str:
        if rng.random() < 1 / 3:
            return f"{prefix}0"
        return f"{rng.randrange(count)}{rng.choice(['é', 'E', 'e '])}{prefix}"

    midnight = datetime.fromisoformat(day) + timedelta(days=1)
    past_timestamps = [
        midnight - timedelta(days=days, hours=rng.randrange(3))
        for days in (1, 2, 9, 31, 31, 45)
    ]
    timestamp = pick_or_null(
        *past_timestamps,
        midnight,
        midnight - timedelta(seconds=1),
        midnight + timedelta(days=9),
        DST_GAP_TIMESTAMP,
    )
    price = pick_or_null(0.0, -5.0, 0.01, 0.07, 0.1, 19.99, 19.99, 1234567.89)
    if table == "customers":
        name = pick_or_null(
            "Ana", " ANA ", "Anã", 'Bo "B" 🙂', "", "x\\", f"n{rng.randrange(99)}"
        )
        email = pick_or_null(
            "",
            "none",
            " A@Shop.test",
            "a@shop.test",
            *(f"{rng.randrange(60)}@shop.test" for _ in range(5)),
        )
        address = pick_or_null(
            " Rua 1, 10 ",
            "rua 1, 10",
            "tab\t",
            "nbsp\N{NO-BREAK SPACE}",
            " ",
            "long" * 900,
        )
        return (
            make_skewed_key("c", 20),
            name,
            email,
            address,
            pick_or_null(date(2024, 2, 29), date.fromisoformat(day), midnight.date()),
        )
    if table == "products":
        category = pick_or_null("Books", "Books", "Home", "Home", "home", "", " ")
        return (
            make_skewed_key("p", 5),
            pick_or_null("Novel", "LAMP, red", ""),
            category,
            price,
            pick_or_null(0, 7),
        )
    if table == "orders":
        status = pick_or_null(
            "completed",
            "completed",
            "processing",
            "processing",
            "canceled",
            "Completed",
            "",
        )
        return (
            make_skewed_key("o", 30),
            pick_or_null(make_skewed_key("c", 24)),
            timestamp,
            status,
        )
    if table == "order_items":
        return (
            make_skewed_key("o", 33),
            pick_or_null(make_skewed_key("p", 6)),
            pick_or_null(-1, 0, 1, 1, 2, 3, 1000),
            price,
            pick_or_null(0.3, 19.99, 39.98),
        )
    return (
        make_skewed_key("u", 60),
        pick_or_null(make_skewed_key("p", 6)),
        timestamp,
        pick_or_null(-(2**31), -10, -10, -5, 0, 10, 10, 20, 2**31 - 1),
    )


def _to_csv_line(
    rng: random.Random, row: tuple, header: str, inject_errors: bool
) -> str:
    fields = list(row)
    error_case = rng.randrange(16) if inject_errors else None
    if error_case in (0, 1, 2):
        return (header, "", "   ")[error_case]
    if error_case in (3, 4):
        fields = fields[:-1] if error_case == 3 else [*fields, "extra"]
    if error_case in (5, 6, 7):
        invalid_values = [
            "12f",
            "2.5",
            "2147483648",
            "2025-02-30",
            "2025-6-1",
            "2025-06-01 24:00:00",
            "2025-06-01T10:00:00",
        ]
        fields[rng.randrange(2, len(fields))] = rng.choice(invalid_values)
    if error_case == 8:
        fields[0] = None
    buffer = io.StringIO()
    csv.writer(
        buffer,
        lineterminator="",
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    ).writerow(fields)
    return buffer.getvalue()
