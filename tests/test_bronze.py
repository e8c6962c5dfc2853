"""Tests for bronze ingestion. All malformed lines are synthetic."""

import csv
import io
import random
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import (
    MONDAY,
    SAMPLE_CSV_LINES,
    TUESDAY,
    deliver,
    create_df,
    settings,
    get_parquet_mtimes,
    write_lines,
)
from tests.compare import collect_sorted
from tests.shuffles import measure_shuffle_bytes
from tillhouse import RunFailed, open_table, run_bronze
from tillhouse.plans import inference
from tillhouse.plans.bronze import open_bronze
from tillhouse.schemas import RAW_SCHEMAS
from tillhouse.sources import raw
from tillhouse.sources.archive import LANDING_LINES_SCHEMA, unpack_lines

PRODUCT_HEADER = ",".join(RAW_SCHEMAS["products"].names)


def parse(spark, table, lines):
    rows = [(text, line_no, MONDAY) for line_no, text in enumerate(lines)]
    parsed = raw.parse_lines(
        create_df(spark, "line_text string, line_no long, ingest_date string", rows),
        RAW_SCHEMAS[table],
    )
    return parsed.orderBy("line_no").collect()


@pytest.mark.parametrize(
    "table, template, wrong_values",
    [
        (
            "products",
            "p,n,c,1.5,{}",
            ["x", "2.5", "2147483648", "0x10", "٣", "4,extra", "4,", "," * 30_000],
        ),
        (
            "products",
            "p,n,c,{},4",
            ["12f", "5d", "NaN", "1.299.00", '"12,50"', "-", "."],
        ),
        ("products", "{}", ["p,n,c,1.5", "p;n;c;1.5;4", 'p,"cut, off', PRODUCT_HEADER]),
        (
            "customers",
            "c,n,e,a,{}",
            ["2025-02-30", "2025-6-1", "2025", "0000-01-01", "2025-06-01 10:00:00"],
        ),
        (
            "orders",
            "o,c,{},s",
            [
                "2025-06-01",
                "2025-06-01 24:00:00",
                "2025-06-01T10:00:00",
                "2025-06-01 10:00:00Z",
            ],
        ),
    ],
)
def test_malformed_lines_get_a_rejection_reason(spark, table, template, wrong_values):
    assert [
        line.line_text
        for line in parse(spark, table, map(template.format, wrong_values))
        if not line.reason
    ] == []


def test_empty_negative_and_extreme_values_are_valid(spark):
    texts = [
        ",,,,",
        '"","","","",""',
        "#p, a ,c,-.5,-2147483648",
        f'p,"{"," * 30_000}",c,7,+1',
    ]
    lines = parse(spark, "products", texts)
    assert [line.reason for line in lines] == [None] * 4
    assert [tuple(line)[:5] for line in lines] == [
        (None,) * 5,
        (None,) * 5,
        ("#p", " a ", "c", -0.5, -(2**31)),
        ("p", "," * 30_000, "c", 7.0, 1),
    ]


def test_timestamps_preserve_wall_clock_time_in_dst_gap(spark):
    assert parse(spark, "orders", ["o,c,2025-03-09 02:30:00,s"])[
        0
    ].order_date == datetime(2025, 3, 9, 2, 30)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_special_characters_round_trip_through_csv(spark, lake, line_end):
    rng = random.Random(1)
    alphabet = [
        '"',
        '"',
        ",",
        " ",
        "\\",
        "#",
        "\t",
        "\0",
        "'",
        "é",
        "🙂",
        "\N{LINE SEPARATOR}",
        "a",
    ]
    rows = [
        ["".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(4)]
        for _ in range(3000)
    ]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(
        [*fields, "2024-02-29"] for fields in rows
    )
    write_lines(
        Path(lake.raw, MONDAY, "customers.csv"),
        ["header", *buffer.getvalue().split("\n")],
        line_end,
    )
    run_bronze(spark, lake.raw, lake.bronze, MONDAY, tables=["customers"])
    stored = (
        open_table(spark, lake.bronze, "customers")
        .read()
        .orderBy("line_no")
        .drop("line_no")
        .collect()
    )
    assert list(map(list, stored)) == [
        [*fields, date(2024, 2, 29), MONDAY] for fields in rows
    ]


@pytest.mark.parametrize("lines_per_part", [10**6, 700])
def test_line_numbers_preserve_file_order_across_splits_and_parts(
    spark, lake, lines_per_part
):
    texts = [
        PRODUCT_HEADER,
        *(f"p,{'n' * (index % 40)},c,1,{index}" for index in range(3000)),
    ]
    archived = create_df(
        spark,
        LANDING_LINES_SCHEMA,
        [(MONDAY, "products", 2 * n, text) for n, text in enumerate(texts)][::-1],
    )
    assert unpack_lines(archived, lake.raw, lines_per_part) == [MONDAY]
    assert Path(lake.raw, MONDAY, "products.csv").is_dir() == (lines_per_part == 700)
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "5000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        (outcome,) = run_bronze(
            spark, lake.raw, lake.bronze, MONDAY, tables=["products"]
        ).outcomes
    stored = collect_sorted(
        open_table(spark, lake.bronze, "products").read(), "line_no", "stock"
    )
    assert [stock for _, stock in stored] == list(range(3000))
    assert len({line_no for line_no, _ in stored}) == 3000
    assert outcome.rows_rejected == 0


def test_skips_only_first_line_and_empty_or_space_only_lines(spark, lake):
    lines_by_date = {
        MONDAY: ["", "p1,n,c,1,1", "", "  ", "\t", "\0"],
        TUESDAY: ["p2,n,c,1,1", "p3,n,c,1,1", PRODUCT_HEADER],
    }
    for day, lines in lines_by_date.items():
        write_lines(Path(lake.raw, day, "products.csv"), lines)
    with settings(
        spark,
        {
            "spark.sql.files.openCostInBytes": "0",
            "spark.sql.files.minPartitionNum": "1",
        },
    ):
        run_bronze(spark, lake.raw, lake.bronze, lines_by_date, tables=["products"])
    bronze = open_bronze(spark, lake.bronze, "products")
    assert collect_sorted(bronze.rows.read(), "product_id") == [("p1",), ("p3",)]
    assert collect_sorted(bronze.quarantine.read(), "line_text") == [
        ("\0",),
        ("\t",),
        (PRODUCT_HEADER,),
    ]


@pytest.mark.parametrize(
    "content, faults",
    [(b"", 0), (PRODUCT_HEADER.encode(), 0), (b"header\n\xff\xfe", 1)],
)
def test_file_without_valid_lines_loads_zero_rows(spark, lake, content, faults):
    Path(lake.raw, MONDAY).mkdir(parents=True)
    Path(lake.raw, MONDAY, "products.csv").write_bytes(content)
    (outcome,) = run_bronze(
        spark, lake.raw, lake.bronze, MONDAY, tables=["products"]
    ).outcomes
    assert (outcome.status, outcome.rows_kept, outcome.rows_rejected) == (
        "loaded",
        0,
        faults,
    )
    assert (
        len(
            open_bronze(spark, lake.bronze, "products")
            .quarantine.read()
            .toArrow()
            .to_pylist()
        )
        == faults
    )


def test_missing_file_is_reported_after_other_tables_load(spark, lake):
    deliver(
        lake.raw,
        MONDAY,
        **{
            table: lines
            for table, lines in SAMPLE_CSV_LINES.items()
            if table != "products"
        },
    )
    with pytest.raises(RunFailed, match="products") as exc_info:
        run_bronze(spark, lake.raw, lake.bronze, MONDAY)
    assert [
        (outcome.target, outcome.status) for outcome in exc_info.value.report.problems
    ] == [("products", "missing")]
    assert [
        open_table(spark, lake.bronze, table).read(MONDAY).count()
        for table in RAW_SCHEMAS
    ] == [1, 0, 1, 1, 1]


def test_corrected_file_overwrites_rows_and_clears_quarantine(spark, lake):
    bronze = open_bronze(spark, lake.bronze, "products")
    deliver(lake.raw, MONDAY, products=["p1,n,c,1,1", "p2,n,c,one,1"])
    run_bronze(spark, lake.raw, lake.bronze, MONDAY, tables=["products"])
    assert collect_sorted(bronze.quarantine.read(), "line_text", "reason") == [
        ("p2,n,c,one,1", "price is not a valid double")
    ]
    deliver(lake.raw, MONDAY, products=["p1,n,c,1,1", "p2,n,c,1,1"])
    run_bronze(spark, lake.raw, lake.bronze, MONDAY, tables=["products"])
    assert collect_sorted(bronze.rows.read(), "product_id") == [("p1",), ("p2",)]
    assert bronze.quarantine.read().count() == 0


def test_parquet_deliveries_load_in_order_unless_their_schema_conflicts(spark, lake):
    columns_by_date = {
        MONDAY: {"price": [2.5, None], "product_id": ["p2", "p1"]},
        TUESDAY: {"price": ["cheap"]},
    }
    for day, columns in columns_by_date.items():
        Path(lake.raw, day).mkdir(parents=True)
        pq.write_table(pa.table(columns), Path(lake.raw, day, "products.parquet"))
    run_bronze(
        spark, lake.raw, lake.bronze, MONDAY, tables=["products"], raw_format="parquet"
    )
    with pytest.raises(RunFailed, match="price"):
        run_bronze(
            spark,
            lake.raw,
            lake.bronze,
            TUESDAY,
            tables=["products"],
            raw_format="parquet",
        )
    stored = collect_sorted(
        open_table(spark, lake.bronze, "products").read(),
        "line_no",
        "product_id",
        "price",
        "ingest_date",
    )
    assert stored == [(0, "p2", 2.5, MONDAY), (1, "p1", None, MONDAY)]


def test_infers_narrowest_type_that_fits_all_values(spark, lake):
    header = 'stock,big,price,day,time,mixed,"no, values"'
    body = [
        "1,1,1,2024-02-29,2025-06-01 10:00:00,1",
        header,
        ",99999999999,2.5,,,2024-02-29,,beyond",
    ]
    write_lines(
        Path(lake.raw, MONDAY, "products.csv"), ["\N{BYTE ORDER MARK}" + header, *body]
    )
    inferred = inference.infer_types(
        spark, inference.find_files(spark, lake.raw, MONDAY)
    )
    assert collect_sorted(
        inferred, "column_position", "column_name", "inferred_type", "drifted"
    ) == [
        (1, "stock", "int", False),
        (2, "big", "bigint", True),
        (3, "price", "double", False),
        (4, "day", "date", True),
        (5, "time", "timestamp", True),
        (6, "mixed", "string", True),
        (7, "no, values", "string", True),
    ]


def test_append_inferred_maps_columns_by_name_and_leaves_table_unchanged_on_rejection(
    spark, lake
):
    write_lines(
        Path(lake.raw, MONDAY, "products.csv"),
        ["name,product_id", "Lamp,p1", "name,product_id", "short"],
    )
    write_lines(
        Path(lake.raw, TUESDAY, "products.csv"),
        ["product_id,price,line_no,product_id", "p2,free,1,p3"],
    )
    assert collect_sorted(
        inference.append_inferred(spark, lake.raw, lake.bronze, MONDAY)
    ) == [(MONDAY, "products", True, "", 1, 1)]
    mtimes_before = get_parquet_mtimes(lake.bronze)
    assert collect_sorted(
        inference.append_inferred(spark, lake.raw, lake.bronze, TUESDAY)
    ) == [(TUESDAY, "products", False, "price,line_no,product_id", 0, 1)]
    assert get_parquet_mtimes(lake.bronze) == mtimes_before
    stored = open_table(spark, lake.bronze, "products").read().drop("line_no")
    assert collect_sorted(stored) == [("p1", "Lamp", None, None, None, MONDAY)]


@pytest.mark.parametrize("extra_fields", [100, 20_001, 50_000])
def test_file_with_invalid_value_is_rejected_regardless_of_field_count(
    spark, lake, extra_fields
):
    deliver(
        lake.raw,
        MONDAY,
        products=["p1,Lamp,Home,2.5,4", 'p2,"a, b",Home,BAD,4' + ",x" * extra_fields],
    )
    result = inference.append_inferred(spark, lake.raw, lake.bronze, MONDAY)
    assert collect_sorted(result, "accepted", "conflicts", "rows_added") == [
        (False, "price", 0)
    ]


def test_inference_treats_blank_first_line_as_header(spark, lake):
    write_lines(
        Path(lake.raw, MONDAY, "products.csv"),
        ["", PRODUCT_HEADER, "p1,Lamp,Home,2.5,4"],
    )
    inferred = inference.infer_types(
        spark, inference.find_files(spark, lake.raw, MONDAY)
    )
    assert collect_sorted(inferred, "column_name", "drifted") == [("", True)]
    assert collect_sorted(
        inference.append_inferred(spark, lake.raw, lake.bronze, MONDAY), "accepted"
    ) == [(False,)]


@pytest.mark.parametrize(
    "names",
    [
        ["part-9.csv", "part-500000.csv", "part-1000000.csv"],
        [
            "part-00000-3f2a-c000.csv",
            "part-00000-3f2a-c001.csv",
            "part-00001-3f2a-c000.csv",
        ],
        ["east.csv", "north+south 5%.csv", "wést.csv"],
    ],
)
def test_part_files_load_in_natural_order_of_full_name(spark, lake, names):
    for index, name in enumerate(names):
        lines = [f"p,Lamp,Home,2.5,{index}"] * (1 + 5 * index)
        write_lines(
            Path(lake.raw, MONDAY, "products.csv", name), [PRODUCT_HEADER, *lines]
        )
    run_bronze(spark, lake.raw, lake.bronze, MONDAY, tables=["products"])
    loaded = lake.table(spark, "products").read().orderBy("line_no").collect()
    assert [row.stock for row in loaded] == [0] + [1] * 6 + [2] * 11


@pytest.mark.parametrize("lines_per_part, n_files", [(500_000, 1), (25, 3)])
def test_sparse_line_numbers_do_not_inflate_file_count(
    spark, lake, lines_per_part, n_files
):
    lines = create_df(
        spark,
        LANDING_LINES_SCHEMA,
        [(MONDAY, "products", n * 1_000_000, str(n)) for n in range(61)],
    )
    unpack_lines(lines, lake.raw, lines_per_part)
    assert (
        len(raw.list_part_files(spark, raw.delivery_path(lake.raw, MONDAY, "products")))
        == n_files
    )


def test_splitting_large_file_into_parts_shuffles_text_once(spark, lake, as_if_large):
    lines = spark.range(2000).selectExpr(
        f"'{MONDAY}' AS ingest_date",
        "if(id < 1990, 'products', 'orders') AS table_name",
        "id * id AS line_no",
        "concat_ws(',', transform(sequence(1, 4), n -> sha2(concat(n, ' ', id), 512))) AS line_text",
    )
    assert (
        measure_shuffle_bytes(spark, lambda: unpack_lines(lines, lake.raw, 300))
        < 1.5 * 2000 * 515
    )
    texts = [text for _, text in collect_sorted(lines, "line_no", "line_text")]
    parts = [
        part.read_text().splitlines()
        for part in sorted(Path(lake.raw, MONDAY, "products.csv").glob("part-*"))
    ]
    assert parts == [
        texts[:300],
        *([texts[0], *texts[n : min(n + 300, 1990)]] for n in range(300, 1990, 300)),
    ]
    assert Path(lake.raw, MONDAY, "orders.csv").read_text().splitlines() == texts[1990:]
