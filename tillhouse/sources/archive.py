"""Read a shop archive: a directory with historical deliveries as typed tables and the latest ones as raw text lines.

`shop_{table}.parquet` holds bronze rows. `landing_lines.parquet` holds CSV files, one row per line.
"""

from collections import defaultdict
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    lit,
    sort_array,
    transform,
    when,
)

from tillhouse.dates import checked_date
from tillhouse.operators.dedupe import first_per_key
from tillhouse.operators.series import RangePartitionedRows
from tillhouse.schemas import BIGINT, BRONZE_SCHEMAS, TEXT, columns
from tillhouse.sources import files
from tillhouse.sources.raw import delivery_path
from tillhouse.sources.scratch import materialize

LANDING_LINES_SCHEMA = columns(
    ingest_date=TEXT, table_name=TEXT, line_no=BIGINT, line_text=TEXT
)

LINES_PER_PART = 500_000

_FILE_KEY_COLUMNS = ["ingest_date", "table_name"]


def read_history(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all archived bronze rows for a table."""
    return spark.read.schema(BRONZE_SCHEMAS[table]).parquet(
        f"{data_dir}/shop_{table}.parquet"
    )


def read_landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all archived CSV lines."""
    return spark.read.schema(LANDING_LINES_SCHEMA).parquet(
        f"{data_dir}/landing_lines.parquet"
    )


def unpack_lines(
    lines_df: DataFrame, raw_path: str, lines_per_part: int = LINES_PER_PART
) -> list[str]:
    """Restore archived lines, unchanged and in order, as new CSV files in a raw zone, and return their ingest dates.

    A file longer than `lines_per_part` lines is written in parallel as a directory of part files, each with the header.
    """
    spark = lines_df.sparkSession
    partition_cols = [*_FILE_KEY_COLUMNS, "part"]
    staging_path = f"{raw_path}/_unpacking/{uuid4().hex}"
    (
        _assign_file_parts(lines_df, lines_per_part)
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, "line_no")
        .select(*partition_cols, "line_text")
        .write.partitionBy(*partition_cols)
        .options(maxRecordsPerFile=0, compression="none")
        .text(staging_path)
    )
    staged_files = defaultdict(dict)
    for path in files.glob(spark, f"{staging_path}/*/*/*/part-*"):
        date, table, part_no = (
            files.get_path_name(path, level).partition("=")[2] for level in (3, 2, 1)
        )
        staged_files[checked_date(date), table][int(part_no)] = path
    for (date, table), parts in staged_files.items():
        target = delivery_path(raw_path, date, table)
        for index, part_no in enumerate(sorted(parts)):
            files.move(
                spark,
                parts[part_no],
                f"{target}/part-{index:06}.csv" if len(parts) > 1 else target,
            )
    return sorted({date for date, _ in staged_files})


def _assign_file_parts(lines_df: DataFrame, lines_per_part: int) -> DataFrame:
    """Assign each line a `part` by its rank in the file, and copy the header into every part after the first.

    Only the line numbers are ranked to find the part boundaries, so the line text is not shuffled here.
    """
    last_parts_df = lines_df.groupBy(*_FILE_KEY_COLUMNS).agg(
        floor((count("*") - 1) / lines_per_part).alias("last_part")
    )
    if not (max_boundaries := last_parts_df.agg(F.max("last_part")).first()[0]):
        return lines_df.withColumn("part", lit(0))
    ranked = RangePartitionedRows.of(
        lines_df.select(*_FILE_KEY_COLUMNS, "line_no"), _FILE_KEY_COLUMNS, ["line_no"]
    ).with_running_total("rank", lit(1))
    part_starts_df = ranked.rows.filter(
        (col("rank") > 1) & ((col("rank") - 1) % lines_per_part == 0)
    )
    boundaries_df = part_starts_df.groupBy(*_FILE_KEY_COLUMNS).agg(
        sort_array(collect_list("line_no")).alias("cuts")
    )
    # There is at most one boundary per part, so the broadcast size is bounded by the number of output files.
    boundaries_df = broadcast(materialize(boundaries_df, "part-starts"))
    part_no = _count_up_to(col("cuts"), col("line_no"), max_boundaries)
    assigned_df = lines_df.join(boundaries_df, _FILE_KEY_COLUMNS, "left").select(
        *lines_df.columns, part_no.alias("part")
    )
    headers_df = first_per_key(lines_df, _FILE_KEY_COLUMNS, ["line_no"]).join(
        boundaries_df, _FILE_KEY_COLUMNS
    )
    return assigned_df.union(
        headers_df.select(
            *lines_df.columns, explode(transform("cuts", lambda _, index: index + 1))
        )
    )


def _count_up_to(sorted_array: Column, value: Column, max_length: int) -> Column:
    """Count the elements <= `value` in an ascending array using binary search. Return 0 for a null array."""
    steps = lit([1 << bit for bit in reversed(range(max_length.bit_length()))])
    return aggregate(
        steps,
        lit(0),
        lambda acc, step: when(
            get(sorted_array, acc + step - 1) <= value, acc + step
        ).otherwise(acc),
    )
