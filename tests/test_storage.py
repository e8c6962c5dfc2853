from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.builders import (
    MONDAY,
    TUESDAY,
    WEDNESDAY,
    create_df,
    settings,
    get_parquet_mtimes,
)
from tests.compare import collect_sorted
from tillhouse import open_table
from tillhouse.schemas import INT, TEXT, columns
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.sources.tables import (
    APPEND,
    OVERWRITE,
    DeltaLakeTable,
    SchemaConflictError,
)
from tillhouse.sources.versions import VersionedAppendTable, VersionedSnapshotTable

SCHEMA = columns(n=INT, ingest_date=TEXT)
CODEC_CONF_KEY = "spark.sql.parquet.compression.codec"


@pytest.fixture(params=["parquet", "orc"])
def table(request, spark, tmp_path):
    table = open_table(
        spark, str(tmp_path / "a layer"), "numbers", request.param, SCHEMA
    )
    assert table.write(
        create_df(spark, SCHEMA, [(1, MONDAY), (2, TUESDAY)]), [MONDAY, TUESDAY]
    ) == {MONDAY: 1, TUESDAY: 1}
    return table


def test_replace_overwrites_only_target_partition(spark, table):
    monday_files = sorted(Path(table.path, f"ingest_date={MONDAY}").iterdir())
    table.write(create_df(spark, SCHEMA, [(3, TUESDAY), (3, TUESDAY)]), TUESDAY)
    assert collect_sorted(table.read()) == [(1, MONDAY), (3, TUESDAY), (3, TUESDAY)]
    assert sorted(Path(table.path, f"ingest_date={MONDAY}").iterdir()) == monday_files


def test_replace_with_no_rows_clears_partition_and_marks_it_complete(spark, table):
    assert table.write(create_df(spark, SCHEMA, []), [TUESDAY, WEDNESDAY]) == {
        TUESDAY: 0,
        WEDNESDAY: 0,
    }
    assert collect_sorted(table.read()) == [(1, MONDAY)]
    assert collect_sorted(table.read(WEDNESDAY)) == []
    assert table.finished_dates() == [MONDAY, TUESDAY, WEDNESDAY]


def test_append_adds_rows_and_overwrite_replaces_table_even_in_dynamic_mode(
    spark, table
):
    table.write(create_df(spark, SCHEMA, [(2, TUESDAY)]), TUESDAY, APPEND)
    assert table.row_counts([MONDAY, TUESDAY, WEDNESDAY]) == {
        MONDAY: 1,
        TUESDAY: 2,
        WEDNESDAY: 0,
    }
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        table.write(create_df(spark, SCHEMA, [(9, WEDNESDAY)]), WEDNESDAY, OVERWRITE)
    assert collect_sorted(table.read()) == [(9, WEDNESDAY)]


def test_row_outside_target_partition_fails_write_and_preserves_existing_rows(
    spark, table
):
    with pytest.raises(Exception, match=f"a row of {MONDAY} is not of the dates"):
        table.write(
            create_df(spark, SCHEMA, [(7, TUESDAY), (8, MONDAY)]).repartition(2),
            TUESDAY,
        )
    assert collect_sorted(table.read()) == [(1, MONDAY), (2, TUESDAY)]


@pytest.mark.parametrize(
    "offered",
    [columns(n=TEXT, ingest_date=TEXT), columns(other=TEXT, ingest_date=TEXT)],
)
def test_write_validates_schema_against_existing_files(spark, table, offered):
    redeclared_table = open_table(
        spark, str(Path(table.path).parent), "numbers", table.format, offered
    )
    with pytest.raises(SchemaConflictError) as exc_info:
        redeclared_table.write(
            create_df(spark, offered, [("x", WEDNESDAY)]), WEDNESDAY, APPEND
        )
    assert exc_info.value.columns == offered.names[:1]
    assert collect_sorted(table.read()) == [(1, MONDAY), (2, TUESDAY)]


@pytest.mark.parametrize(
    "text", ["2025-6-2", "2025-02-30", "20250602", "../..", "*", ""]
)
def test_write_rejects_invalid_partition_dates(spark, tmp_path, text):
    with pytest.raises(ValueError, match="yyyy-MM-dd"):
        open_table(spark, str(tmp_path), "numbers", schema=SCHEMA).write(
            create_df(spark, SCHEMA, []), text
        )


def test_delta_table_derives_dates_from_rows_and_writes_not_directories(
    spark, tmp_path
):
    # Parquet substitutes for the Delta connector, so this covers date tracking but not Delta commits.
    table = DeltaLakeTable(spark, str(tmp_path / "numbers"), SCHEMA, "parquet")
    with settings(
        spark, {"spark.sql.sources.partitionColumnTypeInference.enabled": "false"}
    ):
        table.write(create_df(spark, SCHEMA, [(1, TUESDAY)]), TUESDAY, OVERWRITE)
        Path(table.path, f"ingest_date={MONDAY}").mkdir()
        table.write_nothing(WEDNESDAY, APPEND)
        assert table.finished_dates() == [TUESDAY, WEDNESDAY]


def test_uncommitted_version_is_not_visible_to_readers(spark, tmp_path):
    snapshot_table = VersionedSnapshotTable(spark, str(tmp_path), SCHEMA)
    assert collect_sorted(snapshot_table.read()) == []
    first_version = snapshot_table.publish(create_df(spark, SCHEMA, [(1, MONDAY)]))
    create_df(spark, SCHEMA, [(666, TUESDAY)]).write.parquet(
        str(tmp_path / "version=1")
    )
    assert collect_sorted(snapshot_table.read()) == [(1, MONDAY)]
    with pytest.raises(LookupError):
        snapshot_table.read_version(1)
    snapshot_table.publish(
        snapshot_table.read().withColumn("n", col("n") + 1),
        deliveries={"orders": [MONDAY]},
    )
    assert collect_sorted(snapshot_table.read()) == [(2, MONDAY)]
    assert collect_sorted(snapshot_table.read_version(first_version)) == [(1, MONDAY)]
    assert snapshot_table.deliveries() == {"orders": [MONDAY]}


def test_appended_versions_are_ordered_numerically_and_immutable(spark, tmp_path):
    append_table = VersionedAppendTable(spark, str(tmp_path), SCHEMA)
    for version in (9, 10):
        append_table.publish(create_df(spark, SCHEMA, [(version, MONDAY)]), version)
    mtimes_before = get_parquet_mtimes(append_table.path)
    with pytest.raises(FileExistsError):
        append_table.publish(create_df(spark, SCHEMA, []), 10)
    assert (append_table.next_version(), collect_sorted(append_table.read(), "n")) == (
        11,
        [(9,), (10,)],
    )
    assert get_parquet_mtimes(append_table.path) == mtimes_before


def test_scratch_paths_are_under_checkpoint_dir(spark):
    assert Path(new_scratch_path(spark, "x")).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    unconfigured_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(unconfigured_spark, "x")


@pytest.mark.parametrize("named, codec", [(None, "ZSTD"), ("snappy", "SNAPPY")])
def test_parquet_uses_zstd_unless_session_sets_codec(
    request, spark, tmp_path, named, codec
):
    if named:
        spark.conf.set(CODEC_CONF_KEY, named)
        request.addfinalizer(lambda: spark.conf.unset(CODEC_CONF_KEY))
    df = create_df(spark, SCHEMA, [(1, MONDAY)])
    open_table(spark, str(tmp_path), "numbers", schema=SCHEMA).write(df, MONDAY)
    VersionedAppendTable(spark, str(tmp_path / "versions"), SCHEMA).publish(df)
    footers = [
        footer
        for footer in map(pq.read_metadata, get_parquet_mtimes(tmp_path))
        if footer.num_rows
    ]
    assert [footer.row_group(0).column(0).compression for footer in footers] == [
        codec,
        codec,
    ]
