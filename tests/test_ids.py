"""Tests for ID packing and unpacking. All IDs are synthetic."""

from pyspark.sql.functions import count_distinct

from tests.builders import create_df
from tests.compare import collect_sorted
from tillhouse.functions.ids import pack_ids, unpack_ids

UUID = "61626364-6566-6768-696a-6b6c6d6e6f70"


def test_uuid_is_packed_into_16_bytes(spark):
    assert (
        pack_ids(create_df(spark, "order_id string", [(UUID,)])).first()[0]
        == b"abcdefghijklmnop"
    )


def test_packing_round_trips_without_collisions(spark):
    uuid_variants = [
        UUID,
        UUID.upper(),
        f"{UUID}\n",
        f" {UUID}",
        UUID.replace("-", ""),
        "abcdefghijklmnop",
    ]
    ids = [
        *uuid_variants,
        "abcdefghijklmno",
        "abcdefghijklmno\0",
        "abcdefghijklmnop\0",
        "é" * 8,
        "",
        "\0",
        None,
    ]
    df = create_df(
        spark,
        "product_id string, name string",
        [(product_id, product_id) for product_id in ids],
    )
    assert collect_sorted(unpack_ids(pack_ids(df).repartition(2))) == collect_sorted(df)
    assert pack_ids(df).agg(count_distinct("product_id")).first()[0] == len(ids) - 1
