"""Tests for storage layout optimizations: bucketing avoids shuffles and Parquet footer statistics avoid scans."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from millrace.models.bucketed_orders import ORDERS, BucketedOrders
from millrace.models.commerce import orders_mart
from millrace.plans.commerce import stg_orders, stg_payments
from millrace.quality.footers import count_non_nulls, build_footer_count_query
from millrace.sources.catalog import TABLE, Warehouse
from millrace.sources.storage import read_table, write_table
from tests.support import get_physical_plan, rows_moved, collect_rows


def count_by_scan(df, columns):
    row_count, *non_null_counts = df.agg(F.count("*"), *map(F.count, columns)).first()
    return row_count, dict(zip(columns, non_null_counts, strict=True))


def test_bucketed_orders_mart_requires_no_exchange(spark, data_dir):
    orders = stg_orders(spark, data_dir)
    payments = stg_payments(spark, data_dir)
    bucketed = BucketedOrders(Warehouse.at(spark, None, "bucketed"), 4)
    bucketed.store_orders(orders)
    for current_payments in (payments.where("payment_id % 2 = 0"), payments):
        bucketed.store_payments(current_payments)
        mart = bucketed.mart(["coupon"])
        assert (
            "Exchange" not in get_physical_plan(mart)
            and get_physical_plan(mart).count("Bucketed: true") == 2
        )
        assert collect_rows(mart) == collect_rows(
            orders_mart(orders, current_payments, ["coupon"])
        )


def test_hot_order_ids_do_not_skew_buckets(spark, odd_dir, split_hot_keys):
    orders = spark.range(900).selectExpr(
        "CASE id % 3 WHEN 0 THEN id WHEN 1 THEN 1 END AS order_id", "id customer_id"
    )
    bucketed = BucketedOrders(Warehouse.at(spark, None, "bucketed"), 8)
    bucketed.store_orders(orders)
    bucketed.store_payments(stg_payments(spark, odd_dir))
    bucket_sizes = (
        bucketed.warehouse.read(ORDERS, TABLE).groupBy(F.input_file_name()).count()
    )
    assert max(collect_rows(bucket_sizes, "count")) < (200,)
    assert collect_rows(bucketed.mart()) == collect_rows(
        orders_mart(orders, stg_payments(spark, odd_dir))
    )


def test_counts_use_footer_statistics_and_match_full_scan(spark, data_dir):
    df = read_table(spark, data_dir, "predictions")
    assert "PushedAggregation: [COUNT(*), COUNT(prediction_id)" in get_physical_plan(
        build_footer_count_query(df, df.columns)
    )
    with rows_moved(spark) as io_metrics:
        counts = count_non_nulls(df, df.columns)
    assert counts == count_by_scan(df, df.columns) and io_metrics["read"] < 5
    assert spark.conf.get("spark.sql.parquet.aggregatePushdown") == "false"


def test_counts_fall_back_to_scan_for_nested_filtered_and_partition_columns(
    spark, frame, tmp_path
):
    rows = [
        (1, (None, 1), None, "a b%"),
        (None, None, 2, None),
        (3, (1, None), 4, "[c]"),
    ]
    df = write_table(
        frame(rows, "a int, s struct<x int, y int>, z int, part string"),
        str(tmp_path),
        "t",
        "part",
    )
    columns = ["a", "s", "s.x", "z", "part"]
    assert (
        build_footer_count_query(df, columns).columns[1:] == ["a"]
        and build_footer_count_query(df.where("a > 1"), columns) is None
    )
    for input_df in (
        df,
        df.where("a > 1"),
        df.selectExpr("z AS a", "s", "a AS z", "part"),
    ):
        assert count_non_nulls(input_df, columns) == count_by_scan(input_df, columns)


def test_counts_fall_back_to_scan_for_missing_statistics_or_mismatched_column_order(
    spark, odd_dir, tmp_path
):
    arrow_table = pa.table({"a": [1, None, None], "b": [1, 2, 3]})
    for index, column_order in enumerate(["ab", "ba"]):
        pq.write_table(
            arrow_table.select(list(column_order)), tmp_path / f"{index}.parquet"
        )
    assert count_non_nulls(spark.read.parquet(str(tmp_path)), ["a", "b"]) == (
        6,
        {"a": 2, "b": 6},
    )
    df = read_table(spark, odd_dir, "raw_orders")
    assert count_non_nulls(df, df.columns) == count_by_scan(df, df.columns)
