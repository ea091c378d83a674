"""Tests for the commerce models against hand-computed results, and for the side effects of a build."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from millrace.models import commerce
from millrace.models.build import build_models
from millrace.models.incremental_orders import IncrementalOrdersMart
from millrace.operators import skew
from millrace.plans import commerce as jobs
from millrace.quality.data_tests import DataTestsFailed
from millrace.session import session_settings
from millrace.sources import merge_table
from millrace.sources.batches import CommitStore
from millrace.sources.catalog import Warehouse
from millrace.sources.storage import read_table
from millrace.sources.tables import RAW_CUSTOMERS, RAW_ORDERS, RAW_PAYMENTS
from tests.support import rows_moved, collect_rows

FIRST, LATER = date(2018, 1, 1), date(2018, 2, 10)


@pytest.fixture
def shop(frame):
    def make_sources(customers, orders, payments):
        rows_by_table = {
            RAW_CUSTOMERS: customers,
            RAW_ORDERS: orders,
            RAW_PAYMENTS: payments,
        }
        return {
            table.name: frame(rows, table.schema)
            for table, rows in rows_by_table.items()
        }

    return make_sources


def test_marts_distinguish_null_from_zero(spark, shop):
    sources = shop(
        [(1, "Ann", "A."), (2, "Bob", "B.")],
        [
            (10, 1, FIRST, "returned"),
            (11, 1, LATER, "placed"),
            (12, 1, None, "placed"),
            (13, 9, LATER, "placed"),
        ],
        [
            (1, 10, "coupon", 1050),
            (2, 10, "coupon", 1),
            (3, 10, "barter", 200),
            (4, 12, "coupon", None),
            (5, 99, "coupon", 7),
        ],
    )
    models = build_models(
        commerce.get_model_layers(), sources, Warehouse.at(spark, None, "shop")
    ).models
    assert collect_rows(models["customers"]) == [
        (1, "Ann", "A.", FIRST, LATER, 3, Decimal("12.51")),
        (2, "Bob", "B.", None, None, None, None),
    ]
    assert collect_rows(
        models["orders"], "order_id", "credit_card_amount", "coupon_amount", "amount"
    ) == [
        (10, 0, Decimal("10.51"), Decimal("12.51")),
        (11, None, None, None),
        (12, 0, None, None),
        (13, None, None, None),
    ]


def test_valid_sources_pass_all_data_tests(spark, shop):
    sources = shop(
        [(1, "Ann", "A.")], [(10, 1, FIRST, "placed")], [(1, 10, "coupon", 100)]
    )
    report = build_models(
        commerce.get_model_layers(),
        sources,
        Warehouse.at(spark, None, "shop"),
        gated=True,
    ).report
    assert report.passed and len(report.outcomes) == 20


def test_gated_build_skips_only_models_downstream_of_failure(spark, shop, tmp_path):
    sources = shop(
        [(1, "Ann", "A.")] * 2, [(10, 1, FIRST, "placed")], [(1, 10, "coupon", 100)]
    )
    build = build_models(
        commerce.get_model_layers(),
        sources,
        Warehouse.at(spark, str(tmp_path), "gated_shop"),
        gated=True,
    )
    assert build.skipped == ["customers"]
    assert [outcome.model for outcome in build.report.failed] == ["stg_customers"]
    assert [path.name for path in tmp_path.iterdir()] == ["orders.parquet"]


def test_invalid_payments_block_both_marts_but_unpaid_order_does_not(spark, shop):
    def run_build(payments):
        sources = shop([(1, "Ann", "A.")], [(10, 1, FIRST, "placed")], payments)
        build = build_models(
            commerce.get_model_layers(),
            sources,
            Warehouse.at(spark, None, "shop"),
            gated=True,
        )
        return {outcome.model for outcome in build.report.failed}, set(build.skipped)

    assert run_build([(1, 10, "barter", 100)]) == (
        {"stg_payments"},
        {"orders", "customers"},
    )
    assert run_build([]) == ({"orders"}, set())


def test_only_one_mart_scans_raw_payments(spark, tiny_dir, monkeypatch):
    payment_readers = []

    def spy_store(warehouse, df, name, kind, original_store=Warehouse.store):
        if any(RAW_PAYMENTS.name in path for path in df.inputFiles()):
            payment_readers.append(name)
        return original_store(warehouse, df, name, kind)

    monkeypatch.setattr(Warehouse, "store", spy_store)
    jobs.commerce_build(spark, tiny_dir)
    assert payment_readers == ["stg_payments", "orders"]


def test_quarantined_rows_are_stored_with_their_failed_tests(spark, odd_dir, tmp_path):
    jobs.commerce_gated_build(spark, odd_dir, str(tmp_path), "screened_shop")
    screened_df = read_table(spark, f"{tmp_path}/screened", "raw_orders")
    assert screened_df.count() == RAW_ORDERS.read(spark, odd_dir).count()
    failed_tests = {name for row in screened_df.collect() for name in row.failed_tests}
    assert failed_tests == {"unique(id)", "not_null(id)", "accepted_values(status)"}
    assert (
        spark.table("screened_shop.orders").count()
        == screened_df.where("set_aside = 'no'").count()
    )


def test_rebuild_overwrites_tables_and_raises_in_strict_mode(spark, tiny_dir, tmp_path):
    coupon_only_df = jobs.orders_mart(
        spark, tiny_dir, str(tmp_path), "rebuilt_shop", methods=["coupon"]
    )
    assert coupon_only_df.columns[4:] == ["coupon_amount", "amount"]
    with pytest.raises(DataTestsFailed):
        jobs.commerce_build(spark, tiny_dir, str(tmp_path), "rebuilt_shop", strict=True)
    rebuilt_df = spark.table("rebuilt_shop.orders")
    assert (rebuilt_df.count(), len(rebuilt_df.columns)) == (
        RAW_ORDERS.read(spark, tiny_dir).count(),
        9,
    )
    assert spark.catalog.getTable("stg_orders").isTemporary


def test_materializations_create_expected_files_and_catalog_entries(
    spark, tiny_dir, tmp_path
):
    first_run_rows = collect_rows(
        jobs.materialize(spark, tiny_dir, str(tmp_path), "kinds")
    )
    assert (
        collect_rows(jobs.materialize(spark, tiny_dir, str(tmp_path), "kinds"))
        == first_run_rows
    )
    assert {path.stem for path in tmp_path.iterdir()} == {
        "stg_payments_external",
        "stg_payments_table",
        "_replaced",
    }
    assert spark.catalog.tableExists("kinds.stg_payments_table")
    assert not spark.catalog.tableExists("kinds.stg_payments_external")


def test_incremental_mart_handles_out_of_order_data_failure_and_replay(
    spark, frame, tmp_path, monkeypatch
):
    order = (10, 1, FIRST, "placed")
    batches = [
        (
            [(None, 1, FIRST, "placed"), (11, 1, FIRST, "placed")],
            [(1, 10, "coupon", 100)],
        ),
        ([order, order], [(2, 11, "coupon", None)]),
        ([order], [(3, 10, "gift_card", 5), (4, None, "coupon", 9)]),
    ]
    mart = IncrementalOrdersMart(spark, str(tmp_path))

    def apply_batch(batch_id):
        orders, payments = batches[batch_id]
        mart.apply(
            frame(orders, RAW_ORDERS.schema),
            frame(payments, RAW_PAYMENTS.schema),
            batch_id,
        )

    def fail_before_mart_commit(
        commit_store, df, name, original_add=CommitStore.add, **options
    ):
        if commit_store.folder.endswith("/orders"):
            raise OSError("stopped")
        return original_add(commit_store, df, name, **options)

    apply_batch(0)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(CommitStore, "add", fail_before_mart_commit)
        apply_batch(1)
    for batch_id in (1, 1, 2, 0):
        apply_batch(batch_id)
    orders, payments = (
        [row for batch in batches for row in batch[table_index]]
        for table_index in (0, 1)
    )
    expected_df = commerce.orders_mart(
        commerce.staged_orders(frame(orders, RAW_ORDERS.schema)),
        commerce.staged_payments(frame(payments, RAW_PAYMENTS.schema)),
    )
    assert collect_rows(mart.read()) == collect_rows(expected_df)


@pytest.mark.parametrize(
    "bytes_per_key", [0, 1 << 30], ids=["by file", "joined directly"]
)
def test_large_mart_handles_nulls_duplicates_and_empty_batches(
    spark, frame, target, monkeypatch, split_hot_keys, bytes_per_key
):
    monkeypatch.setattr(merge_table, "JOINED_BYTES_PER_KEY", bytes_per_key)
    hot_key_order = (10, 1, FIRST, "placed")
    null_order = (None, None, None, None)
    min_id_order = (-(2**63), 2, LATER, "shipped")
    batches = [
        ([null_order], []),
        (
            [*[hot_key_order] * 9, null_order, min_id_order],
            [(1, 10, "coupon", 100), (2, 99, None, 7), (3, None, "coupon", 9)],
        ),
        (
            [hot_key_order, (99, 1, LATER, None)],
            [*[(4, 10, "gift_card", 5)] * 9, (5, min_id_order[0], "coupon", None)],
        ),
    ]
    mart = IncrementalOrdersMart(spark, target)
    for batch_id, (orders, payments) in enumerate(batches):
        mart.apply(
            frame(orders, RAW_ORDERS.schema),
            frame(payments, RAW_PAYMENTS.schema),
            batch_id,
        )
    orders, payments = (
        [row for batch in batches for row in batch[table_index]]
        for table_index in (0, 1)
    )
    expected_df = commerce.orders_mart(
        commerce.staged_orders(frame(orders, RAW_ORDERS.schema)),
        commerce.staged_payments(frame(payments, RAW_PAYMENTS.schema)),
    )
    assert collect_rows(mart.read()) == collect_rows(expected_df)


def test_merge_shuffles_only_batch_rows_and_read_shuffles_only_late_paid_orders(
    spark, target
):
    batch_size = 10_000
    late_count = 50
    mart = IncrementalOrdersMart(spark, target)
    with session_settings(
        spark,
        {skew.MIN_BYTES_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        for batch_id in range(3):
            ids = spark.range(batch_id * batch_size, (batch_id + 1) * batch_size)
            orders = ids.selectExpr(
                "id", "1L user_id", "DATE '2018-01-01' order_date", "'placed' status"
            )
            payments = ids.selectExpr(
                "id",
                f"id - {late_count} order_id",
                "'coupon' payment_method",
                "100 amount",
            )
            with rows_moved(spark) as merge_metrics:
                mart.apply(orders, payments, batch_id)
        with rows_moved(spark) as read_metrics:
            amount_counts = collect_rows(mart.read().groupBy("amount").count())
    assert amount_counts == [
        (Decimal(1), 3 * batch_size - late_count),
        (None, late_count),
    ]
    assert (
        merge_metrics["shuffled"] < 8 * batch_size
        and read_metrics["shuffled"] < 10 * late_count
    )
