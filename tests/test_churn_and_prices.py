from math import sqrt

import pyarrow.parquet as pq
import pytest

from tallyport.analytics.queries import price_volume_index
from tallyport.plans import churn
from tallyport.sources.workspace import Workspace
from tests.builders import (
    WORLD_KEY,
    make_arrow_table,
    mirrored,
    official,
    list_data_files,
    make_partners,
    make_product,
    values,
)

COUNT_COLUMNS = (
    "product_count",
    "delivered_count",
    "gained_count",
    "lost_count",
    "first_time_count",
)
LARGE_KEY = 1 << 40


def test_churn_updates_incrementally_without_rereading_fact_table(
    spark, given, work, tmp_path, monkeypatch
):
    data_dir = given(
        dim_partner=make_partners(2),
        fact_trade=[
            *[official(0, 201901, product=key) for key in (1, 2, LARGE_KEY)],
            *[official(1, 202001, partner, product=1) for partner in (2, 3)],
            official(1, 202201, partner=3, product=2),
            official(1, 202201, WORLD_KEY, product=8),
            mirrored(1, 202201, product=9),
        ],
        extra_trade=[official(1, 202002, product=key) for key in (1, 3, 3)],
    )
    workspace = Workspace(spark, data_dir, work)

    def compute_overall_churn(**options) -> list:
        mart_df = churn.mart_product_churn(spark, data_dir, work, **options)
        return values(mart_df.filter("level = 'ALL'"), "calendar_year", *COUNT_COLUMNS)

    assert compute_overall_churn() == [
        (2019, 3, 0, 3, 0, 3),
        (2020, 2, 1, 1, 2, 1),
        (2022, 1, 0, 1, 0, 0),
        (None, 4, 1, None, None, None),
    ]
    original_read, tables_read = Workspace.read, set()
    monkeypatch.setattr(
        Workspace,
        "read",
        lambda self, name: tables_read.add(name) or original_read(self, name),
    )
    delivery_path = str(tmp_path / "later.parquet")
    pq.write_table(
        make_arrow_table("extra_trade", [official(1, 202101, product=2)]), delivery_path
    )
    updated = compute_overall_churn(delivery=delivery_path)
    assert updated[2:4] == [(2021, 1, 1, 1, 2, 0), (2022, 1, 0, 0, 0, 0)]

    tables = (churn.MART, churn.LOADED, churn.DELIVERED)
    files_before = [list_data_files(workspace, name) for name in tables]
    pq.write_table(pq.read_table(delivery_path), f"{delivery_path}.copy")
    assert (
        compute_overall_churn()
        == compute_overall_churn(delivery=f"{delivery_path}.copy")
        == updated
    )
    assert [list_data_files(workspace, name) for name in tables] == files_before
    assert "fact_trade" not in tables_read


def test_indices_chain_matched_items_and_reset_after_gap(spark, given):
    def make_shipment(
        year: int, usd: int, kg: int | None, month: int = 1, **fields
    ) -> dict:
        return official(usd, year * 100 + month, net_wgt_kg=kg, **fields)

    trade_rows = [
        make_shipment(2015, 10, 10),
        make_shipment(2016, 20, 10),
        make_shipment(2017, 30, 5),
    ]
    trade_rows += [
        make_shipment(2017, 50, 15, month=2),
        make_shipment(2017, 99, None, month=3),
        make_shipment(2019, 1, 1),
    ]
    trade_rows += [
        make_shipment(2015, 20, 10, product=2),
        make_shipment(2016, 60, 30, product=2),
    ]
    trade_rows += [
        make_shipment(2016, 999, 1, partner=3),
        make_shipment(2016, 999, 1, partner=WORLD_KEY),
    ]
    trade_rows += [make_shipment(2015, 8, 1, flow=2), make_shipment(2016, 4, 1, flow=2)]
    data_dir = given(
        dim_partner=make_partners(2),
        dim_commodity=[make_product(1), make_product(2)],
        fact_trade=trade_rows,
    )
    price_link = sqrt(40 / 30 * 80 / 70)
    volume_link = 80 / 30 / price_link
    expected = [
        (1, 2015, 0, None, None, 100, 100, 100),
        (
            1,
            2016,
            2,
            price_link,
            volume_link,
            100 * price_link,
            100 * volume_link,
            200 * price_link,
        ),
        (1, 2017, 1, 2, 2, 200 * price_link, 200 * volume_link, None),
        (1, 2019, 0, None, None, 100, 100, None),
        (2, 2015, 0, None, None, 100, 100, 100),
        (2, 2016, 1, 0.5, 1, 50, 100, 200 * price_link),
    ]
    indices_df = price_volume_index(spark, data_dir).drop("commodity_group")
    assert values(indices_df, *indices_df.columns) == list(map(pytest.approx, expected))
