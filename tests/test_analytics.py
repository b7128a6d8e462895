"""Analytics jobs against their reference SQL, on real and odd tables."""

from __future__ import annotations

import pytest

from starmart.plans import analytics as a
from starmart.plans import analytics_sql as q
from tests.conftest import assert_same_rows, duck, folder

NAMES = [
    "revenue_by_sales_rep", "sales_rep_rank_within_region", "top_items_by_revenue",
    "top_customers_per_region", "on_time_delivery_rate", "delivery_delay_quantiles",
    "discount_share_by_item_class", "margin_by_item_class", "amount_outliers_by_item_class",
    "invoice_totals", "multi_invoice_orders", "invoice_date_lag_profile",
    "sales_manager_portfolio", "sales_rep_customer_reach", "city_revenue", "monthly_revenue",
    "revenue_rollup_region_quarter", "revenue_cube_division_region_year",
    "region_quarter_pivot", "yoy_revenue_growth_by_region", "running_revenue_by_customer",
    "moving_average_daily_revenue", "customer_rfm", "dormant_customers",
    "new_vs_returning_customers", "cohort_retention",
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf, name):
    path = folder(sf)
    job = getattr(a, f"run_{name}")
    sql = getattr(q, f"{name.upper()}_SQL")
    assert_same_rows(job(spark, path), duck(path), sql)
