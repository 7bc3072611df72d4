"""Profit of products, moved months, the forecast and recommendations over small rows made up for the tests."""

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal as D

from helpers import landed

from tillroll import RunConfig
from tillroll.plans import forecast, marketing

AT = datetime(2025, 7, 15, 12, tzinfo=timezone.utc)
CFG = RunConfig(as_of=AT)
SALES = "brand_id string, order_id string, product_id string, order_created_at timestamp, quantity int, line_total_gbp decimal(18,4), line_cogs_gbp decimal(18,4), product_handle string"


def test_forecast_uses_no_later_orders(spark):
    def orders(late):
        days = [(AT - timedelta(days=k), 2 if (AT - timedelta(days=k)).weekday() == 5 else 1) for k in range(29, 400)]
        rows = [("b", at, "paid") for at, n in days for _ in range(n)] + [("b", AT - timedelta(days=28), "voided"), ("new", AT - timedelta(days=3), "paid")]
        return spark.createDataFrame(rows + [("b", AT - timedelta(days=5), "paid")] * late, "brand_id string, created_at timestamp, financial_status string")

    few, many = ({(r.brand_id, r.day): r for r in forecast.sales_forecast(orders(n), CFG).collect()} for n in (0, 50))
    assert len(few) == 2 * 56 and all((r.actual is None) != r.is_backtest and r.forecast >= 0 for r in few.values())
    tests = [k for k, r in few.items() if r.is_backtest]
    assert len(tests) == 56 and all(few[k].forecast == many[k].forecast for k in tests)
    assert all(few["b", d].forecast == (2 if d.weekday() == 5 else 1) for b, d in tests if b == "b")
    assert many["b", date(2025, 7, 10)].actual == 50 and few["b", date(2025, 7, 10)].actual == 0 and few["new", date(2025, 7, 12)].actual == 1


def test_search_results_of_pages(spark):
    day, before = date(2025, 7, 2), date(2025, 6, 2)
    search = spark.createDataFrame([("search_pages", d, "prop-b", u, c, i, p) for d, u, c, i, p in (
        (day, "https://x.example/products/mug?a=1#b", 1, 10, 2.0), (day, "https://x.example/products/mug", 2, 30, 4.0), (before, "https://x.example/products/mug", 5, 9, 1.0),
        (day, "https://x.example", 0, 0, 9.0), (day, "https://x.example/products/mug/", 1, 3, 1.0))] + [("search_queries", day, "prop-b", "mug", 9, 9, 1.0)],
        "report string, date date, property_id string, dimension string, clicks bigint, impressions bigint, position double")
    visits = spark.createDataFrame([(day, "prop-b", "/products/mug?x", 3, 4), (day, "prop-b", "/products/mug", 1, 1), (day, "prop-b", "/cart", 1, 1)],
                                   "date date, property_id string, page_path string, entrances bigint, page_views bigint")
    sales = spark.createDataFrame([("b", "1", "p", AT, 2, D(20), None, "mug"), ("c", "2", "p", AT, 2, D(20), None, "mug")], SALES)
    got = {(r.month.month, r.page_path): tuple(r)[3:] for r in marketing.search_landing_pages(search, visits, sales, CFG).collect()}
    assert got == {(7, "/products/mug"): (3, 40, D("7.5"), 3.5, 5, 4, 5, 2, D(20)), (6, "/products/mug"): (5, 9, D("55.56"), 1.0, 0, 0, 0, 0, D(0)),
                   (7, "/"): (0, 0, None, None, 0, 0, 0, 0, D(0)), (7, "/products/mug/"): (1, 3, D("33.33"), 1.0, 0, 0, 0, 0, D(0))}
