"""Hand-computed cases.  All rows are made up for the tests."""

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from tillroll.config import RunConfig
from tillroll.operators.merge import upsert
from tillroll.plans import fulfilment, health, ledger, marketing, merchandising, orders, payments
from tillroll.functions import local_month, pct, ratio

from helpers import landed

UTC = timezone.utc
AS_OF = datetime(2026, 7, 15, 12, 0, tzinfo=UTC)
CFG = RunConfig(as_of=AS_OF, full_history=True)


def _order(i, **kw):
    base = {"id": i, "brand_id": "b", "name": f"#NF{i}", "created_at": datetime(2026, 7, 1, tzinfo=UTC),
            "updated_at": datetime(2026, 7, 1, tzinfo=UTC), "currency": "GBP", "financial_status": "paid",
            "total_price": "100.00", "subtotal_price": "100.00", "line_items": [], "payment_gateway_names": []}
    base.update(kw)
    return base


def test_gateway_fee_and_primary_gateway(spark):
    raw = landed(spark, "shop_orders", [_order(1, payment_gateway_names=["shopify_payments"]),
                                         _order(2, payment_gateway_names=["shopify_payments", "paypal"])])
    rows = {r.order_id: r for r in orders.normalize(raw, CFG).collect()}
    assert rows["1"].shopify_fee_gbp == Decimal("1.9500") and rows["1"].primary_gateway == "shopify_payments"
    assert rows["2"].primary_gateway == "paypal" and rows["2"].shopify_fee_gbp is None


def test_utm_first_non_blank_decoded_value(spark):
    site = "/p?utm_source=&utm_source=face%20book&utm_medium=a+b&utm_campaign=%ZZ&utm_term=x#frag"
    raw = landed(spark, "shop_orders", [_order(1, landing_site=site), _order(2, landing_site=None)])
    rows = {r.order_id: r for r in orders.normalize(raw, CFG).collect()}
    r = rows["1"]
    assert (r.utm_source, r.utm_medium, r.utm_campaign, r.utm_content, r.utm_term) == ("face book", "a b", None, None, "x")
    assert rows["2"].utm_source is None


def test_refunds_in_shop_currency_only(spark):
    refunds = [{"id": 1, "processed_at": datetime(2026, 7, 2, tzinfo=UTC), "transactions": [
        {"kind": "refund", "status": "success", "currency": "GBP", "amount": "5.00", "gateway": "paypal"},
        {"kind": "refund", "status": "failure", "currency": "GBP", "amount": "9.00", "gateway": "paypal"},
        {"kind": "refund", "status": "success", "currency": "USD", "amount": "7.00", "gateway": None}]}]
    foreign = [{"id": 2, "processed_at": datetime(2026, 7, 3, tzinfo=UTC), "transactions": [
        {"kind": "refund", "status": "success", "currency": "USD", "amount": "7.00", "gateway": None}]}]
    raw = landed(spark, "shop_orders", [_order(1, refunds=refunds), _order(2, refunds=foreign)])
    rows = {r.order_id: r for r in orders.normalize(raw, CFG).collect()}
    assert rows["1"].refund_amount_gbp == Decimal("5.0000") and rows["1"].refund_by_gateway == {"paypal": Decimal("5.0000")}
    assert rows["2"].refund_amount_gbp == 0 and rows["2"].refund_foreign_only and rows["2"].refund_by_gateway is None


def test_fingerprint_keeps_real_repeats_and_collapses_reimports(spark):
    lines = []
    for loaded in (datetime(2026, 1, 1, tzinfo=UTC), datetime(2026, 1, 2, tzinfo=UTC)):
        for n in (1, 2):
            lines.append({"file_name": "jan.csv", "card": "gold", "line_no": n, "date": "05/01/2026",
                          "description": "CAFE   LONDON", "amount": "3.20", "loaded_at": loaded})
    raw = landed(spark, "card_statement_lines", lines)
    fp = ledger.fingerprints(raw).collect()
    first = {r.transaction_hash for r in fp if r.loaded_at.day == 1}
    second = {r.transaction_hash for r in fp if r.loaded_at.day == 2}
    assert len(first) == 2 and first == second
    assert ledger.card_rows(raw).count() == 2


def test_upsert_respects_lock_and_keeps_known_values(spark):
    target = spark.createDataFrame([("1", "old", "T1", True), ("2", "old", "T2", False)],
                                   "k string, v string, tracking string, override_flag boolean")
    batch = spark.createDataFrame([("1", "new", None), ("2", "new", None), ("3", "new", "T3")],
                                  "k string, v string, tracking string")
    out = {r.k: r for r in upsert(target, batch, ["k"], lock="override_flag", keep_non_null=["tracking"],
                                  insert_defaults={"override_flag": F.lit(False)}).collect()}
    assert (out["1"].v, out["1"].tracking) == ("old", "T1")
    assert (out["2"].v, out["2"].tracking) == ("new", "T2")
    assert (out["3"].v, out["3"].override_flag) == ("new", False)
    again = upsert(upsert(target, batch, ["k"]), batch, ["k"])
    assert sorted(again.collect()) == sorted(upsert(target, batch, ["k"]).collect())


def test_paypal_fee_converted_by_ratio(spark):
    o = spark.createDataFrame([("10", Decimal("40"))], "order_id string, revenue_gbp decimal(18,4)")
    txns = spark.createDataFrame([("P1", "T0006", "S", Decimal("50"), Decimal("2"), Decimal("48"))],
                                 "transaction_id string, transaction_type string, transaction_status string, "
                                 "transaction_amount decimal(18,4), paypal_fee decimal(18,4), net_amount decimal(18,4)")
    otx = spark.createDataFrame([("10", "paypal", "sale", "P1")],
                                "order_id string, gateway string, kind string, authorization_code string")
    r = payments.paypal_fees(o, txns, otx).first()
    assert r.paypal_fee_amount == Decimal("1.6000") and r.paypal_settle_amount == Decimal("38.4000")


def _subs(spark, rows):
    return spark.createDataFrame(rows, "provider string, provider_order_id string, order_reference string, "
                                       "fulfilment_status string, created_at timestamp, updated_at timestamp, "
                                       "cogs_gbp_incl_vat decimal(18,4)")


def test_gelato_first_sub_order_sets_status(spark):
    o = spark.createDataFrame([("1", "#NF1001", Decimal("100"), False), ("2", "#NF1002", Decimal("50"), False)],
                              "order_id string, order_name string, revenue_gbp decimal(18,4), override_flag boolean")
    t = datetime(2026, 7, 1)
    subs = _subs(spark, [
        ("gelato", "a", "1001", "pending_approval", t, t, Decimal("9")),
        ("gelato", "b", "NF1001", "shipped", t + timedelta(hours=1), t, Decimal("8")),
        ("gelato", "c", "#NF1002", "shipped", t, t, Decimal("8")),
        ("gelato", "d", "1002", "delivered", t + timedelta(hours=2), t, Decimal("5"))])
    out = {r.order_id: r for r in fulfilment.reconcile_cogs(o, subs, CFG).collect()}
    assert (out["1"].cogs_gbp, out["1"].cogs_status) == (Decimal("42.1000"), "estimated")
    assert (out["2"].cogs_gbp, out["2"].cogs_status) == (Decimal("13.0000"), "final")


def test_first_matching_rule_wins(spark):
    rules = spark.createDataFrame([(1, "bank", None, "shop", "description", "contains", "Income"),
                                   (2, "bank", None, "Shopify", "description", "exact", "Other")],
                                  "id int, ledger string, card string, pattern string, match_field string, "
                                  "match_type string, our_category string")
    rows = spark.createDataFrame([("t1", "Shopify"), ("t2", "  "), ("t3", "shopify")], "id string, description string")
    out = {r.id: r._rule_category for r in ledger.categorize(rows, rules, "bank", ["description"]).collect()}
    assert out == {"t1": "Income", "t2": None, "t3": "Income"}


def test_cogs_allocated_by_line_value(spark):
    lines = spark.createDataFrame([
        ("l1", "1", "b", "p", "v", "T", "Black / M", 1, Decimal("30"), Decimal("30"), None),
        ("l2", "1", "b", "p", "v", "T", "Black / M", 1, Decimal("10"), Decimal("10"), None),
        ("l3", "2", "b", "p", "v", "T", "Black / M", 1, Decimal("10"), Decimal("10"), None)],
        "line_item_id string, order_id string, brand_id string, product_id string, variant_id string, "
        "product_title string, variant_title string, quantity int, unit_price_gbp decimal(18,4), "
        "line_total_gbp decimal(18,4), line_cogs_gbp decimal(18,4)")
    ords = spark.createDataFrame([
        ("1", "b", datetime(2026, 7, 1), "paid", Decimal("40"), Decimal("16"), "GB", None),
        ("2", "b", datetime(2026, 7, 1), None, Decimal("0"), Decimal("16"), "GB", None)],
        "order_id string, brand_id string, created_at timestamp, financial_status string, subtotal_gbp decimal(18,4), "
        "cogs_gbp decimal(18,4), shipping_country_code string, utm_source string")
    cat = spark.createDataFrame([], "product_id string, variant_id string, brand_id string, product_handle string, "
                                    "product_title string, variant_title string, product_type string, "
                                    "product_created_at timestamp, active boolean")
    out = {r.line_item_id: r for r in merchandising.variant_sales(lines, ords, cat).collect()}
    assert out["l1"].line_cogs_gbp == Decimal("12.0000") and out["l2"].line_cogs_gbp == Decimal("4.0000")
    assert out["l3"].line_cogs_gbp is None and out["l3"].line_gross_profit_gbp == Decimal("10.0000")


def test_local_month_of_late_evening_order(spark):
    df = spark.createDataFrame([(datetime(2026, 6, 30, 23, 30),)], "ts timestamp")
    assert df.select(local_month("ts", "Europe/London")).first()[0] == date(2026, 7, 1)


def test_storefront_fulfilled_is_not_delivered(spark):
    o = spark.createDataFrame([("1", "#NF1", None, "paid", "matched", "b", "UK", datetime(2026, 7, 1)),
                               ("2", "#NF2", None, "paid", "matched", "b", "UK", datetime(2026, 7, 1))],
                              "order_id string, order_name string, cancelled_at timestamp, financial_status string, "
                              "fulfillment_match_status string, brand_id string, shipping_country_name string, "
                              "created_at timestamp")
    as_of = AS_OF.replace(tzinfo=None)
    f = spark.createDataFrame([
        ("printify", "x", "#NF1", "fulfilled", as_of - timedelta(days=7, hours=23), None, "T", "C", False, False),
        ("printify", "y", "#NF2", "shipped", as_of - timedelta(days=8), None, "T", "C", False, False)],
        "provider string, provider_order_id string, order_reference string, fulfilment_status string, "
        "dispatched_at timestamp, delivered_at timestamp, tracking_number string, carrier string, "
        "is_cancelled boolean, override_flag boolean")
    out = {r.order_id: r for r in fulfilment.status_summary(o, f, CFG).collect()}
    assert not out["1"].is_late
    assert out["2"].is_late and out["2"].status_summary == "in_transit"


def test_task_score(spark):
    tasks = spark.createDataFrame([(1, "t", "Admin", "High", "Blocks progress or momentum", "Growth", "Half day",
                                    "Active", AS_OF.date() + timedelta(days=1), None)],
                                  "task_id int, title string, category string, priority string, impact string, "
                                  "task_type string, effort string, status string, due_date date, brand_id string")
    bonuses = spark.createDataFrame([(0, 0, 0)], "design_bonus int, email_bonus int, ads_bonus int")
    r = health.priority_tasks(tasks, bonuses, CFG).first()
    assert (r.score, r.urgency_tier) == (100, 2)


def test_colour_strips_size_either_side(spark):
    df = spark.createDataFrame([("Black / XL",), ("xl / Black",), ("Navy",), (None,)], "t string")
    got = [r[0] for r in df.select(merchandising.colour_of(F.col("t"))).collect()]
    assert got == ["Black", "Black", "Navy", None]


def test_speed_regression_needs_a_drop_over_ten(spark):
    def audits(latest):
        rows = [(date(2026, 7, d), "https://s.example", "/", "mobile", s) for d, s in ((1, 90), (2, 90), (3, 90))]
        rows.append((date(2026, 7, 4), "https://s.example", "/", "mobile", latest))
        return spark.createDataFrame(rows, "date date, page_url string, page_path string, strategy string, "
                                           "score_performance int")
    assert marketing.speed_regressions(audits(80)).count() == 0
    r = marketing.speed_regressions(audits(79)).first()
    assert (r.latest_score, r.avg_3d_score, r.drop_points, r.baseline_days) == (79, 90, 11, 3)


def test_snapshot_mer_aggregates_each_side_first(spark):
    day = date(2026, 7, 14)
    ts = datetime(2026, 7, 14, 10, tzinfo=UTC).replace(tzinfo=None)
    o = spark.createDataFrame([("1", "b", ts, "paid", Decimal("50"), Decimal("10"), None, None, None),
                               ("2", "b", ts, "paid", Decimal("50"), Decimal("10"), None, None, None)],
                              "order_id string, brand_id string, created_at timestamp, financial_status string, "
                              "revenue_gbp decimal(18,4), cogs_gbp decimal(18,4), shopify_fee_gbp decimal(18,4), "
                              "paypal_fee_amount decimal(18,4), klarna_fee_gbp decimal(18,4)")
    ads = spark.createDataFrame([(day, "b", f"a{i}", Decimal("10"), 5, 1) for i in range(3)],
                                "date date, brand_id string, ad_id string, spend_gbp decimal(18,4), clicks bigint, "
                                "add_to_cart_count bigint")
    empty_s = spark.createDataFrame([], "date date, sessions bigint")
    empty_c = spark.createDataFrame([], "date date, ecommerce_purchases bigint")
    cat = spark.createDataFrame([], "brand_id string, product_handle string, product_created_at timestamp")
    email = spark.createDataFrame([], "brand_id string, record_kind string, date date, emails_delivered bigint, "
                                      "object_key string")
    r = health.health_snapshot(o, ads, empty_s, empty_c, cat, email, CFG).first()
    assert r.mer == Decimal("3.3300")


def test_scheduled_sync_touches_only_brands_in_the_snapshot(spark):
    cols = "campaign_id string, brand_id string, name string"
    current = spark.createDataFrame([("c1", "a", "old"), ("c2", "a", "gone"), ("c3", "b", "other brand")], cols)
    snapshot = spark.createDataFrame([("c1", "a", "new"), ("c4", "a", "added")], cols)
    rows = sorted(tuple(r) for r in marketing.sync_scheduled(current, snapshot).collect())
    assert rows == [("c1", "a", "new"), ("c3", "b", "other brand"), ("c4", "a", "added")]
    one = sorted(tuple(r) for r in marketing.sync_scheduled(current, snapshot.limit(0), "a").collect())
    assert one == [("c3", "b", "other brand")]


def test_ratio_rounds_once_and_half_up(spark):
    df = spark.createDataFrame([(Decimal("1.0600"), 183), (Decimal("1.0000"), 8), (Decimal("-2.0000"), 3),
                                (Decimal("5.0000"), 0)], "a decimal(18,4), b bigint")
    rows = df.select(ratio("a", "b", 4, factor=1000).alias("per_mille"), ratio("a", "b", 2).alias("r"),
                     pct("a", "b", 2).alias("p")).collect()
    # 1060 / 183 = 5.79234..., which a decimal division would cut to 5.792350 and then round up.
    assert [r.per_mille for r in rows] == [Decimal("5.7923"), Decimal("125.0000"), Decimal("-666.6667"), None]
    assert [r.r for r in rows] == [Decimal("0.0100"), Decimal("0.1300"), Decimal("-0.6700"), None]
    assert [r.p for r in rows] == [Decimal("0.5800"), Decimal("12.5000"), Decimal("-66.6700"), None]
