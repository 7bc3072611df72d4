"""Reports over small hand-made rows.  All values are made up for the tests."""

from datetime import date, datetime, timezone
from decimal import Decimal

from helpers import landed
from pyspark.sql import functions as F

from tillroll import RunConfig
from tillroll.plans import accounting, alerts, designs, finance, fulfilment, health, ledger
from tillroll.sources import sheets

AT = datetime(2025, 7, 15, 12, tzinfo=timezone.utc)
CFG = RunConfig(as_of=AT)


def money(x):
    return None if x is None else Decimal(x)


def test_session_history_from_a_hand_kept_sheet(spark):
    def line(n, day, sessions, cells=95, **more):
        row = [""] * cells
        row[0] = day
        if cells > 34:
            row[34] = sessions
        for i, v in more.items():
            row[int(i[1:])] = v
        return {"file_name": "f", "sheet": "daily_stats", "property_id": "p", "line_no": n, "cells": row}

    rows = [*[line(n, "Date", "x") for n in range(1, 10)], line(10, "Monday, Jul 07, 2025", "1,234", _13="1.5%", _36="#DIV/0!", _35="-", _32="12"),
            line(11, "Tuesday, Jul 08, 2025", "5"), line(12, "Tuesday, Jul 08, 2025", "7"), line(13, "TOTAL", "9"), line(14, "Wednesday, Jul 09, 2025", "3", cells=20),
            line(15, "Funday, Foo 99, 2025", "3"), line(16, "Tuesday, Jul 15, 2025", "3"), line(17, "Thursday, Jul 10, 2025", "0"), line(18, "", ""),
            {"file_name": "g", "sheet": "cogs_mapping", "line_no": 1, "cells": ["#NF1", "gelato"]}]
    df = landed(spark, "hand_sheets", rows)
    got = {r.date: (r.sessions, r.purchases, r.cr_pct, r.atc_rate_pct, r.atc) for r in sheets.session_history(df, AT.date()).collect()}
    assert got == {date(2025, 7, 7): (1234, 12, 1.5, None, None), date(2025, 7, 8): (7, None, None, None, None)}
    assert dict(map(tuple, sheets.session_rejects(df, AT.date()).collect())) == {"header": 9, "non_data": 3, "bad_date": 1, "after_cutover": 1, "no_sessions": 1}


def test_manual_costs_take_the_last_line_that_applies(spark):
    mapping = landed(spark, "hand_sheets", [{"file_name": "f", "sheet": "cogs_mapping", "line_no": i, "cells": c} for i, c in enumerate([
        [" #1 ", "Gelato", "a "], ["#1", "gelato", "b"], ["#1", "gelato", "unknown"], ["#2", "", None], ["#3", "printify", "unknown"], ["#9", "gelato", "a"], ["", "gelato", "a"], ["#4", "gelato", "c"],
        ["#5", "other", "a"]])])
    orders = spark.createDataFrame([(str(i), f"#{i}", Decimal("100.00")) for i in range(1, 6)], "order_id string, order_name string, revenue_gbp decimal(18,4)")
    subs = spark.createDataFrame([("gelato", "a", "delivered", False, Decimal(1)), ("gelato", "b", "Delivered", False, Decimal(2)), ("gelato", "c", "pending_approval", False, None)],
                                 "provider string, provider_order_id string, fulfilment_status string, is_cancelled boolean, cogs_gbp_incl_vat decimal(18,4)")
    got = {r.order_name: (r.result, r.cogs_gbp, r.cogs_status, r.fulfillment_order_id) for r in fulfilment.apply_manual_cogs(orders, sheets.cogs_mapping(mapping), subs, CFG).collect()}
    assert got == {"#1": ("applied", Decimal(2), "final", "b"), "#2": ("applied", Decimal(0), "manual_override", None), "#3": ("fulfilment_not_found", None, None, None),
                   "#9": ("order_not_found", None, None, None), "#4": ("applied", Decimal("42.1"), "estimated", "c"), "#5": ("applied", Decimal(0), "manual_override", None)}


def test_balances_of_the_latest_fetch(spark):
    def row(name, account, closing, kind="Row"):
        attributes = [("groupID", "g"), ("accountID", account)] if account else None
        return (kind, [(name, attributes), ("1.00", None), (closing, None)])

    def report(hour, *rows):
        return {"tenant_id": "t", "brand_id": "b", "fetched_at": AT.replace(hour=hour), "reports": [("Bank Summary", [("Header", None, [], None), ("Section", "", None, list(rows))])]}

    df = landed(spark, "balance_reports", [
        report(1, row("Current", "1", "5.00"), row("Savings", "2", "7.00")), report(5, row("Current", "1", "1,234.50"), row("Tax", None, "9.00"), row("Total", "3", "9.00", "SummaryRow"), ("Row", [])),
        report(4, row("Odd", "4", "n/a"), row("Empty", "5", "")), {"tenant_id": "t", "brand_id": "b", "fetched_at": AT, "reports": []}])
    got = {r.account_id: (r.date, r.account_name, r.balance) for r in accounting.flatten_balances(df).collect()}
    day = AT.date()
    assert got == {"1": (day, "Current", Decimal("1234.5")), "2": (day, "Savings", Decimal(7)), "4": (day, "Odd", None), "5": (day, "Empty", Decimal(0))}


def test_action_lists_over_new_designs(spark):
    columns = ("product_handle string, spend_status string, net_contribution decimal(18,4), shopify_orders bigint, atc_rate_pct decimal(18,4), ga4_atc bigint, ga4_views bigint, "
               "days_live int, catalogue_spend decimal(18,4), spend_per_day decimal(18,4), gross_profit decimal(18,4)")
    rest = ["product_title", "revenue", "shopify_roas", "units", "organic_orders"]
    rows = [("test", "testable", 1, 1, 0, 0, 9, 5, 9, 0, 1), ("watch", "testable", -10, 1, 3, 0, 9, 5, 9, 0, 1), ("carts", "testable", -10, 0, 16, 0, 9, 5, 9, 0, 1),
            ("cut", "testable", -15, 5, 99, 0, 9, 5, 9, 0, 1), ("now", "insufficient_data", 1, 1, 0, 0, 9, 5, 2, 0, 3), ("later", "insufficient_data", -1, 1, 0, 0, 9, 5, 2, 0, 1),
            ("few", "insufficient_data", -1, 0, 10, 1, 9, 5, 2, 0, 1), ("none", "insufficient_data", -1, 0, 10, 0, 9, 5, 2, 0, 1), ("free", "no_meta_spend", 5, 2, 1, 1, 9, 5, 0, 0, 5),
            ("looked", "no_meta_spend", 0, 0, 1, 0, 51, 5, 0, 0, 0), ("old", "no_meta_spend", 0, 0, 21, 4, 9, 15, 8, 0, 0), ("new", "no_meta_spend", 0, 0, 21, 4, 9, 14, 8, 0, 0), ("burns", "no_meta_spend", 0, 0, 1, 0, 9, 5, 8, 1, 0)]
    money_at = (2, 4, 8, 9, 10)
    df = spark.createDataFrame([tuple(Decimal(v) if i in money_at else v for i, v in enumerate(r)) for r in rows], columns).select("*", *[F.lit(None).cast("string").alias(c) for c in rest])
    ads = spark.createDataFrame([(AT.date(), "b", v, n) for v, n in (("1", 70), ("2", 20), ("3", 10))], "date date, brand_id string, shopify_variant_id string, impressions bigint")
    variants = spark.createDataFrame([("1", "b", "test", "Red / M", AT), ("2", "b", "test", "L / Blue", AT), ("3", "b", "test", "Green", AT)],
                                     "variant_id string, brand_id string, product_handle string, variant_title string, product_created_at timestamp")
    tested = {r.product_handle: (r.action, r.top_colours) for r in designs.testable(df, ads, variants, CFG).collect()}
    assert tested == {"test": ("Test", "Red (70%), Blue (20%)"), "watch": ("Watch", None), "carts": ("Watch ATC", None), "cut": ("Cut", None)}
    assert [(r.product_handle, r.action) for r in designs.hidden(df, ads, variants, CFG).collect()] == [("now", "Promote Now"), ("later", "Promote"), ("few", "Too Early")]
    assert [r.product_handle for r in designs.organic(df).collect()] == ["free"]
    assert {r.product_handle: r.flag for r in designs.watch(df.where("spend_status = 'no_meta_spend'")).collect()} == {
        "looked": "curiosity_trap", "old": "iterate", "new": "too_early", "burns": "burning_budget"}


def test_health_averages_are_means_of_daily_ratios(spark):
    rows = [(date(2025, 7, d), Decimal(r), n) for d, r, n in ((14, "2", 3), (8, "4", 5), (7, "9", 7), (1, "5", 11))]
    daily = spark.createDataFrame(rows, "day date, r decimal(18,4), n bigint").select(
        "day", *[F.col("r").alias(c) for c in health.RATIO_COLUMNS + health.MONEY_COLUMNS], *[F.col("n").alias(c) for c in health.COUNT_COLUMNS])
    got = {r.period: (r.days, r.avg_mer, r.total_orders, r.total_revenue) for r in health.health_averages(daily, CFG).collect()}
    assert got == {7: (2, Decimal(3), 8, Decimal(6)), 14: (4, Decimal(5), 26, Decimal(20)), 30: (4, Decimal(5), 26, Decimal(20))}


def test_statement_of_the_current_month(spark):
    names = [c for _, c in finance.STATEMENT_LINES]
    pl = spark.createDataFrame([(date(2025, m, 1), *[Decimal(m * (20 - i)) for i in range(len(names))]) for m in (6, 7)],
                               "month date, " + ", ".join(f"{c} decimal(18,4)" for c in names))
    lines = finance.pl_statement(pl, CFG).orderBy("line_no").collect()
    assert [r.line for r in lines] == [n for n, _ in finance.STATEMENT_LINES] and len(lines) == 18
    assert (lines[0].amount, lines[0].pct_of_revenue, lines[1].amount, lines[1].pct_of_revenue) == (140, 100, 133, 95)
    assert lines[5].pct_of_revenue is None and finance.current_month(pl, CFG).first().refunds == 133


def test_digest_counts_checks_and_goes_on_after_a_failure(spark):
    rows = alerts.digest(spark, {"alert_late": lambda: spark.range(2), "alert_unmatched": lambda: spark.range(0), "alert_returned": lambda: 1 / 0,
                                 "alert_tag_changes": lambda: spark.range(3)}).collect()
    assert [tuple(r) for r in rows] == [("alert_returned", 2, None, True), ("alert_late", 3, 2, False), ("alert_tag_changes", 7, 3, False), ("total", 8, 5, False)]
    assert alerts.digest(spark, {"alert_late": lambda: spark.range(0)}).count() == 0


def test_rule_edits_and_manual_categories(spark):
    rule = "id int, ledger string, card string, pattern string, match_field string, match_type string, our_category string"
    rules = spark.createDataFrame([(1, "bank", None, "a", "description", "exact", "x"), (4, "card", "gold", "a", "description", "exact", "y")], rule)
    edit = {"op": "add", "ledger": "bank", "card": None, "pattern": "a", "match_field": "description", "match_type": "prefix", "our_category": "z"}
    edited, report = ledger.patch_rules(rules, [edit, edit | {"pattern": "new"}, {"op": "remove", "id": 4}, {"op": "remove", "id": 99}])
    assert sorted((r.id, r.match_type, r.our_category) for r in edited.collect()) == [(1, "prefix", "z"), (5, "prefix", "z")]
    assert sorted((r.id, r.found) for r in report.collect()) == [(4, True), (99, False)]

    columns = "our_category string, our_category_source string, needs_review boolean"
    bank = spark.createDataFrame([("1", None, None, True), ("2", "x", "rule", False)], f"transaction_id string, {columns}")
    card = spark.createDataFrame([("1", "y", "rule", False)], f"transaction_hash string, {columns}")
    fixes = spark.createDataFrame([("bank", "1", "old", 1), ("bank", "1", "mine", 2), ("card", "1", None, 1), ("bank", "9", "z", 1)], "ledger string, key string, our_category string, seq int")
    got = sorted(map(tuple, ledger.apply_manual_categories(bank, card, fixes).collect()))
    assert got == [("bank", "1", "mine", "manual", False), ("bank", "2", "x", "rule", False), ("card", "1", None, "manual", True)]
