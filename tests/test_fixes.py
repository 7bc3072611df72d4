"""Hand-computed cases, with values made up for the tests."""

from datetime import datetime, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from tillroll import RunConfig, jobs
from tillroll.operators.rules import categorize
from tillroll.operators.store import TableStore
from tillroll.plans import finance, fulfilment, marketing
from tillroll.plans.warehouse import Warehouse

RULES = "id int, ledger string, card string, pattern string, match_field string, match_type string, our_category string"


def test_rules_first_match_wins_among_very_many(spark):
    many = spark.range(60_000).select(
        (F.col("id") + 10).cast("int").alias("id"), F.lit("bank").alias("ledger"), F.lit(None).cast("string").alias("card"),
        F.concat(F.lit("Shop "), "id").alias("pattern"), F.lit("description").alias("match_field"), F.lit("exact").alias("match_type"),
        F.lit("stock").alias("our_category"))
    few = spark.createDataFrame([(1, "bank", None, "TAX", "description", "contains", "tax"), (2, "bank", None, "shop 7", "description", "prefix", "early"),
                                 (3, "card", None, "Shop 5", "description", "exact", "other ledger")], RULES)
    rows = spark.createDataFrame([(1, "Shop 5"), (2, "shop 5"), (3, "Shop 77"), (4, " council tax "), (5, None), (6, ""), (7, "Shop 5")], "n int, description string")
    got = {r.n: r._rule_category for r in categorize(rows, many.unionByName(few), "bank", ["description"]).collect()}
    assert got == {1: "stock", 2: None, 3: "early", 4: "tax", 5: None, 6: None, 7: "stock"}


def test_broken_write_does_not_block_the_next(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.write("t", spark.range(1))
    (tmp_path / "t" / "v000002").mkdir()
    assert store.read("t").count() == 1
    store.write("t", spark.range(3))
    assert store.read("t").count() == 3 and store.contents()[1] == {"t": ["v000003"]}


def test_runs_with_errors_are_another_configuration():
    at = datetime(2025, 1, 1, tzinfo=timezone.utc)
    assert RunConfig(as_of=at) != RunConfig(as_of=at, catalogue_run_ok=False)


def test_month_without_revenue_has_no_band(spark):
    money = "decimal(18,2)"
    pl = spark.createDataFrame([("2025-01-01", Decimal(0), Decimal(-5), Decimal(9), Decimal(14), None), ("2025-02-01", Decimal(100), Decimal(5), Decimal(6), Decimal(1), Decimal(1))],
                               f"month string, gross_revenue {money}, net_cash {money}, bank_net_movement {money}, reconciliation_gap {money}, reconciliation_gap_pct {money}")
    assert [r.band for r in finance.cash_reconciliation(pl).orderBy("month").collect()] == [None, "ok"]


def test_second_night_changes_nothing_and_keeps_locked_orders(spark, data_dir, tmp_path):
    landed, tables = f"{data_dir}/sf0.001", str(tmp_path)
    first = jobs.nightly_run(spark, landed, tables)
    fees = ["shopify_fee_gbp", "paypal_fee_amount", "klarna_fee_gbp", "total_payment_fees", "cogs_gbp", "is_new_customer", "fee_source", "cogs_status"]
    again = jobs.nightly_run(spark, landed, tables)
    assert first.count() == again.count() > 0
    assert first.select("order_id", *fees).exceptAll(again.select("order_id", *fees)).isEmpty()

    one = first.where("fee_source = 'settled'").agg(F.min("order_id")).first()[0]
    mine = F.col("order_id") == one
    TableStore(spark, tables).write("orders", again.withColumns({
        "override_flag": mine | F.coalesce("override_flag", F.lit(False)),
        "shopify_fee_gbp": F.when(mine, F.lit(Decimal("1.2300"))).otherwise(F.col("shopify_fee_gbp")).cast("decimal(18,4)")}))
    kept = jobs.nightly_run(spark, landed, tables).where(mine).first()
    assert kept.shopify_fee_gbp == Decimal("1.2300") and kept.override_flag


def test_brand_without_scheduled_campaigns_loses_its_old_ones(spark):
    stored = "campaign_id string, brand_id string, name string, status string, scheduled_at timestamp"
    current = spark.createDataFrame([("1", "a", "x", "scheduled", None), ("2", "b", "y", "scheduled", None), ("3", "c", "z", "scheduled", None)], stored)
    snapshot = spark.createDataFrame([("4", "a", "new", "scheduled", None)], stored)
    landed = spark.createDataFrame([("campaign", "a"), ("campaign", "b"), ("flow", "c")], "record_kind string, brand_id string")
    got = marketing.sync_scheduled(current, snapshot, landed=landed)
    assert sorted(r.campaign_id for r in got.collect()) == ["3", "4"]


def test_rules_on_parts_of_texts_equal_comparing_all(spark):
    import random
    r = random.Random(4)
    word = lambda n: "".join(r.choices("abC é1", k=n))
    texts = [word(r.randrange(1, 20)) for _ in range(150)] + [f"Shop {i} Leeds" for i in range(50)]
    rules = [(i, "card", r.choice([None, "gold"]), p, r.choice(["description", "merchant_name"]), r.choice(["contains", "prefix", "exact"]), f"c{i}")
             for i, p in enumerate([word(r.randrange(1, 9)) for _ in range(150)] + [f"shop {i}" for i in range(400)])]
    rows = [(i, t, r.choice([None, t[::-1], r.choice(texts)]), r.choice(["gold", "blue"])) for i, t in enumerate(texts)]

    def first(description, merchant, card):
        fields = {"description": (description or "").strip(" ").lower(), "merchant_name": (merchant or "").strip(" ").lower()}
        for _, _, only, pattern, field, kind, category in rules:
            text, pattern = fields[field], pattern.lower()
            if text and only in (None, card) and {"exact": text == pattern, "prefix": text.startswith(pattern), "contains": pattern in text}[kind]:
                return category

    df = spark.createDataFrame(rows, "n int, description string, merchant_name string, card string")
    got = {x.n: x._rule_category for x in categorize(df, spark.createDataFrame(rules, RULES), "card", ["description", "merchant_name"], card="card").collect()}
    assert got == {n: first(*rest) for n, *rest in rows} and len(set(got.values())) > 20


def test_very_many_rules_on_parts_of_texts(spark):
    rules = spark.range(50_000).selectExpr("cast(id AS int) AS id", "'bank' AS ledger", "cast(NULL AS string) AS card", "concat('Shop ', id, '.') AS pattern",
                                           "'description' AS match_field", "'contains' AS match_type", "concat('c', id) AS our_category")
    rows = spark.range(20_000).selectExpr("id", "concat('at shop ', id * 3, '. today') AS description")
    got = categorize(rows, rules, "bank", ["description"])
    assert got.where("_rule_category <=> if(id * 3 < 50000, concat('c', id * 3), NULL)").count() == 20_000


def test_a_locked_order_keeps_its_total_and_a_manual_category_holds(spark, data_dir, tmp_path):
    landed, tables = f"{data_dir}/sf0.001", str(tmp_path)
    store = TableStore(spark, tables)
    orders = jobs.nightly_run(spark, landed, tables)
    one = orders.agg(F.min("order_id")).first()[0]
    bank, catalogue, mine = store.read("bank_ledger"), store.read("product_catalogue"), F.col("order_id") == one
    row = bank.agg(F.min("transaction_id")).first()[0]
    old = catalogue.limit(1).withColumns({"variant_id": F.lit("gone"), "active": F.lit(True), "synced_at": F.lit(datetime(2020, 1, 1, tzinfo=timezone.utc))})
    with store.step() as step:
        step.replace("orders", orders.withColumns({"override_flag": mine, "total_payment_fees": F.when(mine, F.lit(Decimal("9.9900"))).otherwise(F.col("total_payment_fees")).cast("decimal(18,4)")}))
        edit = F.col("transaction_id") == row
        step.replace("bank_ledger", bank.withColumns({"our_category": F.when(edit, "Mine").otherwise(F.col("our_category")),
                                                      "our_category_source": F.when(edit, "manual").otherwise(F.col("our_category_source"))}))
        step.replace("product_catalogue", catalogue.unionByName(old))
    log = sorted(map(tuple, store.read("statement_imports").collect()), key=str)
    cards = store.read("card_ledger").count()
    assert jobs.nightly_run(spark, landed, tables).where(mine).first().total_payment_fees == Decimal("9.9900")
    assert store.read("bank_ledger").where(edit).first().our_category == "Mine"
    assert not store.read("product_catalogue").where("variant_id = 'gone'").first().active
    assert sorted(map(tuple, store.read("statement_imports").collect()), key=str) == log and store.read("card_ledger").count() == cards
    assert store.read("best_seller_runs").count() == 1  # both runs report on the same moment


def test_statement_files_are_loaded_once_whether_night_by_night_or_at_once(spark):
    from helpers import landed
    from tillroll.plans.ledger import card_rows, statement_imports
    day = lambda d: datetime(2025, 3, d, tzinfo=timezone.utc)
    line = lambda f, d, n, text, amount="3.00": {"file_name": f, "card": "gold", "line_no": n, "date": "01/03/2025", "description": text, "amount": amount, "loaded_at": day(d)}
    rows = [line("a", 1, 1, "x"), line("a", 1, 2, "x"), line("a", 1, 3, "y", ""), line("b", 2, 1, "x"), line("b", 2, 2, "z"), line("a", 3, 1, "new"), line("a", 3, 2, "x")]
    whole = landed(spark, "card_statement_lines", rows)
    want = {("a", 1): ("loaded", 3, 1, 2, 0), ("b", 2): ("loaded", 2, 0, 1, 1), ("a", 3): ("skipped", 2, None, None, None)}
    entries = lambda df: {(r.file_name, r.loaded_at.day): (r.status, r.total_lines, r.incomplete, r.inserted, r.repeated) for r in df.collect()}
    assert entries(statement_imports(whole)) == want
    log = ledger = None
    for night in (1, 2, 3):
        lines = whole.where(F.col("loaded_at") <= F.lit(day(night)))
        new = statement_imports(lines, log, ledger)
        log, ledger = (new if log is None else log.unionByName(new)), card_rows(lines).select("transaction_hash")
    assert entries(log) == want


def test_a_refused_tag_run_changes_no_tags_and_the_alert_reads_the_last_good_one(spark, tmp_path):
    from tillroll.plans import alerts, merchandising
    store = TableStore(spark, str(tmp_path))
    at = datetime(2025, 3, 2, tzinfo=timezone.utc)
    sales = lambda n: spark.createDataFrame([(str(i), 5, at) for i in range(n)] or [], "product_id string, quantity int, order_created_at timestamp")
    catalogue = spark.createDataFrame([("0", True, "best_seller"), ("1", True, None), ("9", True, "x, best_seller")], "product_id string, active boolean, product_tags string")

    def run(hour, n):
        cfg = RunConfig(as_of=at.replace(hour=hour))
        return cfg, sorted((r.product_id, r.action) for r in merchandising.record_tag_run(store, *merchandising.best_seller_diff(sales(n), catalogue, cfg)).collect())

    assert run(5, 2)[1] == [("0", "keep"), ("1", "add"), ("9", "remove")]
    cfg, effect = run(7, 0)
    assert effect == [] and store.read("best_seller_runs").where("refused").first().refusal_reason == "empty_set"
    found = alerts.alert_tag_changes(store.read("best_seller_changes"), store.read("best_seller_runs"), cfg).collect()
    assert sorted((r.run_at.hour, r.product_id, r.action) for r in found) == [(5, "1", "add"), (5, "9", "remove")]


def test_orders_pass_through_all_steps_once(spark, data_dir):
    cfg = RunConfig(as_of=datetime(2025, 12, 31, tzinfo=timezone.utc), full_history=True)
    built = Warehouse(spark, f"{data_dir}/sf0.001", cfg, materialize=False).orders
    plan = built._jdf.queryExecution().optimizedPlan().toString()
    # One join for each source of fees, costs and flags, and those that link its records to orders.
    assert sum("Join " in line for line in plan.splitlines()) <= 10
    assert built.count() == built.select("order_id").distinct().count() > 0


def test_large_tables_are_not_copied_to_every_task(spark):
    orders = spark.createDataFrame([("1", "#NF1", "paid")], "order_id string, order_name string, financial_status string")
    subs = spark.createDataFrame([("gelato", "a", "NF1"), ("printify", "b", "#NF1"), ("printify", "c", "NF1")], "provider string, provider_order_id string, order_reference string")
    found = fulfilment.match(orders, subs)
    assert sorted(r.provider_order_id for r in found.collect()) == ["a", "b"]
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
