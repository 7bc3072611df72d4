"""Product sales and merchandising reports built on line-level sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.config import RunConfig
from tillroll.functions import EU27, MONEY, dec, pct, ratio, round_money, whole_days
from tillroll.operators.store import TableStore

SALES_COLUMNS = [
    "line_item_id", "order_id", "brand_id", "order_created_at", "financial_status", "product_id", "variant_id",
    "product_handle", "product_title", "variant_title", "product_type", "product_created_at", "variant_active",
    "quantity", "unit_price_gbp", "line_total_gbp", "line_cogs_gbp", "line_gross_profit_gbp",
    "shipping_country_code",
]

# Garment sizes stripped from variant titles to leave the colour.
SIZES = ["XS", "S", "M", "L", "XL", "2XL", "3XL", "4XL", "5XL", "YXS", "YS", "YM", "YL", "YXL"]
_SIZE_ALT = "|".join(SIZES)


def colour_of(variant_title: Column) -> Column:
    """Colour from a 'Colour / Size' title (either order, any case)."""
    trailing = F.regexp_replace(variant_title, rf"(?i)\s*/\s*({_SIZE_ALT})\s*$", "")
    leading = F.regexp_replace(trailing, rf"(?i)^\s*({_SIZE_ALT})\s*/\s*", "")
    return F.trim(leading)


def variant_sales(lines: DataFrame, orders: DataFrame, catalogue: DataFrame) -> DataFrame:
    """One row per sold line of a kept order (status NULL or not refunded or
    voided), with its own titles, catalogue attributes and COGS allocated by line value:
    line total / order subtotal x order COGS, unless the line has its own.
    Orders grow with the shop, so they are sorted beside their lines, not copied to every task."""
    o = orders.filter(F.col("financial_status").isNull()
                      | ~F.col("financial_status").isin("refunded", "voided")).select(
        "order_id", F.col("brand_id").alias("_order_brand"), F.col("created_at").alias("order_created_at"),
        "financial_status", "subtotal_gbp", F.col("cogs_gbp").alias("_order_cogs"), "shipping_country_code",
        "utm_source")
    cat = catalogue.select("product_id", "variant_id", "brand_id", "product_handle", "product_type", "product_created_at",
                           F.col("active").alias("variant_active"))
    j = (lines.join(o.hint("merge"), "order_id")
         .join(cat, ["product_id", "variant_id", "brand_id"], "left"))
    allocated = ratio(F.col("line_total_gbp") * F.col("_order_cogs"), F.col("subtotal_gbp"), 4)
    line_cogs = F.coalesce(F.col("line_cogs_gbp"), F.when(F.col("subtotal_gbp") != 0, allocated)).cast(MONEY)
    out = j.select(
        "line_item_id", "order_id", "brand_id", "order_created_at", "financial_status", "product_id", "variant_id",
        "product_handle", "product_title", "variant_title", "product_type", "product_created_at", "variant_active",
        "quantity", "unit_price_gbp", "line_total_gbp", line_cogs.alias("line_cogs_gbp"),
        "shipping_country_code", "utm_source")
    return out.withColumn("line_gross_profit_gbp",
                          (F.col("line_total_gbp") - F.coalesce("line_cogs_gbp", F.lit(0))).cast(MONEY))


def product_sales(sales: DataFrame) -> DataFrame:
    return sales.groupBy("brand_id", "product_id").agg(
        F.max("product_handle").alias("product_handle"), F.max("product_title").alias("product_title"),
        F.max("product_type").alias("product_type"), F.max("product_created_at").alias("product_created_at"),
        F.bool_or("variant_active").alias("any_variant_active"),
        F.countDistinct("order_id").alias("orders"), F.countDistinct("variant_id").alias("variants_sold"),
        F.sum("quantity").cast("bigint").alias("units_sold"),
        round_money(F.sum("line_total_gbp"), 4).alias("revenue_gbp"),
        round_money(F.coalesce(F.sum("line_cogs_gbp"), F.lit(0)), 4).alias("cogs_gbp"),
        round_money(F.sum("line_gross_profit_gbp"), 4).alias("gross_profit_gbp"),
        F.min("order_created_at").alias("first_sold_at"), F.max("order_created_at").alias("last_sold_at"))


# --- windows relative to the run clock ------------------------------------------------

def _as_of(cfg: RunConfig) -> Column:
    return F.lit(cfg.as_of).cast("timestamp")


def within_days(ts: Column, cfg: RunConfig, days: int, until_days: int = 0) -> Column:
    """ts in [as_of - days, as_of - until_days]."""
    upper = _as_of(cfg) - F.make_interval(days=F.lit(until_days)) if until_days else _as_of(cfg)
    return (ts >= _as_of(cfg) - F.make_interval(days=F.lit(days))) & (ts < upper if until_days else ts <= upper)


def units_within(cfg: RunConfig, days: int, until_days: int = 0, ts: str = "order_created_at") -> Column:
    return F.coalesce(F.sum(F.when(within_days(F.col(ts), cfg, days, until_days), F.col("quantity"))),
                      F.lit(0)).cast("bigint")


def _brand(df: DataFrame, cfg: RunConfig) -> DataFrame:
    return df if cfg.brand is None else df.filter(F.col("brand_id") == cfg.brand)


def rank_desc(df: DataFrame, col: str, out: str) -> DataFrame:
    """SQL RANK() over ``col`` descending without gathering every row in one
    task: rank = 1 + number of rows with a greater value, from a histogram of
    distinct values (bounded by the value range, not by the row count)."""
    hist = df.groupBy(col).agg(F.count("*").alias("_n"))
    w = Window.orderBy(F.desc(col)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(col, (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int").alias(out))
    return df.join(ranks, col, "left")


def _tag_like(tags: Column, tag: str) -> Column:
    """ILIKE '%tag%' where '_' matches any one character, NULL tags never match."""
    return F.coalesce(tags.ilike(f"%{tag}%"), F.lit(False))


# --- reports --------------------------------------------------------------------------

def best_sellers(sales: DataFrame, catalogue: DataFrame, cfg: RunConfig) -> DataFrame:
    cat = _brand(catalogue, cfg)
    tagged = cat.filter(_tag_like(F.col("product_tags"), "best_seller")).groupBy("product_handle").agg(
        F.min_by("product_title", F.struct("product_created_at", "product_id", "variant_id")).alias("product_title"))
    s = _brand(sales, cfg).join(tagged.select("product_handle"), "product_handle", "left_semi")
    c = F.upper("shipping_country_code")
    in30 = within_days(F.col("order_created_at"), cfg, 30)

    def u30_where(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(in30 & cond, F.col("quantity"))), F.lit(0))

    agg = s.groupBy("product_handle").agg(
        units_within(cfg, 7).alias("u7"), units_within(cfg, 30).alias("u30"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("u_life"),
        u30_where(c == "GB").alias("_gb"), u30_where(c == "US").alias("_us"), u30_where(c.isin(EU27)).alias("_eu"),
        u30_where(c.isNotNull() & ~c.isin(["GB", "US", *EU27])).alias("_row"))
    out = tagged.join(agg, "product_handle", "left").fillna(0, ["u7", "u30", "u_life", "_gb", "_us", "_eu", "_row"])
    u7, u30 = F.col("u7"), F.col("u30")
    trend = (F.when(u7 * 300 > u30 * 84, "rising").when(u7 * 300 < u30 * 56, "falling").otherwise("steady"))
    return out.select(
        "product_handle", "product_title", "u7", "u30", "u_life",
        pct("_gb", "u30", 1).alias("uk_pct"), pct("_us", "u30", 1).alias("us_pct"),
        pct("_eu", "u30", 1).alias("eu_pct"), pct("_row", "u30", 1).alias("row_pct"), trend.alias("trend"))


def colour_units(sales: DataFrame, cfg: RunConfig, by: list[str]) -> DataFrame:
    s = sales.withColumn("colour", colour_of(F.col("variant_title")))
    return s.groupBy(*by, "colour").agg(
        units_within(cfg, 30).alias("u30"), units_within(cfg, 60).alias("u60"), units_within(cfg, 90).alias("u90"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("u_life"))


def colour_trends(sales: DataFrame, cfg: RunConfig, min_units: int = 10) -> DataFrame:
    per = colour_units(_brand(sales, cfg), cfg, [])
    totals = per.agg(*[F.sum(c).alias(f"t_{c}") for c in ["u30", "u60", "u90", "u_life"]])
    j = per.crossJoin(F.broadcast(totals)).filter(F.col("u_life") >= min_units)
    u30, u90 = F.col("u30"), F.col("u90")
    trend = F.when(u30 * 900 > u90 * 360, "rising").when(u30 * 900 < u90 * 240, "falling").otherwise("stable")
    return j.select(
        "colour", trend.alias("trend"), "u30", pct("u30", "t_u30", 1).alias("pct_30"), "u60",
        pct("u60", "t_u60", 1).alias("pct_60"), "u90", pct("u90", "t_u90", 1).alias("pct_90"),
        "u_life", pct("u_life", "t_u_life", 1).alias("pct_life"))


def product_performance(sales: DataFrame, catalogue: DataFrame, cfg: RunConfig) -> DataFrame:
    s = _brand(sales, cfg)
    units = s.groupBy("product_id").agg(
        units_within(cfg, 7).alias("u7"), units_within(cfg, 30).alias("u30"),
        units_within(cfg, 60, 30).alias("u30_prior"), units_within(cfg, 90).alias("u90"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("u_life"))
    ranked = rank_desc(rank_desc(units.filter(F.col("product_id").isNotNull()), "u30", "rank_now"),
                       "u30_prior", "rank_prior")
    cu = colour_units(s.filter(F.col("product_id").isNotNull()), cfg, ["product_id"])
    best = (cu.filter((F.col("u90") > 0) & F.col("colour").isNotNull()).groupBy("product_id")
            .agg(F.min_by("colour", F.struct((-F.col("u90")).alias("n"), F.col("colour"))).alias("best_colour")))
    cat = _brand(catalogue, cfg).filter(F.col("active"))
    one = cat.groupBy("product_id").agg(F.min_by(F.struct("product_title", "product_created_at"), F.struct(
        F.col("variant_id").try_cast("bigint"), F.col("variant_id"))).alias("c"))
    j = one.join(ranked, "product_id").join(best, "product_id", "left").filter(
        (F.col("u_life") >= 3) & (F.col("u30") > 0))
    design = F.trim(F.regexp_replace("c.product_title", r"(?i) T-Shirt$", ""))
    days_live = F.datediff(F.to_date(_as_of(cfg)), F.to_date("c.product_created_at"))
    recent = F.try_divide(dec("u7"), F.lit(7))
    overall = F.try_divide(dec("u90"), F.least(days_live, F.lit(90)).cast("decimal(10,0)"))
    u30 = F.col("u30")
    # u7 / 7 against 1.5 and 0.8 times u90 / days, in whole numbers so that exact ties hold.
    days = F.nullif(F.least(days_live, F.lit(90)), F.lit(0))
    momentum = (F.when((u30 >= 5) & (2 * days * F.col("u7") > 21 * F.col("u90")), "accelerating")
                .when((u30 >= 5) & (5 * days * F.col("u7") >= 28 * F.col("u90")), "steady")
                .when(u30 >= 5, "declining")
                .when((F.col("u30_prior") == 0) & (u30 >= 3), "new_entry").otherwise("early"))
    return j.select(
        "product_id", design.alias("design"), days_live.alias("days_live"), "u7", "u30", "u30_prior", "u90", "u_life",
        round_money(recent, 3).alias("recent_vel"), round_money(overall, 3).alias("overall_vel"),
        momentum.alias("momentum"), "rank_now", "rank_prior", "best_colour")


def regional_heroes(sales: DataFrame, cfg: RunConfig, top: int = 5, min_units: int = 3) -> DataFrame:
    s = _brand(sales, cfg).filter(within_days(F.col("order_created_at"), cfg, 90)
                                  & F.col("shipping_country_code").isNotNull())
    per = s.groupBy(F.col("shipping_country_code").alias("country"),
                    F.trim("product_title").alias("design")).agg(F.sum("quantity").alias("units"))
    totals = per.groupBy("country").agg(F.sum("units").cast("bigint").alias("total_units")).filter(
        F.col("total_units") >= min_units)
    w = Window.partitionBy("country").orderBy(F.desc("units"), F.asc_nulls_last("design"))
    ranked = per.withColumn("r", F.row_number().over(w)).filter(F.col("r") <= top).join(totals, "country")
    cols = []
    for n in range(1, top + 1):
        cols.append(F.max(F.when(F.col("r") == n, F.col("design"))).alias(f"design_{n}"))
        cols.append(F.max(F.when(F.col("r") == n, pct("units", "total_units", 1))).alias(f"share_{n}"))
    return ranked.groupBy("country", "total_units").agg(*cols)


def _first_per_handle(cat: DataFrame) -> DataFrame:
    return cat.groupBy("product_handle").agg(F.min_by(
        F.struct("product_id", "product_title", "product_tags", "product_created_at"),
        F.struct("product_created_at", "product_id", "variant_id")).alias("c")).select("product_handle", "c.*")


def culling_report(sales: DataFrame, catalogue: DataFrame, cfg: RunConfig, tag: str = "protected",
                   min_age_days: int = 200, max_units: int = 2) -> DataFrame:
    first = _first_per_handle(_brand(catalogue, cfg))
    valid = _brand(sales, cfg).filter(F.col("financial_status").isNull()
                                      | ~F.col("financial_status").isin("voided", "refunded"))
    life = valid.groupBy("product_handle").agg(
        F.sum("quantity").cast("bigint").alias("lifetime_units"),
        round_money(F.sum("line_total_gbp"), 2).alias("lifetime_revenue"),
        F.to_date(F.max("order_created_at")).alias("last_sale_date"))
    age = F.datediff(F.to_date(_as_of(cfg)), F.to_date("product_created_at"))
    j = first.join(life, "product_handle", "left").select(
        "product_handle", "product_title", age.alias("age_days"), "product_tags",
        F.coalesce("lifetime_units", F.lit(0)).cast("bigint").alias("lifetime_units"),
        F.coalesce("lifetime_revenue", F.lit(0)).cast(MONEY).alias("lifetime_revenue"), "last_sale_date")
    keep = (F.col("age_days") > min_age_days) & (F.col("lifetime_units") <= max_units) & (
        F.col("product_tags").isNull() | ~F.lower("product_tags").contains(tag.lower()))
    return j.filter(keep).drop("product_tags")


def expired_discovery(catalogue: DataFrame, cfg: RunConfig, days: int = 45) -> DataFrame:
    age = F.datediff(F.to_date(_as_of(cfg)), F.to_date("product_created_at"))
    rows = _brand(catalogue, cfg).filter(_tag_like(F.col("product_tags"), "ad_discovery")).filter(age > days)
    first = rows.groupBy("product_handle").agg(F.min_by(
        F.struct("product_id", "product_title", "product_tags", "product_created_at"),
        F.struct("product_created_at", "product_id")).alias("c")).select("product_handle", "c.*")
    return first.select("product_handle", "product_id", "product_title", "product_tags",
                        F.datediff(F.to_date(_as_of(cfg)), F.to_date("product_created_at")).alias("age_days"))


def best_seller_diff(sales: DataFrame, catalogue: DataFrame, cfg: RunConfig, max_size: int = 250,
                     max_removals: int = 30) -> tuple[DataFrame, DataFrame]:
    """Add / remove / keep sets for the best-seller tag and the run summary.

    Qualifying: active products with lifetime units >= 3 and units in the last
    30 days > 0.  The run is refused (no tag changes) when the qualifying set
    is empty, larger than ``max_size``, or would remove more than ``max_removals``.
    """
    cat = catalogue
    products = cat.groupBy("product_id").agg(
        F.bool_or("active").alias("active"),
        F.bool_or(_tag_like(F.col("product_tags"), "best_seller")).alias("tagged"))
    units = sales.filter(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        units_within(cfg, 30).alias("u30"), F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("u_life"))
    j = products.join(units, "product_id", "left").fillna(0, ["u30", "u_life"])
    qualifying = F.coalesce(F.col("active"), F.lit(False)) & (F.col("u_life") >= 3) & (F.col("u30") > 0)
    tagged = F.coalesce(F.col("tagged"), F.lit(False))
    action = (F.when(qualifying & ~tagged, "add").when(~qualifying & tagged, "remove")
              .when(qualifying & tagged, "keep"))
    diff = j.select("product_id", action.alias("action"), "u30", "u_life").filter(F.col("action").isNotNull())
    summary = diff.agg(
        F.count_if(F.col("action") != "remove").alias("qualifying"),
        F.count_if(F.col("action") == "add").alias("adds"),
        F.count_if(F.col("action") == "remove").alias("removals"),
        F.count_if(F.col("action") == "keep").alias("keeps"))
    reason = (F.when(F.col("qualifying") == 0, "empty_set").when(F.col("qualifying") > max_size, "oversized_set")
              .when(F.col("removals") > max_removals, "too_many_removals"))
    summary = summary.select(F.lit(cfg.as_of).cast("timestamp").alias("run_at"), "*",
                             reason.isNotNull().alias("refused"), reason.alias("refusal_reason"))
    return diff, summary


def tag_changes(diff: DataFrame, summary: DataFrame) -> DataFrame:
    """Tag edits to apply: none when the run was refused."""
    ok = summary.filter(~F.col("refused")).select("run_at")
    return diff.filter(F.col("action").isin("add", "remove")).crossJoin(ok)


def record_tag_run(store: TableStore, diff: DataFrame, summary: DataFrame) -> DataFrame:
    """Adds a run to the logs ``best_seller_runs`` and ``best_seller_changes``, once for each moment, and returns its effect: a refused
    run changes no tags, so only the products that keep theirs are left."""
    with store.step() as step:
        runs = summary if not store.exists("best_seller_runs") else summary.join(store.read("best_seller_runs"), "run_at", "left_anti")
        changes = tag_changes(diff, summary).join(runs.select("run_at"), "run_at", "left_semi")
        step.append("best_seller_changes", changes)
        step.append("best_seller_runs", runs)
    refused = summary.where("refused").select(F.lit("keep").alias("_only"))
    return diff.join(refused, F.lit(True), "left").where("_only IS NULL OR action = _only").drop("_only")


# --- new designs ------------------------------------------------------------------

def catalogue_testing(sales: DataFrame, catalogue: DataFrame, ad_products: DataFrame, cfg: RunConfig,
                      days: int = 45) -> DataFrame:
    new = catalogue.filter(within_days(F.col("product_created_at"), cfg, days)).groupBy("brand_id", "product_id").agg(
        F.max("product_handle").alias("product_handle"), F.max("product_title").alias("product_title"),
        F.min("product_created_at").alias("_created"), F.bool_or("active").alias("active"))
    ads = ad_products.filter(F.col("resolution") == "meta_catalog").groupBy(
        "brand_id", F.col("shopify_product_id").alias("product_id")).agg(
        F.sum("spend_gbp").alias("spend"), F.sum("impressions").alias("impr"), F.sum("clicks").alias("clicks"),
        F.sum("meta_reported_purchases").alias("purch"), F.sum("meta_reported_revenue").alias("mrev"))
    sold = sales.groupBy("brand_id", "product_id").agg(
        F.sum("quantity").alias("units"), F.sum("line_total_gbp").alias("rev"),
        F.sum(F.coalesce("line_cogs_gbp", F.lit(0))).alias("cogs"))
    j = new.join(ads, ["brand_id", "product_id"], "left").join(sold, ["brand_id", "product_id"], "left")
    z = F.lit(0)
    spend, rev, cogs = F.coalesce("spend", z), F.coalesce("rev", z), F.coalesce("cogs", z)
    return j.select(
        "brand_id", "product_id", "product_handle", "product_title", F.to_date("_created").alias("created_date"),
        whole_days(_as_of(cfg), F.col("_created")).alias("days_since_created"), "active",
        round_money(spend, 2).alias("catalogue_spend"), F.coalesce("impr", z).cast("bigint").alias("catalogue_impressions"),
        F.coalesce("clicks", z).cast("bigint").alias("catalogue_clicks"),
        ratio(spend, F.col("clicks"), 3).alias("catalogue_cpc"),
        ratio(spend, F.col("impr"), 3, factor=1000).alias("catalogue_cpm"),
        F.coalesce("purch", z).cast("bigint").alias("meta_reported_purchases"),
        round_money(F.coalesce("mrev", z), 2).alias("meta_reported_revenue"),
        F.coalesce("units", z).cast("bigint").alias("shopify_units"), round_money(rev, 2).alias("shopify_revenue"),
        round_money(cogs, 2).alias("shopify_cogs"), ratio(rev, spend, 2).alias("shopify_roas_vs_catalogue"),
        round_money(rev - cogs - spend, 2).alias("gross_contribution"))


def new_design_testing(sales: DataFrame, catalogue: DataFrame, ad_products: DataFrame, ga4_products: DataFrame,
                       cfg: RunConfig, days: int = 45) -> DataFrame:
    """Per new design (active, created within ``days``): spend, ad-attributed
    against organic orders, daily rates, traffic signals and a spend class."""
    cat = _brand(catalogue, cfg).filter(F.col("active") & within_days(F.col("product_created_at"), cfg, days))
    designs = cat.groupBy("product_id").agg(F.min_by(
        F.struct("product_handle", "product_title", "product_created_at"), F.col("variant_id")).alias("c")).select(
        "product_id", "c.*")
    since = F.col("date") >= F.to_date(_as_of(cfg) - F.make_interval(days=F.lit(days)))
    ads = _brand(ad_products, cfg).filter(since).groupBy(F.col("shopify_product_id").alias("product_id")).agg(
        F.sum("spend_gbp").alias("spend"), F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"))
    s = _brand(sales, cfg).filter(within_days(F.col("order_created_at"), cfg, days)
                                  & within_days(F.col("product_created_at"), cfg, days))
    fb = F.coalesce(F.col("utm_source").ilike("%facebook%"), F.lit(False))
    sold = s.groupBy("product_id").agg(
        F.countDistinct("order_id").alias("orders"), F.sum("quantity").alias("units"),
        F.sum("line_total_gbp").alias("revenue"), F.sum("line_cogs_gbp").alias("cogs"),
        F.sum("line_gross_profit_gbp").alias("profit"),
        F.countDistinct(F.when(fb, F.col("order_id"))).alias("meta_orders"),
        F.countDistinct(F.when(~fb, F.col("order_id"))).alias("organic_orders"))
    ga = ga4_products.filter(F.col("date") >= F.to_date(_as_of(cfg) - F.make_interval(days=F.lit(days)))).groupBy(
        F.col("shopify_product_id").alias("product_id")).agg(
        F.sum("items_viewed").alias("views"), F.sum("items_added_to_cart").alias("atc"),
        F.sum("items_purchased").alias("purchases"), F.countDistinct("date").alias("ga_days"))
    j = designs.join(ads, "product_id", "left").join(sold, "product_id", "left").join(ga, "product_id", "left")
    z = F.lit(0)
    spend = F.coalesce("spend", z)
    days_live = F.datediff(F.to_date(_as_of(cfg)), F.to_date("product_created_at"))
    profit = F.coalesce("profit", z)
    net = round_money(profit - spend, 2)

    def per_day(c: Column) -> Column:
        return ratio(c, F.when(days_live != 0, days_live), 2)

    return j.select(
        "product_id", "product_handle", "product_title", F.to_date("product_created_at").alias("created_date"),
        days_live.alias("days_live"), round_money(spend, 2).alias("catalogue_spend"),
        F.coalesce("impressions", z).cast("bigint").alias("impressions"),
        F.coalesce("clicks", z).cast("bigint").alias("clicks"),
        ratio(F.col("spend"), F.col("clicks"), 3).alias("cpc"),
        ratio(F.col("spend"), F.col("impressions"), 3, factor=1000).alias("cpm"),
        F.coalesce("orders", z).cast("bigint").alias("shopify_orders"), F.coalesce("units", z).cast("bigint").alias("units"),
        round_money(F.coalesce("revenue", z), 2).alias("revenue"), round_money(F.coalesce("cogs", z), 2).alias("cogs"),
        round_money(profit, 2).alias("gross_profit"),
        F.coalesce("meta_orders", z).cast("bigint").alias("meta_attributed_orders"),
        F.coalesce("organic_orders", z).cast("bigint").alias("organic_orders"),
        F.when(spend > 0, ratio(F.coalesce("revenue", z), spend, 2)).alias("shopify_roas"),
        net.alias("net_contribution"), per_day(spend).alias("spend_per_day"),
        per_day(F.coalesce("revenue", z)).alias("revenue_per_day"), per_day(profit).alias("profit_per_day"),
        F.coalesce("views", z).cast("bigint").alias("ga4_views"), F.coalesce("atc", z).cast("bigint").alias("ga4_atc"),
        F.coalesce("purchases", z).cast("bigint").alias("ga4_purchases"),
        pct("atc", "views", 1).alias("atc_rate_pct"), F.coalesce("ga_days", z).cast("bigint").alias("ga4_days_coverage"),
        F.when(spend == 0, "no_meta_spend").when(spend < 5, "insufficient_data").otherwise("testable")
        .alias("spend_status"),
        F.when(F.coalesce("ga_days", z) < 10, "limited_ga4").otherwise("ok").alias("ga4_status"))
