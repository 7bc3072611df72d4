"""Action lists over new designs: test, promote, organic winners and watch flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.config import RunConfig
from tillroll.functions import pct
from tillroll.plans.merchandising import colour_of, within_days


def top_colours(ad_products: DataFrame, catalogue: DataFrame, cfg: RunConfig, days: int = 45) -> DataFrame:
    """Per product handle, the colour with most ad impressions, and the second
    when its share is at least 15 %, as 'colour (share%)' text."""
    cat = catalogue.filter(within_days(F.col("product_created_at"), cfg, days)).select(
        F.col("variant_id").alias("shopify_variant_id"), "brand_id", "product_handle", "variant_title")
    ads = ad_products.filter(F.col("date") >= F.to_date(F.lit(cfg.as_of).cast("timestamp")
                                                        - F.make_interval(days=F.lit(days))))
    per = ads.join(cat, ["shopify_variant_id", "brand_id"]).groupBy(
        "product_handle", colour_of(F.col("variant_title")).alias("colour")).agg(F.sum("impressions").alias("impr"))
    w = Window.partitionBy("product_handle")
    ranked = per.withColumn("share", pct("impr", F.sum("impr").over(w), 0)).withColumn(
        "r", F.row_number().over(w.orderBy(F.desc("impr"), "colour")))

    def label() -> Column:
        return F.concat(F.col("colour"), F.lit(" ("), F.col("share").cast("int").cast("string"), F.lit("%)"))

    shown = ranked.filter((F.col("r") == 1) | ((F.col("r") == 2) & (F.col("share") >= 15)))
    return shown.groupBy("product_handle").agg(
        F.concat_ws(", ", F.array_sort(F.collect_list(F.struct("r", label().alias("t")))).getField("t"))
        .alias("top_colours"))


def testable(designs: DataFrame, ad_products: DataFrame, catalogue: DataFrame, cfg: RunConfig) -> DataFrame:
    """Designs with spend of at least 5: Test, Watch, Watch ATC or Cut."""
    d = designs.filter(F.col("spend_status") == "testable")
    net, atc = F.col("net_contribution"), F.coalesce("atc_rate_pct", F.lit(0))
    action = (F.when(net > 0, "Test").when((net > -15) & (F.col("shopify_orders") > 0) & (atc > 2), "Watch")
              .when((net > -15) & (atc > 15), "Watch ATC").otherwise("Cut"))
    out = d.join(top_colours(ad_products, catalogue, cfg), "product_handle", "left")
    return out.select("product_handle", "product_title", "days_live", "catalogue_spend", "shopify_orders", "revenue",
                      "net_contribution", "shopify_roas", "atc_rate_pct", "top_colours", action.alias("action")
                      ).orderBy(F.desc("net_contribution"), "product_handle")


def hidden(designs: DataFrame, ad_products: DataFrame, catalogue: DataFrame, cfg: RunConfig) -> DataFrame:
    """Designs with too little spend to judge, but some, that show orders or carts."""
    d = designs.filter((F.col("spend_status") == "insufficient_data") & ((F.col("shopify_orders") > 0) | (F.col("ga4_atc") > 0)))
    action = (F.when((F.col("net_contribution") > 0) & (F.col("shopify_orders") > 0), "Promote Now")
              .when(F.col("shopify_orders") > 0, "Promote")
              .when(F.coalesce("atc_rate_pct", F.lit(0)) > 15, "Watch ATC").otherwise("Too Early"))
    out = d.join(top_colours(ad_products, catalogue, cfg), "product_handle", "left")
    return out.select("product_handle", "product_title", "days_live", "catalogue_spend", "shopify_orders", "revenue",
                      "gross_profit", "ga4_views", "ga4_atc", "atc_rate_pct", "top_colours", action.alias("action")
                      ).orderBy(F.desc("shopify_orders"), F.desc("gross_profit"), "product_handle")


def organic(designs: DataFrame) -> DataFrame:
    """Designs selling with no ad spend, by profit."""
    return designs.filter((F.col("spend_status") == "no_meta_spend") & (F.col("shopify_orders") > 0)).select(
        "product_handle", "product_title", "days_live", "shopify_orders", "units", "revenue", "gross_profit",
        "organic_orders", "ga4_views", "atc_rate_pct").orderBy(F.desc("gross_profit"), "product_handle")


def watch(designs: DataFrame) -> DataFrame:
    """Views without carts, carts without orders (split at 14 days) and spend
    without orders, in that order of precedence."""
    atc = F.coalesce("atc_rate_pct", F.lit(0))
    no_orders = F.col("shopify_orders") == 0
    flag = (F.when((F.col("ga4_views") > 50) & (atc < 2), "curiosity_trap")
            .when((atc > 20) & no_orders & (F.col("days_live") > 14), "iterate")
            .when((atc > 20) & no_orders & (F.col("days_live") <= 14), "too_early")
            .when((F.col("spend_per_day") > 0.5) & no_orders, "burning_budget"))
    order = (F.when(flag == "curiosity_trap", 1).when(flag == "iterate", 2).when(flag == "burning_budget", 3)
             .otherwise(4))
    flagged = designs.withColumn("flag", flag).filter(F.col("flag").isNotNull())
    return flagged.select("product_handle", "product_title", "days_live", "catalogue_spend", "spend_per_day",
                          "shopify_orders", "ga4_views", "ga4_atc", "atc_rate_pct", "flag",
                          F.when(F.col("ga4_atc") > 0, F.round(F.col("catalogue_spend") / F.col("ga4_atc"), 2))
                          .alias("cost_per_atc"), order.alias("flag_order")).orderBy("flag_order", "product_handle")
