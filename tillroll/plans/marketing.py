"""Ads, web analytics, search console, email and page-speed feeds, and the
funnel and sessions views built on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.config import RunConfig
from tillroll.functions import MONEY, first_of, id_text, local_month, money, newest, pct, ratio
from tillroll.operators.merge import sync_snapshot, sync_snapshot_within

# --- ads --------------------------------------------------------------------------


def _count(arr: Column, action_type: str) -> Column:
    hit = first_of(F.filter(arr, lambda a: a["action_type"] == action_type))
    return F.coalesce(hit["value"].try_cast("bigint"), F.lit(0)).cast("bigint")


def _value(arr: Column, action_type: str) -> Column:
    hit = first_of(F.filter(arr, lambda a: a["action_type"] == action_type))
    return F.coalesce(money(hit["value"]), F.lit(0)).cast(MONEY)


def _num(c: str, typ: str) -> Column:
    return F.coalesce(F.col(c).try_cast(typ), F.lit(0)).cast(typ)


def _refetch_order() -> list[Column]:
    """Newest fetch wins; rows fetched together: greatest spend, impressions, clicks."""
    return [F.col("fetched_at"), _num("spend", MONEY), _num("impressions", "bigint"), _num("clicks", "bigint")]


def ad_insights(raw: DataFrame) -> DataFrame:
    """Ad-level daily rows; refetched days replace older numbers."""
    rows = raw.filter(F.col("level") == "ad").withColumn("date", F.try_to_date(F.col("date_start"), "yyyy-MM-dd"))
    latest = newest(rows, ["date", "brand_id", "ad_id"], _refetch_order())
    omni = _count(F.col("actions"), "omni_landing_page_view")
    return latest.select(
        "date", "brand_id", F.lit("meta").alias("platform"), id_text("ad_id").alias("ad_id"),
        id_text("campaign_id").alias("campaign_id"), "campaign_name", "ad_name",
        _num("spend", MONEY).alias("spend_gbp"), _num("impressions", "bigint").alias("impressions"),
        _num("clicks", "bigint").alias("clicks"), _num("reach", "bigint").alias("reach"),
        F.when(omni == 0, _count(F.col("actions"), "landing_page_view")).otherwise(omni).alias("landing_page_views"),
        _count(F.col("actions"), "omni_add_to_cart").alias("add_to_cart_count"),
        _count(F.col("actions"), "initiate_checkout").alias("initiate_checkout_count"),
        _count(F.col("actions"), "omni_purchase").alias("meta_reported_purchases"),
        _value(F.col("action_values"), "omni_purchase").alias("meta_reported_revenue"),
        F.coalesce(first_of("video_3s_views")["value"].try_cast("bigint"), F.lit(0)).alias("video_plays"),
        F.coalesce(first_of("video_thruplay")["value"].try_cast("bigint"), F.lit(0)).alias("video_thruplays"))


def ad_daily_metrics(ads: DataFrame) -> DataFrame:
    return ads.select(
        "date", "brand_id", "ad_id", ratio("spend_gbp", "clicks", 4).alias("cpc"),
        ratio("spend_gbp", "impressions", 4, factor=1000).alias("cpm"), ratio("clicks", "impressions", 4).alias("ctr"),
        ratio("video_plays", "impressions", 4).alias("thumb_stop_ratio"),
        ratio("video_thruplays", "impressions", 4).alias("hook_rate"),
        ratio("meta_reported_revenue", "spend_gbp", 4).alias("meta_reported_roas"))


def ad_products(raw: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Product-breakdown rows with the ad's product key resolved to the catalogue.

    The key is '"variant_id, title"'; the part before the first comma is
    looked up as a catalogue variant id (an equi-join, broadcast by adaptive
    execution when the catalogue is small enough)."""
    rows = (raw.filter(F.col("level") == "product")
            .withColumn("date", F.try_to_date(F.col("date_start"), "yyyy-MM-dd"))
            .withColumn("meta_product_id", F.coalesce("product_id", F.lit(""))))
    latest = newest(rows, ["date", "brand_id", "ad_id", "meta_product_id"], _refetch_order())
    parts = F.split(F.col("meta_product_id"), ",", 2)
    parsed = latest.select(
        "date", "brand_id", id_text("ad_id").alias("ad_id"), "meta_product_id",
        F.trim(parts.getItem(0)).alias("_variant"),
        F.when(F.size(parts) > 1, F.trim(parts.getItem(1))).alias("_title"),
        _num("spend", MONEY).alias("spend_gbp"), _num("impressions", "bigint").alias("impressions"),
        _num("clicks", "bigint").alias("clicks"),
        _count(F.col("actions"), "omni_purchase").alias("meta_reported_purchases"),
        _value(F.col("action_values"), "omni_purchase").alias("meta_reported_revenue"))
    variants = catalogue.groupBy(F.col("variant_id").alias("_variant")).agg(
        F.min_by(F.struct("product_id", "product_title"), F.struct("brand_id", "product_id")).alias("c"))
    j = parsed.join(variants, "_variant", "left")
    hit = F.col("c").isNotNull()
    return j.select(
        "date", "brand_id", "ad_id", "meta_product_id",
        F.when(hit, F.col("c.product_id")).alias("shopify_product_id"),
        F.when(hit, F.col("_variant")).alias("shopify_variant_id"),
        F.when(hit, F.col("c.product_title")).otherwise(F.col("_title")).alias("product_title"),
        F.when(hit, "meta_catalog").otherwise("unresolved").alias("resolution"),
        "spend_gbp", "impressions", "clicks", "meta_reported_purchases", "meta_reported_revenue")


def ad_destinations(raw: DataFrame) -> DataFrame:
    latest = newest(raw, ["ad_id"], ["fetched_at"], ["link_url", "product_set_id"])
    url = F.col("link_url")
    path = F.lower(F.try_parse_url(url, F.lit("PATH")))
    kind = (F.when(F.col("product_set_id").isNotNull(), "dynamic")
            .when(url.isNull() | (url == ""), F.lit(None))
            .when(path.isNull(), "other")
            .when(path.contains("/products/"), "product").when(path.contains("/collections/"), "collection")
            .when(path.isin("", "/"), "homepage").otherwise("other"))
    return latest.select(id_text("ad_id").alias("ad_id"), url.alias("destination_url"), kind.alias("destination_type"))


# --- web analytics -----------------------------------------------------------------

def _dim(name: str) -> Column:
    return first_of(F.filter(F.col("dimensions"), lambda d: d["name"] == name))["value"]


def _metric(name: str, typ: str) -> Column:
    v = first_of(F.filter(F.col("metrics"), lambda d: d["name"] == name))["value"]
    return F.coalesce(v.try_cast(typ), F.lit(0)).cast(typ)


def _not_set(c: Column) -> Column:
    return F.when(c.isNull() | (F.trim(c) == ""), F.lit("(not set)")).otherwise(c)


def latest_reports(raw: DataFrame, reports: list[str]) -> DataFrame:
    """Per report and dimension set, the row with the greatest fetched_at."""
    rows = raw.filter(F.col("report").isin(reports))
    return newest(rows, ["report", "property_id", "dimensions"], ["fetched_at", "metrics"])


def channels(raw: DataFrame) -> DataFrame:
    """Volume and conversion channel reports merged on five dimensions."""
    rows = latest_reports(raw, ["channels_volume", "channels_conversion"])
    vol = F.col("report") == "channels_volume"

    def m(name: str, when_vol: bool) -> Column:
        return F.when(vol if when_vol else ~vol, _metric(name, "bigint")).otherwise(F.lit(0)).cast("bigint")

    keyed = rows.select(
        F.try_to_date(_dim("date"), "yyyyMMdd").alias("date"), "property_id",
        _not_set(_dim("sessionDefaultChannelGroup")).alias("channel_group"),
        _not_set(_dim("sessionSource")).alias("source"), _not_set(_dim("sessionMedium")).alias("medium"),
        _not_set(_dim("sessionCampaignName")).alias("campaign"),
        m("sessions", True).alias("sessions"), m("engagedSessions", True).alias("engaged_sessions"),
        m("newUsers", True).alias("new_users"), m("addToCarts", False).alias("add_to_carts"),
        m("checkouts", False).alias("checkouts"), m("ecommercePurchases", False).alias("ecommerce_purchases"),
        F.when(~vol, _metric("purchaseRevenue", MONEY)).otherwise(F.lit(0)).cast(MONEY).alias("total_revenue"))
    metrics = ["sessions", "engaged_sessions", "new_users", "add_to_carts", "checkouts", "ecommerce_purchases"]
    return keyed.groupBy("date", "property_id", "channel_group", "source", "medium", "campaign").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in metrics], F.sum("total_revenue").cast(MONEY).alias("total_revenue"))


def products(raw: DataFrame) -> DataFrame:
    rows = latest_reports(raw, ["products"])
    item = _dim("itemId")
    pattern = r"^shopify_[^_]+_(\d+)_(\d+)$"
    ok = F.coalesce(item.rlike(pattern), F.lit(False))
    keyed = rows.select(
        F.try_to_date(_dim("date"), "yyyyMMdd").alias("date"), "property_id", item.alias("item_id"),
        _not_set(_dim("sessionDefaultChannelGroup")).alias("channel_group"),
        F.when(ok, F.regexp_extract(item, pattern, 1)).alias("shopify_product_id"),
        F.when(ok, F.regexp_extract(item, pattern, 2)).alias("shopify_variant_id"),
        _metric("itemsViewed", "bigint").alias("items_viewed"),
        _metric("itemsAddedToCart", "bigint").alias("items_added_to_cart"),
        _metric("itemsPurchased", "bigint").alias("items_purchased"), _metric("itemRevenue", MONEY).alias("item_revenue"))
    return keyed.groupBy("date", "property_id", "item_id", "channel_group").agg(
        F.first("shopify_product_id").alias("shopify_product_id"), F.first("shopify_variant_id").alias("shopify_variant_id"),
        *[F.sum(c).cast("bigint").alias(c) for c in ["items_viewed", "items_added_to_cart", "items_purchased"]],
        F.sum("item_revenue").cast(MONEY).alias("item_revenue"))


def pages(raw: DataFrame) -> DataFrame:
    rows = latest_reports(raw, ["pages", "landing_pages"])
    date = F.try_to_date(_dim("date"), "yyyyMMdd")
    page = rows.filter(F.col("report") == "pages").select(
        date.alias("date"), "property_id", F.substring(_dim("pagePath"), 1, 1024).alias("page_path"),
        _metric("screenPageViews", "bigint").alias("views"), _metric("activeUsers", "bigint").alias("users"),
        _metric("averageSessionDuration", "double").alias("dur"), _metric("bounceRate", "double").alias("bounce"))
    page = page.groupBy("date", "property_id", "page_path").agg(
        F.sum("views").cast("bigint").alias("page_views"), F.sum("users").cast("bigint").alias("active_users"),
        F.try_divide(F.sum(F.col("dur") * F.col("views")), F.sum("views")).alias("_wdur"),
        F.try_divide(F.sum(F.col("bounce") * F.col("views")), F.sum("views")).alias("_wbounce"),
        F.avg("dur").alias("_dur"), F.avg("bounce").alias("_bounce"))
    landing = rows.filter(F.col("report") == "landing_pages").select(
        date.alias("date"), "property_id", F.substring(_dim("landingPage"), 1, 1024).alias("page_path"),
        _metric("sessions", "bigint").alias("s")).groupBy("date", "property_id", "page_path").agg(
        F.sum("s").alias("entrances"))
    j = page.join(landing, ["date", "property_id", "page_path"], "left")
    return j.select("date", "property_id", "page_path", "page_views", "active_users",
                    F.coalesce("_wdur", "_dur").alias("avg_session_duration"),
                    F.coalesce("_wbounce", "_bounce").alias("bounce_rate"),
                    F.coalesce("entrances", F.lit(0)).cast("bigint").alias("entrances"))


def search_console(raw: DataFrame) -> DataFrame:
    rows = latest_reports(raw, ["search_pages", "search_queries"])
    dim = F.when(F.col("report") == "search_pages", _dim("page")).otherwise(_dim("query"))
    keyed = rows.select(
        "report", F.try_to_date(_dim("date"), "yyyy-MM-dd").alias("date"), "property_id", dim.alias("dimension"),
        _metric("clicks", "bigint").alias("clicks"), _metric("impressions", "bigint").alias("impressions"),
        _metric("ctr", "double").alias("ctr"), _metric("position", "double").alias("position"))
    return keyed.groupBy("report", "date", "property_id", "dimension").agg(
        F.sum("clicks").cast("bigint").alias("clicks"), F.sum("impressions").cast("bigint").alias("impressions"),
        F.max("ctr").alias("ctr"), F.max("position").alias("position"))


def page_path(url: Column) -> Column:
    """What follows the host, without query and fragment; '/' when nothing does."""
    path = F.regexp_replace(F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*", ""), r"(?s)[?#].*$", "")
    return F.when(path == "", F.lit("/")).otherwise(path)


def search_landing_pages(search: DataFrame, visits: DataFrame, sales: DataFrame, cfg: RunConfig) -> DataFrame:
    """Monthly search results of each page beside its visits and the sales of the product it shows.

    Search results, those of the month before and visits are stacked and summed once by page and month.
    """
    key = ["property_id", "month", "page_path"]
    found = search.where("report = 'search_pages'").groupBy("property_id", F.trunc("date", "month").alias("month"), page_path(F.col("dimension")).alias("page_path")).agg(
        F.sum("clicks").alias("clicks"), F.sum("impressions").alias("impressions"), F.sum(F.col("position") * F.col("impressions")).alias("_weighted"))
    before = found.select("property_id", F.add_months("month", 1).alias("month"), "page_path", F.col("clicks").alias("clicks_before"))
    visited = visits.select("property_id", F.trunc("date", "month").alias("month"), page_path(F.col("page_path")).alias("page_path"), "entrances", "page_views")
    counts = ["clicks", "impressions", "clicks_before", "entrances", "page_views"]
    rows = found.withColumn("_found", F.lit(True)).unionByName(before, allowMissingColumns=True).unionByName(visited, allowMissingColumns=True).groupBy(*key).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in counts], F.sum("_weighted").alias("_weighted"), F.bool_or("_found").alias("_found")).where("_found")
    brand = F.when(F.startswith("property_id", F.lit("prop-")), F.substring("property_id", 6, 1 << 30))
    handle = F.when(F.contains("page_path", F.lit("/products/")), F.substring_index("page_path", "/products/", -1))
    sold = sales.where("product_handle IS NOT NULL").groupBy(
        F.col("brand_id").alias("_brand"), local_month("order_created_at", cfg.local_tz).alias("month"), F.col("product_handle").alias("_handle")).agg(
        F.sum("quantity").alias("units"), F.sum("line_total_gbp").alias("revenue"))
    return rows.withColumns({"_brand": brand, "_handle": handle}).join(sold, ["_brand", "month", "_handle"], "left").select(
        *key, "clicks", "impressions", pct("clicks", "impressions").alias("ctr_pct"), F.try_divide("_weighted", "impressions").alias("avg_position"), "clicks_before", "entrances",
        "page_views", F.coalesce("units", F.lit(0)).cast("bigint").alias("units"), F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"))


def funnel_daily(ch: DataFrame) -> DataFrame:
    agg = ch.groupBy("date", "property_id", "channel_group").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in
          ["sessions", "engaged_sessions", "add_to_carts", "checkouts", "ecommerce_purchases"]],
        F.sum("total_revenue").cast(MONEY).alias("total_revenue"))
    return agg.select(
        "*", pct("engaged_sessions", "sessions", 2).alias("engagement_rate_pct"),
        pct("add_to_carts", "sessions", 2).alias("atc_rate_pct"),
        pct("checkouts", "add_to_carts", 2).alias("atc_to_checkout_rate_pct"),
        pct("ecommerce_purchases", "checkouts", 2).alias("checkout_to_purchase_rate_pct"),
        pct("ecommerce_purchases", "sessions", 2).alias("overall_conv_rate_pct"),
        ratio("total_revenue", "ecommerce_purchases", 4).alias("aov_gbp"))


def sessions_daily(history: DataFrame | None, ch: DataFrame) -> DataFrame:
    """History rows first, then live rollups strictly after the property's
    last history date (1900-01-01 when it has none)."""
    live = ch.groupBy("date", "property_id").agg(
        F.sum("sessions").cast("bigint").alias("sessions"), F.sum("engaged_sessions").cast("bigint").alias("engaged_sessions"),
        F.sum("new_users").cast("bigint").alias("new_users"))
    if history is None:
        return live.filter(F.col("date") > F.lit("1900-01-01").cast("date")).select(
            "date", "property_id", "sessions", "engaged_sessions", "new_users", F.lit("live").alias("source"))
    cutoff = history.groupBy("property_id").agg(F.max("date").alias("_cutoff"))
    after = live.join(cutoff, "property_id", "left").filter(
        F.col("date") > F.coalesce("_cutoff", F.lit("1900-01-01").cast("date"))).drop("_cutoff")
    hist = history.withColumn("source", F.lit("history"))
    return hist.unionByName(after.withColumn("source", F.lit("live")), allowMissingColumns=True).select(
        "date", "property_id", F.col("sessions").cast("bigint"), F.col("engaged_sessions").cast("bigint"),
        F.col("new_users").cast("bigint"), "source")


# --- email ----------------------------------------------------------------------------

def email(raw: DataFrame) -> DataFrame:
    rows = raw.withColumn("object_key", F.when(F.col("record_kind") == "flow",
                                               F.concat_ws(":", "object_id", "message_id")).otherwise(F.col("object_id")))
    rows = rows.withColumn("date", F.try_to_date(F.col("date"), "yyyy-MM-dd"))
    latest = newest(rows, ["date", "brand_id", "record_kind", "object_key"],
                    [F.coalesce("delivered", F.lit(-1)), F.coalesce("form_views", F.lit(-1)), "unique_opens",
                     "unique_clicks", "conversions", "conversion_value", "form_submits", "name", "status", "send_time"])

    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    name = F.when(F.col("name").isNull() | (F.trim("name") == ""), F.col("object_key")).otherwise(F.col("name"))
    return latest.select(
        "date", "brand_id", "record_kind", "object_key", name.alias("name"),
        F.when(F.col("record_kind") == "campaign", F.col("status")).alias("campaign_status"),
        z("delivered").alias("emails_delivered"), z("unique_opens").alias("unique_opens"),
        z("unique_clicks").alias("unique_clicks"), z("conversions").alias("conversions"),
        F.coalesce(money("conversion_value"), F.lit(0)).cast(MONEY).alias("revenue_attributed"),
        z("form_views").alias("form_views"), z("form_submits").alias("form_submits"), "send_time")


def email_rates(rows: DataFrame) -> DataFrame:
    return rows.select(
        "date", "brand_id", "record_kind", "object_key", ratio("unique_opens", "emails_delivered", 4).alias("open_rate"),
        ratio("unique_clicks", "emails_delivered", 4).alias("click_rate"),
        ratio("conversions", "emails_delivered", 4).alias("conversion_rate"),
        ratio("form_submits", "form_views", 4).alias("submit_rate"))


def scheduled_snapshot(raw: DataFrame, brand: str | None) -> DataFrame:
    """Campaigns whose newest row (greatest date, then send_time) is Scheduled."""
    rows = raw.filter(F.col("record_kind") == "campaign")
    if brand is not None:
        rows = rows.filter(F.col("brand_id") == brand)
    rows = rows.withColumn("_d", F.try_to_date(F.col("date"), "yyyy-MM-dd"))
    latest = newest(rows, ["object_id", "brand_id"], ["_d", "send_time", "status", "name"])
    return latest.filter(F.col("status") == "Scheduled").select(
        F.col("object_id").alias("campaign_id"), "brand_id", F.coalesce("name", "object_id").alias("name"),
        F.lower("status").alias("status"), F.col("send_time").alias("scheduled_at"))


def sync_scheduled(current: DataFrame, snapshot: DataFrame, brand: str | None = None,
                   landed: DataFrame | None = None) -> DataFrame:
    """Stored scheduled campaigns made equal to the snapshot: for one brand, or for every brand with
    ``landed`` campaign rows (default: every brand the snapshot holds)."""
    keys = ["campaign_id", "brand_id"]
    if brand is not None:
        return sync_snapshot(current, snapshot.filter(F.col("brand_id") == brand), keys, F.col("brand_id") == brand)
    campaigns = None if landed is None else landed.filter(F.col("record_kind") == "campaign")
    return sync_snapshot_within(current, snapshot, keys, ["brand_id"], campaigns)


# --- page speed ----------------------------------------------------------------------

AUDITS = {
    "fcp_ms": "first-contentful-paint", "lcp_ms": "largest-contentful-paint", "tbt_ms": "total-blocking-time",
    "cls": "cumulative-layout-shift", "speed_index_ms": "speed-index", "tti_ms": "interactive",
    "ttfb_ms": "server-response-time",
}
SCORES = {"score_performance": "performance", "score_seo": "seo", "score_accessibility": "accessibility",
          "score_best_practices": "best-practices"}


def page_audits(raw: DataFrame) -> DataFrame:
    rows = raw.withColumn("date", F.to_date("fetched_at"))
    latest = newest(rows, ["date", "page_url", "strategy"], ["fetched_at"])
    path = F.try_parse_url(F.col("page_url"), F.lit("PATH"))
    path = F.substring(F.when(path.isNull() | (path == ""), F.lit("/")).otherwise(path), 1, 1024)

    def score(cid: str) -> Column:
        s = first_of(F.filter(F.col("categories"), lambda c: c["id"] == cid))["score"]
        return F.bround(s * 100, 0).cast("int")

    def audit(aid: str) -> Column:
        return first_of(F.filter(F.col("audits"), lambda a: a["id"] == aid))["numeric_value"]

    return latest.select(
        "date", "page_url", path.alias("page_path"), "strategy",
        *[score(cid).alias(name) for name, cid in SCORES.items()],
        *[audit(aid).alias(name) for name, aid in AUDITS.items()], "fetched_at")


def pagespeed_report(audits: DataFrame) -> DataFrame:
    last = audits.agg(F.max("date").alias("L"))
    a = audits.crossJoin(F.broadcast(last))
    today = a.filter(F.col("date") == F.col("L")).groupBy("page_path", "strategy").agg(
        F.min_by(F.struct("date", "score_performance", "score_seo", "score_accessibility", "score_best_practices"),
                 F.col("page_url")).alias("t"))
    window8 = a.filter((F.col("date") >= F.date_sub("L", 7)) & (F.col("date") <= F.col("L"))).groupBy(
        "page_path", "strategy").agg(F.avg("score_performance").alias("_avg"))
    j = today.join(window8, ["page_path", "strategy"], "left")
    perf = F.col("t.score_performance")
    return j.select(
        "page_path", "strategy", F.col("t.date").alias("date"), perf.alias("performance"),
        F.round(F.col("_avg").cast("decimal(18,6)"), 1).cast(MONEY).alias("avg_8d"),
        F.col("t.score_seo").alias("seo"), F.col("t.score_accessibility").alias("accessibility"),
        F.col("t.score_best_practices").alias("best_practices"),
        F.when(perf >= 90, "green").when(perf >= 70, "amber").otherwise("red").alias("status"))


def speed_regressions(audits: DataFrame, threshold: int = 10) -> DataFrame:
    mobile = audits.filter((F.col("strategy") == "mobile") & F.col("score_performance").isNotNull())
    latest = mobile.groupBy("page_url").agg(F.max_by(F.struct("date", "score_performance"), F.col("date")).alias("l"))
    base = mobile.join(latest, "page_url").filter(
        (F.col("date") >= F.date_sub("l.date", 3)) & (F.col("date") < F.col("l.date"))).groupBy("page_url").agg(
        F.avg(F.col("score_performance").cast("decimal(18,6)")).alias("baseline"), F.count("*").alias("baseline_days"))
    j = latest.join(base, "page_url")
    score = F.col("l.score_performance")
    return j.filter(score < F.col("baseline") - threshold).select(
        "page_url", F.col("l.date").alias("date"), score.alias("latest_score"),
        F.round("baseline", 0).cast("int").alias("avg_3d_score"),
        F.round(F.col("baseline") - score, 0).cast("int").alias("drop_points"),
        F.col("baseline_days").cast("int").alias("baseline_days"))
