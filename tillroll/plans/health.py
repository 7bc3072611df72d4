"""Business health: daily health rows, rolling means, the weekly snapshot,
pace signals and the task priority list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.config import RunConfig
from tillroll.functions import EU27, MONEY, local_date, pct, ratio, round_money


def _brand(df: DataFrame, cfg: RunConfig) -> DataFrame:
    return df if cfg.brand is None or "brand_id" not in df.columns else df.filter(F.col("brand_id") == cfg.brand)


def _as_of(cfg: RunConfig) -> Column:
    return F.lit(cfg.as_of).cast("timestamp")


def _today(cfg: RunConfig) -> Column:
    return local_date(_as_of(cfg), cfg.local_tz)


def _valid() -> Column:
    return F.coalesce(~F.col("financial_status").isin("voided", "refunded"), F.lit(False))


def _fees() -> Column:
    return (F.coalesce("shopify_fee_gbp", F.lit(0)) + F.coalesce("paypal_fee_amount", F.lit(0))
            + F.coalesce("klarna_fee_gbp", F.lit(0)))


def first_seen_ads(ads: DataFrame, cfg: RunConfig) -> DataFrame:
    return _brand(ads, cfg).groupBy("ad_id").agg(F.min("date").alias("first_seen"))


def health_daily(orders: DataFrame, ads: DataFrame, channels: DataFrame, email_rows: DataFrame,
                 catalogue: DataFrame, cfg: RunConfig, days: int = 31) -> DataFrame:
    """One row per local day of the last ``days`` days with valid revenue.
    Each source is aggregated to one row per day before the joins; days a
    source has no rows for count 0."""
    tz = cfg.local_tz
    today = _today(cfg)
    start = F.date_sub(today, days)

    def in_days(c: Column) -> Column:
        return (c >= start) & (c < today)

    c = F.upper("shipping_country_code")
    o = _brand(orders, cfg).filter(_valid()).withColumn("day", local_date("created_at", tz)).filter(in_days(F.col("day")))
    est = F.when((F.col("day") >= F.date_sub(today, 1)) & (F.col("cogs_gbp") == 0),
                 F.col("revenue_gbp") * F.lit(cfg.cogs_estimate_rate)).otherwise(F.col("cogs_gbp"))

    def rev_where(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col("revenue_gbp"))), F.lit(0))

    od = o.groupBy("day").agg(
        F.countDistinct("order_id").alias("orders"), F.sum("line_items_count").cast("bigint").alias("items"),
        F.sum("revenue_gbp").alias("revenue"), F.avg("revenue_gbp").alias("aov"), F.sum(est).alias("cogs"),
        F.sum(_fees()).alias("fees"), F.countDistinct(F.when(F.col("is_new_customer") == F.lit(False),
                                                             F.col("order_id"))).alias("returning_orders"),
        rev_where(c == "GB").alias("uk_rev"), rev_where(c == "US").alias("usa_rev"),
        rev_where(c.isin(EU27)).alias("eu_rev"), rev_where(~F.coalesce(c.isin(["GB", "US", *EU27]), F.lit(False)))
        .alias("row_rev"))
    a = _brand(ads, cfg).filter(in_days(F.col("date"))).groupBy(F.col("date").alias("day")).agg(
        F.sum("spend_gbp").alias("ad_spend"), F.sum("impressions").alias("_impr"), F.sum("clicks").alias("_clicks"))
    new_ads = first_seen_ads(ads, cfg).filter(in_days(F.col("first_seen"))).groupBy(
        F.col("first_seen").alias("day")).agg(F.count("*").alias("new_ads"))
    s = channels.filter(in_days(F.col("date"))).groupBy(F.col("date").alias("day")).agg(
        F.sum("sessions").alias("sessions"), F.sum("add_to_carts").alias("_atc"), F.sum("checkouts").alias("_chk"),
        F.sum("ecommerce_purchases").alias("_purch"))
    e = _brand(email_rows, cfg).filter(in_days(F.col("date"))).groupBy(F.col("date").alias("day")).agg(
        F.sum(F.when(F.col("record_kind") == "form", F.col("form_submits"))).alias("_subs"),
        F.sum(F.when(F.col("record_kind") == "form", F.col("form_views"))).alias("_views"),
        F.countDistinct(F.when(F.col("record_kind") == "campaign", F.col("object_key"))).alias("emails_sent"),
        F.sum(F.when(F.col("record_kind") == "flow", F.col("revenue_attributed"))
              .when(F.col("record_kind") == "campaign", F.col("revenue_attributed") * F.lit(0.5).cast("decimal(3,2)")))
        .alias("email_revenue"))
    d = _brand(catalogue, cfg).withColumn("day", local_date("product_created_at", tz)).filter(
        in_days(F.col("day"))).groupBy("day").agg(F.countDistinct("product_handle").alias("designs_uploaded"))
    j = od.filter(F.col("revenue") > 0)
    for part in [a, new_ads, s, e, d]:
        j = j.join(part, "day", "left")
    z = F.lit(0)
    rev = F.col("revenue")
    spend = F.coalesce("ad_spend", z)
    profit = rev - F.col("cogs") - spend - F.coalesce("fees", z)
    return j.select(
        "day", "orders", "items", round_money(rev, 2).alias("revenue"), round_money("aov", 2).alias("aov"),
        round_money("cogs", 2).alias("cogs"), round_money(F.coalesce("fees", z), 2).alias("fees"),
        round_money(spend, 2).alias("ad_spend"), ratio(rev, F.when(spend != 0, spend), 2).alias("mer"),
        pct(profit, rev, 1).alias("pl_pct"), pct(spend, rev, 1).alias("ad_pct"), pct("cogs", rev, 1).alias("cogs_pct"),
        F.coalesce(ratio("ad_spend", "_impr", 2, factor=1000), round_money(z, 2)).alias("cpm"),
        F.coalesce(ratio("ad_spend", "_clicks", 2), round_money(z, 2)).alias("cpc"),
        F.coalesce("new_ads", z).cast("bigint").alias("new_ads"),
        F.coalesce("sessions", z).cast("bigint").alias("sessions"),
        F.coalesce(pct("_atc", "sessions", 2), round_money(z, 2)).alias("atc_rate_pct"),
        F.coalesce(pct("_chk", "sessions", 2), round_money(z, 2)).alias("reached_checkout_pct"),
        F.coalesce(pct("_purch", "sessions", 2), round_money(z, 2)).alias("cr_pct"),
        F.coalesce(pct("_subs", "_views", 2), round_money(z, 2)).alias("submit_pct"),
        F.coalesce("designs_uploaded", z).cast("bigint").alias("designs_uploaded"),
        F.coalesce("emails_sent", z).cast("bigint").alias("emails_sent"),
        round_money(F.coalesce("email_revenue", z), 2).alias("email_revenue"),
        "returning_orders", pct("returning_orders", "orders", 1).alias("returning_pct"),
        pct("uk_rev", rev, 1).alias("uk_pct"), pct("usa_rev", rev, 1).alias("usa_pct"),
        pct("eu_rev", rev, 1).alias("eu_pct"), pct("row_rev", rev, 1).alias("row_pct"))


RATIO_COLUMNS = ["mer", "pl_pct", "ad_pct", "cogs_pct", "cpm", "cpc", "atc_rate_pct", "reached_checkout_pct",
                 "cr_pct", "submit_pct", "returning_pct", "uk_pct", "usa_pct", "eu_pct", "row_pct"]
COUNT_COLUMNS = ["orders", "items", "new_ads", "designs_uploaded", "emails_sent"]
MONEY_COLUMNS = ["revenue", "ad_spend", "email_revenue"]


def health_averages(daily: DataFrame, cfg: RunConfig, periods: tuple[int, ...] = (7, 14, 30)) -> DataFrame:
    """Overlapping windows ending yesterday: each day is exploded into the
    periods that contain it, then one aggregate per period gives means of
    the daily ratios and sums of activity counts."""
    today = _today(cfg)
    age = F.datediff(today, F.col("day"))
    tagged = daily.withColumn("period", F.explode(F.filter(
        F.array(*[F.lit(p) for p in periods]), lambda p: age <= p)))
    return tagged.groupBy("period").agg(
        F.count("*").alias("days"),
        *[round_money(F.avg(c), 2).alias(f"avg_{c}") for c in RATIO_COLUMNS],
        *[F.sum(c).cast("bigint").alias(f"total_{c}") for c in COUNT_COLUMNS],
        *[round_money(F.sum(c), 2).alias(f"total_{c}") for c in MONEY_COLUMNS]).orderBy("period")


def health_snapshot(orders: DataFrame, ads: DataFrame, sessions: DataFrame, channels: DataFrame,
                    catalogue: DataFrame, email_rows: DataFrame, cfg: RunConfig) -> DataFrame:
    """One row of seven-day health.  Orders and ads are summed per day apart
    and then joined, so neither side multiplies the other."""
    tz = cfg.local_tz
    today = _today(cfg)
    start = F.date_sub(today, 7)

    def in_week(c: Column) -> Column:
        return (c >= start) & (c < today)

    as_of = _as_of(cfg)
    fresh = F.col("created_at") > as_of - F.expr("INTERVAL 48 HOURS")
    cogs = F.when(fresh & (F.col("cogs_gbp") == 0), F.col("revenue_gbp") * F.lit(cfg.cogs_estimate_rate)) \
        .otherwise(F.col("cogs_gbp"))
    od = _brand(orders, cfg).filter(_valid()).withColumn("day", local_date("created_at", tz)).filter(
        in_week(F.col("day"))).groupBy("day").agg(
        F.sum("revenue_gbp").alias("rev"), F.sum(cogs).alias("cogs"), F.sum(_fees()).alias("fees"))
    ad = _brand(ads, cfg).filter(in_week(F.col("date"))).groupBy(F.col("date").alias("day")).agg(
        F.sum("spend_gbp").alias("spend"), F.sum("clicks").alias("clicks"), F.sum("add_to_cart_count").alias("carts"))
    ses = sessions.filter(in_week(F.col("date"))).groupBy(F.col("date").alias("day")).agg(
        F.sum("sessions").alias("sessions"))
    pur = channels.filter(in_week(F.col("date"))).groupBy(F.col("date").alias("day")).agg(
        F.sum("ecommerce_purchases").alias("purchases"))
    days = od.join(ad, "day", "full").join(ses, "day", "full").join(pur, "day", "full")
    z = F.lit(0)
    rev, spend = F.col("rev"), F.col("spend")
    per_day = days.select(
        F.try_divide(rev, F.when(spend != 0, spend)).alias("mer"),
        F.try_divide(F.col("cogs") * 100, F.when(rev != 0, rev)).alias("cogs_pct"),
        F.try_divide((rev - F.coalesce("cogs", z) - F.coalesce(spend, z) - F.coalesce("fees", z)) * 100,
                     F.when(rev != 0, rev)).alias("pl_pct"),
        F.try_divide(spend, F.when(F.col("clicks") != 0, F.col("clicks"))).alias("cpc"),
        F.try_divide(F.col("carts").cast("decimal(20,4)") * 100, F.when(F.col("clicks") != 0, F.col("clicks"))).alias("atc"),
        F.try_divide(F.col("purchases").cast("decimal(20,4)") * 100,
                     F.when(F.col("sessions") != 0, F.col("sessions"))).alias("cr"))
    means = per_day.agg(
        round_money(F.avg("mer"), 2).alias("mer"), round_money(F.avg("cogs_pct"), 1).alias("cogs_pct"),
        round_money(F.avg("pl_pct"), 1).alias("pl_pct"), round_money(F.avg("cpc"), 2).alias("cpc"),
        round_money(F.avg("atc"), 1).alias("atc_pct"), round_money(F.avg("cr"), 2).alias("cr_pct"))
    designs = _brand(catalogue, cfg).filter(in_week(local_date("product_created_at", tz))).agg(
        F.countDistinct("product_handle").alias("designs_this_week"))
    emails = _brand(email_rows, cfg).filter(
        (F.col("record_kind") == "campaign") & in_week(F.col("date")) & (F.col("emails_delivered") > 0)).agg(
        F.countDistinct("object_key").alias("emails_this_week"))
    launched = first_seen_ads(ads, cfg).filter(in_week(F.col("first_seen"))).agg(
        F.count("*").alias("ads_launched_this_week"))
    return means.crossJoin(designs).crossJoin(emails).crossJoin(launched)


def category_signals(catalogue: DataFrame, ads: DataFrame, scheduled: DataFrame, cfg: RunConfig) -> DataFrame:
    as_of = _as_of(cfg)
    designs = _brand(catalogue, cfg).filter(
        (F.col("product_created_at") >= as_of - F.expr("INTERVAL 30 DAYS")) & (F.col("product_created_at") <= as_of)
    ).agg(F.countDistinct("product_handle").alias("value"))
    d_level = (F.when(F.col("value") < 50, "crit").when(F.col("value") < 75, "warn")
               .when(F.col("value") < 90, "watch").otherwise("ok"))
    design_row = designs.select(F.lit("Design").alias("category"), F.lit(1).alias("sort_order"),
                                F.col("value").cast("bigint").alias("value"), d_level.alias("level"),
                                F.lit(None).cast("timestamp").alias("next_at"))
    ads_new = first_seen_ads(ads, cfg).filter(F.col("first_seen") >= F.date_sub(F.to_date(as_of), 7)).agg(
        F.count("*").alias("value"))
    a_level = F.when(F.col("value") == 0, "crit").when(F.col("value") < 3, "warn").otherwise("ok")
    ads_row = ads_new.select(F.lit("Ads").alias("category"), F.lit(2).alias("sort_order"),
                             F.col("value").cast("bigint").alias("value"), a_level.alias("level"),
                             F.lit(None).cast("timestamp").alias("next_at"))
    due = _brand(scheduled, cfg).filter((F.col("scheduled_at") >= as_of)
                                        & (F.col("scheduled_at") <= as_of + F.expr("INTERVAL 7 DAYS")))
    email = due.agg(F.count("*").alias("value"), F.min("scheduled_at").alias("next_at"))
    email_row = email.select(F.lit("Email").alias("category"), F.lit(3).alias("sort_order"),
                             F.col("value").cast("bigint").alias("value"),
                             F.when(F.col("value") > 0, "ok").otherwise("crit").alias("level"), "next_at")
    return design_row.unionByName(ads_row).unionByName(email_row)


# Points per task attribute in the priority score.
PRIORITY_POINTS = {"Low": 10, "Medium": 25, "High": 40, "Critical": 50}
IMPACT_POINTS = {"Nothing breaks if it waits": 0, "Creates drag / slows growth": 10,
                 "Blocks progress or momentum": 20, "Causes real problems or losses": 30}
TYPE_POINTS = {"Maintenance": 10, "Improvement": 20, "Growth": 30}
EFFORT_POINTS = {"< 30 minutes": 0, "1-2 hours": 5, "Half day": 10, "Multi-day": 20}


def _points(c: str, table: dict[str, int]) -> Column:
    m = F.create_map(*[x for k, v in table.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.element_at(m, F.col(c)), F.lit(0))


def pace_bonuses(catalogue: DataFrame, ads: DataFrame, email_rows: DataFrame, scheduled: DataFrame,
                 cfg: RunConfig) -> DataFrame:
    """One row: the design, email and ads pace bonuses added to matching tasks."""
    as_of = _as_of(cfg)
    today = F.to_date(as_of)
    designs = _brand(catalogue, cfg).filter(F.col("product_created_at") >= as_of - F.expr("INTERVAL 30 DAYS")).agg(
        F.countDistinct("product_handle").alias("d30"))
    emails = _brand(email_rows, cfg).filter((F.col("record_kind") == "campaign")
                                            & (F.col("date") >= F.date_sub(today, 7))).agg(
        F.countDistinct("object_key").alias("e7"))
    sched = _brand(scheduled, cfg).filter((F.col("status") == "scheduled") & (F.col("scheduled_at") >= as_of)
                                          & (F.col("scheduled_at") <= as_of + F.expr("INTERVAL 7 DAYS"))).agg(
        F.count("*").alias("s7"))
    new_ads = first_seen_ads(ads, cfg).filter(F.col("first_seen") >= F.date_sub(today, 7)).agg(
        F.count("*").alias("a7"))
    row = designs.crossJoin(emails).crossJoin(sched).crossJoin(new_ads)
    d, e, s, a = F.col("d30"), F.col("e7"), F.col("s7"), F.col("a7")
    return row.select(
        F.when(d == 0, 40).when(d < 25, 30).when(d < 50, 20).when(d < 75, 10).when(d < 90, 5).otherwise(0)
        .alias("design_bonus"),
        F.when(s > 0, 0).when(e == 0, 25).when(e < 2, 10).otherwise(0).alias("email_bonus"),
        F.when(a == 0, 25).when(a < 3, 10).otherwise(0).alias("ads_bonus"))


def priority_tasks(tasks: DataFrame, bonuses: DataFrame, cfg: RunConfig) -> DataFrame:
    """Active tasks scored by priority, impact, type, effort, due date and
    the pace bonus of their category; sorted by urgency tier, then score."""
    today = F.to_date(_as_of(cfg))
    due = F.col("due_date")
    due_points = (F.when(due <= today, 30).when(due == F.date_add(today, 1), 20)
                  .when(due <= F.date_add(today, 3), 10).when(due <= F.date_add(today, 7), 5).otherwise(0))
    tier = (F.when(due <= today, 1).when(due <= F.date_add(today, 3), 2).when(due <= F.date_add(today, 7), 3)
            .otherwise(4))
    pace = (F.when(F.col("category") == "Design", F.col("design_bonus"))
            .when(F.col("category") == "Email", F.col("email_bonus"))
            .when(F.col("category") == "Ads", F.col("ads_bonus")).otherwise(0))
    t = _brand(tasks, cfg).filter(F.col("status") == "Active").crossJoin(F.broadcast(bonuses))
    score = (_points("priority", PRIORITY_POINTS) + _points("impact", IMPACT_POINTS)
             + _points("task_type", TYPE_POINTS) - _points("effort", EFFORT_POINTS) + due_points + pace)
    return t.select("task_id", "title", "category", "priority", "impact", "task_type", "effort", "due_date",
                    score.cast("int").alias("score"), tier.cast("int").alias("urgency_tier")).orderBy(
        "urgency_tier", F.desc("score"), "task_id")
