"""Forecast of daily orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.config import RunConfig
from tillroll.functions import local_date, round_money

HORIZON = 28
# Days that set the level, and days that set how orders spread over the week.
LEVEL_DAYS, WEEKDAY_DAYS = 56, 364


def sales_forecast(orders: DataFrame, cfg: RunConfig) -> DataFrame:
    """Orders of each brand for each of the next 28 days, and a backtest over the last 28 by the same method.

    A day's forecast is the brand's recent level times the share that its weekday had over the last year, averaged with the weekday's own recent
    mean: the first is steadier, the second follows changes within the week.  Either uses only days before the first one forecast.  Brands without
    orders by then are forecast none.  Orders are counted by day at once, so all else works on one row for each brand and day.
    """
    today = local_date(F.lit(cfg.as_of).cast("timestamp"), cfg.local_tz)
    valid = F.coalesce(~F.col("financial_status").isin("voided", "refunded"), F.lit(False))
    daily = orders.groupBy("brand_id", local_date("created_at", cfg.local_tz).alias("day")).agg(F.count_if(valid).alias("orders"))
    days = daily.select("brand_id").distinct().select("brand_id", F.explode(F.array(F.date_sub(today, HORIZON), today)).alias("start")).select(
        "brand_id", "start", F.explode(F.sequence("start", F.date_add("start", HORIZON - 1))).alias("day"))
    before = daily.withColumn("start", F.explode(F.array(F.date_sub(today, HORIZON), today))).withColumn("age", F.date_diff("start", "day")).where(f"age BETWEEN 1 AND {WEEKDAY_DAYS}")
    recent = F.when(F.col("age") <= LEVEL_DAYS, F.col("orders"))
    weekday = before.groupBy("brand_id", "start", F.weekday("day").alias("weekday")).agg(F.sum("orders").alias("year"), F.sum(recent).alias("recent"))
    level = weekday.groupBy("brand_id", "start").agg(F.sum("year").alias("all_year"), F.sum("recent").alias("all_recent"))
    weeks = LEVEL_DAYS // 7
    steady = F.try_divide(F.col("all_recent") * F.col("year"), F.col("all_year") * weeks)
    forecast = F.coalesce((F.coalesce(steady, F.lit(0)) + F.coalesce(F.col("recent") / weeks, F.lit(0))) / 2, F.lit(0))
    actual = daily.select("brand_id", "day", F.col("orders").alias("actual"))
    return days.withColumn("weekday", F.weekday("day")).join(weekday, ["brand_id", "start", "weekday"], "left").join(level, ["brand_id", "start"], "left").join(
        actual, ["brand_id", "day"], "left").select(
        "brand_id", "day", (F.col("start") < today).alias("is_backtest"), round_money(forecast).alias("forecast"),
        F.when(F.col("start") < today, F.coalesce("actual", F.lit(0))).alias("actual"))
