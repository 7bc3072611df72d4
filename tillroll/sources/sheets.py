"""Hand-kept sheets, whose columns are known by position.

Lines arrive as arrays of cells with their number in the file.  The daily-statistics sheet gives the session history from
before live analytics; the COGS mapping assigns storefront orders to print-provider orders.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import blank_to_null, newest

# Positions, counted from 0, of what the session history keeps.
COUNTS = {"designs_uploaded": 25, "ads_launched": 26, "emails_sent": 27, "purchases": 32, "sessions": 34, "atc": 35,
          "reached_checkout": 37, "returning_orders": 88}
PERCENTAGES = {"cr_pct": 13, "atc_rate_pct": 36, "reached_checkout_pct": 38, "returning_pct": 90}
HEADING_LINES = 9
LEAST_CELLS = 40
PROVIDERS = ["gelato", "printify", "manual", "other"]


def _cell(position: int) -> Column:
    return F.coalesce(F.trim(F.get("cells", position)), F.lit(""))


def _number(position: int) -> Column:
    """A cell without its signs and thousands commas; what isn't a number is NULL."""
    return F.regexp_replace(_cell(position), "[%£,]", "").try_cast("double")


def _judged(lines: DataFrame, cutover: date) -> DataFrame:
    """Lines of the daily-statistics sheet with their day, and the reason why a line isn't history."""
    text = _cell(0)
    day = F.try_to_date(F.regexp_replace(text, r"^[A-Za-z]+,\s*", ""), "MMM d, yyyy")
    titles = F.upper(text).rlike("DAILY|TOTAL|DATE|AVERAGE")
    reason = (F.when(F.col("line_no") <= HEADING_LINES, "header")
              .when((F.size("cells") < LEAST_CELLS) | (text == "") | titles, "non_data")
              .when(day.isNull(), "bad_date")
              .when(day >= F.lit(cutover), "after_cutover")
              .when(F.coalesce(F.floor(_number(COUNTS["sessions"])), F.lit(0)) == 0, "no_sessions"))
    return lines.where("sheet = 'daily_stats'").withColumn("date", day).withColumn("reason", reason)


def session_history(lines: DataFrame, cutover: date) -> DataFrame:
    """One row per property and day before ``cutover``, when live analytics take over.  Of a day typed twice the last line counts."""
    rows = _judged(lines, cutover).where("reason IS NULL").select(
        "date", "property_id", "file_name", "line_no", *[_number(i).cast("bigint").alias(c) for c, i in COUNTS.items()],
        *[_number(i).alias(c) for c, i in PERCENTAGES.items()])
    return newest(rows, ["date", "property_id"], ["file_name", "line_no"], [*COUNTS, *PERCENTAGES])


def session_rejects(lines: DataFrame, cutover: date) -> DataFrame:
    """How many lines ``session_history`` leaves out, by reason: header, non_data (short lines, titles and totals), bad_date,
    after_cutover or no_sessions."""
    return _judged(lines, cutover).where("reason IS NOT NULL").groupBy("reason").agg(F.count("*").alias("rows"))


def cogs_mapping(lines: DataFrame) -> DataFrame:
    """The hand-made mapping in file order (``line``): order_name, provider, provider_order_id and notes.

    A blank or unknown provider means that the order was made by hand; lines without an order name are left out.
    """
    provider = F.lower(_cell(1))
    return lines.where("sheet = 'cogs_mapping'").select(
        F.struct("file_name", "line_no").alias("line"), _cell(0).alias("order_name"),
        F.when(provider.isin(PROVIDERS), provider).otherwise("manual").alias("provider"),
        blank_to_null(_cell(2)).alias("provider_order_id"), blank_to_null(_cell(3)).alias("notes")).where("order_name <> ''")
