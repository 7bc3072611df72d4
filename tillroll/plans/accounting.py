"""Accounting balances: flatten the nested bank-summary report into daily
balance rows per account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import MONEY, newest

ACCOUNT_ATTRIBUTES = ["account", "accountID", "AccountID"]


def flatten_balances(reports: DataFrame) -> DataFrame:
    """One row per (date, brand, tenant, account): first report, Section rows, then Row rows.

    The account id is an attribute of the first cell; accounts without one have no key and are left out.  The last cell is
    the closing balance: an empty one is 0, other text NULL.  Of several fetches of a day the latest counts.
    """
    sections = F.filter(F.get("reports", 0)["rows"], lambda r: r["row_type"] == "Section")
    accounts = F.filter(F.flatten(F.transform(sections, lambda s: F.coalesce(s["rows"], F.array()))), lambda r: r["row_type"] == "Row")
    rows = reports.select(F.to_date("fetched_at").alias("date"), "brand_id", "tenant_id", "fetched_at", F.explode(accounts).alias("row"))
    name, closing = F.get("row.cells", 0), F.get("row.cells", F.size("row.cells") - 1)["value"]
    account = F.get(F.filter(name["attributes"], lambda a: a["id"].isin(ACCOUNT_ATTRIBUTES)), 0)["value"]
    amount = F.when(F.coalesce(closing, F.lit("")) == "", F.lit("0")).otherwise(F.replace(closing, F.lit(","), F.lit("")))
    flat = rows.where(F.size("row.cells") > 0).select(
        "date", "brand_id", "tenant_id", "fetched_at", account.alias("account_id"), name["value"].alias("account_name"),
        amount.try_cast(MONEY).alias("balance")).where("account_id IS NOT NULL")
    return newest(flat, ["date", "brand_id", "tenant_id", "account_id"], ["fetched_at", "account_name"], ["account_name", "balance"])
