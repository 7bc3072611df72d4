"""Bank feed and charge-card statements: ledgers, categories, reviews and
monthly views."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.config import RunConfig
from tillroll.functions import MONEY, blank_to_null, newest, oldest, utc_month
from tillroll.operators.merge import insert_new, upsert
from tillroll.operators.rules import categorize

BANK_FIELDS = ["description", "merchant_name", "counterparty_name"]


# --- bank ----------------------------------------------------------------------

def bank_rows(raw: DataFrame) -> DataFrame:
    """One row per transaction: the settled landing if any, else the latest."""
    cols = raw.select("id", "created", "settled", "amount", "currency", "description",
                      F.col("merchant.name").alias("merchant_name"), F.col("counterparty.name").alias("counterparty_name"))
    picked = newest(cols, ["id"], [F.col("settled").isNotNull(), "created", "settled"])
    return picked.select(
        F.col("id").alias("transaction_id"), F.col("created").alias("created_at"),
        F.col("settled").alias("settled_at"), (F.col("amount").cast("decimal(20,0)") / 100).cast(MONEY)
        .alias("amount_gbp"), "currency", "description", "merchant_name", "counterparty_name")


def bank_ledger(raw: DataFrame, rules: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Bank ledger with rule categories; a stored manual category is sticky."""
    rows = categorize(bank_rows(raw), rules, "bank", BANK_FIELDS)
    batch = rows.select(
        *[c for c in rows.columns if c != "_rule_category"], F.col("_rule_category").alias("our_category"),
        F.when(F.col("_rule_category").isNotNull(), "rule").alias("our_category_source"),
        F.col("_rule_category").isNull().alias("needs_review"))
    if current is None:
        return batch
    return upsert(current, batch, ["transaction_id"], sticky=F.col("t.our_category_source") == "manual",
                  sticky_cols=["our_category", "our_category_source", "needs_review"])


# --- card ------------------------------------------------------------------------

def fingerprints(lines: DataFrame) -> DataFrame:
    """Stable hash per statement line: raw date|description|amount|repeat|card.

    ``repeat_index`` numbers identical lines of one load by line_no, so two
    identical purchases stay distinct while a re-imported file maps onto the
    same hashes.  The window partitions only identical lines, so it is small.
    """
    w = Window.partitionBy("file_name", "card", "loaded_at", "date", "description", "amount").orderBy("line_no")
    idx = (F.row_number().over(w) - 1).cast("int")
    text = F.concat_ws("|", F.coalesce("date", F.lit("")), F.coalesce("description", F.lit("")),
                       F.coalesce("amount", F.lit("")), idx.cast("string"), F.coalesce("card", F.lit("")))
    return lines.withColumn("repeat_index", idx).withColumn(
        "transaction_hash", F.substring(F.sha2(text, 256), 1, 32))


def first_loads(lines: DataFrame) -> DataFrame:
    """Lines of each (file, card) at its earliest load only."""
    first = lines.groupBy("file_name", "card").agg(F.min("loaded_at").alias("loaded_at"))
    return lines.join(first, ["file_name", "card", "loaded_at"], "left_semi")


def _complete(lines: DataFrame) -> DataFrame:
    date = F.try_to_date(F.col("date"), "dd/MM/yyyy")
    amount = F.regexp_replace(F.trim("amount"), ",", "").try_cast(MONEY)
    return lines.withColumn("_date", date).withColumn("_amount", amount).filter(
        F.col("_date").isNotNull() & F.col("_amount").isNotNull() & (F.trim("date") != "") & (F.trim("amount") != ""))


def card_rows(raw: DataFrame) -> DataFrame:
    """Parsed statement lines of first loads; first write per hash wins."""
    lines = _complete(fingerprints(first_loads(raw)))
    desc = F.trim(F.regexp_replace("description", r"\s+", " "))
    merchant = F.trim(F.split(F.col("description"), " {3,}", 2).getItem(0))
    rows = lines.select(
        "transaction_hash", "card", F.col("_date").alias("transaction_date"), desc.alias("description"),
        blank_to_null(merchant).alias("merchant_name"), F.col("_amount").alias("amount_gbp"),
        F.col("file_name").alias("source_file"), "loaded_at", "line_no")
    first = oldest(rows, ["transaction_hash"], ["loaded_at", "source_file", "line_no"])
    upper = F.upper("description")
    kind = (F.when(F.col("amount_gbp") < 0, "payment")
            .when(upper.contains("REFUND") | upper.contains("CREDIT"), "credit").otherwise("charge"))
    return first.withColumn("transaction_type", kind).drop("loaded_at", "line_no")


def card_ledger(raw: DataFrame, rules: DataFrame, current: DataFrame | None = None, log: DataFrame | None = None) -> DataFrame:
    """Card ledger with rule categories.  Stored rows stay as they are, and files that the import ``log`` has as loaded are passed over."""
    if log is not None:
        raw = raw.join(log.where("status = 'loaded'"), ["file_name", "card"], "left_anti")
    rows = categorize(card_rows(raw).withColumn("counterparty_name", F.lit(None).cast("string")),
                      rules, "card", BANK_FIELDS, card="card")
    fallback = F.when(F.upper("description").contains("PAYMENT RECEIVED"), F.lit("AMEX_PAYMENT_RECEIVED"))
    category = F.coalesce(F.col("_rule_category"), fallback)
    batch = rows.select(
        "transaction_hash", "card", "transaction_date", "description", "merchant_name", "amount_gbp",
        "transaction_type", category.alias("our_category"),
        F.when(category.isNotNull(), "rule").alias("our_category_source"),
        category.isNull().alias("needs_review"), "source_file")
    if current is None:
        return batch
    return insert_new(current, batch, ["transaction_hash"])


LOAD = ["file_name", "card", "loaded_at"]


def statement_imports(lines: DataFrame, log: DataFrame | None = None, ledger: DataFrame | None = None) -> DataFrame:
    """New entries of the import log, one per load of a statement file that the stored ``log`` doesn't hold yet.

    A file is loaded the first time it comes for a card, in the order of loaded_at, file and card, and skipped later.  Of a loaded file, inserted
    counts the lines that neither an earlier load nor the stored ``ledger`` has, incomplete those without a date or amount, and repeated the others.
    """
    loads = lines.groupBy(*LOAD).agg(F.count("*").alias("total_lines"))
    first = loads.groupBy("file_name", "card").agg(F.min("loaded_at").alias("loaded_at"))
    if log is not None:
        loads = loads.join(log, LOAD, "left_anti")
        first = first.join(log.where("status = 'loaded'"), ["file_name", "card"], "left_anti")
    complete = _complete(fingerprints(lines.join(first, LOAD, "left_semi"))).select("transaction_hash", F.struct("loaded_at", "file_name", "card").alias("load"))
    new = complete.groupBy("transaction_hash").agg(F.min("load").alias("load"))
    if ledger is not None:
        new = new.join(ledger, "transaction_hash", "left_anti")
    counts = complete.select("load", F.lit(1).alias("whole"), F.lit(0).alias("new")).unionByName(new.select("load", F.lit(0).alias("whole"), F.lit(1).alias("new")))
    counts = counts.groupBy("load.file_name", "load.card", "load.loaded_at").agg(F.sum("whole").alias("whole"), F.sum("new").alias("new"))
    found = loads.join(first.withColumn("_first", F.lit(True)), LOAD, "left").join(counts, LOAD, "left")
    loaded, whole, fresh = F.col("_first").isNotNull(), F.coalesce("whole", F.lit(0)), F.coalesce("new", F.lit(0))
    return found.select(*LOAD, F.when(loaded, "loaded").otherwise("skipped").alias("status"), "total_lines",
                        F.when(loaded, F.col("total_lines") - whole).alias("incomplete"), F.when(loaded, fresh).alias("inserted"),
                        F.when(loaded, whole - fresh).alias("repeated"))


# --- recategorisation and review -----------------------------------------------------

def recategorize(bank: DataFrame, card: DataFrame, rules: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Rerun the rules on non-manual rows.  Returns the report and both ledgers."""
    def rerun(df, ledger, card_col, fallback=None):
        extra = [] if "counterparty_name" in df.columns else [F.lit(None).cast("string").alias("counterparty_name")]
        base = df.select("*", *extra)
        redo = categorize(base, rules, ledger, BANK_FIELDS, card=card_col)
        new = F.col("_rule_category")
        if fallback is not None:
            new = F.coalesce(new, fallback)
        manual = F.coalesce(F.col("our_category_source") == "manual", F.lit(False))
        redo = redo.withColumn("_new", F.when(manual, F.col("our_category")).otherwise(new))
        report = redo.filter(~manual).agg(
            F.count("*").alias("rows_checked"),
            F.count_if(~F.col("our_category").eqNullSafe(F.col("_new"))).alias("changed"),
            F.count_if(F.col("our_category").isNull() & F.col("_new").isNotNull()).alias("newly_categorised"),
            F.count_if(F.col("our_category").isNotNull() & F.col("_new").isNull()).alias("newly_uncategorised"),
        ).select(F.lit(ledger).alias("ledger"), "*")
        rewritten = redo.select(
            *[c for c in df.columns if c not in ("our_category", "our_category_source", "needs_review")],
            F.col("_new").alias("our_category"),
            F.when(manual, F.col("our_category_source")).when(F.col("_new").isNotNull(), "rule")
            .alias("our_category_source"),
            F.col("_new").isNull().alias("needs_review"))
        return report, rewritten

    fallback = F.when(F.upper("description").contains("PAYMENT RECEIVED"), F.lit("AMEX_PAYMENT_RECEIVED"))
    bank_report, bank_new = rerun(bank, "bank", None)
    card_report, card_new = rerun(card, "card", "card", fallback)
    report = bank_report.unionByName(card_report).select(
        "ledger", F.col("rows_checked").cast("bigint"), F.col("changed").cast("bigint"),
        F.col("newly_categorised").cast("bigint"), F.col("newly_uncategorised").cast("bigint"))
    return report, bank_new, card_new


def review_patterns(bank: DataFrame, card: DataFrame, cfg: RunConfig, days: int = 90, k: int = 20) -> DataFrame:
    """Most frequent texts among recent uncategorised rows, per ledger and card."""
    as_of = F.lit(cfg.as_of).cast("timestamp")
    start = as_of - F.make_interval(days=F.lit(days))

    def text(df):
        cp = F.col("counterparty_name") if "counterparty_name" in df.columns else F.lit(None).cast("string")
        return F.upper(F.trim(F.coalesce(F.col("merchant_name"), cp, F.col("description"))))

    b = bank.filter(F.col("our_category").isNull() & (F.col("created_at") >= start) & (F.col("created_at") < as_of)) \
        .select(F.lit("bank").alias("ledger"), F.lit(None).cast("string").alias("card"), text(bank).alias("text"),
                "amount_gbp")
    start_d, as_of_d = F.to_date(start), F.to_date(as_of)
    c = card.filter(F.col("our_category").isNull() & (F.col("transaction_date") >= start_d)
                    & (F.col("transaction_date") < as_of_d)) \
        .select(F.lit("card").alias("ledger"), "card", text(card).alias("text"), "amount_gbp")
    agg = b.unionByName(c).groupBy("ledger", "card", "text").agg(
        F.count("*").alias("n_rows"), F.sum("amount_gbp").cast(MONEY).alias("total_gbp"))
    w = Window.partitionBy("ledger", "card").orderBy(F.desc("n_rows"), F.desc(F.abs("total_gbp")), F.asc("text"))
    return agg.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)


# --- manual edits ------------------------------------------------------------------

def apply_manual_categories(bank: DataFrame, card: DataFrame, corrections: DataFrame) -> DataFrame:
    """Keyed manual categories (last correction per key wins), sticky against
    later rule runs.  Returns (ledger, key, category, source, needs_review)
    for every ledger row."""
    order = "seq" if "seq" in corrections.columns else None
    c = corrections if order else corrections.withColumn("seq", F.monotonically_increasing_id())
    last = newest(c, ["ledger", "key"], ["seq"], ["our_category"]).withColumn("_hit", F.lit(True))

    def patch(df, ledger, key):
        rows = df.select(F.lit(ledger).alias("ledger"), F.col(key).alias("key"), "our_category",
                         "our_category_source", "needs_review")
        j = rows.join(last.withColumnRenamed("our_category", "_new"), ["ledger", "key"], "left")
        hit = F.coalesce(F.col("_hit"), F.lit(False))
        return j.select("ledger", "key",
                        F.when(hit, F.col("_new")).otherwise(F.col("our_category")).alias("our_category"),
                        F.when(hit, F.lit("manual")).otherwise(F.col("our_category_source")).alias("our_category_source"),
                        F.when(hit, F.col("_new").isNull()).otherwise(F.col("needs_review")).alias("needs_review"))

    return patch(bank, "bank", "transaction_id").unionByName(patch(card, "card", "transaction_hash"))


# --- monthly views -----------------------------------------------------------------

def bank_monthly(bank: DataFrame) -> DataFrame:
    amt = F.col("amount_gbp")
    return bank.groupBy(utc_month("created_at").alias("month"),
                        F.coalesce("our_category", F.lit("uncategorised")).alias("category")).agg(
        F.count("*").alias("n_transactions"), F.sum(amt).cast(MONEY).alias("net_gbp"),
        F.coalesce(F.sum(F.when(amt > 0, amt)), F.lit(0)).cast(MONEY).alias("money_in_gbp"),
        F.coalesce(F.sum(F.when(amt < 0, -amt)), F.lit(0)).cast(MONEY).alias("money_out_gbp"))


def card_monthly(card: DataFrame) -> DataFrame:
    amt = F.col("amount_gbp")
    charge = F.col("transaction_type") == "charge"
    credit = F.col("transaction_type") == "credit"
    agg = card.filter(F.col("transaction_type") != "payment").groupBy(
        F.trunc("transaction_date", "month").alias("month"), "card",
        F.coalesce("our_category", F.lit("uncategorised")).alias("category")).agg(
        F.count_if(charge).alias("n_charges"),
        F.coalesce(F.sum(F.when(charge, amt)), F.lit(0)).cast(MONEY).alias("charges_gbp"),
        F.count_if(credit).alias("n_credits"),
        F.coalesce(F.sum(F.when(credit, F.abs(amt))), F.lit(0)).cast(MONEY).alias("credits_gbp"))
    return agg.withColumn("net_gbp", (F.col("charges_gbp") - F.col("credits_gbp")).cast(MONEY))


def bank_needs_review(bank: DataFrame) -> DataFrame:
    return bank.filter(F.col("our_category").isNull()).select(
        "transaction_id", "created_at", "amount_gbp", "description", "merchant_name", "counterparty_name"
    ).orderBy(F.desc("created_at"), F.asc("transaction_id"))


def card_needs_review(card: DataFrame) -> DataFrame:
    return card.filter(F.col("our_category").isNull()).select(
        "transaction_hash", "card", "transaction_date", "amount_gbp", "description", "merchant_name"
    ).orderBy(F.desc("transaction_date"), F.asc("transaction_hash"))


RULE_COLUMNS = ["id", "ledger", "card", "pattern", "match_field", "match_type", "our_category"]


def patch_rules(rules: DataFrame, edits: list[dict]) -> tuple[DataFrame, DataFrame]:
    """Apply rule edits in order and return (rules, report).

    ``{"op": "add", ledger, card, pattern, match_field, match_type, our_category}``
    updates the rule with the same (ledger, pattern, match_field, card) --
    NULL card equal to NULL -- keeping its id, or inserts it with the next id.
    ``{"op": "remove", "id": n}`` deletes that id; the report lists every
    removal with ``found`` false for unknown ids, which change nothing.
    """
    current = rules.select(*RULE_COLUMNS)
    report = None
    for seq, edit in enumerate(edits):
        if edit["op"] == "add":
            same = ((F.col("ledger") == edit["ledger"]) & (F.col("pattern") == edit["pattern"])
                    & (F.col("match_field") == edit["match_field"])
                    & F.col("card").eqNullSafe(F.lit(edit.get("card")).cast("string")))
            updated = current.select(
                "id", "ledger", "card", "pattern", "match_field",
                F.when(same, F.lit(edit["match_type"])).otherwise(F.col("match_type")).alias("match_type"),
                F.when(same, F.lit(edit["our_category"])).otherwise(F.col("our_category")).alias("our_category"))
            inserted = current.agg((F.coalesce(F.max("id"), F.lit(0)) + 1).cast("int").alias("id"),
                                   F.count_if(same).alias("_hits")).filter(F.col("_hits") == 0).select(
                "id", *[F.lit(edit.get(c)).cast("string").alias(c) for c in RULE_COLUMNS[1:]])
            current = updated.unionByName(inserted)
        elif edit["op"] == "remove":
            rid = int(edit["id"])
            row = current.agg(F.count_if(F.col("id") == rid).alias("_n")).select(
                F.lit(seq).alias("edit_no"), F.lit(rid).alias("id"), (F.col("_n") > 0).alias("found"))
            report = row if report is None else report.unionByName(row)
            current = current.filter(F.col("id") != rid)
        else:
            raise ValueError(f"unknown rule edit {edit['op']!r}")
    if report is None:
        report = rules.sparkSession.createDataFrame([], "edit_no int, id int, found boolean")
    return current, report
