"""Rule-based categorisation of ledger rows.

Rules are matched against the distinct texts of a ledger, of which there are far fewer than rows.  Exact rules are an
equi-join.  The others look for a part of the text, so they are found through an index of short parts: each rule is listed under the
part of its pattern that is rarest among the texts, and only texts with that part are compared with it.  The lowest rule id wins, and
its category is joined back to the rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Characters of the parts by which patterns are looked up, and of the beginnings of texts for rules on these.
PART, BEGINNING = 5, 12


def _parts(text: Column, shortest: Column | int) -> Column:
    """Marked parts of a text: all of ``shortest`` to ``PART`` characters, and beginnings of up to ``BEGINNING``."""
    within = F.flatten(F.transform(F.sequence(F.lit(shortest), F.lit(PART)), lambda n: F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1))), lambda i: F.concat(F.lit("contains:"), F.substring(text, i, n)))))
    start = F.transform(F.sequence(F.lit(0), F.lit(BEGINNING)), lambda n: F.concat(F.lit("prefix:"), F.substring(text, F.lit(1), n)))
    return F.array_distinct(F.concat(within, start))


def _matches(values: DataFrame, rules: DataFrame) -> DataFrame:
    """``values`` (field, value) joined with the rules that look for a part of them."""
    def hashed(parts: Column) -> Column:
        return F.transform(parts, lambda p: F.xxhash64(p))

    pattern, size = F.lower("pattern"), F.length("pattern")
    texts = values.select("field", "value").distinct().withColumn("low", F.lower("value"))
    shortest = F.least(size, F.lit(PART))
    own = F.when(F.col("match_type") == "prefix", F.array(F.concat(F.lit("prefix:"), F.substring(pattern, F.lit(1), F.least(size, F.lit(BEGINNING)))))).otherwise(
        F.filter(_parts(pattern, shortest), lambda p: F.startswith(p, F.lit("contains:")) & (F.length(p) == shortest + len("contains:"))))
    listed = rules.where("match_type IN ('contains', 'prefix')").withColumns({"pattern": pattern, "field": F.col("match_field")}).withColumn("part", F.explode(hashed(own)))
    # A text has hundreds of parts, which Spark's estimate of sizes doesn't know, so no side of these joins is broadcast.
    index = texts.select("*", F.explode(hashed(_parts(F.col("low"), 0))).alias("part")).hint("merge").join(listed.select("field", "part").distinct(), ["field", "part"])
    common = index.groupBy("field", "part").agg(F.count("*").alias("n"))
    names = ["id", "rule_card", "our_category", "match_type", "pattern", "field"]
    rarest = listed.join(common, ["field", "part"]).groupBy(*names).agg(F.min_by("part", F.struct("n", "part")).alias("part"))
    holds = F.when(F.col("match_type") == "contains", F.contains("low", "pattern")).otherwise(F.startswith("low", "pattern"))
    return values.join(index.hint("merge").join(rarest, ["field", "part"]).where(holds).select("field", "value", *names[:3]), ["field", "value"])


def categorize(rows: DataFrame, rules: DataFrame, ledger: str, fields: list[str], card: str | None = None,
               out: str = "_rule_category") -> DataFrame:
    """Add ``out``: the category of the first matching rule, NULL when none.

    Exact bank rules distinguish capitals, all others don't.  With ``card``, a rule for one card holds for its rows
    only.
    """
    keys = {f"_k{i}": F.col(name) for i, name in enumerate([*fields, *([card] if card else [])])}
    texts = rows.select(*[c.alias(k) for k, c in keys.items()]).distinct()
    one = F.col(f"_k{len(fields)}") if card else F.lit(None).cast("string")
    value = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.trim(f"_k{i}").alias("value")) for i, f in enumerate(fields)]))
    values = texts.select(*keys, one.alias("_card"), value.alias("_v")).select("*", "_v.field", "_v.value").where("value <> ''")
    rules = rules.where(F.col("ledger") == ledger).select(
        "id", F.col("card").alias("rule_card"), "pattern", "match_field", "match_type", "our_category")
    same = (lambda c: F.col(c)) if ledger == "bank" else (lambda c: F.lower(c))
    exact = values.join(rules.where("match_type = 'exact'"), (F.col("field") == F.col("match_field")) & (same("value") == same("pattern")))
    columns = [*keys, "_card", "id", "rule_card", "our_category"]
    found = exact.select(*columns).unionByName(_matches(values, rules).select(*columns))
    if card:
        found = found.where(F.col("rule_card").isNull() | (F.col("rule_card") == F.col("_card")))
    first = found.groupBy(*keys).agg(F.min_by("our_category", "id").alias(out)).withColumnsRenamed({k: f"{k}_" for k in keys})
    on = reduce(lambda a, b: a & b, [c.eqNullSafe(F.col(f"{k}_")) for k, c in keys.items()])
    return rows.join(first, on, "left").drop(*[f"{k}_" for k in keys])
