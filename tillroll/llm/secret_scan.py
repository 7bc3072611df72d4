"""Search for secrets, with a random forest that sorts out false positives.

Every long token with a digit is a candidate, and so is, whatever its length, one that follows a secret's name or
begins like a known kind of key.  The forest judges it by these signs, by its length, by how often it changes
between lower case, capitals, digits and signs, by how much of it is made of words of the corpus, by
the marks of a path or address, and by the words around it.  It learns from labelled findings.
"""

from __future__ import annotations

import functools
import operator

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.shared import stored

SHORTEST = 16
# A word belongs to the dictionary if the corpus has it so often.
COMMON = 5
# Labelled findings to learn from at most.
LABELLED = 20_000
NUMBERS = ["length", "changes", "digits", "capitals", "covered", "path_marks", "named", "known_key"]
# Words that name a secret, in the languages of the corpus too, and what a name may go on with.
NAME = (r"(?i)(?:passw(?:or[dt]|d)|pass(?:phrase|code)|kennwort|contrase[ñÑn]a|secret|token|credential|bearer"
        r"|(?:api|access|private|signing|encryption|account)[_-]?key|(?<![a-z])(?:pass|passe|pwd|key))")
REST = r"(?:s|key|[_-][\w-]*)?[\"'\]]*"
# What may stand between a name and its value.
BETWEEN = r"(?i)^(?:is|was|ist|war|est|es|era)?[:=]*>?$"
# How keys of well-known services begin.
KNOWN_KEY = (r"(?<![A-Za-z0-9])(?:AKIA|ASIA|AIza|eyJ|gh[opsur]_|github_pat_|glpat-|xox[abeoprs]-|sk-|[rs]k_(?:live|test)_"
             r"|ya29\.|SG\.|npm_|hf_)[A-Za-z0-9]")
# Each match of NAME (in lower case) or KNOWN_KEY has one of these parts, which are faster to look for.
NAME_PARTS = ["pass", "key", "token", "secret", "pwd", "kennwort", "contrase", "credential", "bearer"]
KEY_PARTS = ["AKIA", "ASIA", "AIza", "eyJ", "gho_", "ghp_", "ghs_", "ghu_", "ghr_", "github_pat_", "glpat-", "xox", "sk-", "k_live_",
             "k_test_", "ya29.", "SG.", "npm_", "hf_"]


def named(at: Column) -> Column:
    """How the token at a place follows a secret's name: 2 with a sign such as = between, 1 without, 0 not at all."""
    token, before = F.get("tokens", at), F.coalesce(F.get("tokens", at - 1), F.lit(""))
    holder = F.coalesce(F.when(before.rlike(BETWEEN), F.get("tokens", at - 2)).otherwise(before), F.lit(""))
    sign = F.concat(before, F.substring(token, 1, 1)).rlike("[:=]")
    return F.when(token.rlike(NAME + REST + r"[:=]+>?[\"']*[^\"':=>]"), 2).when(
        holder.rlike(NAME + REST + r"(?:[:=]+>?)?$") & ~token.rlike(BETWEEN), F.when(sign, 2).otherwise(1)).otherwise(0)


def candidates(docs: DataFrame) -> DataFrame:
    """doc_id, copy (a hash of the text), at (the token's number in the text), token, its value without a name or quotes around
    it, near, the words around it, named (see there) and known_key (1 or 0), for each candidate.

    Tokens are what white space separates.  A missing text has no candidates; repeated rows have theirs again.
    """
    # Most texts hold neither a name nor a known key, so their tokens needn't be searched for them.
    docs = docs.select("doc_id", F.xxhash64("text").alias("copy"), F.split("text", r"\s+").alias("tokens"),
                       functools.reduce(operator.or_, [*[F.lower("text").contains(p) for p in NAME_PARTS],
                                                       *[F.col("text").contains(p) for p in KEY_PARTS]]).alias("marked"))
    places = F.sequence(F.lit(0), F.size("tokens") - 1)

    def long(i: Column) -> Column:
        return (F.octet_length(F.get("tokens", i)) >= SHORTEST) & F.get("tokens", i).rlike("[0-9]")

    chosen = F.when(F.col("marked"), F.filter(places, lambda i: long(i) | F.get("tokens", i).rlike(KNOWN_KEY) | (named(i) > 0))).otherwise(
        F.filter(places, long))
    name = F.regexp_extract("token", r"^[\"']?([A-Za-z_.-]+)[=:]", 1)
    near = F.array_remove(F.transform(F.array(name, *[F.coalesce(F.get("tokens", F.col("at") + k), F.lit("")) for k in (-2, -1, 1)]),
                                      lambda w: F.lower(F.regexp_replace(w, r"[^A-Za-z0-9=]+", ""))), "")
    value = F.regexp_replace("token", r"^[{(\[\"'-]*[A-Za-z_.-]*[\"']?[=:]+>?[\"']*(?=.*[A-Za-z0-9])|^[\"']+|[\"'][^A-Za-z0-9]*$|[,;.]+$", "")
    return docs.where("tokens IS NOT NULL").select("doc_id", "copy", "tokens", F.explode(chosen).alias("at")).withColumn("token", F.get("tokens", "at")).select(
        "doc_id", "copy", "at", "token", value.alias("value"), near.alias("near"), named(F.col("at")).alias("named"),
        F.col("token").rlike(KNOWN_KEY).cast("int").alias("known_key"))


def described(found: DataFrame, docs: DataFrame) -> DataFrame:
    """Adds the numbers that the forest looks at."""
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(F.regexp_replace("value", "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "0"), "[^a-zA-Z0-9]+", "-")
    whole = F.greatest(F.length("value"), F.lit(1))
    found = found.withColumns({
        "length": F.length("value"), "changes": F.length(kinds) / whole,
        "digits": F.regexp_count("value", F.lit("[0-9]")) / whole, "capitals": F.regexp_count("value", F.lit("[A-Z]")) / whole,
        "path_marks": F.regexp_count("value", F.lit("[/@.\\\\]"))})
    parts = found.select("token", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("value"), F.lit("([a-z]{3,})"), 1))).alias("word")).distinct()
    words = docs.select(F.explode(F.split(F.lower("text"), "[^a-z]+")).alias("word")).where(F.length("word") >= 3)
    common = words.groupBy(F.xxhash64("word").alias("hash")).agg(F.count("*").alias("n")).where(F.col("n") >= COMMON).select("hash")
    covered = parts.join(common, F.xxhash64("word") == F.col("hash")).groupBy("token").agg(F.sum(F.length("word")).alias("letters"))
    return found.join(covered, "token", "left").withColumn("covered", F.coalesce("letters", F.lit(0)) / whole).drop("letters")


def labelled(findings: DataFrame, labels: DataFrame, most: int = LABELLED) -> DataFrame:
    """Those ``findings`` that have a label in ``labels`` (token, and secret: 0 or 1), each token once, ``most`` at most.

    Which tokens, if there are more, a hash of them decides.  Of several labels for a token, 1 holds.
    """
    known = labels.where("token IS NOT NULL AND secret IS NOT NULL").groupBy("token").agg(F.max("secret").cast("double").alias("secret"))
    known = stored(known.orderBy(F.xxhash64("token"), "token").limit(most), "labels")
    return stored(findings.join(known, "token").dropDuplicates(["token"]), "labelled-findings")


def train(rows: DataFrame) -> PipelineModel:
    """A forest that learns from labelled findings."""
    forest = RandomForestClassifier(labelCol="secret", featuresCol="features", numTrees=20, maxDepth=6, seed=7)
    words = HashingTF(inputCol="near", outputCol="words", numFeatures=256, binary=True)
    return Pipeline(stages=[words, VectorAssembler(inputCols=[*NUMBERS, "words"], outputCol="features"), forest]).fit(rows)


def scan(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, at, value_sha256, length, score (0 to 1) and secret (score of a half or more) for each candidate of ``docs``.

    The secrets themselves aren't passed on.  ``labels`` are findings known to be right (1) or wrong (0).  If those among
    the candidates are all of one kind, every candidate scores like them; without any, a half.
    """
    found = stored(described(candidates(docs), docs), "findings")
    rows = labelled(found, labels)
    low, high = rows.agg(F.min("secret"), F.max("secret")).first()
    if low == high:
        judged = found.withColumn("score", F.lit(0.5 if low is None else low))
    else:
        judged = train(rows).transform(found).withColumn("score", vector_to_array("probability")[1])
    return judged.select("doc_id", "at", F.sha2("value", 256).alias("value_sha256"), "length", "score", (F.col("score") >= 0.5).alias("secret"))
