"""Text statistics against a brute-force version, and learned rules on texts they haven't seen.  All texts are made up."""

import random
import re
from collections import Counter

import numpy as np

from tillroll.llm import quality_rules

ODD = [None, "", " \n\t\n", "one", "\x85é   x", "a\nb\na\n\n\na", "a\nb\na\r\nb\r", "\n", "x" * 5000, "a b c d e f g h " * 3, "#*$ %&|<> A1!", "Wörter é x"]


def brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    count = lambda pattern: len(re.findall(pattern, text))
    return (len(words), sum(map(len, words)), count(r"[#*$%&|<>]"), len(lines) - len(set(lines)), len(repeated), len(lines),
            count("[A-Z]"), count(r"[!-/:-@\[-`{-~]"), count("[0-9]"), len(set(words)))


def test_statistics_equal_brute_force(spark):
    r = random.Random(1)
    texts = ODD + ["".join(r.choices(["a ", "b ", "c\n", "É ", "\n", "  ", "#1"], k=r.randrange(120))) for _ in range(300)]
    docs = spark.createDataFrame([(i % 200, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, n_words string")
    got = Counter(tuple(x) for x in quality_rules.statistics(docs).select("doc_id", *quality_rules.COUNTS).collect())
    assert got == Counter((i % 200, *brute(t)) for i, t in enumerate(texts))
    assert quality_rules.statistics(docs.limit(0)).count() == 0


def test_rules_are_learned_and_hold_on_unseen_texts(spark):
    r = random.Random(2)
    word = lambda: "".join(r.choices("aeioulnrst", k=r.randrange(2, 9)))
    rows = []
    for i in range(900):
        bad = i % 3 == 0
        words = [word() + ("%%%" if bad and i % 2 else "") for _ in range(r.randrange(25, 90))]
        rows.append((i, (" ".join(words)).upper() if bad and i % 2 == 0 else " ".join(words), int(not bad)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    found = quality_rules.statistics(docs).cache()
    rules = quality_rules.train(found, docs.where("doc_id < 600").select("doc_id", "quality"))
    assert 1 <= len(rules) <= 4
    kept = {x.doc_id: x.kept for x in quality_rules.judged(found, rules).collect()}
    assert sum(kept[i] == bool(q) for i, _, q in rows[600:]) > 290


def test_base_rules_and_no_labels(spark):
    texts = ["word " * 5, " ".join(map(str, range(50))), " ".join(map(str, range(40))) + " a b c d e f g h i a b c d e f g h i", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    none = spark.createDataFrame([(1, None), (None, 0), (2, 1)], "doc_id bigint, quality int")
    found = quality_rules.statistics(docs)
    rules = quality_rules.train(found, none)
    assert rules == []
    assert [(x.base_failed, x.kept) for x in quality_rules.judged(found, rules).orderBy("doc_id").collect()] == [(True, False), (False, True), (True, False), (True, False)]


def test_pruning_drops_what_fails_on_unseen_texts():
    condition = quality_rules.Condition
    rule = [condition("word_length", True, 5.0), condition("repeated_lines", True, 0.5)]
    values = {"word_length": np.array([6.0, 7, 8, 1]), "repeated_lines": np.array([0.0, 0, 1, 0])}
    assert quality_rules.prune(rule, values, np.array([True, True, False, False])) == (rule[:1], 2 / 3)
    assert str(rule[0]) == "word_length > 5"
