"""Target-like draws against a brute-force version.  All texts are made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from tillroll.llm import resampling
from tillroll.llm.spans import ALPHANUMERIC, words_of

ODD = [None, "", " .,", "One", "one ONE  é😀-x", "\x85a b", "a" * 3000 + " b", "word " * 50]


def split(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def brute_buckets(text, run, buckets):
    words = split(text)
    return [zlib.crc32(" ".join(words[i:i + k]).encode()) % buckets for k in range(1, run + 1) for i in range(len(words) - k + 1)]


def brute(docs, target, run, buckets, share, least):
    source, wanted = Counter(b for _, t in docs for b in brute_buckets(t, run, buckets)), Counter(b for t in target for b in brute_buckets(t, run, buckets))
    all_s, all_t = sum(source.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (all_s + buckets) / ((source[b] + 1) * (all_t + buckets))))
    rows = []
    for i, text in docs:
        found = brute_buckets(text, run, buckets)
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found)) // len(found) if found else 0
        rows.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), len(split(text))))
    able = sorted((r for r in rows if r[4] >= least), key=lambda r: (-r[3], r[0] is not None, r[0] or 0, r[1]))
    rank = {id(r): k + 1 for k, r in enumerate(able[:share * len(able) // 100])}
    return Counter((*r[:4], rank.get(id(r))) for r in rows)


@pytest.mark.parametrize("run, buckets, share", [(1, 10_000, 10), (3, 50, 40)])
def test_draw_equals_brute_force(spark, run, buckets, share):
    r = random.Random(run)
    vocabulary = ["".join(r.choices("abcdeé9", k=r.randrange(1, 7))) for _ in range(60)]
    docs = [(i, " ".join(r.choices(vocabulary, k=r.randrange(60)))) for i in range(150)]
    docs += [*((500 + i, t) for i, t in enumerate(ODD)), (7, "word " * 50), (7, "word " * 50), (None, "lost " * 30)]
    target = [" ".join(r.choices(vocabulary[:9], k=30)) for _ in range(20)] + [None]
    df = spark.createDataFrame([(i, t, 1.0) for i, t in docs], "doc_id bigint, text string, score double")
    got = resampling.resample(df, spark.createDataFrame([(t,) for t in target], "text string"), run, buckets, share=share)
    assert Counter((x.doc_id, x.n_features, x.weight, x.score, x.rank) for x in got.collect()) == brute(docs, target, run, buckets, share, 20)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    some = spark.createDataFrame([(1, "word " * 30)], "doc_id bigint, text string")
    assert resampling.resample(empty, some).count() == 0
    assert resampling.resample(some, empty).first()["rank"] is None


def test_words_beyond_the_dictionary_have_the_same_features():
    texts = pa.array(["common common common rare", None, "rare é common"])
    words = words_of(texts, ALPHANUMERIC, lower=True)
    small, none = resampling.Dictionary(words), resampling.Dictionary(words_of(pa.array(["x"]), ALPHANUMERIC))
    for run in (1, 2, 4):
        crc, text = resampling.features(words, small, run)
        assert (crc == resampling.features(words, none, run)[0]).all()
        assert Counter(zip(text.tolist(), crc.tolist())) == Counter((i, zlib.crc32(" ".join(w[j:j + k]).encode())) for i, w in enumerate([["common"] * 3 + ["rare"], [], ["rare", "é", "common"]])
                                                                    for k in range(1, run + 1) for j in range(len(w) - k + 1))
