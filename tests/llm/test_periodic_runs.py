"""Periodic runs against a brute-force version.  All texts are made up for the tests."""

import hashlib
import random
import re
from collections import Counter

import numpy as np

from tillroll.llm import periodic_runs

ODD = [None, "", " \n", "one", "a " * 23, "a " * 24, "a\u0085b  " * 30, "é b\tc\n" * 8 + "é", "x" * 5000]


def brute(text):
    """Each period's longest stretches, unless a smaller period fits them too."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    n, found = len(words), []
    for q in range(1, n // 3 + 1):
        i = 0
        while i < n - q:
            j = i
            while j < n - q and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(24, 3 * q):
                part = words[i:j + q]
                if not any(part[d:] == part[:-d] for d in range(1, q)):
                    found.append((i, j + q - i, q))
            i = max(j, i + 1)
    found.sort(key=lambda r: (r[0], r[2]))
    dropped = {i for s, n, q in found for i in range(s + q, s + n)}
    return found, " ".join(w for i, w in enumerate(words) if i not in dropped)


def texts(r, n):
    """Random words over few letters, with repeated stretches of all kinds, also within each other."""
    for _ in range(n):
        words = r.choices("abcdefgh"[:r.randrange(1, 9)], k=r.randrange(40))
        for _ in range(r.randrange(4)):
            root = r.choices("abc", k=r.randrange(1, 30)) if r.random() < 0.6 else words[-r.randrange(1, 60):]
            words += (root * 12)[:int(len(root) * r.uniform(2.5, 6)) + r.randrange(3)]
            words += r.choices("abcdef", k=r.randrange(9))
        yield " ".join(words)


def test_runs_equal_brute_force(spark):
    r = random.Random(1)
    rows = ODD + [*texts(r, 700)]
    docs = spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(rows)], "doc_id bigint, text string, runs string")
    got = Counter((x.doc_id, tuple(map(tuple, x.runs)), x.text) for x in periodic_runs.periodic_runs(docs).collect())
    want = Counter((i // 2, tuple(brute(t)[0]), brute(t)[1]) for i, t in enumerate(rows))
    assert got == want and sum(len(x[1]) for x in got) > 500
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0


def test_periods_of_every_length_are_found_wherever_they_start():
    from tillroll.llm.spans import VISIBLE, words_of
    import pyarrow as pa
    for q in range(1, 140):
        root = [f"w{i}" for i in range(q)]
        n = max(24, 3 * q)
        for before in (0, 1, 3, 7, 12, 30, 61):
            text = [f"x{i}" for i in range(before)] + (root * 25)[:n] + ["end"]
            words = words_of(pa.array([" ".join(text)]), VISIBLE)
            assert np.array(periodic_runs.runs(words, words.ids())).T.tolist() == [[0, before, n, q]]


def test_summary_names_the_strongest_run(spark):
    text = " ".join(["a", "b"] * 15 + ["x"] + ["c"] * 30 + ["y"] + ["d"] * 30)
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id bigint, text string")
    one, two = periodic_runs.summary(periodic_runs.periodic_runs(docs)).orderBy("doc_id").collect()
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert tuple(one) == (1, 3, 31, 30, 1, 30_000, sha("0,30,2\n31,30,1\n62,30,1\n"), sha("a b x c y d"))
    assert tuple(two) == (2, 0, None, None, None, None, sha(""), sha(""))


def test_wavelet_matrix_successor():
    r = np.random.default_rng(3)
    values = r.permutation(300)
    tree = periodic_runs.WaveletMatrix(values)
    low = r.integers(0, 300, 500)
    high, value = np.minimum(low + r.integers(0, 60, 500), 300), r.integers(0, 300, 500)
    want = [min((x for x in values[a:b] if x > v), default=-1) for a, b, v in zip(low, high, value)]
    assert tree.successor(low, high, value).tolist() == want
