"""Drawn documents against the same weights and order worked out one document at a time."""

import math
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
from delaylake.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def buckets(text):
    return [zlib.crc32(w.encode()) % 10000 for w in WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))]


def expected(docs, target):
    s, t = (Counter(b for text in texts for b in buckets(text)) for texts in ([x for _, x in docs], target))
    gain = {
        b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000)))) for b in s
    }
    rows = []
    for i, text in docs:
        weight = sum(gain[b] for b in buckets(text))
        h = int(sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(buckets(text)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    long = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: rank for rank, r in enumerate(long[: 10 * len(long) // 100], 1)}
    return sorted((*r, ranks.get(r[0])) for r in rows)


def test_draw_equals_a_plain_sort(spark):
    rng = random.Random(2)
    vocabulary = [f"{letter}{i}" for letter in ("w", "É", "Ü", "X-") for i in range(60)]
    docs = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(0, 60)))) for i in range(900)]
    docs += [(900, None), (901, ""), (902, "?! -"), (903, "w1 X2 " * 300_000)] + [(i, "the same words " * 9) for i in range(1000, 1100)]
    target = [" ".join(rng.choices(vocabulary[:40], k=30)) for _ in range(20)] + [None]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(7)
    found = resampling.resample(frame, spark.createDataFrame([(t,) for t in target], "text string"))
    assert sorted(map(tuple, found.collect()), key=lambda r: r[0]) == expected(docs, target)


def test_nth_key_of_uneven_tasks_and_ties(spark, monkeypatch):
    monkeypatch.setattr(resampling, "MEDIAN_ROWS", 50)
    rng = np.random.default_rng(1)
    scores = [*rng.integers(-5, 5, 300).tolist(), *range(100, 200), *[7] * 100]
    rows = [(None if i % 50 == 0 else i % 40, 30, 0, s) for i, s in enumerate(scores)]
    frame = spark.createDataFrame(rows, "doc_id long, n_features long, weight long, score long").coalesce(3)
    keys = resampling.materialise(resampling._with_key(frame))
    ordered = sorted(tuple(r) for r in keys.select(*resampling.ORDER).collect())
    for n in (1, 2, 100, 251, 499, 500):
        assert resampling.nth_key(keys, n) == ordered[n - 1]


def test_repeated_rows_null_ids_and_empty_tables(spark):
    text = "one two three " * 10
    docs = spark.createDataFrame([(None, text, 1)] * 10 + [(3, text, 1)] * 10, "doc_id long, text string, score int")
    ranks = [r.rank for r in resampling.resample(docs, docs.limit(0), percent=50).collect()]
    assert sorted(r for r in ranks if r) == list(range(1, 11)) and len(ranks) == 20
    assert resampling.resample(docs.limit(0), docs).count() == 0
