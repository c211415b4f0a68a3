"""Benchmark matches against a word-by-word search."""

import random
import re

from delaylake.llm.decontamination import benchmark_matches, covered_words
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items, window):
    own = words(text)
    hit, matched = set(), set()
    for key, item in items:
        other = words(item)
        size = min(window, len(other))
        for start in range(len(other) - size + 1 if size else 0):
            for at in range(len(own) - size + 1):
                if own[at : at + size] == other[start : start + size]:
                    hit.update(range(at, at + size))
                    matched.add(key)
    return len(own), len(hit), matched


def test_hits_equal_a_plain_search(spark):
    rng = random.Random(5)
    vocabulary = ["The", "of", "cat", "É", "x1", "dog"]

    def sentence(size):
        return "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n"]) for _ in range(size))

    items = [(i, sentence(rng.randint(5, 14))) for i in range(12)] + [(90, ""), (91, None), (92, "cat dog x1"), (92, "cat dog x1")]
    texts = [sentence(rng.randint(0, 60)) for _ in range(80)]
    texts += [sentence(9) + rng.choice(items[:12])[1] + sentence(5) for _ in range(40)] + [None, "", "..."]
    docs = spark.createDataFrame([(i, t, 3) for i, t in enumerate(texts)], "doc_id long, text string, matches int")
    tests = spark.createDataFrame(items, "item_id long, text string")
    for block_bytes in (1 << 20, 100):
        found = benchmark_matches(docs, tests, window=5, block_bytes=block_bytes)
        for row in found.withColumn("n_hit", covered_words(F.col("matches"))).collect():
            got = row.n_words, row.n_hit, {m.item_id for m in row.matches}
            assert got == expected(texts[row.doc_id], items, 5), texts[row.doc_id]


def test_a_match_is_reported_at_its_full_length(spark):
    item = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(1, "before " + item + " after")], "doc_id long, text string")
    row = benchmark_matches(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).first()
    assert [tuple(m) for m in row.matches] == [(7, 0, 1, 30)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert benchmark_matches(docs, items.limit(0)).first().matches == []
    assert benchmark_matches(docs.limit(0), items).count() == 0
    assert len(benchmark_matches(docs, items).first().matches) == 1
