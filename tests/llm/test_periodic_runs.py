"""Runs of repeated words against a search of every start and period."""

import random
from fractions import Fraction
from hashlib import sha256

from delaylake.llm.periodic_runs import collapse_runs, run_report


def expected_runs(words):
    """Every maximal stretch with its smallest period, by the definition."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                found.setdefault((start, end), period)
            start = end - period + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def made_up_texts():
    """Texts that repeat themselves by design, among ordinary ones."""
    rng = random.Random(3)
    texts = [None, "", " \n", "one", "a a a a a", "a a a a a a", "A a A a A a A a", "x y " * 7, "w " * 3000]
    texts += ["a b a b a b a b c " * 6, "a a a a a a b " * 5 + "a a a a a a a a"]
    for size in [3] * 60 + [2] * 60:
        texts.append(" ".join(rng.choices("abcd"[:size], k=rng.randint(0, 120))))
    for period in (1, 2, 3, 5, 17, 60, 211):
        unit = [f"w{rng.randrange(period + 2)}" for _ in range(period)]
        for repeats in (3.9, 4, 4.5, 9):
            around = [f"v{i}" for i in range(rng.randint(0, 30))]
            texts.append("\t".join(around + (unit * 10)[: int(period * repeats)] + around))
    return texts


def test_runs_and_collapsed_texts_equal_a_plain_search(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in collapse_runs(docs.repartition(3)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = expected_runs(words)
        assert [tuple(r) for r in rows[i].runs] == runs, text
        gone = {at for start, length, period in runs for at in range(start + period, start + length)}
        assert rows[i].text == " ".join(w for at, w in enumerate(words) if at not in gone)


def test_report_names_the_strongest_run(spark):
    texts = made_up_texts()
    for row in run_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        runs = expected_runs([w.decode() for w in (texts[row.doc_id] or "").encode().split()])
        assert row.n_runs == len(runs)
        assert row.runs_sha256 == sha256("".join("%d,%d,%d\n" % run for run in runs).encode()).hexdigest()
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2])) if runs else (None,) * 3
        assert (row.start, row.length, row.period) == best
        assert row.exponent_milli == (1000 * best[1] // best[2] if runs else None)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a " * 6, 1), (4, "a " * 6, 1), (4, "a " * 6, 1)], "doc_id long, text string, runs int")
    assert [(r.doc_id, r.text) for r in collapse_runs(docs).orderBy("doc_id").collect()] == [(None, "a"), (4, "a"), (4, "a")]
    assert collapse_runs(docs.limit(0)).count() == 0
