"""Groups of similar texts against a comparison of every pair."""

import random
import re

import numpy as np

from delaylake.llm.similar_texts import accompanied_sets, shingle_sets, signatures, similar_texts

SCHEMA = "doc_id long, text string, component long"


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(texts):
    sets = [shingle_set(t) for t in texts]
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return {i: (len(s), label[i]) for i, s in enumerate(sets)}


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(300)]
    license_line = " ".join(rng.choices(vocabulary, k=12))

    def edited(words, edits):
        words = list(words)
        for _ in range(edits):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        return words

    texts = [None, "", " \n", "one", "ONE", "one two", "a b c d e f g", "a b c d e f g h", "A b c d e f"]
    for size in (8, 12, 20, 60, 61, 64, 90, 130, 250):
        base = rng.choices(vocabulary, k=size)
        texts += [" ".join(edited(base, rng.randint(0, max(1, size // 20)))) for _ in range(8)]
        texts += [" ".join(base[: rng.randint(size // 2, size)]) for _ in range(4)]
    crowd = rng.choices(vocabulary, k=100)
    texts += [" ".join(edited(crowd, rng.randint(1, 4))) for _ in range(120)]
    texts += [license_line + " " + " ".join(rng.choices(vocabulary, k=rng.randint(0, 40))) for _ in range(120)]
    rows = [(i, t, 1) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_texts(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == expected(texts)


def test_null_and_repeated_ids_and_an_empty_table(spark):
    text = "a b c d e f g h i j"
    docs = spark.createDataFrame([(None, text, 0), (4, text, 0), (4, text, 0), (4, "x", 0)], SCHEMA)
    assert sorted(r.component_id for r in similar_texts(docs).collect()) == [4, 4, 4, 4]
    assert similar_texts(docs.limit(0)).count() == 0


def test_long_words_of_the_same_letters_in_another_order_differ(spark):
    # Thue-Morse words, made up for this test: many polynomial hashes can't tell the two apart.
    one, other = "a", "b"
    for _ in range(12):
        one, other = one + other, other + one
    docs = spark.createDataFrame([(1, one, 0), (2, other, 0), (3, one.upper(), 0), (4, f"x {one}", 0), (5, f"x  {other}", 0)], SCHEMA)
    assert {r.doc_id: r.component_id for r in similar_texts(docs).collect()} == {1: 1, 2: 2, 3: 1, 4: 4, 5: 5}


def test_only_sets_with_similar_company_are_signed(spark):
    rng = random.Random(21)
    words = [f"w{i}" for i in range(5000)]
    texts = [rng.choices(words, k=rng.randint(20, 400)) for _ in range(300)]
    near = [[*text[:-1], "other"] for text in texts[:40]]
    # All others come twice, word for word, in different tasks.
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate([*texts, *near, *texts[40:]])], "doc_id long, text string").repartition(4, "doc_id")
    described = shingle_sets(docs).toPandas()
    none = np.zeros(0, np.uint64)
    signed = signatures(docs, none, accompanied_sets(docs, none, int(described["n_shingles"].sum())))
    names = {r.set_id for r in signed.select("set_id").distinct().collect()}
    assert names == set(described.loc[described["doc_id"].isin([*range(40), *range(300, 340)]), "set_id"])
