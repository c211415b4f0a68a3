"""The pipeline as a whole, on texts made up for the test."""

import random

from corpus_pipeline import STAGES, run


def test_every_stage_does_its_part(spark, tmp_path):
    rng = random.Random(11)
    words = "the river runs over old stones and under bridges slowly while many small boats wait for wind".split()

    def clean(size=60):
        return " ".join(rng.choices(words, k=size))

    passage = clean(15)
    texts = [clean() + f" token={rng.getrandbits(80):020x}" * (i % 2) for i in range(120)]
    texts += [texts[0], texts[1] + " again", clean() + " " + passage + " " + clean(), "#%$ QXZ! " * 40]
    secret = "0123456789abcdef0123"  # made up
    texts.append(clean() + f" token={secret}")
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, 0) for i in range(110)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = docs
    for name, stage in STAGES[:-1]:
        before, kept = kept, stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    texts_kept = {r.doc_id: r.text for r in kept.collect()}
    assert len(texts_kept) >= 117 and not {120, 121, 122, 123} & texts_kept.keys()
    assert texts_kept[124].endswith("token=<secret>")
    packed = run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").collect()} == texts_kept.keys()
