"""Secret spans against Python's re module, and the ownership rule."""

import hashlib
import random
import re


from delaylake.llm.secrets import mask_secrets, secret_spans

SCHEMA = "doc_id long, text string, lang string, source string, hash string, row int"
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)


def expected(text):
    text = text or ""
    spans = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    spans += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    spans += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def made_up_texts():
    """Invented credentials and near misses, none of them real."""
    rng = random.Random(3)
    parts = ["password", "Token", "api_key", "APIKEY", " = ", ":", "='", '"', " ", "é🙂", "AKIA", "abcdef0123", "QWERTY123456", "secret", "x", "\n", "-"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(400)]
    return texts + [None, "", "token: secret: abcdefghijklmnop", "password=" + "a" * 5000, "0123456789abcdef " * 700]


def test_spans_equal_a_plain_search(spark):
    texts = made_up_texts()
    rows = [(i, t, None if i % 7 == 0 else "en", f"s{i}", "clash", i) for i, t in enumerate(texts)]
    found = secret_spans(spark.createDataFrame(rows + rows[:3], SCHEMA), "source", "lang").collect()
    assert len(found) == len(rows) + 3
    for row in found:
        spans = [(s.kind, s.start, s.end) for s in row.secrets if s.kind != "random"]
        assert spans == expected(texts[row.doc_id]), texts[row.doc_id]


def test_copied_examples_are_told_from_live_credentials(spark):
    example, live = "Zx9" * 10, "Qw7" * 10  # made up
    rows = [(i, f"see {example}", "en", f"s{i}", None, None) for i in range(3)]
    rows += [(10 + i, f"my {live}", "en", "s1", None, None) for i in range(3)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {r.doc_id: r.secrets for r in secret_spans(docs, "source", "lang").collect()}
    assert found[0] == []
    assert [(s.kind, s.n_owners, s.live) for s in found[10]] == [("random", 1, True)]
    masked = {r.doc_id: r.text for r in mask_secrets(docs, "source", "lang").collect()}
    assert masked[0] == f"see {example}"
    assert masked[11] == "my <secret>"


def test_masking_keeps_columns_and_rows(spark):
    text = "a password = 'abcdefabcdef12' and 0123456789abcdef end"  # made up
    docs = spark.createDataFrame([(1, text, "en", "s", "h", 5), (2, None, None, None, None, None), (None, "x", "en", "s", None, 1)], SCHEMA)
    masked = mask_secrets(docs, "source", "lang")
    assert masked.columns == docs.columns
    rows = {r.doc_id: r for r in masked.collect()}
    assert rows[1].text == "a password = '<secret>' and <secret> end"
    assert rows[1].hash == "h" and rows[2].text is None and rows[None].text == "x"


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert secret_spans(docs, "source", "lang").count() == 0
    assert mask_secrets(docs, "source", "lang").count() == 0


def test_hashes_identify_the_secret_not_its_setting(spark):
    value = "abcdef0123456789ab"  # made up
    docs = spark.createDataFrame([(1, f"token={value} {value}", "en", "s", None, None)], SCHEMA)
    secrets = secret_spans(docs, "source", "lang").first().secrets
    assert {s.hash for s in secrets} == {hashlib.sha256(value.encode()).hexdigest()}
