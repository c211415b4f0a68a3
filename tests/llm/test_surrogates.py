"""Replaced personal data: form, distinctness and coreference.  All names and numbers are made up."""

import re

from delaylake.llm.surrogates import replace_personal_data

SCHEMA = "doc_id long, text string, value string"


def luhn(number):
    digits = [int(c) for c in reversed(number) if c.isdigit()]
    return sum(digits[0::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10 == 0


def replaced(spark, texts):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], SCHEMA)
    return {r.doc_id: r.text for r in replace_personal_data(docs, "key").collect()}


def united_plans(df):
    """The optimised plans that a union puts together."""
    children = df._jdf.queryExecution().optimizedPlan().children()
    return [children.apply(i).toString() for i in range(children.size())]


def test_surrogates_keep_the_form(spark):
    found = replaced(
        spark,
        ["Call +1 (477) 555-4197 now.", "Pay 4070688330228692, ok", "at 12.158.146.200.", "to an.na07@mail9.example.com!", "Frau Schmidt kam", "Mr. John Smith met Mrs Smith", "Госпожа Иванова"],
    )
    assert re.fullmatch(r"Call \+1 \(\d{3}\) \d{3}-\d{4} now\.", found[0]) and "477" not in found[0]
    card = re.fullmatch(r"Pay (4\d{15}), ok", found[1])[1]
    assert luhn(card) and card != "4070688330228692"
    assert all(0 < int(n) < 256 for n in re.fullmatch(r"at (\d+)\.(\d+)\.(\d+)\.(\d+)\.", found[2]).groups())
    assert re.fullmatch(r"to [a-z]{2}\.[a-z]{2}\d\d@[a-z]{4}\d\.example!", found[3])
    assert re.fullmatch(r"Frau [A-Z][a-z]+ kam", found[4]) and "Schmidt" not in found[4]
    him, her = re.fullmatch(r"Mr\. [A-Z][a-z]+ ([A-Z][a-z]+) met Mrs ([A-Z][a-z]+)", found[5]).groups()
    assert him == her != "Smith"
    assert re.fullmatch("Госпожа [А-Я][а-я]+а", found[6])


def test_different_values_stay_different_and_equal_ones_equal(spark):
    """Two-letter names at one domain collide often, so many must be drawn again."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    texts = [f"{a}{b}@x.org {a}{b}@x.org" for a in letters[:12] for b in letters]
    pairs = [found.split(" ") for found in replaced(spark, texts).values()]
    assert all(a == b for a, b in pairs)
    assert len({a for a, _ in pairs}) == len(texts)


def test_a_family_keeps_one_surname_however_many_there_are(spark):
    """Some first surrogates are equal among so many surnames, also of a family and of a man alone."""
    syllables = ["Ba", "Cle", "Dro", "Fi", "Gus", "Ha", "Jo", "Kry", "Lem", "Mo"]
    surnames = [a + (b + c).lower() for a in syllables for b in syllables for c in syllables]
    alone = len(surnames) // 2
    found = replaced(spark, [f"Mr. {s}" if i < alone else f"Mr. {s} met Mrs {s}" for i, s in enumerate(surnames)])
    families = [re.findall(r"(?:Mr\.|Mrs) (\w+)", text) for text in found.values()]
    assert all(len(set(family)) == 1 for family in families)
    assert len({family[0] for family in families}) == len(surnames)


def test_later_mentions_and_national_phone_numbers(spark):
    found = replaced(
        spark,
        ["Mr. John Smith came. Smith said that John's car is Smith's. Smithson left.", "Smith said so", "Call 555-123-4567, 01 23 45 67 89 or 0171-2345678.", "On 07.03.2026 12:30, 02-03-2026 and version 2.555.123.4567"],
    )
    given, surname = re.match(r"Mr\. (\S+) (\w+) came", found[0]).groups()
    assert found[0] == f"Mr. {given} {surname} came. {surname} said that {given}'s car is {surname}'s. Smithson left."
    assert given != "John" and surname != "Smith"
    assert found[1] == "Smith said so"
    assert re.fullmatch(r"Call \d{3}-\d{3}-\d{4}, 0\d \d\d \d\d \d\d \d\d or 0\d{3}-\d{7}\.", found[2])
    assert not re.search("555-123|23 45 67|2345678", found[2])
    assert found[3] == "On 07.03.2026 12:30, 02-03-2026 and version 2.555.123.4567"


def test_clean_and_odd_texts_stay(spark):
    texts = [None, "", "On 2026-03-02 version 2.0 had 1234567 users.", "1234567890123456 is no card", "AKIA123"]
    assert replaced(spark, texts) == dict(enumerate(texts))
    assert replaced(spark, texts[:0] or ["x"]) == {0: "x"}
    assert replace_personal_data(spark.createDataFrame([], SCHEMA), "key").count() == 0


def test_spellings_of_one_value_share_a_surrogate(spark):
    texts = ["4070688330228692 4070 6883 3022 8692", "(555) 123-4567, 555-123-4567 or 555 123 4567", "Ann@Mail.com ann@mail.com"]
    found = replaced(spark, texts)
    card = re.fullmatch(r"(\d{16}) (\d{4} \d{4} \d{4} \d{4})", found[0]).groups()
    assert card[0] == card[1].replace(" ", "") != "4070688330228692" and luhn(card[0])
    phones = re.fullmatch(r"(\(\d{3}\) \d{3}-\d{4}), (\d{3}-\d{3}-\d{4}) or (\d{3} \d{3} \d{4})", found[1]).groups()
    assert len({re.sub(r"\D", "", p) for p in phones}) == 1 and "4567" not in found[1]
    assert len(set(found[2].split(" "))) == 1 and "nn@" not in found[2]


def test_only_changed_values_are_counted(spark):
    docs = spark.createDataFrame([(0, "1234567890123456 is no card, x@y.org is an address", ""), (1, None, "")], SCHEMA)
    assert {r.doc_id: r.n_replaced for r in replace_personal_data(docs, "key").collect()} == {0: 1, 1: 0}


def test_only_texts_with_personal_data_are_shuffled(spark):
    docs = spark.createDataFrame([(0, "x@y.org", ""), (1, "clean", ""), (2, None, "")], SCHEMA)
    changed, clean = united_plans(replace_personal_data(docs, "key"))
    assert "Join" in changed and "Join" not in clean


def test_rows_with_one_id_or_none_are_treated_alike(spark):
    texts = [(7, "x@y.org"), (7, "x@y.org"), (7, "clean"), (None, "x@y.org"), (None, None), (None, "")]
    docs = spark.createDataFrame([(i, t, "") for i, t in texts], SCHEMA)
    rows = [(r.doc_id, r.text, r.n_replaced) for r in replace_personal_data(docs, "key").collect()]
    new = next(text for _, text, n in rows if n)
    assert new.endswith(".example")
    wanted = [(i, new, 1) if t == "x@y.org" else (i, t, 0) for i, t in texts]
    assert sorted(rows, key=str) == sorted(wanted, key=str)
