"""Personal data replaced by keyed, made-up data of the same kind.

The same person, address or number gets the same surrogate in every text, different ones
get different surrogates, and nobody can find the originals without the key.  Surrogates
keep the form: letters stay letters, a valid card number stays valid, a woman's name in
Cyrillic stays one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylake.functions.lineage import materialise

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
ADDRESS = r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w])"
CARD = r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w])"
PHONE = r"(?<![\w+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}|\(\d{3}\) ?\d{3}-\d{4})(?![\w])"
#: Numbers without a country's code: 555-123-4567, 01 23 45 67 89, 020 7946 0958, 0171-2345678.
NATIONAL_PHONE = r"(?<![\w+]|\d[.-])(?:(?:1[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}|0\d(?:[ .-]\d{2}){4}|0\d{2,4}[ /-]\d{3,4}[ -]?\d{3,4})(?![.-]?\d|\w)"
#: Titles that tell a person's gender, in English, German, French, Spanish and Russian.
MEN, WOMEN = r"Mr\.?|Herr|Monsieur|Señor|Господин", r"Mrs\.?|Ms\.?|Frau|Madame|Señora|Госпожа"
#: A capitalised word such as Smith, O'Brien or Smith-Jones, without the ending of "Smith's".
WORD = r"(?<![\p{L}])\p{Lu}(?:\p{L}+|(?=['’]\p{Lu}))(?:['’-](?:\p{Lu}\p{L}*|\p{L}{3,}))*"
NAME = rf"(?<![\p{{L}}])(?:{MEN}|{WOMEN}) {WORD}(?: {WORD})?"
ANY = "|".join((EMAIL, CARD, PHONE, NATIONAL_PHONE, ADDRESS, NAME))

GIVEN_NAMES = {
    ("latin", "man"): "Adam Bruno Carl David Emil Felix Hugo Ivan Jonas Leon Martin Oscar Paul Robin Simon Victor",
    ("latin", "woman"): "Alma Bella Clara Diana Elena Flora Greta Irene Julia Laura Maria Nina Olga Petra Sara Vera",
    ("cyrillic", "man"): "Антон Борис Виктор Глеб Денис Егор Иван Кирилл Лев Максим Никита Олег Павел Роман Семён Юрий",
    ("cyrillic", "woman"): "Алла Белла Вера Галина Дарья Елена Жанна Зоя Ирина Лариса Мария Нина Ольга Раиса Софья Юлия",
}
SYLLABLES = {
    "latin": "ba ko lu mer nis dor tal vin ras pel hof gan rit sol wen tor",
    "cyrillic": "ба ко лу мер нис дор тал вин рас пел хоф ган рит сол вен тор",
}
MAX_ATTEMPTS = 20


def _digest(key: str, *parts: Column) -> Column:
    """128 keyed hexadecimal digits."""
    return F.sha2(F.concat_ws("\x00", F.lit(key), *parts), 512)


def _byte(digest: Column, i: Column) -> Column:
    return F.conv(F.substring(digest, (i * 2) % 128 + 1, F.lit(2)), 16, 10).cast("int")


def _same_form(value: Column, digest: Column, fixed: Column) -> Column:
    """Every ASCII letter and digit after the first ``fixed`` characters replaced by one of its kind."""

    def letter(first: str, i: Column) -> Column:
        return F.char(F.lit(ord(first)) + _byte(digest, i) % 26)

    return F.array_join(
        F.transform(
            F.split(value, ""),
            lambda c, i: F.when(i < fixed, c)
            .when(c.between("0", "9"), (F.lit(2) + _byte(digest, i) % 8).cast("string"))
            .when(c.between("a", "z"), letter("a", i))
            .when(c.between("A", "Z"), letter("A", i))
            .otherwise(c),
        ),
        "",
    )


def _check_sum(number: Column) -> Column:
    """The Luhn sum of a number's digits, modulo 10."""
    digits = F.reverse(F.split(F.regexp_replace(number, r"\D", ""), ""))
    values = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d >= "5", 9).otherwise(0)))
    return F.aggregate(values, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0))) % 10


def _name_words(name: Column) -> Column:
    """Title, given name if there is one, and surname."""
    return F.split(F.regexp_replace(name, r"^(\S+) ", "$1\x00"), "[\x00 ]")


def _is_name(value: Column) -> Column:
    return value.rlike(r"^\p{L}+\.? ")


def _surname(word: Column) -> Column:
    """What a surname is known by: ``surname:`` and the word without a woman's ending in Cyrillic."""
    return F.concat(F.lit("surname:"), F.regexp_replace(word, r"(?<=\p{IsCyrillic})а$", ""))


def _is_card(value: Column) -> Column:
    return value.rlike(r"^\d") & (F.length(F.regexp_replace(value, r"\D", "")) > 12)


def _is_number(value: Column) -> Column:
    """Cards and phone numbers, not e-mail or IP addresses."""
    return value.rlike(r"^[+(\d]") & ~value.contains("@") & ~value.rlike(f"^(?:{ADDRESS})$")


def _plain(value: Column) -> Column:
    """One spelling of a value: capitals in an address and separators in a number don't matter."""
    groups = F.ltrim(F.regexp_replace(value, r"[^+\d]+", "-"), F.lit("-"))
    number = F.when(_is_card(value), F.regexp_replace(value, r"\D", "")).otherwise(groups)
    return F.when(value.contains("@"), F.lower(value)).when(_is_number(value), number).otherwise(value)


def _parts(value: Column) -> Column:
    """What gets a surrogate of its own: a name's surname and given name, or else the whole value."""
    words = _name_words(value)
    gender = F.when(value.rlike(f"^(?:{WOMEN}) "), "woman:").otherwise("man:")
    surname = _surname(F.element_at(words, -1))
    name = F.when(F.size(words) > 2, F.array(surname, F.concat(gender, F.get(words, F.lit(1))))).otherwise(F.array(surname))
    return F.when(_is_name(value), name).otherwise(F.array(_plain(value)))


def _new_word(part: Column, key: str, attempt: Column) -> Column:
    """Another surname or given name of the same script, after the same ``surname:``, ``man:`` or ``woman:``."""
    kind = F.substring_index(part, ":", 1)
    script = F.when(part.rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")
    options = F.create_map(*[x for (s, g), names in GIVEN_NAMES.items() for x in (F.lit(f"{s} {g}"), F.split(F.lit(names), " "))])
    given = F.try_element_at(options, F.concat_ws(" ", script, kind))
    syllables = F.element_at(F.create_map(*[x for s, t in SYLLABLES.items() for x in (F.lit(s), F.split(F.lit(t), " "))]), script)
    digest = _digest(key, part, attempt.cast("string"))
    surname = F.initcap(F.array_join(F.transform(F.sequence(F.lit(0), attempt + 3), lambda i: F.get(syllables, _byte(digest, i) % 16)), ""))
    # Double names after a collision, as there are few given names.
    first = F.array_join(F.transform(F.sequence(F.lit(0), attempt), lambda i: F.get(given, _byte(digest, i) % 16)), "-")
    return F.concat(kind, F.lit(":"), F.when(kind == "surname", surname).otherwise(first))


def surrogate(value: Column, key: str, attempt: Column) -> Column:
    """The replacement of one value or part of a name; a later ``attempt`` gives another one."""
    digest = _digest(key, value, attempt.cast("string"))
    at = F.instr(value, "@")
    domain = F.lower(F.substring(value, at + 1, F.length(value)))
    # People of one domain stay together, under a top-level domain that is never in use.
    host = _same_form(F.regexp_extract(domain, r"^([^.]+)", 1), _digest(key, domain), F.lit(0))
    # Longer names after several collisions, so that short addresses can't run out.
    person = F.concat(_same_form(F.substring(value, F.lit(1), at - 1), digest, F.lit(0)), F.when(attempt > 3, attempt.cast("string")).otherwise(""))
    octets = F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: (_byte(digest, i) % 254 + 1).cast("string"))
    card = F.regexp_replace(_same_form(value, digest, F.lit(1)), r"\d$", "0")
    valid_card = F.regexp_replace(card, r"0$", ((10 - _check_sum(card)) % 10).cast("string"))
    prefix = F.length(F.regexp_extract(value, r"^(?:\+\d{1,3}(?=\D)|0|1(?=\D))", 0))
    return (
        F.when(at > 0, F.concat(person, F.lit("@"), host, F.lit(".example")))
        .when(value.rlike(f"^(?:{ADDRESS})$"), F.array_join(octets, "."))
        .when(value.contains(":"), _new_word(value, key, attempt))
        .when(_is_card(value), F.when(_check_sum(value) == 0, valid_card).otherwise(value))
        .otherwise(_same_form(value, digest, prefix))
    )


def _found(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(ANY), F.lit(0))


def redrawn(found: DataFrame, key: str) -> DataFrame:
    """``value, attempt`` of the values and parts of names in ``found`` whose first surrogate is taken.

    A surrogate is taken if another value has it or it is itself found in the texts.  The
    smallest value keeps it and the others draw again, until all surrogates differ.
    """
    different = found.select(F.explode("found").alias("found")).distinct()
    values = materialise(different.select(F.explode(_parts(F.col("found"))).alias("value")).distinct(), "personal-data")
    attempts = values.select("value", F.lit(0).alias("attempt"))
    for round_no in range(MAX_ATTEMPTS):
        drawn = materialise(attempts.select("value", "attempt", surrogate(F.col("value"), key, F.col("attempt")).alias("new")), "surrogates")
        owners = drawn.groupBy("new").agg(F.min(F.struct("attempt", "value")).alias("owner"), F.count("*").alias("n"))
        real = values.select(F.col("value").alias("new"), F.lit(True).alias("real"))
        taken = owners.join(real, "new", "left").where("n > 1 OR real").select("new", "owner.value", "real")
        lost = drawn.join(taken.withColumnRenamed("value", "owner"), "new").where("(value != owner OR real) AND (value != new OR contains(value, ':'))")
        lost = materialise(lost.select("value", F.lit(round_no + 1).alias("attempt")), "surrogates-redrawn")
        if lost.isEmpty():
            return drawn.where("attempt > 0").select("value", "attempt")
        attempts = drawn.select("value", "attempt").join(lost.select("value"), "value", "left_anti").unionByName(lost)
    raise RuntimeError(f"surrogates still collide after {MAX_ATTEMPTS} draws")


def _interleaved(between: Column, found: Column) -> Column:
    return F.array_join(F.flatten(F.zip_with(between, found, lambda part, new: F.array(part, new))), "")


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` (``doc_id, text`` and more) as ``doc_id, text, n_replaced`` without the personal data.

    Finds e-mail and IP addresses, phone numbers, valid card numbers, names after a title, and
    the surnames and given names of these people wherever else their text has them.  A number
    spelled with other separators, or an address with other capitals, is the same one.  Texts
    without any stay as they are, null texts stay null, repeated rows are treated alike, and an
    empty table stays empty.

    Texts with personal data are searched once and set aside, as only they need the join with the
    values drawn again; all others pass through unshuffled.
    """
    personal = F.coalesce(F.col("text").rlike(ANY), F.lit(False))
    clean = docs.where(~personal).select("doc_id", "text", F.lit(0).cast("long").alias("n_replaced"))
    found = docs.where(personal).select("doc_id", "text", _found(F.col("text")).alias("found"))
    found = materialise(found, "texts-with-personal-data")
    again = redrawn(found, key)
    occurring = found.select("doc_id", F.explode(F.array_distinct(F.flatten(F.transform("found", _parts)))).alias("value"))
    special = occurring.join(again, "value").groupBy("doc_id").agg(F.collect_set(F.struct("value", "attempt")).alias("again"))
    special = special.select(F.col("doc_id").alias("special_id"), F.map_from_entries("again").alias("again"))
    joined = found.join(special, F.col("doc_id").eqNullSafe(F.col("special_id")), "left")
    people = F.flatten(F.transform(F.filter("found", _is_name), _parts))
    attempts = F.coalesce(F.col("again"), F.expr("cast(map() AS map<string, int>)"))
    joined = joined.select("doc_id", "text", "found", people.alias("people"), attempts.alias("again"))

    def new(part: Column) -> Column:
        return surrogate(part, key, F.coalesce(F.try_element_at(F.col("again"), part), F.lit(0)))

    def spelled(value: Column, new: Column) -> Column:
        """The surrogate's digits between the separators of a number; anything else as it is."""
        digits = F.split(F.regexp_replace(new, r"\D", ""), "")
        return F.when(_is_number(value), _interleaved(F.split(value, r"\d", -1), digits)).otherwise(new)

    def new_surname(word: Column) -> Column:
        return F.concat(F.substring_index(new(_surname(word)), ":", -1), F.regexp_extract(word, r"(?<=\p{IsCyrillic})а$", 0))

    def new_value(value: Column) -> Column:
        words = _name_words(value)
        given = F.when(F.size(words) > 2, F.substring_index(new(F.get(_parts(value), F.lit(1))), ":", -1))
        return F.when(_is_name(value), F.concat_ws(" ", F.get(words, F.lit(0)), given, new_surname(F.element_at(words, -1)))).otherwise(
            spelled(value, new(_plain(value)))
        )

    def known(word: Column) -> Column:
        return F.arrays_overlap("people", F.array(_surname(word), F.concat(F.lit("man:"), word), F.concat(F.lit("woman:"), word)))

    def new_mention(word: Column) -> Column:
        given = [F.when(F.array_contains("people", p), F.substring_index(new(p), ":", -1)) for p in (F.concat(F.lit(g), word) for g in ("man:", "woman:"))]
        return F.when(F.array_contains("people", _surname(word)), new_surname(word)).otherwise(F.coalesce(*given, word))

    def words_of(part: Column) -> Column:
        return F.regexp_extract_all(part, F.lit(WORD), F.lit(0))

    joined = joined.withColumn("new", F.transform("found", new_value))
    unchanged = F.size(F.filter(F.zip_with("found", "new", lambda old, new: old == new), lambda same: same))
    between = F.split("text", ANY, -1)
    named = F.size("people") > 0
    without_mentions = F.transform(between, lambda part: _interleaved(F.split(part, WORD, -1), F.transform(words_of(part), new_mention)))
    changed = _interleaved(F.when(named, without_mentions).otherwise(between), F.col("new"))
    mentions = F.when(named, F.size(F.filter(F.flatten(F.transform(between, words_of)), known))).otherwise(0)
    n_replaced = (F.size("found") - unchanged + mentions).cast("long")
    return joined.select("doc_id", changed.alias("text"), n_replaced.alias("n_replaced")).unionByName(clean)
