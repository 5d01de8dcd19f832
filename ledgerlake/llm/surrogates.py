"""Replacing personal data and secrets by surrogates of the same kind.

A surrogate comes from the entity itself by a keyed permutation of all texts of
its format: digits stay digits, letters stay letters of their case and script,
separators stay in place.  So one entity has the same surrogate everywhere, two
entities never share one, and neither needs a table of entities or a shuffle.
Given names come from short lists by gender and script.  So that people who share
a surname stay apart, the permuted given name becomes a second surname.  Where a
text names them again without title, they get the same name again.

A surrogate can equal another entity of the table, more likely the more entities
there are.  Such entities get another surrogate, chosen over the whole table; only
these few are joined to the texts.  Everything else is a column expression,
evaluated where the text is.
"""

from __future__ import annotations

import os
import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import stored

_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_MALE = ["Mr", "Herr", "Sr", "M", "Monsieur", "Señor", "г-н", "господин"]
_FEMALE = ["Mrs", "Ms", "Miss", "Frau", "Sra", "Mme", "Madame", "Señora", "г-жа", "госпожа"]
_TITLE = rf"(?:{'|'.join(sorted(_MALE + _FEMALE, key=len, reverse=True))})\.? "
_NAME = r"\p{Lu}[\p{L}'-]*\p{Ll}"
#: Numbers of the +1 area have ten more digits, so what follows isn't theirs; others
#: have 8 to 15 digits in any grouping; those without "+" are grouped as in the +1 area.
_PHONES = [
    r"\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}",
    r"\+\(?[1-9](?:[ .()-]{0,2}\d){7,14}",
    r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{3})[ .-]?\d{3}[ .-]\d{4}",
]
#: What counts as personal data or a secret, by kind.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+",
    "password": r"(?i:(?<=\b(?:password|passwd|pwd|secret|api_key|token)=)[^\s\"',;]++)",
    "access_key": r"\bAKIA[0-9A-Z]{16}\b",
    "hex": r"\b(?=[a-fA-F]*+\d)(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})\b",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){3,7}(?: ?[0-9A-Z]{1,3})?\b",
    "phone": rf"(?<![\p{{L}}\p{{N}}+])(?:{'|'.join(_PHONES)})(?!\d)",
    "ip": rf"(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)",
    "card": r"(?<![\p{N}-])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?![\p{N}-])",
    "ssn": r"(?<![\p{N}-])\d{3}-\d{2}-\d{4}(?![\p{N}-])",
    "person": rf"(?<!\p{{L}}){_TITLE}{_NAME}(?: {_NAME})?(?!\p{{L}})",
}
ANY = "|".join(PATTERNS.values())
#: A title with two names, which may stand without title elsewhere in the text.
FULL_NAME = rf"(?<!\p{{L}}){_TITLE}({_NAME} {_NAME})(?!\p{{L}})"
#: Every entity holds one of these; most texts hold none, which is quick to see.
HINT = rf"[\d@=]|AKIA|(?<!\p{{L}}){_TITLE}\p{{Lu}}"

_DIGITS, _HEX = ["0123456789"], ["0123456789abcdef", "0123456789ABCDEF"]
_LETTERS = [
    *("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    *("àáâãäåæçèéêëìíîïñòóôõöùúûüý", "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÑÒÓÔÕÖÙÚÛÜÝ"),
    *("абвгдежзийклмнопрстуфхцчшщъыьэюя", "АБВГДЕЖЗИЙКЛМНОПРСТУФХЦЧШЩЪЫЬЭЮЯ"),
    *("αβγδεζηθικλμνξοπρστυφχψω", "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ"),
]
#: Further Latin letters, such as ł, ő and š, in lower and upper case.
_FURTHER = ["".join(c for c in map(chr, range(0x100, 0x180)) if of_case(c)) for of_case in (str.islower, str.isupper)]
_LETTERS += _FURTHER
#: First and last letters of scripts without case.
_SCRIPTS = ["את", "ءغ", "في", "अह", "กฮ", "ぁゖ", "ァヺ", "一龥", "가힣"]
#: What secrets hold besides letters and digits.
_MARKS = ["!#$%&()*+-./:<=>?@[\\]^_`{|}~"]
#: Vowels and consonants apart, so that surnames can still be spoken.
_SYLLABLES = [
    *("aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ", *_LETTERS[2:4], *_FURTHER),
    *("аеёиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "АЕИОУЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ", *_LETTERS[6:]),
]
#: Given names by gender and script.
GIVEN_NAMES = {
    ("male", "latin"): ["Adam", "Bruno", "Carlos", "David", "Emil", "Felix", "Hugo", "Jan", "Leo", "Martin", "Oscar", "Paul", "Simon", "Victor"],
    ("female", "latin"): ["Alice", "Bella", "Clara", "Diana", "Elena", "Flora", "Hanna", "Julia", "Laura", "Maria", "Nora", "Olivia", "Sara", "Vera"],
    ("male", "cyrillic"): ["Андрей", "Борис", "Виктор", "Денис", "Иван", "Максим", "Олег", "Павел", "Роман", "Юрий"],
    ("female", "cyrillic"): ["Алла", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Нина", "Ольга", "Софья", "Юлия"],
}

#: How many other surrogates an entity may try if its first one is taken.
ATTEMPTS = 16


def permuted(text: Column, key: str | Column, alphabets: list[str]) -> Column:
    """A keyed permutation of the texts of one format: each character moves
    within its alphabet, the others stay.  Four Feistel rounds; each shifts one
    half of the text by a hash of the other."""

    of_scripts = _SCRIPTS if alphabets[0] != _HEX[0] and len(alphabets) > 1 else []
    letters = F.array(*map(F.lit, alphabets))

    def moved(character: Column, by: Column) -> Column:
        """The character ``by`` places further in its alphabet."""
        place = lambda alphabet: F.pmod(F.instr(alphabet, character) - 1 + by, F.length(alphabet)).cast("int") + 1
        own = F.filter(letters, lambda alphabet: F.instr(alphabet, character) > 0)
        found = [F.get(F.transform(own, lambda alphabet: F.substring(alphabet, place(alphabet), F.lit(1))), F.lit(0))]
        if of_scripts:
            first, last = lambda script: F.ascii(script), lambda script: F.ascii(F.substring(script, 2, 1))
            own = F.filter(F.array(*map(F.lit, of_scripts)), lambda script: F.ascii(character).between(first(script), last(script)))
            code = lambda script: F.pmod(F.ascii(character) - first(script) + by, last(script) - first(script) + 1) + first(script)
            letter = lambda script: F.decode(F.unhex(F.lpad(F.hex(code(script).cast("long")), 8, "0")), "UTF-32")
            found.append(F.get(F.transform(own, letter), F.lit(0)))
        return F.coalesce(*found, character)

    def shifted(part: Column, other: Column, turn: Column) -> Column:
        characters = F.filter(F.split(part, ""), lambda c: c != "")
        digest = F.sha2(F.concat_ws("/", F.lit(key), turn.cast("string"), other), 256)
        by = lambda digits, i: F.conv(F.substring(digits, F.pmod(i * 3, F.lit(61)) + 1, F.lit(4)), 16, 10).cast("long")
        # In an array of its own, the digest is computed once for all characters.
        return F.transform(F.array(digest), lambda digits: F.array_join(F.transform(characters, lambda c, i: moved(c, by(digits, i))), ""))[0]

    half = F.floor(F.length(text) / 2).cast("int")
    halves = F.struct(F.substring(text, F.lit(1), half).alias("a"), F.substring(text, half + 1, F.length(text)).alias("b"))
    turned = F.aggregate(
        F.sequence(F.lit(1), F.lit(4)),
        halves,
        lambda s, turn: F.struct(s["b"].alias("a"), shifted(s["a"], s["b"], turn).alias("b")),
    )
    return F.concat(turned["a"], turned["b"])


def surrogate(entity: Column, key: str | Column) -> Column:
    """The surrogate of an entity that one of ``PATTERNS`` describes."""

    def rest_after(head: str, alphabets: list[str]) -> Column:
        """What ``head`` matches stays, the rest is permuted."""
        kept = F.regexp_extract(entity, head, 0)
        return F.concat(kept, permuted(F.substring(entity, F.length(kept) + 1, F.length(entity)), key, alphabets))

    octets = F.split(entity, r"\.")
    packed = F.array_join(F.transform(octets, lambda o: F.lpad(F.lower(F.hex(o.cast("long"))), 2, "0")), "")
    address = permuted(packed, key, _HEX)
    ip = F.array_join(F.transform(F.array(*map(F.lit, (1, 3, 5, 7))), lambda i: F.conv(F.substring(address, i, F.lit(2)), 16, 10)), ".")
    ending = F.regexp_extract(entity, r"\.[^.]+$", 0)
    email = F.concat(permuted(F.substring(entity, F.lit(1), F.length(entity) - F.length(ending)), key, _DIGITS + _LETTERS), ending)

    title = F.regexp_extract(entity, f"^{_TITLE}", 0)
    names = F.split(F.substring(entity, F.length(title) + 1, F.length(entity)), " ")
    gender = F.when(F.regexp_replace(title, r"\.? $", "").isin(_MALE), "male").otherwise("female")
    script = F.when(names[0].rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")
    given = F.coalesce(*[
        F.when((gender == g) & (script == s), F.get(F.array(*map(F.lit, n)), F.pmod(F.xxhash64(F.lit(key), names[0]), F.lit(len(n))).cast("int")))
        for (g, s), n in GIVEN_NAMES.items()
    ])
    surname = permuted(F.element_at(names, -1), key, _SYLLABLES)
    # Without hyphens of its own, so that it can be told from the first surname.
    second = F.translate(permuted(names[0], key, _SYLLABLES), "-", "'")
    person = F.concat(title, F.when(F.size(names) > 1, F.concat(given, F.lit(" "), surname, F.lit("-"), second)).otherwise(surname))

    made = {
        "email": email,
        "access_key": rest_after("^AKIA", _DIGITS + _LETTERS[:2]),
        "hex": F.when(entity.rlike("[A-F]"), permuted(entity, key, _HEX[1:])).otherwise(permuted(entity, key, _HEX[:1])),
        "ip": ip,
        "phone": rest_after(r"^(?:\+\d{1,3}(?=[ .(-]))?", _DIGITS),
        "card": permuted(entity, key, _DIGITS),
        "ssn": permuted(entity, key, _DIGITS),
        "iban": rest_after("^[A-Z]{2}", _DIGITS + _LETTERS[:2]),
        "person": person,
    }
    return F.coalesce(*[F.when(entity.rlike(f"^(?:{PATTERNS[kind]})$"), value) for kind, value in made.items()], permuted(entity, key, _DIGITS + _LETTERS + _MARKS))


def entities(text: Column) -> Column:
    """All personal data and secrets in a text, in order, repeats included."""
    return F.when(text.rlike(HINT), F.regexp_extract_all(text, F.lit(ANY), F.lit(0))).otherwise(F.array().cast("array<string>"))


def _with_names(text: Column, made: Callable[[Column], Column]) -> Column:
    """``made`` of a struct with the text's full names, once with and once without
    their titles, and the pattern of its entities and of these names."""
    names = F.struct(*[F.regexp_extract_all(text, F.lit(FULL_NAME), F.lit(group)).alias(name) for group, name in enumerate(["titled", "bare"])])
    # In arrays of their own, names and pattern are computed once for all entities.
    with_pattern = lambda n: F.struct(
        n["titled"].alias("titled"),
        n["bare"].alias("bare"),
        F.when(F.size(n["bare"]) == 0, ANY)
        .otherwise(F.concat(F.lit(rf"{ANY}|(?<!\p{{L}})(?=\p{{Lu}})(?:"), F.array_join(F.array_distinct(n["bare"]), "|"), F.lit(r")(?!\p{L})")))
        .alias("pattern"),
    )
    return F.transform(F.transform(F.array(names), with_pattern), made)[0]


def replaced(text: Column, key: str, others: Column | None = None) -> Column:
    """A struct of ``text`` with every entity exchanged for its surrogate, that in
    the map ``others`` if it has one there, and ``count``, how many were exchanged.
    Null stays null, and a text without entities stays as it is."""

    def exchanged(n: Column) -> Column:
        def new(found: Column) -> Column:
            place = F.array_position(n["bare"], found).cast("int")
            whole = F.struct(F.when(place > 0, F.get(n["titled"], place - 1)).otherwise(found).alias("entity"), (place > 0).alias("bare"))
            return F.transform(F.array(whole), lambda w: F.regexp_replace(made(w["entity"]), F.when(w["bare"], f"^{_TITLE}").otherwise("^$"), F.lit("")))[0]

        def made(entity: Column) -> Column:
            first = surrogate(entity, key)
            return first if others is None else F.coalesce(others[entity], first)

        found = F.transform(F.regexp_extract_all(text, n["pattern"], F.lit(0)), new)
        parts = F.struct(F.split(text, n["pattern"]).alias("between"), found.alias("new"))
        joined = lambda p: F.array_join(F.zip_with(p["between"], p["new"], lambda before, after: F.concat(before, F.coalesce(after, F.lit("")))), "")
        return F.transform(F.array(parts), lambda p: F.struct(joined(p).alias("text"), F.size(p["new"]).alias("count")))[0]

    return F.when(text.rlike(HINT), _with_names(text, exchanged)).otherwise(F.struct(text.alias("text"), F.lit(0).alias("count")))


def with_surrogates(text: Column, key: str) -> Column:
    """``text`` with every entity exchanged for its first surrogate."""
    return replaced(text, key)["text"]


def other_surrogates(found: DataFrame, key: str) -> DataFrame:
    """(entity, surrogate) for those of the distinct entities in ``found`` (entity)
    whose first surrogate is an entity itself or belongs to another one too.

    Each tries ``ATTEMPTS`` further keys.  A surrogate that several could have goes
    to the one with the fewest attempts, so no two share one.  Where a format has so
    few texts that all attempts are taken, the first surrogate stays.
    """
    made = stored(found.select("entity", surrogate(F.col("entity"), key).alias("surrogate")), "surrogates")
    entity = made.select(F.col("entity").alias("surrogate"))
    kept = made.groupBy("surrogate").agg(F.min("entity").alias("entity")).join(entity, "surrogate", "left_anti")
    open_ones = stored(made.select("entity").join(kept, "entity", "left_anti"), "colliding")
    tried = open_ones.select("entity", F.explode(F.sequence(F.lit(1), F.lit(ATTEMPTS))).alias("attempt"))
    tried = tried.withColumn("surrogate", surrogate(F.col("entity"), F.concat_ws("/", F.lit(key), F.col("attempt").cast("string"))))
    free = tried.join(entity.union(made.select("surrogate")), "surrogate", "left_anti")
    owned = free.groupBy("surrogate").agg(F.min(F.struct("attempt", "entity")).alias("owner"))
    return owned.groupBy("owner.entity").agg(F.min_by("surrogate", "owner.attempt").alias("surrogate"))


def replace_private(documents: DataFrame, key: str, text_col: str = "text", count_col: str | None = None) -> DataFrame:
    """``documents`` with surrogates in ``text_col``; rows and other columns stay.
    ``count_col`` names a new column for the number of replacements in each text."""
    # Equal texts share a hash; so may others, which then only know more surrogates.
    by_text = F.xxhash64(F.col(text_col))
    found = stored(documents.select(by_text.alias("text"), F.explode(F.array_distinct(entities(F.col(text_col)))).alias("entity")).distinct(), "entities")
    others = stored(other_surrogates(found.select("entity").distinct(), key), "other_surrogates")
    name = "_".join(["others", *documents.columns])
    of_texts = found.join(others, "entity").groupBy(F.col("text").alias(f"{name}_text"))
    of_texts = stored(of_texts.agg(F.map_from_entries(F.collect_list(F.struct("entity", "surrogate"))).alias(name)), "texts_with_others")
    joined = documents.join(of_texts, by_text == F.col(f"{name}_text"), "left")
    new = joined.withColumn(name, replaced(F.col(text_col), key, F.col(name)))
    counted = {count_col: F.col(name)["count"]} if count_col else {}
    return new.withColumns({text_col: F.col(name)["text"]} | counted).drop(name, f"{name}_text")


def secret_key() -> str:
    """The key in the environment variable SURROGATE_KEY, or else a new one that
    nobody knows.  Who has the key can turn surrogates back."""
    return os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)


def private_data_replaced(spark, tables_dir: str, key: str | None = None) -> DataFrame:
    """Every document of the corpus with surrogates for personal data and
    secrets, and how many entities were replaced in it."""
    key = key or secret_key()
    documents = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    return replace_private(documents.select("doc_id", "text"), key, count_col="n_replaced")
