"""Replace personal data with keyed surrogates of the same kind and format.

Found are e-mail addresses, phone numbers, payment card and bank account numbers, social security numbers,
IPv4 addresses and names behind a title.  A surrogate is a keyed permutation of the entity's own characters' classes: a digit becomes a
digit, a vowel a vowel and a consonant a consonant of the same script and case.  Each round changes one
half of the entity by amounts that depend on the other half, so it can be undone with the key.  Hence one
entity has one surrogate in all documents, different entities never share one, and nothing has to be
looked up or exchanged between tasks.

A name has any number of words.  Each word has its own surrogate, which also replaces it wherever it
recurs in the document without a title.  First names get an ending of their gender and script.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brandlens.llm.text import let



def _marked_latin(vowels: bool, lower: bool) -> str:
    """The Latin letters beyond ASCII that are, or derive from, vowels or consonants."""
    out = ""
    for char in map(chr, range(0xC0, 0x250)):
        kind, _, letter = unicodedata.name(char, "").partition(" LETTER ")
        if kind == ("LATIN SMALL" if lower else "LATIN CAPITAL") and (letter[0] in "AEIOUY") == vowels:
            out += char
    return out


# Characters that may stand for one another.
ALPHABETS = (
    "0123456789",
    "aeiouy", "bcdfghjklmnpqrstvwxz", "AEIOUY", "BCDFGHJKLMNPQRSTVWXZ",
    *[_marked_latin(vowels, lower) for vowels in (True, False) for lower in (True, False)],
    "аеёиоуыэюяєії", "бвгґджзйклмнпрстфхцчшщъь", "АЕЁИОУЫЭЮЯЄІЇ", "БВГҐДЖЗЙКЛМНПРСТФХЦЧШЩЪЬ",
    "αεηιουωάέήίόύώ", "βγδζθκλμνξπρσςτφχψ", "ΑΕΗΙΟΥΩΆΈΉΊΌΎΏ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ",
)
EMAIL = r"(?<![\w.+-])[\w.+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
IPV4 = rf"(?<![\w.])(?:{OCTET}\.){{3}}{OCTET}(?![\w]|\.\d)"
CARD = r"(?<![\w-])(?:\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}|3[47]\d{2}([ -]?)\d{6}\2\d{5})(?![\w-])"
PHONE = (
    r"(?<![\w(])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}"
    r"|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}([ .-])\d{3}\3\d{4}|0\d{2,4}[ /-]\d{5,8})(?!\w)"
)
SOCIAL = r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"
BANK = r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){3,7}(?: ?[A-Z\d]{1,3})?(?!\w)"
MEN = r"(?:Mr|Sir|Herrn?|Monsieur|Señor|Господин|Κύριος)"
WOMEN = r"(?:Mrs|Ms|Miss|Frau|Madame|Mademoiselle|Señorita|Señora|Госпожа|Κυρία)"
TITLE = rf"(?:{MEN}|{WOMEN}|Dra?|Professor|Prof|Доктор|Профессор)"
START, STOP = r"(?<![\p{L}\p{N}])", r"(?![\p{L}\p{N}])"
WORD = r"(?:\p{Lu}['’])?\p{Lu}\p{L}+(?:-\p{Lu}\p{L}+)*"
INITIALS = r"(?:\p{Lu}\. ?)*"
PARTICLES = r"(?:(?:von|van|der|den|de|del|della|di|da|du|la|le|zu|bin|al) )*"
TITLED = rf"{START}(?:{TITLE}\.? )+{INITIALS}{PARTICLES}{WORD}(?: {INITIALS}{PARTICLES}{WORD})*"
TITLES = rf"^(?:{TITLE}\.? )+"
ENTITY = "|".join((EMAIL, IPV4, CARD, PHONE, SOCIAL, BANK))
# What most texts lack can be told faster than the full pattern is searched.
HINT = rf"@|\d[\d .()/-]{{5,}}\d|[A-Z]{{2}}\d\d ?[A-Z\d]{{4}}|{TITLE}\.? "
# Endings of women's and men's first names by script.
ENDINGS = {r"\p{IsCyrillic}": ("а", "ий"), r"\p{IsGreek}": ("α", "ος"), "": ("a", "o")}


def _shift(text: Column, seed: Column) -> Column:
    """Move each character along its alphabet by an amount drawn from ``seed`` and its place."""

    def one(char: Column, place: Column) -> Column:
        out = char
        for letters in ALPHABETS:
            at = F.instr(F.lit(letters), char)
            step = F.pmod(F.xxhash64(seed, place), F.lit(len(letters))).cast("int")
            moved = F.substring(F.lit(letters), F.pmod(at - 1 + step, F.lit(len(letters))) + 1, F.lit(1))
            out = F.when((char != "") & (at > 0), moved).otherwise(out)
        return out

    return F.array_join(F.transform(F.split(text, ""), one), "")


def _next(text: Column) -> Column:
    """Each character replaced by the one after it in its alphabet."""

    def one(char: Column) -> Column:
        out = char
        for letters in ALPHABETS:
            after = F.translate(char, letters, letters[1:] + letters[0])
            out = F.when(F.instr(F.lit(letters), char) > 0, after).otherwise(out)
        return F.when(char == "", char).otherwise(out)

    return F.array_join(F.transform(F.split(text, ""), one), "")


def _permute(text: Column, key: str, kind: str | Column) -> Column:
    """Replace all characters of ``text`` within their alphabets, so that it never stays as it is.

    Different texts of a kind stay different, but for the few that the key would leave alone: those take the
    next character each, which another text's surrogate may equal.
    """
    kind = F.lit(kind) if isinstance(kind, str) else kind
    half = F.floor(F.length(text) / 2).cast("int")
    start = F.struct(F.substring(text, F.lit(1), half).alias("a"), F.substring(text, half + 1, F.length(text)).alias("b"))

    def step(pair: Column, turn: Column) -> Column:
        moved = _shift(pair["a"], F.xxhash64(F.lit(key), kind, F.length(text), turn, pair["b"]))
        return F.struct(pair["b"].alias("a"), moved.alias("b"))

    turns = F.array(*[F.lit(i) for i in range(4)])
    changed = F.aggregate(turns, start, step, lambda pair: F.concat(pair["a"], pair["b"]))
    return let(changed, lambda c: F.when(c == text, _next(text)).otherwise(c))


def _email(text: Column, key: str) -> Column:
    """Name and provider are replaced apart, so one provider stays one; the top-level domain stays."""
    return F.concat(
        _permute(F.substring_index(text, "@", 1), key, "mailbox"),
        F.lit("@"),
        _permute(F.regexp_extract(text, r"@(.*)\.[^.]+$", 1), key, "provider"),
        F.lit("."),
        F.substring_index(text, ".", -1),
    )


def _ipv4(text: Column, key: str) -> Column:
    """A permutation of all addresses, as two halves of 16 bits."""
    octets = F.transform(F.split(text, r"\."), lambda x: x.cast("int"))
    start = let(octets, lambda o: F.struct((o[0] * 256 + o[1]).alias("a"), (o[2] * 256 + o[3]).alias("b")))

    def step(pair: Column, turn: Column) -> Column:
        bits = F.pmod(F.xxhash64(F.lit(key), turn, pair["b"]), F.lit(65536)).cast("int")
        return F.struct(pair["b"].alias("a"), pair["a"].bitwiseXOR(bits).alias("b"))

    def written(pair: Column) -> Column:
        numbers = [F.floor(pair["a"] / 256), pair["a"] % 256, F.floor(pair["b"] / 256), pair["b"] % 256]
        return F.concat_ws(".", *[n.cast("string") for n in numbers])

    return F.aggregate(F.array(*[F.lit(i) for i in range(4)]), start, step, written)


def _check_sum(digits: Column) -> Column:
    """Sum of a card number's digits, every second one from the right doubled and its digits added."""
    odd = F.length(digits) % 2
    values = F.transform(F.filter(F.split(digits, ""), lambda c: c != ""), lambda c: c.cast("int"))
    doubled = F.transform(
        values, lambda v, i: F.when(i % 2 == odd, F.when(v > 4, 2 * v - 9).otherwise(2 * v)).otherwise(v)
    )
    return F.aggregate(doubled, F.lit(0), lambda a, b: a + b) % 10


def _card(text: Column, key: str) -> Column:
    """Issuer digit and grouping stay; the last digit keeps a valid number valid and an invalid one not."""
    body = F.concat(F.substring(text, 1, 1), _permute(F.substring(text, F.lit(2), F.length(text) - 2), key, "card"))
    digits = lambda c: F.regexp_replace(c, r"\D", "")
    last = F.pmod(_check_sum(digits(text)) - _check_sum(F.concat(digits(body), F.lit("0"))), F.lit(10))
    return F.concat(body, last.cast("string"))


def _name_words(text: Column) -> Column:
    """``word, first, woman`` of each word of the names behind a title in ``text``.

    All words but a name's last are first names.  Where the title leaves the gender open, the first name's
    last letter tells it.
    """

    def of_name(titled: Column) -> Column:
        words = F.regexp_extract_all(F.regexp_replace(titled, TITLES, ""), F.lit(WORD), F.lit(0))
        woman, man = titled.rlike(rf"{START}{WOMEN}\.? "), titled.rlike(rf"{START}{MEN}\.? ")
        return let(words, lambda w: F.transform(w, lambda x, i: F.struct(
            x.alias("word"), (i < F.size(w) - 1).alias("first"), (woman | (~man & x.rlike("[aeаяαη]$"))).alias("woman"))))

    return F.flatten(F.transform(F.regexp_extract_all(text, F.lit(TITLED), F.lit(0)), of_name))


def _name(entity: Column, names: Column, key: str) -> Column:
    """Replace each word of a name by its own surrogate; a surname keeps its last letter."""

    def ending(word: Column, woman: Column) -> Column:
        out = F.lit(None).cast("string")
        for script, (female, male) in reversed(ENDINGS.items()):
            out = F.when(word.rlike(f"^{script}"), F.when(woman, female).otherwise(male)).otherwise(out)
        return out

    def one(word: Column) -> Column:
        # A word that is a first name anywhere in the document is one everywhere in it.
        known = F.sort_array(F.filter(names, lambda n: n["word"] == word), asc=False)
        parts = let(F.get(known, F.lit(0)), lambda k: F.when(
            k["first"], F.struct(word.alias("changed"), ending(word, k["woman"]).alias("end"), F.lit("first name").alias("kind"))
        ).otherwise(F.struct(
            F.substring(word, F.lit(1), F.length(word) - 1).alias("changed"), F.right(word, F.lit(1)).alias("end"), F.lit("surname").alias("kind")
        )))
        return let(parts, lambda x: F.concat(_permute(x["changed"], key, x["kind"]), x["end"]))

    return F.array_join(F.transform(F.split(entity, " "), one), " ")


def surrogate(entity: Column, names: Column, key: str) -> Column:
    """The replacement of one found entity; ``names`` are the ``_name_words`` of its document."""
    return (
        F.when(entity.contains("@"), _email(entity, key))
        .when(entity.rlike(f"^{IPV4}$"), _ipv4(entity, key))
        .when(entity.rlike(f"^{CARD}$"), _card(entity, key))
        # A bank account keeps its country.
        .when(entity.rlike(r"^[A-Z]{2}\d{2}"), F.concat(F.left(entity, F.lit(2)), _permute(F.substring(entity, F.lit(3), F.length(entity)), key, "bank")))
        # A phone number keeps its country code.
        .when(
            entity.rlike(r"^[+(\d]"),
            let(
                F.regexp_extract(entity, r"^(?:\+\d{1,3}(?=[ .(-])|\+\d)?", 0),
                lambda code: F.concat(code, _permute(F.substring(entity, F.length(code) + 1, F.length(entity)), key, "phone")),
            ),
        )
        .otherwise(_name(entity, names, key))
    )


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replace personal data in ``text``; all other columns and texts stay as they are, repeated rows too.

    Adds ``n_private``, the number of replaced places, in place of a column so named.  ``key`` is a secret of the caller: the same key
    gives the same surrogates in every run.  A null text stays null.
    """

    def replaced(names: Column) -> Column:
        # Longer words first, so that "Smith-Jones" is not taken for "Smith".
        words = F.array_distinct(F.transform(names, lambda n: F.struct((-F.length(n["word"])).alias("n"), n["word"].alias("word"))))
        either = F.array_join(F.transform(F.sort_array(words), lambda w: w["word"]), "|")
        part = F.concat(F.lit(f"{INITIALS}(?:"), either, F.lit(")"))
        run = F.concat(F.lit(f"{ENTITY}|{START}"), part, F.lit(f"{STOP}(?: "), part, F.lit(f"{STOP})*"))
        pattern = F.when(F.size(names) > 0, run).otherwise(ENTITY)
        return let(pattern, lambda p: let(F.regexp_extract_all("text", p, F.lit(0)), lambda e: F.struct(
            F.when(F.size(e) > 0, put_back(e, F.split("text", p), names)).otherwise(F.col("text")).alias("text"),
            F.size(e).alias("n"))))

    def put_back(entities: Column, between: Column, names: Column) -> Column:
        parts = F.transform(
            between, lambda part, i: F.concat(part, F.coalesce(let(F.get(entities, i), lambda e: surrogate(e, names, key)), F.lit("")))
        )
        return F.array_join(parts, "")

    unchanged = F.struct(F.col("text").alias("text"), F.lit(0).alias("n"))
    text = F.when(F.col("text").rlike(HINT), let(_name_words(F.col("text")), replaced)).otherwise(unchanged)
    name = max([*docs.columns, ""], key=len) + "_private"  # no column's name
    return (
        docs.withColumn(name, text)
        .withColumn("text", F.col(name)["text"])
        .withColumn("n_private", F.coalesce(F.col(name)["n"], F.lit(0)))
        .drop(name)
    )
