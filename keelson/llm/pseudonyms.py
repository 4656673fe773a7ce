"""Replace personal numbers, dates and addresses by keyed pseudonyms of the same format.

Each value is split in two halves and run through a Feistel network whose
round function is keyed SHA-256. The result is a permutation of all values of
that format: equal values get equal pseudonyms in every document, different
ones never share one, and check digits stay valid. Only built-in expressions
are used, and a text is rewritten where it is read, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.joining import unused

ROUNDS = 4

#: Countries with account numbers (IBAN) and how many characters these have, country code and check digits included.
ACCOUNT_LENGTHS = (
    "AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BI27 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DJ27 DK18 DO28 EE20 EG29 "
    "ES24 FI18 FK18 FO18 FR27 GB22 GE22 GI23 GL18 GR27 GT28 HN28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20 "
    "LB28 LC32 LI21 LT20 LU20 LV21 LY25 MC27 MD24 ME22 MK19 MN20 MR27 MT31 MU30 NI28 NL18 NO15 OM23 PK24 PL28 PS29 "
    "PT25 QA29 RO24 RS22 RU33 SA24 SC31 SD18 SE24 SI19 SK24 SM27 SO23 ST25 SV28 TL23 TN24 TR26 UA29 VA22 VG24 XK20 YE30"
).split()


def account_pattern() -> str:
    """Account numbers as long as their country has them; for other countries 12 to 35 characters in groups of four."""
    by_length: dict[int, list[str]] = {}
    for entry in ACCOUNT_LENGTHS:
        by_length.setdefault(int(entry[2:]), []).append(entry[:2])
    known = [rf"(?:{'|'.join(countries)})\d\d(?: ?[A-Z0-9]){{{length - 4}}}" for length, countries in by_length.items()]
    others = rf"(?!{'|'.join(entry[:2] for entry in ACCOUNT_LENGTHS)})[A-Z]{{2}}\d\d(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{1,3}})?"
    return rf"\b(?=[A-Z]{{2}}\d\d)(?:{'|'.join([*known, others])})\b"


#: What is looked for, in the order in which it is tried at a place of the text. Repeated groups have
#: bounds (a host name has 127 parts at most), as Java's matcher goes one call deeper for each repeat.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9][A-Za-z0-9._%+-]*+@(?:[A-Za-z0-9-]+\.){1,126}[A-Za-z]{2,}",
    "iban": account_pattern(),
    "date": r"(?<![\d.-])(?:18|19|20)\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?![\d-])",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "ssn": r"(?<![\d-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\d-])",
    "card": r"(?<![\d-])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?![\d-])",
    "phone": r"(?<![\w+(])(?:(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d(?:[ .-]?\(?\d\)?){7,14})(?!\w)",
}
ANY = "|".join(PATTERNS.values())
DIGITS = "0123456789"
LETTERS = "abcdefghijklmnopqrstuvwxyz"

#: Dates are permuted among DATE_SIDE squared days from FIRST_DAY on, up to May 2096.
FIRST_DAY = "1850-01-01"
DATE_SIDE = 300


def _number(key: str, label: str, number: int, half: Column) -> Column:
    """A keyed pseudo-random number of up to 52 bits for one half of a value."""
    mixed = F.sha2(F.concat_ws("|", F.lit(key), F.lit(label), F.lit(number), half.cast("string")), 256)
    return F.conv(F.substring(mixed, 1, 13), 16, 10).cast("long")


def permute_number(value: Column, side: int, key: str, label: str) -> Column:
    """Keyed permutation of the whole numbers from 0 to side * side - 1."""
    state = F.struct(F.floor(value / side).alias("a"), (value % side).alias("b"))
    for number in range(ROUNDS):
        state = _then(
            state,
            lambda s, n=number: F.struct(
                s["b"].alias("a"), ((s["a"] + _number(key, label, n, s["b"])) % side).alias("b")
            ),
        )
    return _then(state, lambda s: s["a"] * side + s["b"])


def _then(value: Column, change) -> Column:
    """``change`` applied to a value that is computed once however often it is used."""
    return F.get(F.transform(F.array(value), change), F.lit(0))


def _shifted(half: Column, other: Column, key: str, label: str, number: int) -> Column:
    """Each letter or digit of ``half`` moved on within its kind by a keyed stream made from ``other``."""

    def moved(char: Column, i: Column) -> Column:
        kind = F.when(char.between("0", "9"), DIGITS).otherwise(LETTERS)
        step = _number(key, label, number, F.concat_ws("|", i, other)) % F.length(kind)
        at = F.instr(kind, F.lower(char))
        new = F.substring(F.concat(kind, kind), (at + step).cast("int"), F.lit(1))
        return F.when(at == 0, char).when(char.between("A", "Z"), F.upper(new)).otherwise(new)

    return F.array_join(F.transform(F.split(half, ""), moved), "")


def permute_text(value: Column, key: str, label: str) -> Column:
    """Keyed permutation of all texts with letters, capitals, digits and other signs at the same places."""
    middle = F.ceil(F.length(value) / 2).cast("int")
    state = F.struct(
        F.substring(value, F.lit(1), middle).alias("a"),
        F.substring(value, middle + 1, F.length(value)).alias("b"),
    )
    for number in range(0, ROUNDS, 2):
        state = _then(
            state,
            lambda s, n=number: F.struct(_shifted(s["a"], s["b"], key, label, n).alias("a"), s["b"].alias("b")),
        )
        state = _then(
            state,
            lambda s, n=number: F.struct(s["a"].alias("a"), _shifted(s["b"], s["a"], key, label, n + 1).alias("b")),
        )
    return _then(state, lambda s: F.concat(s["a"], s["b"]))


def _luhn_sum(digits: Column) -> Column:
    """Luhn sum of a text of digits whose last one is not doubled."""
    places = F.split(F.reverse(digits), "")
    worth = lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        (d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5).cast("int")
    )
    return F.aggregate(F.transform(places, worth), F.lit(0), lambda done, one: done + one)


def _refilled(shape: Column, chars: Column) -> Column:
    """``shape`` with its letters and digits replaced in turn by those of ``chars``."""
    gaps = F.split(shape, "[A-Za-z0-9]")
    return F.array_join(F.zip_with(gaps, F.split(chars, ""), lambda g, c: F.concat(g, F.coalesce(c, F.lit("")))), "")


def _card(value: Column, key: str) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    payload = permute_text(F.substring(digits, F.lit(1), F.length(digits) - 1), key, "card")
    whole = _then(payload, lambda p: F.concat(p, ((10 - _luhn_sum(F.concat(p, F.lit("0"))) % 10) % 10).cast("string")))
    return F.when(_luhn_sum(digits) % 10 == 0, _refilled(value, whole)).otherwise(value)


def _remainder_97(code: Column) -> Column:
    """Remainder by 97 of an account code whose letters count from 10 (A) to 35 (Z)."""
    return F.aggregate(
        F.split(code, ""),
        F.lit(0),
        lambda done, c: F.when(c.between("0", "9"), (done * 10 + c.cast("int")) % 97).otherwise(
            (done * 100 + F.ascii(c) - 55) % 97
        ),
    )


def _iban(value: Column, key: str) -> Column:
    code = F.regexp_replace(value, " ", "")
    country, account = F.substring(code, 1, 2), F.substring(code, F.lit(5), F.length(code))
    valid = _remainder_97(F.concat(account, F.substring(code, 1, 4))) == 1
    checked = _then(
        permute_text(account, key, "iban"),
        lambda a: F.concat(
            country,
            F.lpad((98 - _remainder_97(F.concat(a, country, F.lit("00")))).cast("string"), 2, "0"),
            a,
        ),
    )
    return F.when(valid, _refilled(value, checked)).otherwise(value)


def _ip(value: Column, key: str) -> Column:
    parts = F.split(value, r"\.")
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda done, p: done * 256 + p.cast("long"))
    return _then(
        permute_number(number, 1 << 16, key, "ip"),
        lambda n: F.concat_ws(".", *[F.shiftright(n, s).bitwiseAND(F.lit(255)).cast("string") for s in (24, 16, 8, 0)]),
    )


def _date(value: Column, key: str) -> Column:
    day = F.date_diff(F.try_to_date(value, "yyyy-MM-dd"), F.to_date(F.lit(FIRST_DAY)))
    moved = permute_number(day.cast("long"), DATE_SIDE, key, "date").cast("int")
    inside = day.between(0, DATE_SIDE * DATE_SIDE - 1)
    return F.when(inside, F.date_add(F.to_date(F.lit(FIRST_DAY)), moved).cast("string")).otherwise(value)


def _phone(value: Column, key: str) -> Column:
    """All but a leading country code is permuted."""
    code = F.regexp_extract(value, r"^(\+\d{1,3}(?=[ .(-]))?", 0)
    rest = F.substring(value, F.length(code) + 1, F.length(value))
    return F.concat(code, permute_text(rest, key, "phone"))


def _email(value: Column, key: str) -> Column:
    """The name and the host are permuted; the last part of the host stays."""
    name = F.regexp_extract(value, r"^(.*)\.[A-Za-z]+$", 1)
    return F.concat(permute_text(name, key, "email"), F.substring(value, F.length(name) + 1, F.length(value)))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value; a value that fails its check digits or range stays as it is."""
    is_a = lambda kind: value.rlike(f"^(?:{PATTERNS[kind]})$")
    return (
        F.when(is_a("email"), _email(value, key))
        .when(is_a("iban"), _iban(value, key))
        .when(is_a("date"), _date(value, key))
        .when(is_a("ip"), _ip(value, key))
        .when(is_a("ssn"), permute_text(value, key, "ssn"))
        .when(is_a("card"), _card(value, key))
        .otherwise(_phone(value, key))
    )


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal values in column text replaced, and their number as column n_replaced.

    Replaced are e-mail addresses, IBANs, payment cards (valid check digits
    only), US social security numbers, IPv4 addresses, ISO dates and phone
    numbers; the rest of the text and all other columns stay the same. Whoever
    has ``key`` can link or undo pseudonyms, so keep it secret. A null text
    stays null with 0 replaced; repeated rows stay repeated. A column
    n_replaced that ``docs`` already has is replaced.
    """
    text = F.col("text").cast("string")
    found = F.regexp_extract_all(text, F.lit(f"({ANY})"), F.lit(1))
    values, changed = unused(docs, "_values"), unused(docs, "_changed")
    pseudonyms = F.transform(F.col(values), lambda v: pseudonym(v, key))
    whole = F.array_join(
        F.zip_with(F.split(text, ANY, -1), F.col(changed), lambda gap, v: F.concat(gap, F.coalesce(v, F.lit("")))), ""
    )
    some = F.coalesce(F.size(values), F.lit(0)) > 0
    differing = F.size(F.filter(F.zip_with(values, changed, lambda a, b: a != b), lambda differs: differs))
    return (
        docs.withColumn(values, F.when(text.rlike("[0-9@]"), found))
        .withColumn(changed, F.when(some, pseudonyms))
        .withColumn("text", F.when(some, whole).otherwise(text))
        .withColumn("n_replaced", F.when(some, differing).otherwise(0))
        .drop(values, changed)
    )


def run_pseudonymise(spark: SparkSession, root: str, key: str = "change-me") -> DataFrame:
    """All documents under ``root`` with their personal values replaced."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return pseudonymise(docs.select("doc_id", "text"), key)
