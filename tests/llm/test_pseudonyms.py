from __future__ import annotations

import re

from pyspark.sql import functions as F

from keelson.llm.pseudonyms import DATE_SIDE, permute_number, permute_text, pseudonymise


def luhn(number: str) -> bool:
    digits = [int(d) for d in reversed(re.sub(r"\D", "", number))]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def iban(code: str) -> bool:
    code = code.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def texts(spark, *given):
    rows = spark.createDataFrame(list(enumerate(given)), "doc_id long, text string")
    return [(r.text, r.n_replaced) for r in pseudonymise(rows, "key").orderBy("doc_id").collect()]


def test_values_keep_their_format(spark):
    # All values are made up or public examples.
    given = "call +1 (017) 555-7713 or a.b7@mail.example.com, 4111 1111 1111 1111, 10.20.30.40 on 1987-02-28; 078-05-1120; GB82 WEST 1234 5698 7654 32."
    (got, n), = texts(spark, given)
    assert n == 7
    shape = lambda s: re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", s)))
    ip = r"\d+\.\d+\.\d+\.\d+"
    assert re.sub(r"9+\.9+\.9+\.9+", "ip", shape(got)) == re.sub(r"9+\.9+\.9+\.9+", "ip", shape(given))
    assert luhn(re.search(r"(?:\d{4} ){3}\d{4}", got)[0])
    assert iban(re.search(r"GB\d\d.*(?=\.$)", got)[0])
    assert all(int(part) < 256 for part in re.search(ip, got)[0].split("."))
    assert not set(re.findall(r"\d{3,}", given)) & set(re.findall(r"\d{3,}", got))


def test_account_numbers_end_where_their_country_says(spark):
    # Public example numbers, and one of a country without a known length.
    numbers = ["AT61 1904 3002 3457 3201", "ES9121000418450200051332", "GB82 WEST 1234 5698 7654 32", "NO93 8601 1117 947", "ZZ65 1234 5678 9012"]
    assert all(map(iban, numbers))
    texts_of = {number: f"{number}, EUR" if number.startswith("ZZ") else f"{number} EUR 50 BIC" for number in numbers}
    for (got, n), number in zip(texts(spark, *texts_of.values()), numbers):
        assert n == 1 and got[len(number) :] == texts_of[number][len(number) :] and number not in got and iban(got[: len(number)])


def test_very_long_host_names_and_numbers(spark):
    for text in ("x@" + "a." * 100_000 + "com", "+1" + " 1" * 100_000, "GB82" + " 1234" * 50_000, "1." * 100_000):
        (got, _), = texts(spark, text)
        assert len(got) == len(text)


def test_columns_named_like_internal_ones_stay(spark):
    rows = spark.createDataFrame([(1, "a@b.example", 7, "x")], "doc_id long, text string, _values long, _CHANGED string")
    found = pseudonymise(rows, "key")
    assert found.columns == [*rows.columns, "n_replaced"] and found.first()[2:] == (7, "x", 1)


def test_equal_values_stay_linked_and_others_apart(spark):
    given = [f"id {n} at 10.0.{n % 256}.{n // 256}" for n in range(600)]
    got = [re.search(r"at (.*)", t)[1] for t, _ in texts(spark, *given)]
    assert len(set(got)) == 600
    (a, _), (b, _) = texts(spark, "x@y.example", "again: x@y.example, twice x@y.example")
    assert b.count(a) == 2


def test_numbers_without_valid_check_digits_and_plain_text_stay(spark):
    given = ["4111111111111112", "version 4.0 of 300.1.2.3, 12 of 1000000", "été 2024-13-45", ""]
    assert texts(spark, *given) == [(t, 0) for t in given]


def test_number_permutation_is_one_to_one(spark):
    n = DATE_SIDE * DATE_SIDE
    moved = spark.range(n).select(permute_number(F.col("id"), DATE_SIDE, "k", "l").alias("v"))
    assert moved.where(f"v between 0 and {n - 1}").distinct().count() == n


def test_text_permutation_is_one_to_one(spark):
    values = spark.range(10_000).selectExpr("lpad(cast(id as string), 4, '0') as v")
    moved = values.select(permute_text(values.v, "k", "l").alias("v"))
    assert moved.distinct().count() == 10_000 and moved.exceptAll(values).count() == 0


def test_odd_rows_stay(odd_docs, no_docs):
    found = pseudonymise(odd_docs, "key")
    assert found.select(odd_docs.columns).exceptAll(odd_docs).count() == 0
    assert found.count() == odd_docs.count() and pseudonymise(no_docs, "key").count() == 0
    plan = found._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
