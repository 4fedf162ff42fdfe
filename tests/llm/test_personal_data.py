"""Personal data by pattern, against Python's regular expressions.  All addresses and numbers are made up."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from launchlens.llm.personal_data import find_personal_data, sanitised

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def accepted(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {"email": True, "ip": kind != "ip" or all(int(p) < 256 for p in value.split(".")),
            "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


def base_spans(text):
    return [(kind, m.start(), m.end()) for kind, pattern in PLAIN.items()
            for m in re.finditer(pattern, text or "") if accepted(kind, m[0])]


def test_patterns_match_their_plain_form(spark):
    rng = random.Random(8)
    bits = ["@", ".", "-", " ", "+", "%", "_", "a", "é", "𝒳", "1", "22", "255", "256", "0", "a@b.c", "1.2.3.4",
            "4111 1111 1111 1111", "+1 (743) 555-3824", "\n", "(", ")", "4111111111111111"]
    texts = [None, "", "1" * 3000, "a" * 3000, "a." * 2000, "1 " * 20_000, "+1" * 9000, "a@b.c" * 300,
             "x@y" + ".z" * 9000, "1.2.3.4.5.6.7.8", "300.1.1.1.1", "00001.2.3.4"]
    texts += ["".join(rng.choice(bits) for _ in range(rng.randrange(1, 25))) for _ in range(1500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "found long, text string")
    rows = find_personal_data(docs.repartition(4)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r["document"]["found"]]
        got = [(s["kind"], s["start"], s["end"]) for s in r["spans"] if s["kind"] != "term"]
        assert got == base_spans(text), repr(text[:200])


def test_words_that_name_the_same_person_are_hidden(spark):
    rng = random.Random(2)
    filler = lambda n: " ".join(rng.choice("abcdefghijklmnop") + rng.choice("xyz") for _ in range(n))
    texts = [f"{filler(9)} Zoltan zk7@mail.test {filler(9)}" for _ in range(6)]
    texts += [f"{filler(30)} u{i}@mail.test {filler(9)}" for i in range(20)] + [filler(40) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_personal_data(docs).withColumn("clean", sanitised(F.col("document.text"), F.col("spans")))
    for r in found.collect():
        terms = [r["document"]["text"][s["start"]:s["end"]] for s in r["spans"] if s["kind"] == "term"]
        if r["document"]["doc_id"] < 6:
            assert "Zoltan" in terms and "Zoltan" not in r["clean"] and "<EMAIL>" in r["clean"]
        else:
            assert not terms
        assert "@" not in r["clean"]


def hidden_words(spark, texts):
    """The words hidden in each text, by its place in the list."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r["document"]["doc_id"]: [r["document"]["text"][s["start"]:s["end"]] for s in r["spans"] if s["kind"] == "term"]
            for r in find_personal_data(docs).collect()}


def test_a_word_beside_an_address_seen_once_is_hidden(spark):
    texts = ["ask Zoltan at zk7@mail.test for the key"] + ["ask at the door for the key"] * 3
    texts += [f"ask for the key at door {i}" for i in range(100)]
    assert hidden_words(spark, texts)[0] == ["Zoltan"]


def test_copies_of_a_text_do_not_shield_its_revealing_word(spark):
    texts = ["ask Zoltan at zk7@mail.test for the key"] * 200 + ["write to Zoltan or zk7@mail.test about the door"]
    texts += [f"ask for the key or write about the door {i}" for i in range(100)]
    hidden = hidden_words(spark, texts)
    assert all("Zoltan" in hidden[i] for i in range(201))


def test_a_revealing_word_is_hidden_wherever_it_stands(spark):
    far = " ask for the key at the door" * 40
    texts = [f"Zoltan{far} zk7@mail.test{far} (zoltan)"] + [f"{far} {i}" for i in range(100)]
    assert hidden_words(spark, texts)[0] == ["Zoltan", "zoltan"]


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    only = find_personal_data(spark.createDataFrame([("a@b.c",), (None,)], "text string"), with_text=False)
    assert sorted(len(r["spans"]) for r in only.collect()) == [0, 1]
