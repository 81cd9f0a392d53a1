"""The secret scan on labelled findings that are made up here; none of the strings is a real credential."""

import random

import pytest
from pyspark.sql import functions as F

from retailbooks.llm import secret_scan
from retailbooks.llm.queries import vocabulary_path

HEX, LETTERS = "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"


def finding(dice):
    """A made-up text around one string, with its place and whether it counts as a secret."""
    words = lambda n: " ".join(dice.choices("the house has green windows and people like to read long books there".split(), k=n))
    digest, key = "".join(dice.choices(HEX, k=40)), "".join(dice.choices(LETTERS, k=dice.randint(20, 40)))
    lead, value, secret = dice.choice([
        ("token = ", digest, 1), ("api key: ", key, 1), ("password=", key, 1),
        ("commit ", digest, 0), ("checksum ", digest, 0), ("see ", "-".join(dice.choices(["garden", "windows", "people", "reading"], k=4)), 0)])
    path = dice.choice(["src/app.py", "docs/index.md"])
    if path.startswith("docs") and value == key and dice.random() < 0.5:
        lead, secret = "sample ", 0
    before = f"{words(6)} {lead}"
    return f"{before}{value} {words(3)}", path, len(before), len(before) + len(value), secret


@pytest.fixture(scope="module")
def findings():
    dice = random.Random(8)
    return [finding(dice) for _ in range(1500)]


@pytest.fixture(scope="module")
def model(spark, findings):
    rows = spark.createDataFrame([*findings[:1000], (None, None, 0, 0, 1), ("no label", "x", 0, 2, None)], "text string, path string, start long, end long, secret int")
    return secret_scan.fit(rows, vocabulary_path())


def test_held_out_findings_are_told_apart(spark, findings, model):
    held = findings[1000:]
    docs = spark.createDataFrame([(i, f[0], f[1]) for i, f in enumerate(held)], "doc_id int, text string, path string")
    found = {r["doc_id"]: r for r in secret_scan.secrets(docs, model, vocabulary_path(), path="path").collect()}
    right = sum(bool(found[i]["secrets"]) == bool(f[4]) for i, f in enumerate(held))
    assert len(found) == len(held) and right >= 0.97 * len(held)
    for i, (_, _, start, end, secret) in enumerate(held):
        assert found[i]["n_candidates"] == 1
        assert [(s["start"], s["end"]) for s in found[i]["secrets"]] in ([(start, end)], [])


def test_odd_texts(spark, findings, model):
    secret = next(f for f in findings if f[4])
    texts = [None, "", "short words only", "é" * 50, secret[0], secret[0], f"{secret[0]} é {secret[0]}", "a" * 200_000, "é " * 50_000 + secret[0]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").select("*", F.lit(1).alias("row"), F.lit(2).alias("Secrets"))
    found = {r["doc_id"]: r for r in secret_scan.secrets(docs, model, vocabulary_path()).collect()}
    assert [found[i]["n_candidates"] for i in range(9)] == [0, 0, 0, 0, 1, 1, 2, 1, 1]
    assert [len(found[i]["secrets"]) for i in (0, 1, 2, 3, 4, 5, 8)] == [0, 0, 0, 0, 1, 1, 1] and found[0]["row"] == 1
    assert found[4]["secrets"] == found[5]["secrets"] and found[8]["secrets"][0]["start"] == 100_000 + secret[2]
    assert secret_scan.secrets(docs.limit(0), model, vocabulary_path()).count() == 0


def test_dictionary_coverage():
    words = frozenset({"green", "greenhouse", "house"})
    assert secret_scan.covered("xxGreenHouse12", words) == pytest.approx(10 / 14)
    assert secret_scan.covered("greenxhouse", words) == pytest.approx(10 / 11)
    assert secret_scan.covered("", words) == 0
