"""Batches added to a stored index, against a search of every passage; all texts are made up here."""

import random

import pytest

from retailbooks.llm import repeat_index

LENGTH = 30


def covered(own: bytes, others: list[bytes]) -> bytes:
    """What is left of a text without the passages that stand in others, or at two places of its own."""
    gone = bytearray(len(own))
    for a in range(len(own) - LENGTH + 1):
        passage = own[a : a + LENGTH]
        if any(passage in other for other in others) or own.find(passage) != a or own.find(passage, a + 1) >= 0:
            gone[a : a + LENGTH] = b"\1" * LENGTH
    return bytes(b for b, g in zip(own, gone, strict=True) if not g)


def test_every_batch_is_scanned_against_all_before_it(spark, tmp_path):
    dice = random.Random(4)
    word = lambda: "".join(dice.choices("abcdé", k=dice.randint(2, 6)))
    shared = [" ".join(word() for _ in range(12)) for _ in range(5)]
    text = lambda: " ".join([*(word() for _ in range(8)), dice.choice(shared), *(word() for _ in range(8))])
    batches = [[text() for _ in range(6)] + [None, ""] for _ in range(5)]
    batches[3][0] = batches[0][0]
    before, sizes = [], []
    for i, batch in enumerate(batches):
        rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(batch)], "doc_id long, text string, kept string")
        found = repeat_index.add_documents(rows, f"{tmp_path}/index", LENGTH)
        assert found.columns == ["doc_id", "n_bytes", "removed", "kept", "passages"]
        data = [(t or "").encode() for t in batch]
        want = {i: covered(own, before + data[:i] + data[i + 1 :]) for i, own in enumerate(data)}
        assert {r.doc_id: bytes(r.kept) for r in found.collect()} == want, i
        before += data
        sizes.append([level.n_docs for level in repeat_index.levels(spark, f"{tmp_path}/index")])
    assert sizes == [[8], [16], [16, 8], [32], [32, 8]]


def test_empty_batches_and_other_lengths(spark, tmp_path):
    index = f"{tmp_path}/index"
    none = spark.createDataFrame([], "doc_id long, text string")
    assert repeat_index.add_documents(none, index, LENGTH).collect() == [] and repeat_index.levels(spark, index) == []
    one = spark.createDataFrame([(1, "a made-up text")], "doc_id long, text string")
    assert [r.kept for r in repeat_index.add_documents(one, index, LENGTH, as_text=True).collect()] == ["a made-up text"]
    assert repeat_index.add_documents(none, index, LENGTH).collect() == [] and len(repeat_index.levels(spark, index)) == 1
    with pytest.raises(ValueError, match="30 bytes"):
        repeat_index.add_documents(one, index, LENGTH + 1)
