"""Removal of repeated passages against a plain search, on small made-up texts."""

import random
import re

import pytest

from airspark.llm import repeated_passages as R


def _plain(texts, size):
    """(words left, number of words, number removed) of each document, by comparing all windows."""
    seen, out = set(), {}
    for k in sorted(texts):
        w = re.findall(r"[^\x20\x09-\x0d]+", texts[k] or "")
        gone = set()
        for i in range(len(w) - size + 1):
            window = tuple(w[i:i + size])
            if window in seen:
                gone.update(range(i, i + size))
            seen.add(window)
        out[k] = (" ".join(x for i, x in enumerate(w) if i not in gone), len(w), len(gone))
    return out


def _texts():
    draw = random.Random(4)
    shared = [[f"s{draw.randrange(9)}" for _ in range(n)] for n in (6, 7, 12, 40)]
    texts = {}
    for k in range(120):
        words = []
        for _ in range(draw.randrange(7)):
            words += draw.choice(shared) if draw.random() < 0.5 else [f"w{draw.randrange(40)}" for _ in range(draw.randrange(15))]
        texts[k] = draw.choice([" ", "\n", " \t "]).join(words)
    return texts | {200: None, 201: "", 202: " \n ", 203: "a " * 50, 204: "A " * 9, 205: "é\u00a0x y " * 30, 206: texts[7], -5: texts[7],
                    207: " ".join(f"long{k % 5000}" for k in range(20000))}


@pytest.mark.parametrize(("size", "slice_bytes", "group_bytes"), [(6, 1 << 22, 1 << 23), (6, 500, 300), (1, 500, 300), (20, 2000, 100)])
def test_equals_plain_search(spark, monkeypatch, size, slice_bytes, group_bytes):
    # small slices and groups, so that repeats are found within and across them
    cut = R._suffixes
    monkeypatch.setattr(R, "GROUP_BYTES", group_bytes)
    monkeypatch.setattr(R, "_suffixes", lambda b, s, g: cut((x.slice(i, 3) for x in b for i in range(0, x.num_rows, 3)) if slice_bytes < 1 << 22 else b, s, g))
    texts = _texts()
    rows = spark.createDataFrame([(k, t, 1) for k, t in texts.items()], "doc_id long, text string, n_words int").repartition(4)
    got = {r["doc_id"]: (r["text"], r["n_words"], r["n_removed"]) for r in R.without_repeats(rows, size).collect()}
    assert got == _plain(texts, size)


def test_repeated_rows_null_ids_and_no_rows(spark):
    rows = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (None, "x a b c"), (2, None)], "doc_id long, text string")
    got = sorted(R.without_repeats(rows, 3).collect(), key=str)
    assert [tuple(r) for r in got] == [(1, "d", 4, 3), (1, "d", 4, 3), (2, "", 0, 0), (None, "x a b c", 4, 0)]
    assert R.without_repeats(rows.where("false"), 3).count() == 0
