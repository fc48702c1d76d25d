"""Token ids, stores, packing, totals and vectors: exact round trips and brute force."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from airspark.llm.near_vectors import near_vectors
from airspark.llm.packing import best_fit, pack, packed_sequences, reduce_by_dominance
from airspark.llm.token_store import fetch, find_places, read_store, write_store
from airspark.llm.token_totals import commit, totals

TEXTS = [(4, "Hello  world,\n\n it's 3 o'clock. "), (1, None), (2, ""), (3, " blank\tfirst é 世界 !!"), (9, "word " * 3000), (None, "no key"), (4, "again"),
         (5, "x<|endoftext|>y, and  one <|endoftext|> more")]  # made up: a special token's name within a text


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _ids(vocabulary, text):
    return Tokenizer.from_file(vocabulary).encode(text or "", add_special_tokens=False).ids


def test_store_round_trip(spark, vocabulary, tmp_path):
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string")
    path = str(tmp_path / "store")
    write_store(docs, vocabulary, path, end_id=2)
    rows = sorted(read_store(spark, path).collect(), key=lambda r: r["start"])
    order = sorted(TEXTS, key=lambda x: (x[0] is not None, x[0] or 0, x[1] or ""))
    assert [(r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist()) for r in rows] == [(k, _ids(vocabulary, t) + [2]) for k, t in order]
    assert [r["start"] for r in rows] == np.cumsum([0, *(r["n_tokens"] for r in rows)])[:-1].tolist()
    keys = spark.createDataFrame([(k,) for k in (4, 9, 77, 1234567, None)], "doc_id long")
    assert {r["doc_id"] for r in find_places(keys, path).collect()} == {4, 9}
    assert sorted(r["doc_id"] for r in fetch(keys, path).collect()) == [4, 4, 9]


def test_packing(spark, vocabulary):
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string")
    whole = packed_sequences(docs, vocabulary, 256, end_id=0).collect()
    ids = [np.frombuffer(r["ids"], "<u4").tolist() for r in whole]
    assert max(map(len, ids)) <= 256
    assert sorted(x for own in ids for x in own) == sorted(x for _, t in TEXTS for x in _ids(vocabulary, t) + [0])
    draw = random.Random(1)
    lengths = [draw.randint(1, 100) for _ in range(500)]
    placed = pack(spark.createDataFrame([(x, "old") for x in lengths], "length long, offset string"), 100).collect()
    rows = {}
    for r in sorted(placed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == rows.get(r["sequence_id"], 0)  # no gap
        rows[r["sequence_id"]] = r["offset"] + r["length"]
    assert sorted(r["length"] for r in placed) == sorted(lengths) and max(rows.values()) <= 100
    assert len(rows) <= 1.02 * sum(lengths) / 100 + 1


def test_dominance_fixes_only_what_is_best():
    fixed, left = reduce_by_dominance({60: 2, 40: 1, 95: 1, 30: 3, 10: 4}, 100)
    assert (1, (60, 40)) in fixed and (1, (95,)) in fixed
    made = fixed + best_fit(left, 100)
    assert sum(n for n, _ in made) == 4 and all(sum(x) <= 100 for _, x in made)


def test_best_fit_takes_the_least_room():
    assert sum(n for n, _ in best_fit(dict(Counter([54, 50, 44, 32, 31, 30, 26, 11, 9, 9])), 100)) == 3
    draw = random.Random(4)
    for _ in range(300):
        lengths = sorted((draw.randint(1, 40) for _ in range(draw.randint(0, 60))), reverse=True)
        rooms = []
        for x in lengths:
            room = min((r for r in rooms if r >= x), default=None)
            if room is None:
                rooms.append(50 - x)
            else:
                rooms[rooms.index(room)] -= x
        made = best_fit(dict(Counter(lengths)), 50)
        assert sorted(50 - sum(own) for n, own in made for _ in range(n)) == sorted(rooms)
        assert sorted((x for n, own in made for x in own * n), reverse=True) == lengths


def test_totals_follow_changes_once(spark, tmp_path):
    store = str(tmp_path / "totals")
    columns = "doc_id long, source string, lang string, tokenizer string, n_tokens long, deleted boolean"
    first = spark.createDataFrame([(1, "a", "en", "v1", 10, False), (2, "a", "en", "v1", 5, False), (3, "b", None, "v1", 7, None), (None, "a", "en", "v1", 99, False)], columns)
    second = spark.createDataFrame([(1, "b", "en", "v1", 12, False), (2, None, None, "v1", None, True), (8, "a", "en", "v1", 1, True), (3, "b", None, "v2", 8, False)], columns)
    assert commit(first, store, "one") and not commit(first, store, "one")
    assert commit(second, store, "two") and not commit(second, store, "two")
    got = {(r["source"], r["lang"], r["tokenizer"], r["documents"], r["tokens"]) for r in totals(spark, store).collect()}
    assert got == {("b", "en", "v1", 1, 12), ("b", None, "v1", 1, 7), ("b", None, "v2", 1, 8)}


def test_near_vectors(spark):
    draw = np.random.default_rng(2)
    base = draw.normal(size=(40, 12))
    vectors = {k: (base[k % 40] + 0.25 * draw.normal(size=12) * (k >= 40)).tolist() for k in range(160)}
    vectors |= {200: vectors[3], 201: [2 * x for x in vectors[3]]}
    odd = {300: None, 301: [], 302: [0.0] * 12, 303: [float("nan")] * 12, 304: [None] * 12, 305: [1.0, 2.0], 306: [float("inf")] * 12}
    x = np.array(list(vectors.values()))
    x /= np.linalg.norm(x, axis=1)[:, None]
    near = x @ x.T >= 0.9
    names, root = list(vectors), np.arange(len(x))
    for _ in names:
        root = np.array([root[row].min() for row in near])
    want = {k: (int(near[i].sum()) - 1, names[root[i]]) for i, k in enumerate(names)} | {k: (0, k) for k in odd}
    rows = spark.createDataFrame([*vectors.items(), *odd.items(), (5, vectors[5])], "vec_id long, embedding array<double>")
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors(rows).collect()} == want
