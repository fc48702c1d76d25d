"""Operators on texts against brute force, on small made-up rows with odd ones among them."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from airspark.llm.components import connected_components
from airspark.llm.decontamination import benchmark_matches, is_contaminated, n_hit, without_spans
from airspark.llm.line_quality import held_out, train_field, with_quality
from airspark.llm.line_runs import without_later_copies
from airspark.llm.near_copies import near_copies, without_near_copies
from airspark.llm.secrets import candidates, secrets, train_filter
from airspark.llm.toxicity import train_chain, with_toxicity
from corpus_pipeline import decontamination

DOCS = "doc_id long, text string"


def _groups(links, nodes):
    root = {k: k for k in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components(spark):
    links = [(k, k + 1) for k in range(1, 30)] + [(50, 40), (40, 50), (60, 60), (41, 40), (None, 3)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {k: 1 for k in range(1, 31)} | {40: 40, 41: 40, 50: 40}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("size", [2, 5])
def test_near_copies(spark, size):
    draw = random.Random(size)
    texts = {}
    for group in range(12):
        words = [f"w{draw.randrange(500)}" for _ in range(60)]
        for _ in range(6):
            own = list(words)
            for _ in range(draw.randrange(4)):
                own[draw.randrange(60)] = "changed"
            texts[len(texts)] = " ".join(own)
    texts |= {100: None, 101: "", 102: " \t\n", 103: "one", 104: "ONE", 105: texts[0].upper()}

    def shingles(text):
        words = (text or "").lower().split()
        n = min(size, len(words))
        return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if n else set()

    sets = {k: shingles(t) for k, t in texts.items()}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = _groups(links, sets)
    rows = spark.createDataFrame([(k, t, "x") for k, t in texts.items()] + [(3, texts[3], "x"), (None, "one", "x")], DOCS + ", component string")
    got = near_copies(rows, size, 80).collect()
    assert {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in got if r["doc_id"] is not None} == {(k, len(sets[k]), want[k]) for k in sets}
    assert len(got) == len(texts) + 2 and all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got if r["doc_id"] is not None)
    kept = without_near_copies(rows, size, 80)
    assert kept.columns == rows.columns and kept.count() == len(set(want.values())) + 1


def test_near_copies_with_a_shared_doc_id(spark):
    a, b, c, d = (" ".join(f"{x}{k}" for k in range(60)) for x in "abcd")
    docs = [(1, a), (1, b), (2, f"{a} more"), (3, f"{b} more"), (4, c), (5, d), (5, f"{d} more"), (5, d), (6, None), (6, "")]
    kept = [tuple(r) for r in without_near_copies(spark.createDataFrame(docs, DOCS)).collect()]
    assert {x for x in kept if x[0] != 5} == {(1, a), (1, b), (4, c), (6, None), (6, "")}
    assert len(kept) == 6


def test_benchmark_passages(spark):
    items = [(1, "the cat sat on the mat today"), (2, "cat"), (3, ""), (4, None), (5, "a b c d"), (None, "zz")]
    docs = [(1, "So, the CAT sat on the mat today. Yes"), (2, None), (3, ""), (4, "a b c a b c d"), (5, "zz top"), (6, "é the cat sat on")]
    rows = benchmark_matches(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string"), 5)
    got = {r["doc_id"]: r[1:] for r in rows.select("doc_id", "n_words", n_hit(), "item_ids", is_contaminated(), without_spans()).collect()}
    assert got == {
        1: (9, 7, ["1", "2"], True, "So, . Yes"), 2: (0, 0, [], False, None), 3: (0, 0, [], False, ""),
        4: (7, 4, ["5"], True, "a b c "), 5: (2, 0, [], False, "zz top"), 6: (5, 1, ["2"], True, "é the  sat on")}


def test_passages_are_cut_from_documents_that_stay(spark, tmp_path):
    passage, own = (" ".join(f"{x}{k}" for k in range(n)) for x, n in (("item", 15), ("word", 400)))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = [(1, f"{own} {passage}. End", 0), (2, f"Mostly {passage}", 0), (3, own, len(own)), (4, None, None)]
    kept = decontamination(spark, spark.createDataFrame(docs, DOCS + ", n_chars int"), str(tmp_path)).collect()
    assert sorted(tuple(r) for r in kept) == [(1, f"{own} . End", len(own) + 6), (3, own, len(own)), (4, None, None)]


def test_repeated_line_runs(spark):
    draw = random.Random(3)
    kinds = ["a b c", "d", "e f", "g h i j", "", "k l", "m n o p q r"]
    texts = ["\n".join(draw.choice(kinds) for _ in range(draw.randint(1, 9))) for _ in range(50)]
    texts[7], texts[9] = texts[3], f"x\n{texts[3]}\ny"
    lines, first, want = [t.split("\n") for t in texts], {}, {}
    runs = [(k, i, j) for k, own in enumerate(lines) for i in range(len(own)) for j in range(i + 1, len(own) + 1)
            if sum(x.count(" ") + 1 for x in own[i:j]) >= 7]
    for k, i, j in runs:
        first.setdefault(tuple(lines[k][i:j]), (k, i))
    for k, own in enumerate(lines):
        gone = {x for d, i, j in runs if d == k and first[tuple(own[i:j])] != (k, i) for x in range(i, j)}
        want[k] = "\n".join(x for i, x in enumerate(own) if i not in gone)
    rows = spark.createDataFrame([*enumerate(texts), (90, None)], DOCS)
    assert {r["doc_id"]: r["text"] for r in without_later_copies(rows, 7).collect()} == want | {90: None}
    assert without_later_copies(rows.where("false"), 7).count() == 0


def test_quality_of_held_out_documents(spark):
    draw = random.Random(5)
    text = lambda good: "\n".join(" ".join(draw.choice(["plain", "words", "here"] if good else ["BUY!!", "NOW$$", "99%"]) for _ in range(8)) for _ in range(4))
    truth = {k: int(k % 3 > 0) for k in range(300)}
    docs = spark.createDataFrame([(k, text(x), "s") for k, x in truth.items()] + [(900, None, "s"), (901, "", "s")], DOCS + ", score string")
    labels = spark.createDataFrame([*truth.items(), (5, None)], "doc_id long, quality int")
    got = with_quality(docs, train_field(docs, labels)).where(held_out() | (F.col("doc_id") >= 900)).collect()
    assert all(0 <= r["score"] <= 1 for r in got)
    assert all((r["score"] >= 0.3) == (truth[r["doc_id"]] == 1) for r in got if r["doc_id"] < 900)
    assert with_quality(docs, train_field(docs, labels.where("false"))).first()["score"] == 0.5


def test_toxic_categories(spark):
    draw = random.Random(6)
    rows, labels = [(900, None), (901, "")], []
    for k in range(400):
        rude, threat = k % 4 == 0, k % 6 == 0
        words = [f"w{draw.randrange(80)}" for _ in range(20)] + ["fool"] * rude + ["beware"] * threat
        rows.append((k, " ".join(words)))
        labels.append((k, int(rude), int(threat), int(rude or threat)))
    docs, names = spark.createDataFrame(rows, DOCS), ["rude", "threat", "toxic"]
    chain = train_chain(docs, spark.createDataFrame(labels[:300], "doc_id long, rude int, threat int, toxic int"), names)
    got = {r["doc_id"]: r for r in with_toxicity(docs, chain, names).collect()}
    assert all((got[k][f"p_{x}"] >= 0.5) == bool(y) for k, *ys in labels[300:] for x, y in zip(names, ys))
    assert got[900]["p_toxic"] == got[901]["p_toxic"] < 0.5


def test_secrets(spark):
    made = lambda k: hashlib.sha1(str(k).encode()).hexdigest()  # made-up keys and commits
    rows = [(k, f'set token = "{made(k)}" in it' if k % 2 else f"see commit {made(k)} for it", "a/b.py") for k in range(200)]
    docs = spark.createDataFrame(rows + [(900, None, None), (901, "", "x"), (902, "nothing here", "x")], DOCS + ", path string")
    words = spark.createDataFrame([("commit",), ("see",)], "word string")
    found = candidates(docs, "path")
    assert found.count() == 200
    findings = found.where("doc_id < 120").selectExpr("*", "cast(doc_id % 2 as int) secret")
    got = secrets(docs, train_filter(findings, words), words, "path").collect()
    assert len(got) == 200 and all(r["is_secret"] == bool(r["doc_id"] % 2) for r in got)
