"""Columns whose names clash with those of the operators, and every stage of the pipeline, on small made-up texts."""

import os
import random

import pytest

import corpus_pipeline
from airspark.llm.line_runs import without_later_copies
from airspark.llm.near_copies import without_near_copies
from airspark.llm.packing import pack
from airspark.llm.secrets import secrets, train_filter


def test_clashing_names(spark):
    names = ["row_", "_gone", "others", "component_id", "kept", "id", "spans", "n_removed"]
    run = "\n".join(f"line {k} of a text that is here twice" for k in range(9))
    rows = spark.createDataFrame([(k, t, *[f"{n}{k}" for n in names]) for k, t in enumerate([run, f"x\n{run}", "z"])], ["doc_id", "text", *names])
    got = sorted(without_near_copies(rows, 5, 80).collect())
    assert [r["doc_id"] for r in got] == [0, 2] and all(r[n] == f"{n}{r['doc_id']}" for r in got for n in names)
    got = sorted(without_later_copies(rows, 50).collect())
    assert [(r["text"], r["n_removed"]) for r in got] == [(run, 0), ("x", 9), ("z", 0)]
    assert all(r[n] == f"{n}{r['doc_id']}" for r in got for n in names[:-1])

    names = ["_part", "_number", "_before", "others", "offset"]
    pieces = spark.createDataFrame([(k + 1, *[f"{n}{k}" for n in names]) for k in range(6)], ["length", *names])
    got = pack(pieces, 7).collect()
    assert sum(r["length"] for r in got) == 21 and len({r["sequence_id"] for r in got}) == 3
    assert all(r[n] == f"{n}{r['length'] - 1}" for r in got for n in names[:-1])


def test_secrets_without_labels(spark):
    docs = spark.createDataFrame([(1, "set pwd=hunter2x and go", "a")], "doc_id long, text string, path string")  # a made-up password
    findings = spark.createDataFrame([], "path string, candidate string, beside array<string>, secret int")
    words = spark.createDataFrame([("go",)], "word string")
    model = train_filter(findings, words)
    assert model is None
    assert [tuple(r) for r in secrets(docs, model, words, "path").collect()] == [(1, "a", 1, "hunter2x", None, True)]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a folder of vocabulary files")
def test_every_stage(spark, tmp_path):
    draw = random.Random(1)
    good = lambda: "\n".join(" ".join(draw.choice(["river", "stone", "walks", "under", "light", "every"]) + str(draw.randrange(90)) for _ in range(12)) + "." for _ in range(12))
    texts = {k: good() for k in range(60)} | {k: "\n".join("$$ ## 99 !! %%" for _ in range(12)) for k in range(60, 90)}
    item = " ".join(f"item{k}" for k in range(30))
    passage = "\n".join(f"a shared line number {k} with words enough" for k in range(10))
    texts |= {100: texts[1], 101: texts[2] + " more", 102: item, 103: f"{texts[3][:300]}\n{passage}", 104: f"{passage}\n{good()}"}
    docs = spark.createDataFrame([(k, t, "en", "src", len(t)) for k, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long")
    folder = str(tmp_path / "tables")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, int(k < 60), 0) for k in range(90)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("i1", item)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    stages = dict(corpus_pipeline.STAGES)
    left = {name: {r["doc_id"]: r for r in stages[name](spark, docs, folder).collect()} for name in ("quality", "line_dedup", "near_dedup", "decontamination")}
    assert set(range(60)) <= set(left["quality"]) and not set(range(60, 90)) & set(left["quality"])
    assert passage in left["line_dedup"][103]["text"] and "shared" not in left["line_dedup"][104]["text"]
    assert {1, 2} <= set(left["near_dedup"]) and not {100, 101} & set(left["near_dedup"])
    assert set(texts) - set(left["decontamination"]) == {102}
    assert all(r.asDict().keys() == set(docs.columns) and r["n_chars"] == len(r["text"]) for rows in left.values() for r in rows.values())
    packed = corpus_pipeline.run(spark, folder).collect()
    assert 0 < len(packed) and all(len(r["ids"]) <= 4 * 2048 for r in packed)
    assert {d for r in packed for d in r["doc_ids"]} <= set(range(60)) | {101, 103, 104}  # of 101 its last line is left
