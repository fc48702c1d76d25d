"""Passages that stand earlier in a corpus, from suffix trees that are split by prefix and cut to what is asked.

A passage of ``size`` words that occurs twice is an inner node of the corpus's suffix tree at that
depth.  One tree of all suffixes would be many times as large as the texts, so:

* Suffixes are split by a prefix of half that size.  Neighbouring suffixes go by the smallest such
  prefix that one of them starts with, so that they travel together and share one record of
  their place; equal passages always meet.
* Each group of prefixes fits in memory.  Its task labels the edges below them with hashes, and the
  nodes with several leaves are the repeats.
* Passages that repeat within a few MB of text are found there.  A passage that stands in a third of
  all documents thus reaches its group once for each few MB.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airspark.llm.words import SPACED, mixed, paired, run_hashes, slices, text_bytes, words

#: Bytes of text whose suffixes share a group, on average.
GROUP_BYTES = 8 << 20

_RUNS = {"prefix": np.uint64, "id": np.int64, "text_key": np.int32, "start": np.int32, "n": np.int32, "labels": np.uint32}
_SPANS = {"id": np.int64, "text_key": np.int32, "first": np.int32, "last": np.int32}


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:len(values) - width + reach], values[width - reach:]) if reach < width else values


def _repeated(labels: np.ndarray, rank: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which windows have the label of one that ranks before them; ranks are 0 to n - 1.

    Rows that share an id and text are one document, so the same place in it isn't a repeat.
    """
    later = np.zeros(len(labels), dtype=bool)
    if len(labels):
        order = np.argsort(labels)
        begins = np.flatnonzero(np.concatenate([[True], np.diff(labels[order]) != 0]))
        at = np.empty(len(rank), dtype=np.int64)
        at[rank] = np.arange(len(rank))
        first = np.repeat(at[np.minimum.reduceat(rank[order], begins)], np.diff(np.append(begins, len(order))))
        later[order] = (ids[order] != ids[first]) | (starts[order] != starts[first])
    return later


def _spans(later: np.ndarray, owner: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index of the first window, first and last start of each run of neighbouring windows that repeat."""
    at = np.flatnonzero(later)
    new = np.ones(len(at) + 1, dtype=bool)
    new[1:-1] = (np.diff(at) != 1) | (np.diff(owner[at]) != 0) | (np.diff(starts[at]) != 1)
    begins = np.flatnonzero(new)
    return at[begins[:-1]], starts[at[begins[:-1]]], starts[at[begins[1:] - 1]]


def _packed(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    offsets = (cuts * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _suffixes(batches: Iterator[pa.RecordBatch], size: int, groups: int) -> Iterator[pa.RecordBatch]:
    """Windows of ``size`` words by group, and the spans of those that repeat within a slice."""
    half = max(1, size // 2)
    for part in slices(batches, "text"):
        part = part.take(pa.compute.sort_indices(part["id"]))
        ids, text_keys = part["id"].to_numpy(), part["text_key"].to_numpy()
        found = words(part["text"], SPACED, lower=False)
        labels = run_hashes(found.hashes, size)
        row = np.repeat(np.arange(len(ids)), np.diff(found.first))
        whole = np.flatnonzero(row[:len(labels)] == row[size - 1:])  # no window runs over the end of its text
        if not len(whole):
            continue
        prefix = _smallest(run_hashes(found.hashes, half), size - half + 1)[whole]
        labels, row, starts = labels[whole], row[whole], whole - found.first[row[whole]]
        later = _repeated(labels, np.arange(len(whole)), ids[row], starts)
        at, first, last = _spans(later, row, starts)
        spans = {"id": ids[row[at]], "text_key": text_keys[row[at]], "first": first, "last": last}

        keep = np.flatnonzero(~later)
        labels, row, starts, prefix = labels[keep], row[keep], starts[keep], prefix[keep]
        new = np.ones(len(keep), dtype=bool)
        new[1:] = (np.diff(prefix) != 0) | (np.diff(row) != 0) | (np.diff(starts) != 1)
        begins = np.flatnonzero(new)
        n = np.diff(np.append(begins, len(keep)))
        group = (mixed(prefix[begins]) % np.uint64(groups)).astype(np.int64)
        order = np.argsort(group, kind="stable")
        begins, n, group = begins[order], n[order], group[order]
        upto = np.concatenate([[0], np.cumsum(n)])
        windows = np.repeat(begins - upto[:-1], n) + np.arange(upto[-1])
        cuts = np.append(np.flatnonzero(np.concatenate([[True], np.diff(group) != 0])), len(group))
        runs = {"prefix": prefix[begins], "id": ids[row[begins]], "text_key": text_keys[row[begins]], "start": starts[begins], "n": n}
        columns = [pa.array(group[cuts[:-1]], pa.int32())]
        columns += [_packed(runs[c].astype(_RUNS[c]), cuts) for c in runs]
        columns.append(_packed((labels[windows] >> np.uint64(32)).astype(np.uint32), upto[cuts]))
        # spans found here go with the first group's row
        known = np.array([0] + [len(at)] * (len(cuts) - 1))
        columns += [_packed(spans[c].astype(t), known) for c, t in _SPANS.items()]
        yield pa.RecordBatch.from_arrays(columns, ["group", *_RUNS, *(f"known_{c}" for c in _SPANS)])


def _subtrees(group: pa.Table) -> pa.Table:
    """Spans of the windows in a group that stand earlier."""
    def column(name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(group[name].to_pylist()), dtype=kind)

    runs = {c: column(c, t) for c, t in _RUNS.items()}
    n = runs["n"].astype(np.int64)
    begins = np.cumsum(n) - n
    inside = np.arange(n.sum()) - np.repeat(begins, n)
    order = np.lexsort((runs["start"], runs["id"]))
    before = np.empty(len(n), dtype=np.int64)
    before[order] = np.cumsum(n[order]) - n[order]
    owner = np.repeat(np.arange(len(n)), n)
    starts = runs["start"][owner] + inside
    labels = paired(runs["prefix"][owner], runs["labels"].astype(np.uint64))
    later = _repeated(labels, before[owner] + inside, runs["id"][owner], starts)
    at, first, last = _spans(later, owner, starts)
    spans = {"id": runs["id"][owner[at]], "text_key": runs["text_key"][owner[at]], "first": first, "last": last}
    return pa.table({c: np.concatenate([spans[c].astype(t), column(f"known_{c}", t)]) for c, t in _SPANS.items()})


def _cut(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Words outside the spans, joined by one blank."""
    for part in slices(batches, "text"):
        data, _ = text_bytes(part["text"])
        found = words(part["text"], SPACED, lower=False)
        spans = part["spans"]
        counts = np.nan_to_num(pa.compute.list_value_length(spans).to_numpy(zero_copy_only=False)).astype(np.int64)
        spans, row = spans.flatten(), np.repeat(np.arange(part.num_rows), counts)
        change = np.zeros(len(found.begin) + 1, dtype=np.int64)
        np.add.at(change, found.first[row] + spans.field("first").to_numpy(), 1)
        np.add.at(change, found.first[row] + spans.field("last").to_numpy() + size, -1)
        kept = np.cumsum(change[:-1]) == 0
        change = np.zeros(len(data) + 1, dtype=np.int8)
        change[found.begin[kept]] += 1
        ends = found.end[kept]  # each text ends with a blank, so there is one after each word
        change[ends + 1] -= 1
        data = data.copy()
        data[ends] = 32
        n_kept = np.concatenate([[0], np.cumsum(kept)])[found.first]
        size_kept = np.concatenate([[0], np.cumsum(ends + 1 - found.begin[kept])])[n_kept]
        text = pa.Array.from_buffers(pa.large_string(), part.num_rows, [
            None, pa.py_buffer(size_kept.astype(np.int64)), pa.py_buffer(data[np.cumsum(change[:-1], dtype=np.int8) > 0])])
        n_words = np.diff(found.first)
        yield pa.RecordBatch.from_arrays(
            [part["doc_id"], pa.compute.utf8_rtrim(text, " ").cast(pa.string()), pa.array(n_words), pa.array(n_words - np.diff(n_kept))],
            ["doc_id", "text", "n_words", "n_removed"])


def without_repeats(docs: DataFrame, size: int = 20) -> DataFrame:
    """Texts without the words of any passage of ``size`` words that stands earlier.

    Words are runs of anything but ASCII white space, as they are written.  Earlier means in a document
    with a smaller doc_id, or nearer the start of the same one; passages are judged on the texts as given.
    Returns doc_id, text (the words left, joined by one blank), n_words and n_removed; other columns of
    ``docs`` aren't read.  A null text has no words.  A null doc_id comes before all others.  Rows
    that are the same get the same result; different texts that share a doc_id keep what repeats at the
    same word of both.
    """
    rows = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("id"),
                       F.hash("text").alias("text_key"), F.concat(F.coalesce("text", F.lit("")), F.lit(" ")).alias("text"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = 1 + total // GROUP_BYTES
    binary = ", ".join(f"{c} binary" for c in [*_RUNS, *(f"known_{c}" for c in _SPANS)])
    windows = rows.drop("doc_id").mapInArrow(lambda batches: _suffixes(batches, size, groups), f"group int, {binary}")
    spans = windows.groupBy("group").applyInArrow(_subtrees, "id long, text_key int, first int, last int")
    spans = spans.groupBy("id", "text_key").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    return (rows.join(spans, ["id", "text_key"], "left").select("doc_id", "text", "spans")
            .mapInArrow(lambda batches: _cut(batches, size), docs.select("doc_id").schema.simpleString()[7:-1].replace(":", " ") + ", text string, n_words long, n_removed long"))
