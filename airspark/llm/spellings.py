"""Spelling variants: words that are one edit apart, found on the frontier of a trie that is kept as a table.

A state is (word, position, node, edits).  As long as no edit is spent, a word walks its own path, so all its
states are known at once.  The edge table says which other letters go on from a node; each gives a state with the
edit spent.  From there on only the word's own letters may follow, and since a node is named by the hash of
its letters, the state can name the node where it must end.  If a word ends there, the two are neighbours.

An edit in the second half of a word branches off its prefix, one in the first half off its suffix, in a trie
of reversed words.  Near the root of a trie most letters go on from most nodes; no state branches there.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airspark.llm.tables import written
from airspark.llm.words import mixed, paired, powers, slices, text_bytes

_ASCII = np.isin(np.arange(256) | 32, np.arange(ord("a"), ord("z") + 1))
_ASCII[128:] = False
_LOWER = np.where(_ASCII, np.arange(256) | 32, np.arange(256)).astype(np.uint8)
_LETTERS = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
#: Longer runs of letters are few, and get their checksums one by one.
_SHORT = 40


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


def _checksums(letters: np.ndarray, begin: np.ndarray, size: np.ndarray, state: np.ndarray) -> np.ndarray:
    """CRC-32 of each run of letters, going on from the checksum of what stands before it."""
    out = ~state
    at = np.flatnonzero(size <= _SHORT)
    for k in range(_SHORT):
        at = at[size[at] > k]
        out[at] = _CRC[(out[at] ^ letters[begin[at] + k]) & 0xFF] ^ (out[at] >> 8)
    out = ~out
    for k in np.flatnonzero(size > _SHORT):
        out[k] = zlib.crc32(letters[begin[k]:begin[k] + size[k]].tobytes(), int(state[k]))
    return out


def _counted(batches: Iterator[pa.RecordBatch], least: int, slip: int) -> Iterator[pa.RecordBatch]:
    """Words and their numbers in each slice of the texts."""
    for part in slices(batches, "text", 1 << 23):
        data, offsets = text_bytes(part["text"])
        data = _LOWER[data]
        lead = data == 0xC3  # the first of two bytes of the letters from U+00C0 to U+00FF
        inside = _ASCII[data] | lead
        inside[1:] |= lead[:-1]
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        begin, size = edges[::2], edges[1::2] - edges[::2]
        letters = data[inside]
        first = np.cumsum(size) - size
        found = pa.Array.from_buffers(pa.string(), len(size), [
            None, pa.py_buffer(np.append(first, len(letters)).astype(np.int32)), pa.py_buffer(letters)])
        slipped = np.zeros(len(size), dtype=bool)
        if slip:
            row = np.searchsorted(offsets, begin, side="right") - 1
            before = np.array([zlib.crc32(f"{x}:".encode()) for x in part["doc_id"].to_pylist()], dtype=np.uint32)
            sums = _checksums(letters, first, size, before[row])
            slipped = sums % slip == 0
            again = [w[:h % len(w)] + w[h % len(w) + 1:] for w, h in zip(found.filter(slipped).to_pylist(), sums[slipped].tolist())]
            found = pa.concat_arrays([found.filter(~slipped), pa.array(again, pa.string())])
        counts = found.value_counts()
        long = pc.greater_equal(pc.utf8_length(counts.field("values")), least)
        yield pa.RecordBatch.from_arrays([counts.field("values").filter(long), counts.field("counts").filter(long)], ["word", "n"])


def word_counts(docs: DataFrame, shortest: int = 5, least: int = 3, slip: int = 0) -> DataFrame:
    """Words of ``shortest`` letters or more that occur ``least`` times or more: word, n.

    Words are whole runs of A-Z, a-z and the characters from U+00C0 to U+00FF; A-Z are lower-cased.  If ``slip`` isn't
    0, one word in so many loses a letter first, chosen by a checksum of doc_id and word, which
    makes typing errors to try the rest on.  Null texts have no words.
    """
    rows = docs.select("doc_id", F.concat(F.coalesce("text", F.lit("")), F.lit(" ")).alias("text"))
    counts = rows.mapInArrow(lambda batches: _counted(batches, shortest, slip), "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _codes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Letters as their code points below 256, and the offsets of the words."""
    data, offsets = text_bytes(words)
    lead = data == 0xC3
    codes = data.copy()
    codes[1:][lead[:-1]] += 0x40
    return codes[~lead], offsets - np.concatenate([[0], np.cumsum(lead)])[offsets]


def _sums(values: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values, out=total[1:])
    return total


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each position of each word: the node it branches from with the letter that must follow, its letter, and the end after leaving it out."""
    for batch in batches:
        if not batch.num_rows:
            continue
        codes, first = _codes(batch["word"])
        size = np.diff(first)
        word = np.repeat(np.arange(len(size)), size)
        at = np.arange(len(codes)) - first[word]
        up, down = powers(int(size.max()) + 2)
        total = _sums(_LETTERS[codes] * up[at])
        begin, end, here = total[first[word]], total[first[word] + size[word]], np.arange(len(codes))
        prefix, rest = total[here] - begin, end - total[here + 1]
        late = at >= size[word] // 2
        beside = np.zeros(len(codes) + 2, dtype=np.uint64)
        beside[1:-1] = codes
        follows = np.where(late, np.where(at + 1 < size[word], beside[here + 2], 0), np.where(at > 0, beside[here], 0))
        node = paired(np.where(late, prefix, rest * down[at + 1]), follows + (size[word] * 512 + late * 256).astype(np.uint64))
        ends = prefix + rest * down[1]
        yield pa.RecordBatch.from_arrays(
            [pa.array((end - begin).view(np.int64)), pa.array(at.astype(np.int32)), pa.array(node.view(np.int64)),
             pa.array(codes.astype(np.int16)), pa.array(ends.view(np.int64))], ["id", "at", "node", "letter", "without"])


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where a word ends that takes another letter at one position."""
    for batch in batches:
        at = batch["at"].to_numpy()
        up, _ = powers(int(at.max(initial=0)) + 1)
        change = (_LETTERS[batch["other"].to_numpy()] - _LETTERS[batch["letter"].to_numpy()]) * up[at]
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array((batch["id"].to_numpy().view(np.uint64) + change).view(np.int64))], ["id", "end"])


def _ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes, first = _codes(batch["word"])
        size = np.diff(first)
        up, _ = powers(int(size.max(initial=0)) + 1)
        total = _sums(_LETTERS[codes] * up[np.arange(len(codes)) - np.repeat(first[:-1], size)])
        yield pa.RecordBatch.from_arrays([batch["word"], batch["n"], pa.array(np.diff(total[first]).view(np.int64))], ["word", "n", "id"])


def neighbours(words: DataFrame) -> DataFrame:
    """Pairs (word, n, other, other_n) of words that differ by one inserted, deleted or replaced letter, in both orders."""
    paths = written(words.select("word").mapInArrow(_paths, "id long, at int, node long, letter short, without long"), "spellings/paths")
    edges = paths.select("node", F.col("letter").alias("other")).distinct()
    # each pair is found from the word with the smaller letter, or from the longer word
    frontier = paths.join(edges, "node").where("other > letter").select("id", "at", "letter", "other")
    ends = frontier.mapInArrow(_ends, "id long, end long").unionByName(paths.select("id", F.col("without").alias("end")).distinct())
    known = words.mapInArrow(_ids, "word string, n long, id long")
    other = known.select(F.col("id").alias("end"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    pairs = written(ends.join(other, "end").join(known, "id").select("word", "n", "other", "other_n"), "spellings/pairs")
    return pairs.unionByName(pairs.select(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")))


def spelling_groups(words: DataFrame) -> DataFrame:
    """The common form of each word, from a table (word, n) without repeats.

    A word's form is its most frequent neighbour (ties: the first by code points), if that occurs at least twice as
    often.  Returns word, n, n_near (neighbours), form and form_n (null without one), and root: where the forms lead.
    """
    words = written(words, "spellings/words")
    best = neighbours(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("other_n"), "other")).alias("best"))
    rows = words.join(best, "word", "left").withColumn("form_n", -F.col("best.col1"))
    has = F.coalesce(F.col("form_n") >= 2 * F.col("n"), F.lit(False))
    rows = written(rows.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(has, F.col("best.other")).alias("form"),
                               F.when(has, F.col("form_n")).alias("form_n")), "spellings/forms")
    # n doubles from form to form, so the paths are short, and each round doubles the steps taken
    roots = rows.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = written(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spellings/roots")
        roots = stepped.select("word", "root")
        if not stepped.where("moved").take(1):
            break
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
