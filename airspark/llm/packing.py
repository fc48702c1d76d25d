"""Packing of token pieces into sequences of a fixed size.

Only the number of pieces of each length matters for the plan, and there are no more
lengths than a sequence has places.  So the plan is made from a small table of counts,
whatever the number of documents, and the pieces then look up their places in it.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airspark.llm.tables import narrow, wide, written
from airspark.llm.tokens import encoded, ship_vocabulary

#: How often a sequence is filled alike, and the lengths of its pieces in their order.
Pattern = tuple[int, tuple[int, ...]]


class _Left:
    """Pieces not yet placed: their number by length, and the lengths in order."""

    def __init__(self, counts: dict[int, int]) -> None:
        self.counts = {k: n for k, n in counts.items() if n}
        self.lengths = sorted(self.counts)

    def take(self, length: int, n: int) -> None:
        self.counts[length] -= n
        if not self.counts[length]:
            del self.counts[length], self.lengths[bisect_left(self.lengths, length)]


def reduce_by_dominance(counts: dict[int, int], size: int) -> tuple[list[Pattern], dict[int, int]]:
    """Fix the sequences that no other choice can beat, by Martello and Toth's reduction.

    counts: pieces by length.  For a piece, the set of itself and the longest other piece
    that fits dominates all sets with it if the two fill the sequence, or if no two other
    pieces fit together.  A piece that nothing fits beside is a set alone.  Returns the
    fixed patterns and the counts that are left.
    """
    left, fixed, before = _Left(counts), [], None
    while before != len(fixed):
        before = len(fixed)
        for longest in sorted(left.counts, reverse=True):
            while longest in left.counts:
                room = size - longest
                others = [k for k in left.lengths[:2] for _ in range(min(2, left.counts[k] - (k == longest)))]
                if not others or others[0] > room:
                    fixed.append((left.counts[longest], (longest,)))
                    left.take(longest, left.counts[longest])
                    continue
                at = bisect_right(left.lengths, room) - 1
                if left.lengths[at] == longest and left.counts[longest] == 1:
                    at -= 1
                beside = left.lengths[at]
                if beside < room and len(others) > 1 and others[0] + others[1] <= room:
                    break
                copies = left.counts[longest] // 2 if beside == longest else min(left.counts[longest], left.counts[beside])
                fixed.append((copies, (longest, beside)))
                left.take(longest, copies)
                left.take(beside, copies)
    return fixed, left.counts


def best_fit(counts: dict[int, int], size: int) -> list[Pattern]:
    """Put each piece, longest first, into the open sequence with the least room that still holds it.

    Sequences filled alike are kept as one pattern.  Once a sequence has taken a piece, it has
    the least room for the next one of that length, so it takes as many as it can hold.
    """
    made: dict[int, list[Pattern]] = {}
    rooms: list[int] = []

    def keep(room: int, pattern: Pattern) -> None:
        if room not in made:
            made[room] = []
            insort(rooms, room)
        made[room].append(pattern)

    for length in sorted(counts, reverse=True):
        n = counts[length]
        while n:
            at = bisect_left(rooms, length)
            room, copies, held = size, n, ()
            if at < len(rooms):
                room = rooms[at]
                copies, held = made[room].pop()
                if not made[room]:
                    del made[room], rooms[at]
            each = min(room // length, n)
            filled = min(copies, n // each)
            keep(room - each * length, (filled, held + (length,) * each))
            if held and filled < copies:
                keep(room, (copies - filled, held))
            n -= filled * each
    return [pattern for patterns in made.values() for pattern in patterns]


def _places(patterns: list[Pattern]) -> tuple[np.ndarray, ...]:
    """Runs of pieces: length, number of the run's first piece among those of its length, its sequence and offset there."""
    rows, seen, sequence = [], {}, 0
    for copies, lengths in patterns:
        offset = 0
        for length in lengths:
            rows.append((length, seen.get(length, 0), sequence, offset))
            seen[length] = seen.get(length, 0) + copies
            offset += length
        sequence += copies
    return tuple(np.array(sorted(rows), dtype=np.int64).reshape(-1, 4).T)


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the pieces of each length within the task."""
    seen: dict[int, int] = {}
    part = TaskContext.get().partitionId()
    for batch in batches:
        numbers = []
        for length in batch["length"].to_pylist():
            seen[length] = seen.get(length, -1) + 1
            numbers.append(seen[length])
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array([part] * batch.num_rows, pa.int32()), pa.array(numbers, pa.int64())], [*batch.schema.names, "_part", "_number"])


def pack(pieces: DataFrame, size: int) -> DataFrame:
    """Give every piece a sequence_id and an offset there, in as few sequences as it can.

    pieces: a column length from 1 to ``size``, and any others, which are kept but for
    sequence_id and offset.  Pieces in one sequence leave no gap between them.  An empty
    table gives an empty one.
    """
    columns = [x for x in pieces.columns if x not in ("sequence_id", "offset")]
    pieces = narrow(pieces.select(*(F.col(f"`{x}`") for x in columns)), "length")
    fields = ", ".join(f"`{x.name}` {x.dataType.simpleString()}" for x in pieces.schema)
    numbered = written(pieces.mapInArrow(_numbered, f"{fields}, _part int, _number long"), "packing")
    counts = numbered.groupBy("_part", "length").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = written(counts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))), "packing")

    totals = {x["length"]: x["n"] for x in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}  # a row for each length at most
    fixed, rest = reduce_by_dominance(totals, size)
    lengths, firsts, sequences, offsets = _places(fixed + best_fit(rest, size))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = lengths << 44 | firsts
        for batch in batches:
            number = batch["_number"].to_numpy()
            at = np.searchsorted(runs, batch["length"].to_numpy().astype(np.int64) << 44 | number, side="right") - 1
            own = batch.select([x for x in batch.schema.names if x != "_number"])
            yield pa.RecordBatch.from_arrays(
                [*own.columns, pa.array(sequences[at] + number - firsts[at]), pa.array(offsets[at])], [*own.schema.names, "sequence_id", "offset"])

    joined = numbered.join(counts.select("_part", "length", "_before"), ["_part", "length"])
    placed_rows = joined.select(*pieces.columns, (F.col("_number") + F.col("_before")).alias("_number")).mapInArrow(
        placed, f"{fields}, sequence_id long, offset long")
    return wide(placed_rows, [*columns, "sequence_id", "offset"], "length", "sequence_id", "offset")


def _cut(vocabulary: str, size: int, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in encoded(vocabulary, batches):
            rows = []
            for key, ids in zip(batch["doc_id"].to_pylist(), texts, strict=True):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                cuts = [0, *range(len(ids) % size or size, len(ids) + 1, size)]
                rows += [(key, k, a, b - a, ids[a:b].tobytes()) for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()), strict=True)],
                ["doc_id", "piece", "start", "length", "ids"])
    return run


def token_pieces(docs: DataFrame, vocabulary: str, size: int = 2048, end_id: int = 0) -> DataFrame:
    """Token ids of every text and an end id, cut where a document is longer than ``size``.

    docs: doc_id and text; null is the empty text.  All pieces but a document's first have
    the full size.  Returns doc_id, piece, start, length and ids (little-endian unsigned
    32-bit integers).
    """
    name = ship_vocabulary(docs.sparkSession, vocabulary)
    return docs.select("doc_id", "text").mapInArrow(_cut(name, size, end_id), "doc_id long, piece int, start long, length long, ids binary")


def packed_sequences(docs: DataFrame, vocabulary: str, size: int = 2048, end_id: int = 0) -> DataFrame:
    """Training sequences of at most ``size`` ids: sequence_id, doc_ids in order, and ids."""
    pieces = pack(token_pieces(docs, vocabulary, size, end_id), size)
    whole = pieces.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias("pieces"))
    return whole.select("sequence_id", F.col("pieces.doc_id").alias("doc_ids"), F.aggregate(
        "pieces", F.lit(b""), lambda joined, piece: F.concat(joined, piece["ids"])).alias("ids"))
