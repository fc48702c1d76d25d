"""Passages of benchmark items in documents, by a generalised suffix automaton of the items."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airspark.llm.tables import written
from airspark.llm.words import LETTERS, Words, paired, slices, text_bytes, words

#: Characters of items in one automaton; a larger benchmark is matched by several, one after the other.
PART_CHARS = 1_000_000

_SPANS = "array<struct<word:long,words:long,begin:long,end:long>>"


class Automaton:
    """Generalised suffix automaton over word hashes, which knows the windows of each item.

    A window is a run of ``size`` item words; an item with fewer words is one window.
    """

    def __init__(self, items: list[tuple[str, np.ndarray]], size: int) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        texts = [(name, x.tolist()) for name, x in items if len(x)]
        for _, text in texts:
            last = 0
            for word in text:
                last = self._extend(last, word)
        #: Window length to items, for the state of each window.
        self.windows: dict[int, dict[int, set[str]]] = {}
        for name, text in texts:
            width, state = min(size, len(text)), 0
            for at, word in enumerate(text):
                state = self.next[state][word]
                if at + 1 >= width:
                    own = state
                    while self.length[self.link[own]] >= width:
                        own = self.link[own]
                    self.windows.setdefault(own, {}).setdefault(width, set()).add(name)
        #: The state itself or the next on its suffix path that ends a window; 0 if none does.
        self.ends = [0] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.ends[state] = state if state in self.windows else self.ends[self.link[state]]
        pairs = [paired(x[:-1], x[1:]) for _, x in items if len(x) > 1]
        self.pairs = np.unique(np.concatenate(pairs)) if pairs else np.empty(0, dtype=np.uint64)
        self.single = np.array(sorted({word for _, text in texts if min(size, len(text)) == 1 for word in text}), dtype=np.uint64)
        self.shortest = min([size, *(len(text) for _, text in texts if len(text) > 1)])

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            known = self.next[last][word]
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._state({}, self.length[last] + 1, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            known = self.next[last][word]
            self.link[new] = known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        return new

    def _split(self, last: int, word: int, known: int) -> int:
        """A state for the shorter words of ``known``, which now has other ends."""
        copy = self._state(dict(self.next[known]), self.length[last] + 1, self.link[known])
        self.link[known] = copy
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = copy
            last = self.link[last]
        return copy

    def _state(self, following: dict[int, int], length: int, link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def candidates(self, found: Words) -> np.ndarray:
        """Words that can belong to a window: those in a long enough run of known word pairs."""
        pairs = paired(found.hashes[:-1], found.hashes[1:])
        known = np.zeros(len(found.hashes) + 1, dtype=bool)  # one before each pair, and a gap at the end
        known[1:-1] = _among(pairs, self.pairs)
        known[found.first] = False  # no pair reaches into the next row
        edges = np.flatnonzero(known[1:] != known[:-1])
        inside = np.zeros(len(found.hashes), dtype=bool)
        begin, end = edges[::2], edges[1::2]
        long = end - begin + 1 >= self.shortest
        for a, b in zip(begin[long], end[long], strict=True):
            inside[a:b + 1] = True
        return inside | _among(found.hashes, self.single)

    def match(self, text: list[int], first: int) -> tuple[list[list[int]], set[str]]:
        """Runs [begin, end) of words inside windows, and the items that these belong to."""
        spans: list[list[int]] = []
        items: set[str] = set()
        state = length = 0
        for at, word in enumerate(text, first):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            end = self.ends[state]
            while end:
                for width, names in self.windows[end].items():
                    if width <= length:
                        items |= names
                        begin = at + 1 - width
                        while spans and spans[-1][1] >= begin:
                            begin = min(begin, spans.pop()[0])
                        spans.append([begin, at + 1])
                end = self.ends[self.link[end]]
        return spans, items


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in a sorted array; a bit table spares most of the searches."""
    if not len(known) or not len(values):
        return np.zeros(len(values), dtype=bool)
    bits = np.uint64(max(16, int(len(known)).bit_length() + 4))
    table = np.zeros(1 << int(bits), dtype=bool)
    table[known >> (np.uint64(64) - bits)] = True
    found = table[values >> (np.uint64(64) - bits)]
    at = np.flatnonzero(found)
    near = np.minimum(np.searchsorted(known, values[at]), len(known) - 1)
    found[at] = known[near] == values[at]
    return found


def _united(spans: list[tuple[int, int]]) -> list[list[int]]:
    """Overlapping and touching runs joined."""
    out: list[list[int]] = []
    for begin, end in sorted(spans):
        if out and begin <= out[-1][1]:
            out[-1][1] = max(end, out[-1][1])
        else:
            out.append([begin, end])
    return out


def _matched(held: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add one automaton's matches to the columns n_words, spans and item_ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = held.value
        for batch in slices(batches, "text"):
            found, offsets = words(batch["text"], LETTERS), text_bytes(batch["text"])[1]
            inside = automaton.candidates(found)
            rows = np.unique(np.searchsorted(found.first, np.flatnonzero(inside), side="right") - 1)
            spans, names = batch["spans"].to_pylist(), batch["item_ids"].to_pylist()
            for i in rows.tolist():
                first, last = found.first[i], found.first[i + 1]
                edges = np.flatnonzero(np.diff(inside[first:last].astype(np.int8), prepend=0, append=0))
                runs, items = [(x["word"], x["word"] + x["words"]) for x in spans[i]], set(names[i])
                for begin, end in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
                    more, own = automaton.match(found.hashes[first + begin:first + end].tolist(), begin)
                    runs += map(tuple, more)
                    items |= own
                if len(runs) > len(spans[i]):
                    data = batch["text"][i].as_py().encode()
                    place = lambda at: len(data[:at - offsets[i]].decode())
                    spans[i] = [{"word": a, "words": b - a, "begin": place(found.begin[first + a]), "end": place(found.end[first + b - 1])} for a, b in _united(runs)]
                    names[i] = sorted(items)
            new = {"n_words": pa.array(np.diff(found.first)), "spans": pa.array(spans, batch["spans"].type), "item_ids": pa.array(names, batch["item_ids"].type)}
            yield pa.RecordBatch.from_arrays([new.get(x, batch[x]) for x in batch.schema.names], batch.schema.names)
    return run


def benchmark_matches(docs: DataFrame, items: DataFrame, window: int = 13) -> DataFrame:
    """Find runs of ``window`` words that documents share with benchmark items.

    docs: text and any other columns, which are kept but for n_words, spans and item_ids.
    items: item_id and text; rows without either are ignored.  Words are runs of digits,
    letters and non-ASCII characters, after lower-casing A-Z.  An item of fewer words than a
    window is a window itself; one without words matches nothing.

    Adds n_words; spans, the matched runs with their first word, number of words, and begin
    and end in characters; and item_ids, the matched items as sorted strings.  A null text
    has no words.  The items go to all tasks in parts of bounded size, one after the other.
    """
    spark = docs.sparkSession
    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text").dropna().distinct()
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(1, -(-total // PART_CHARS))
    found = docs.drop("n_words", "spans", "item_ids").select(
        "*", F.lit(0).cast("long").alias("n_words"), F.array().cast(_SPANS).alias("spans"), F.array().cast("array<string>").alias("item_ids"))
    for part in range(parts):
        held = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toPandas()  # PART_CHARS on average
        texts = words(pa.array(held["text"], pa.string()), LETTERS)
        automaton = Automaton([(x, texts.hashes[texts.first[i]:texts.first[i + 1]]) for i, x in enumerate(held["item_id"])], window)
        found = found.mapInArrow(_matched(spark.sparkContext.broadcast(automaton)), found.schema)
        if parts > 1:
            found = written(found, "decontamination")
    return found


def n_hit() -> Column:
    """Number of a document's words in matched spans."""
    return F.aggregate("spans", F.lit(0).cast("long"), lambda total, x: total + x["words"])


def is_contaminated(coverage: int = 20) -> Column:
    """Whether at least one in ``coverage`` words is in a matched span."""
    return (n_hit() > 0) & (coverage * n_hit() >= F.col("n_words"))


def without_spans(least_words: int = 1) -> Column:
    """The text without its matched spans of ``least_words`` words or more."""
    spans = F.filter("spans", lambda x: x["words"] >= least_words)
    begins = F.concat(F.transform(spans, lambda x: x["begin"]), F.array(F.length("text").cast("long")))
    ends = F.concat(F.array(F.lit(0).cast("long")), F.transform(spans, lambda x: x["end"]))
    kept = F.zip_with(ends, begins, lambda a, b: F.substring(F.col("text"), (a + 1).cast("int"), (b - a).cast("int")))
    return F.when(F.size(spans) == 0, F.col("text")).otherwise(F.array_join(kept, ""))
