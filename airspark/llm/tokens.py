"""Token ids of whole texts, by a vocabulary file of the tokenizers library."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from airspark.llm.words import slices

#: Text units whose ids a worker remembers, some 200 bytes each; beyond that it forgets those it met last, as common ones come early.
REMEMBERED = 600_000
#: How many it keeps from task to task.
KEPT = 250_000

#: Byte-level vocabularies never join what stands on the two sides of such a blank.
_BREAK = re.compile(r" (?=\S)")
#: A run of these after a word is a unit of its own.
_MARKS = ".,;:!?|#$%&*"


def _shown_bytes() -> dict[int, int]:
    """The character by which byte-level vocabularies show each byte: itself if printable, else the next from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (x for x in range(256) if x not in plain)
    return {x: 256 + k for k, x in enumerate(others)}


_SHOWN = _shown_bytes()


def ship_vocabulary(spark: SparkSession, path: str) -> str:
    """Send a vocabulary file to all executors; returns the name that :class:`Encoder` takes."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


class Encoder:
    """Ids of texts, with no special tokens put around them, as arrays of unsigned 32-bit integers.

    A byte-level vocabulary splits a text before a blank that a visible character
    follows, and encodes each unit alone.  Most units occur again and again, so their ids
    are looked up, and the library encodes each new unit once.  Vocabularies of another
    kind get whole texts, and so does a text that holds an added token such as
    <|endoftext|>, which the library finds before it splits.
    """

    def __init__(self, name: str) -> None:
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.library = Tokenizer.from_file(SparkFiles.get(name) if not os.path.isabs(name) else name)
        kind = self.library.pre_tokenizer
        self.by_unit = self.library.normalizer is None and isinstance(kind, pre_tokenizers.ByteLevel) and not kind.add_prefix_space
        self.added = "|".join(re.escape(x.content) for x in self.library.get_added_tokens_decoder().values())
        self.known: dict[str, bytes] = {}
        self.marks: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text; null is encoded as the empty text."""
        texts = texts.fill_null("")
        if not self.by_unit:
            return self._whole(texts)
        if self.added and (whole := pc.match_substring_regex(texts, self.added)).true_count:
            found = self._by_unit(pc.if_else(whole, pa.scalar("", texts.type), texts))
            for row, ids in zip(np.flatnonzero(whole), self._whole(texts.filter(whole)), strict=True):
                found[row] = ids
            return found
        return self._by_unit(texts)

    def _whole(self, texts: pa.Array) -> list[np.ndarray]:
        return [np.array(x.ids, dtype=np.uint32) for x in self.library.encode_batch(texts.to_pylist(), add_special_tokens=False)]

    def _by_unit(self, texts: pa.Array) -> list[np.ndarray]:
        parts = pc.split_pattern(texts, " ")
        first = parts.offsets.to_numpy()
        first, units = first - first[0], parts.flatten().dictionary_encode()
        codes, units = units.indices.to_numpy().astype(np.int64), units.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = self._ids(units)
        # a text's first unit has no blank before it, and is encoded as it stands
        starts = {x: len(ids) + k for k, x in enumerate({units[c] for c in codes[first[:-1]]})}
        ids += self._new(list(starts))
        codes[first[:-1]] = [starts[units[c]] for c in codes[first[:-1]]]

        pool = np.frombuffer(b"".join(ids), dtype=np.uint32)
        size = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)) // 4
        apart = np.unique(np.searchsorted(first, np.flatnonzero((size == 0)[codes]), side="right") - 1)
        begin, size = (np.cumsum(size) - size)[codes], size[codes]
        upto = np.concatenate([[0], np.cumsum(size)])
        joined = pool[np.repeat(begin - upto[:-1], size) + np.arange(upto[-1])]
        found = np.split(joined, upto[first[1:-1]])
        for row in apart:
            found[row] = self._apart(texts[int(row)].as_py())
        return found

    def _apart(self, text: str) -> np.ndarray:
        """Ids of a text that has longer runs of white space."""
        start, *units = _BREAK.split(text)
        return np.frombuffer(b"".join(self._new([start]) + self._ids(units)), dtype=np.uint32)

    def _ids(self, units: list[str]) -> list[bytes]:
        """Ids of units that follow a blank."""
        ids = list(map(self.known.get, units))
        new = [k for k, x in enumerate(ids) if x is None]
        if new:
            if len(self.known) > REMEMBERED:
                self.forget(REMEMBERED // 2)
            self._learn({units[k] for k in new})
            for k in new:
                ids[k] = self.known[units[k]]
        return ids

    def forget(self, kept: int) -> None:
        """Keep the units met first, and give memory back."""
        if len(self.known) > kept:
            self.known = dict(islice(self.known.items(), kept))
        pa.default_memory_pool().release_unused()

    def _learn(self, units: set[str]) -> None:
        """Words are encoded alone, marks after a word once for all words, anything else as it stands."""
        known, marks, word_ids, others = self.known, self.marks, self.library.model.tokenize, []
        for unit in units:
            if not unit or unit[0].isspace():  # part of a longer run of white space
                known[unit] = b""
                continue
            word = unit.rstrip(_MARKS)
            if not word.isalpha():
                others.append(unit)
                continue
            if (ids := known.get(word)) is None:
                shown = f"\u0120{word}" if word.isascii() else f" {word}".encode().decode("latin-1").translate(_SHOWN)
                ids = known[word] = array("I", [x.id for x in word_ids(shown)]).tobytes()
            if len(word) < len(unit):
                after = unit[len(word):]
                if after not in marks:
                    marks[after] = self._new([after])[0]
                known[unit] = ids + marks[after]
        known.update(zip(others, self._new([f" {x}" for x in others]), strict=True))

    def _new(self, units: list[str]) -> list[bytes]:
        return [array("I", x.ids).tobytes() for x in self.library.encode_batch_fast(units, add_special_tokens=False)]


_encoders: dict[str, Encoder] = {}


def encoder(name: str) -> Encoder:
    """The worker's own encoder for a shipped vocabulary, kept from task to task."""
    if name not in _encoders:
        _encoders[name] = Encoder(name)
    return _encoders[name]


def encoded(name: str, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Slices of the batches of a few MB each, with the ids of their column text."""
    for part in slices(batches, "text"):
        yield part, encoder(name).encode(part["text"])
    encoder(name).forget(KEPT)
