"""Token ids in binary blocks, with an index that finds a document by its key.

A store is a folder with three Parquet tables:

* ``blocks``: raw ids of neighbouring documents, one payload for each block, in ascending
  doc_id order.  Ids take two bytes each if the vocabulary has at most 65,536 ids, else four.
* ``shards``: how many ids come before each shard.
* ``index``: minimal perfect hash functions over the keys.  A key leads to one slot, which
  holds a fingerprint of the key and the place of its ids.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airspark.llm.tokens import encoded, encoder, ship_vocabulary
from airspark.llm.words import mixed

#: Ids after which a block ends, and keys that share one hash function on average.
BLOCK_IDS, BUCKET_KEYS = 1 << 17, 1 << 14
_LEVEL = 0x9E3779B97F4A7C15
_BLOCK = pa.schema({"shard": pa.int32(), "block": pa.int32(), "doc_ids": pa.list_(pa.int64()), "offsets": pa.list_(pa.int64()),
                    "sizes": pa.list_(pa.int64()), "width": pa.int32(), "payload": pa.binary()})


def _blocks(name: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Encode sorted documents and gather them in blocks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, block, before = TaskContext.get().partitionId(), 0, 0
        width = 2 if encoder(name).library.get_vocab_size() <= 1 << 16 else 4
        keys: list[int | None] = []
        held: list[np.ndarray] = []

        def row() -> pa.RecordBatch:
            sizes = np.array([len(x) for x in held])
            return pa.RecordBatch.from_pylist([{
                "shard": shard, "block": block, "doc_ids": keys, "offsets": before + np.cumsum(sizes) - sizes, "sizes": sizes,
                "width": width, "payload": np.concatenate(held).tobytes()}], schema=_BLOCK)

        count = 0
        for batch, texts in encoded(name, batches):
            for key, ids in zip(batch["doc_id"].to_pylist(), texts, strict=True):
                if count >= BLOCK_IDS and key != keys[-1]:  # rows of one key share a block
                    yield row()
                    block, before, count, keys, held = block + 1, before + count, 0, [], []
                keys.append(key)
                held.append(np.append(ids, np.uint32(end_id)).astype(f"<u{width}"))
                count += len(held[-1])
        if held:
            yield row()
    return run


def hash_levels(keys: np.ndarray) -> list[np.ndarray]:
    """A minimal perfect hash function over distinct 64-bit keys, as bit arrays.

    On each level a key sets a bit of its own; keys that collide go on to the next.  The
    slot of a key is the number of bits set before its own.
    """
    levels, keys = [], keys.astype(np.uint64)
    while len(keys):
        at = _spots(keys, len(levels), 2 * len(keys))
        bits = np.bincount(at, minlength=2 * len(keys)) == 1
        levels.append(bits)
        keys = keys[~bits[at]]
    return levels


def _spots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    step = np.uint64(_LEVEL * (level + 1) % (1 << 64))
    return (mixed(mixed(keys + np.uint64(1)) + step) % np.uint64(size)).astype(np.int64)


def slots(levels: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """Slot of each key; a key that isn't in the function gets -1 or another key's slot."""
    found, before, open_ = np.full(len(keys), -1), 0, np.arange(len(keys))
    keys = keys.astype(np.uint64)
    for level, bits in enumerate(levels):
        at = _spots(keys[open_], level, len(bits))
        rank = np.cumsum(bits) - 1
        found[open_[bits[at]]] = before + rank[at[bits[at]]]
        before, open_ = before + int(bits.sum()), open_[~bits[at]]
    return found


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mixed(keys.astype(np.uint64) ^ np.uint64(0x5851F42D4C957F2D)) >> np.uint64(32)).astype("<u4")


_PLACE = {"fingerprint": "<u4", "shard": "<i4", "block": "<i4", "offset": "<i8", "size": "<i8"}


def _indexed(keys: pd.DataFrame) -> pd.DataFrame:
    levels = hash_levels(keys["doc_id"].to_numpy())
    order = np.argsort(slots(levels, keys["doc_id"].to_numpy()))
    keys = keys.assign(fingerprint=fingerprints(keys["doc_id"].to_numpy())).iloc[order]
    return pd.DataFrame({
        "bucket": keys["bucket"].iloc[:1], "level_sizes": [[len(x) for x in levels]], "levels": [[np.packbits(x).tobytes() for x in levels]],
    } | {name: [keys[name].to_numpy().astype(kind).tobytes()] for name, kind in _PLACE.items()})


def _found(keys: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
    held = index.iloc[0] if len(index) else None
    if held is None or not len(keys):
        return pd.DataFrame({"doc_id": keys["doc_id"][:0], "shard": [], "block": [], "offset": [], "size": []}).astype("int64")
    levels = [np.unpackbits(np.frombuffer(x, dtype=np.uint8))[:n].astype(bool) for n, x in zip(held["level_sizes"], held["levels"], strict=True)]
    ids = keys["doc_id"].to_numpy()
    at = slots(levels, ids)
    known = (at >= 0) & (np.frombuffer(held["fingerprint"], dtype="<u4")[at] == fingerprints(ids))
    return pd.DataFrame({"doc_id": ids[known]} | {
        name: np.frombuffer(held[name], dtype=kind)[at[known]].astype("int64") for name, kind in _PLACE.items() if name != "fingerprint"})


def _bucket(buckets: int) -> F.Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(buckets)).cast("int")


def write_store(docs: DataFrame, vocabulary: str, path: str, end_id: int = 2) -> None:
    """Encode every text, null as the empty one, append the end id, and write a store.

    docs: doc_id (long) and text.  Rows without doc_id come first and have no entry in the
    index.  Rows with the same doc_id stand together, and its entry covers them all.
    ``path`` must not exist yet.
    """
    spark = docs.sparkSession
    name = ship_vocabulary(spark, vocabulary)
    docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(
        _blocks(name, end_id), "shard int, block int, doc_ids array<long>, offsets array<long>, sizes array<long>, width int, payload binary",
    ).write.parquet(f"{path}/blocks")

    blocks = spark.read.parquet(f"{path}/blocks")
    totals = blocks.groupBy("shard").agg(F.max(F.element_at("offsets", -1) + F.element_at("sizes", -1)).alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row for each shard
    totals.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ids_before")).coalesce(1).write.parquet(f"{path}/shards")

    each = blocks.select("shard", "block", F.explode(F.arrays_zip("doc_ids", "offsets", "sizes")).alias("x")).select(
        F.col("x.doc_ids").alias("doc_id"), "shard", "block", F.col("x.offsets").alias("offset"), F.col("x.sizes").alias("size"))
    keys = each.where("doc_id is not null").groupBy("doc_id").agg(
        F.min(F.struct("shard", "block", "offset")).alias("at"), F.sum("size").alias("size")).select("doc_id", "at.*", "size")
    buckets = max(1, -(-blocks.agg(F.sum(F.size("doc_ids"))).first()[0] // BUCKET_KEYS) if not blocks.isEmpty() else 1)
    kinds = "bucket int, level_sizes array<int>, levels array<binary>, " + ", ".join(f"{x} binary" for x in _PLACE)
    keys.withColumn("bucket", _bucket(buckets)).groupBy("bucket").applyInPandas(_indexed, kinds).withColumn(
        "buckets", F.lit(buckets)).write.parquet(f"{path}/index")


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents of each block; of those in the column wanted only, if there is one."""
    for batch in batches:
        for row in batch.to_pylist():
            ids = np.frombuffer(row["payload"], dtype=f"<u{row['width']}").astype("<u4")
            wanted = row.get("wanted")
            rows = [(key, row["ids_before"] + offset, size, ids[offset - row["offsets"][0]:][:size].tobytes()) for key, offset, size
                    in zip(row["doc_ids"], row["offsets"], row["sizes"], strict=True) if wanted is None or key in wanted]
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)],
                ["doc_id", "start", "n_tokens", "ids"])


_DOCUMENT = "doc_id long, start long, n_tokens long, ids binary"


def _placed_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path}/blocks").join(F.broadcast(spark.read.parquet(f"{path}/shards")), "shard")  # a row for each shard


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """All documents of a store: doc_id, start (ids before it), n_tokens, ids (unsigned 32-bit, little-endian)."""
    return _placed_blocks(spark, path).mapInArrow(_documents, _DOCUMENT)


def find_places(keys: DataFrame, path: str) -> DataFrame:
    """Places of the given doc_ids by the index: doc_id, shard, block, offset in the shard, size.

    Unknown keys give no row; one in four billion of them is taken for another key.
    """
    index = keys.sparkSession.read.parquet(f"{path}/index")
    first = index.select("buckets").first()
    asked = keys.select("doc_id").where("doc_id is not null").distinct().withColumn("bucket", _bucket(first[0] if first else 1))
    return asked.groupBy("bucket").cogroup(index.groupBy("bucket")).applyInPandas(
        _found, "doc_id long, shard long, block long, offset long, size long")


def fetch(keys: DataFrame, path: str) -> DataFrame:
    """Documents with the given doc_ids, as read_store returns them, from the blocks that hold them."""
    wanted = find_places(keys, path).groupBy("shard", "block").agg(F.collect_set("doc_id").alias("wanted"))  # within one block
    return _placed_blocks(keys.sparkSession, path).join(wanted, ["shard", "block"]).mapInArrow(_documents, _DOCUMENT)
