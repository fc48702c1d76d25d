"""Near-duplicate documents by MinHash: banding, signature check, exact check, components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airspark.llm.components import connected_components
from airspark.llm.tables import narrow, wide, written
from airspark.llm.words import SPACED, mixed, paired, slices, words

#: Minima in a band, and bands: a pair of similarity 0.8 misses all bands once in 300,000 times.
ROWS, BANDS = 5, 32
#: Signatures estimate a similarity with a deviation under 0.04; pairs this far below the limit are no links.
MARGIN = 0.2
#: Members of one bucket that are compared with as many others at once.
BLOCK = 512

_draw = np.random.default_rng(20)
_FACTORS = _draw.integers(0, 1 << 62, (ROWS * BANDS, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_TERMS = _draw.integers(0, 1 << 63, (ROWS * BANDS, 1), dtype=np.uint64)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``size`` words; of all its words if it has fewer."""
    found = words(texts, SPACED)
    runs = [found.hashes]
    for k in range(1, size):
        runs.append(paired(runs[-1][:-1], found.hashes[k:]) if len(runs[-1]) > 1 else runs[-1][:0])
    for begin, end in zip(found.first[:-1], found.first[1:], strict=True):
        if end == begin:
            yield found.hashes[:0]
        else:
            k = min(size, end - begin)
            yield np.unique(runs[k - 1][begin:end - k + 1])


def set_key(shingles: np.ndarray) -> int:
    """One signed 64-bit key for a whole set; 0 stands for the empty one."""
    if not len(shingles):
        return 0
    return int(mixed(np.array([mixed(shingles).sum() + np.uint64(len(shingles))]))[0].astype(np.int64)) or 1


def signature(shingles: np.ndarray) -> np.ndarray:
    """Minima of the universal hash functions x -> (a x + b mod 2^64) >> 32 over a set that isn't empty."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), 2048):
        np.minimum(least, (_FACTORS * shingles[None, at:at + 2048] + _TERMS).min(axis=1), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


def _signed(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = list(shingle_sets(batch["text"], size))
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array([len(x) for x in sets], pa.int64()), pa.array([set_key(x) for x in sets], pa.int64()),
                pa.array([signature(x).tobytes() if len(x) else None for x in sets], pa.binary()),
            ], ["doc_id", "n_shingles", "set_key", "signature"])
    return run


def _with_sets(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """set_key, the full set, and the upper halves of its hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = list(shingle_sets(batch["text"], size))
            yield pa.RecordBatch.from_arrays([
                pa.array([set_key(x) for x in sets], pa.int64()), pa.array([x.astype(np.int64) for x in sets], pa.list_(pa.int64())),
                pa.array([(x >> np.uint64(32)).astype(np.uint32).tobytes() for x in sets], pa.binary()),
            ], ["set_key", "shingles", "halves"])
    return run


def _buckets(least: np.ndarray) -> np.ndarray:
    """The bucket of each band, for signatures of shape (n, BANDS * ROWS)."""
    least = least.reshape(-1, BANDS, ROWS).astype(np.uint64)
    bucket = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), least.shape[:2])
    for k in range(ROWS):
        bucket = paired(bucket, least[:, :, k])
    return bucket.astype(np.int64)


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """set_key and signature to one row for each band: set_key and bucket."""
    for batch in batches:
        if batch.num_rows:
            bucket = _buckets(np.frombuffer(b"".join(batch["signature"].to_pylist()), dtype=np.uint32))
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(batch["set_key"].to_numpy(), BANDS)), pa.array(bucket.ravel())], ["set_key", "bucket"])


def _alike(pairs: DataFrame, signatures: DataFrame, threshold: float) -> DataFrame:
    """Pairs whose signatures don't rule out the threshold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x, y = (np.frombuffer(b"".join(batch[c].to_pylist()), dtype=np.uint32).reshape(-1, ROWS * BANDS) for c in ("sa", "sb"))
                yield batch.select(["a", "b"]).filter(pa.array((x == y).mean(axis=1) >= threshold - MARGIN))

    side = lambda key, name: signatures.select(F.col("set_key").alias(key), F.col("signature").alias(name))
    return pairs.join(side("a", "sa"), "a").join(side("b", "sb"), "b").select("a", "b", "sa", "sb").mapInArrow(run, "a long, b long")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of set keys whose full sets reach the threshold."""
    side = lambda key, name: sets.select(F.col("set_key").alias(key), F.col("shingles").alias(name))
    common, total = F.size(F.array_intersect("xa", "xb")), F.size("xa") + F.size("xb")
    return pairs.join(side("a", "xa"), "a").join(side("b", "xb"), "b").where(100 * common >= percent * (total - common)).select("a", "b")


def _across(percent: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Pairs of one block pair that lie in different components and reach the threshold, by the halves of their hashes.

    A pair that has several buckets in common is compared in the first of them.
    """
    def run(members: pd.DataFrame) -> pd.DataFrame:
        low, high = members["low"].iat[0], members["high"].iat[0]
        rows, others = (members[members["block"] == x] for x in (low, high))
        x, y = (np.frombuffer(b"".join(m["signature"]), dtype=np.uint32).reshape(-1, ROWS * BANDS) for m in (rows, others))
        bx, by, bucket = _buckets(x), _buckets(y), members["bucket"].iat[0]
        a, b = rows["set_key"].to_numpy(), others["set_key"].to_numpy()
        ca, cb = rows["component"].to_numpy(), others["component"].to_numpy()
        sets = [np.frombuffer(h, dtype=np.uint32) for h in others["halves"]]
        size = np.array([len(h) for h in sets])
        found = [pd.DataFrame({"a": [], "b": []}, dtype="int64")]
        for i, own in enumerate(np.frombuffer(h, dtype=np.uint32) for h in rows["halves"]):
            j = np.flatnonzero((cb != ca[i]) & ((a[i] < b) if low == high else True))
            j = j[(y[j] == x[i]).mean(axis=1) >= percent / 100 - MARGIN]
            same = by[j] == bx[i]
            j = j[bx[i][same.argmax(axis=1)] == bucket] if len(j) else j
            if len(j):
                joined = np.concatenate([sets[k] for k in j])
                hit = own[np.minimum(np.searchsorted(own, joined), len(own) - 1)] == joined
                common = np.add.reduceat(hit.astype(np.int64), np.cumsum(size[j]) - size[j])
                j = j[100 * common >= (percent - 1) * (len(own) + size[j] - common)]
                found.append(pd.DataFrame({"a": np.minimum(a[i], b[j]), "b": np.maximum(a[i], b[j])}))
        return pd.concat(found)
    return run


def near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    docs: doc_id (long) and text; other columns are ignored.  Words are runs of anything
    but ASCII white space, after lower-casing A-Z.  Returns doc_id, n_shingles,
    component_id (smallest doc_id reachable over links, itself included) and kept, one
    row for each row of docs.

    Texts without words are linked with nothing.  Rows that share a doc_id count as one
    document; a row without doc_id has no component and is kept.

    Equal sets are folded into one member first.  The members of a bucket are then
    compared with one of them, which differs from band to band, and the links found so are
    joined to components.  Only buckets that still hold several components are compared in
    full, in blocks and across components, so large groups of copies cost no pairs and
    yet no link is lost.
    """
    docs = docs.select("doc_id", "text")
    signed = written(docs.mapInArrow(_signed(size), "doc_id long, n_shingles long, set_key long, signature binary"), "near_copies")
    filled = signed.where("doc_id is not null and set_key <> 0")
    classes = written(filled.groupBy("set_key").agg(F.min("doc_id").alias("first_id"), F.first("signature").alias("signature")), "near_copies")
    members = classes.select("set_key", "signature").mapInArrow(_bands, "set_key long, bucket long")
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("n"), F.min_by("set_key", F.xxhash64("bucket", "set_key")).alias("pivot")).where("n > 1")
    members = written(members.join(buckets, "bucket"), "near_copies")

    pairs = members.where("set_key <> pivot").select(F.least("set_key", "pivot").alias("a"), F.greatest("set_key", "pivot").alias("b")).distinct()
    pairs = written(_alike(pairs, classes, percent / 100), "near_copies")
    wanted = members.select("set_key").distinct()
    sets = docs.join(classes.join(wanted, "set_key").select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi").select("text").mapInArrow(
        _with_sets(size), "set_key long, shingles array<long>, halves binary")
    sets = written(sets.join(wanted, "set_key", "left_semi").dropDuplicates(["set_key"]), "near_copies")
    links = written(_confirmed(pairs, sets, percent), "near_copies")
    joined = connected_components(links)

    placed = members.where("n > 2").join(joined.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn(
        "component", F.coalesce("component", "set_key"))
    split = placed.groupBy("bucket").agg(F.min("component").alias("c0"), F.max("component").alias("c1")).where("c0 <> c1").select("bucket")
    count = F.ceil(F.col("n") / BLOCK).cast("int")
    blocks = placed.join(split, "bucket").join(classes.select("set_key", "signature"), "set_key").join(sets.select("set_key", "halves"), "set_key").withColumn(
        "block", F.pmod(F.xxhash64("set_key"), count).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), count - 1)))
    rest = blocks.select("bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "set_key", "component", "signature", "halves")
    rest = written(rest.groupBy("bucket", "low", "high").applyInPandas(_across(percent), "a long, b long").distinct(), "near_copies")
    links = links.union(_confirmed(rest, sets, percent))

    first = classes.select("set_key", "first_id")
    between = links.join(first.toDF("a", "ia"), "a").join(first.toDF("b", "ib"), "b").select(F.col("ia").alias("a"), F.col("ib").alias("b"))
    copies = filled.join(first, "set_key").select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    groups = connected_components(between.union(copies)).withColumnRenamed("node", "doc_id")
    return signed.join(groups, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def without_near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest doc_id, with all its columns.

    Different texts that share a doc_id are documents of their own.  Of several rows with
    the same doc_id and text one stays; rows without doc_id all stay.
    """
    columns, docs = docs.columns, narrow(docs, "doc_id", "text")
    rows = docs.where("doc_id is not null").withColumn("row_", F.xxhash64("doc_id", "text"))
    groups = near_copies(rows.select(F.col("row_").alias("doc_id"), "text"), size, percent).select(F.col("doc_id").alias("row_"), "component_id").distinct()
    kept = rows.select("row_", "doc_id").join(groups, "row_").groupBy("component_id").agg(F.min(F.struct("doc_id", "row_")).alias("kept"))
    left = rows.join(kept.select("kept.row_"), "row_", "left_semi").dropDuplicates(["row_"]).select(*docs.columns)
    return wide(left.union(docs.where("doc_id is null")), columns, "doc_id", "text")
