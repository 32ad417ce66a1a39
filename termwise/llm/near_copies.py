"""Documents linked by the Jaccard similarity of their word shingles, exactly and at any size.

Sets that link differ in few shingles. If all shingles are dealt to more segments than that, by hash,
linked sets agree in many whole segments. So each distinct set sends one signature per segment, and
only sets most of whose needed signatures occur elsewhere go on. These form clusters by shared
signatures, and each cluster's sets are joined over a prefix tree (``trie.link_sets``). No linked
pair is missed, and common passages alone bring no two documents together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termwise.llm.arrays import mix64, shingles, slices, texts, words
from termwise.llm.samples import free_name, read
from termwise.llm.trie import link_sets
from termwise.operators.components import connected
from termwise.sources.tables import materialize

# Sets of one cluster that are joined in one piece; a larger cluster is joined in pairs of such pieces.
PIECE_SETS = 3_000
# Signatures that one task compares, on average, and sends on at a time.
GROUP_SIGNATURES = 2_000_000
FILTER_BITS = 26


class Classes:
    """Size classes half as large again each, with the segments and the differences that each allows."""

    def __init__(self, percent: int):
        self.percent = percent
        bounds = [1]
        while bounds[-1] < 1 << 40:
            bounds.append(max(bounds[-1] + 1, bounds[-1] * 3 // 2, math.ceil(bounds[-1] * 100 / percent)))
        self.bounds = np.array(bounds)
        most = self.differences(self.bounds[1:] - 1, self.bounds[1:] - 1)
        self.segments = most + 1 + (most + 3) // 4

    def differences(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many elements may be in only one of two linked sets of these sizes."""
        return (100 - self.percent) * (a + b) // (100 + self.percent)

    def of(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, sizes, side="right") - 1


def set_hashes(rows: np.ndarray, hashes: np.ndarray, count: int) -> np.ndarray:
    """One hash for each text's whole set; 0 for an empty set."""
    out = np.zeros(count, dtype=np.uint64)
    if len(rows):
        starts = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
        out[rows[starts]] = mix64(np.add.reduceat(mix64(hashes ^ np.uint64(0x5DEECE66D)), starts) ^ np.uint64(0xB5))
    return out


def signatures(rows: np.ndarray, hashes: np.ndarray, sizes: np.ndarray, classes: Classes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, size class, matches needed, signature) of every segment that holds a part of a text's set.

    A set takes part in its own size class, and in the next one if a linked set can be that large.
    A set that spreads so badly that no match would be needed also sends its single shingles.
    """
    own = classes.of(np.maximum(sizes, 1))
    largest = sizes * 100 // classes.percent
    out = []
    for up in (0, 1):
        kind = own + up
        top = np.minimum(largest, classes.bounds[kind + 1] - 1)
        allowed = classes.differences(sizes, np.maximum(top, sizes))
        # Sets that allow no difference link with equal sets only, which share their hash already.
        taking = (sizes > 0) & (allowed > 0) & (largest >= classes.bounds[kind])
        chosen = taking[rows]
        row, value = rows[chosen], hashes[chosen]
        if not len(row):
            continue
        salt = mix64(kind.astype(np.uint64) + np.uint64(77))[row]
        mixed = mix64(value ^ salt)
        segments = classes.segments[kind]
        segment = ((mixed >> np.uint64(32)) * segments[row].astype(np.uint64)) >> np.uint64(32)
        order = np.argsort((row.astype(np.uint64) << np.uint64(32)) | segment, kind="stable")
        row, segment, mixed, salt = row[order], segment[order], mixed[order], salt[order]
        starts = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (segment[1:] != segment[:-1])])
        code = mix64(np.add.reduceat(mix64(mixed), starts) ^ mix64(segment[starts] + salt[starts]))
        row = row[starts]
        empty = segments - np.bincount(row, minlength=len(sizes))
        need = segments - allowed - empty
        out.append((row, kind[row], need[row], code))
        sparse = need[rows] <= 0
        alone = np.flatnonzero(chosen & sparse)
        out.append((rows[alone], kind[rows[alone]], need[rows[alone]], mix64(hashes[alone] + mix64(kind[rows[alone]].astype(np.uint64)))))
    if not out:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    return tuple(np.concatenate(x) for x in zip(*out))


def _sets(batch: pa.RecordBatch, n: int):
    rows, hashes = shingles(words(texts(batch.column("text"))), n)
    sizes = np.bincount(rows, minlength=batch.num_rows)
    return rows, hashes, sizes, set_hashes(rows, hashes, batch.num_rows)


def shingle_sets(docs: DataFrame, n: int, keep: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, n_shingles, set_id, and the columns in ``keep``) of every row; equal sets have equal set_ids."""
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *keep)
    schema = T.StructType().add("doc_id", "long").add("n_shingles", "long").add("set_id", "long")
    for name in keep:
        schema.add(source.schema[name])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            _, _, sizes, ids = _sets(batch, n)
            columns = [batch.column("doc_id"), pa.array(sizes), pa.array(ids.view(np.int64)), *[batch.column(c) for c in keep]]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return source.mapInArrow(run, schema)


def _shared_signatures(docs: DataFrame, n: int, classes: Classes, total: int) -> DataFrame:
    """(set_id, kind, need, code, sets) of the signatures that several different sets send.

    Of a signature 32 bits are sent, beside those that choose its part. A chance match adds a candidate,
    which the join then refuses.
    """
    bits = max(4, math.ceil(math.log2(max(1, total * 0.4 / GROUP_SIGNATURES))))
    columns = {"set_id": np.int64, "kind": np.int16, "need": np.int32, "sender": np.int32, "code": np.uint32}
    schema = pa.schema([("part", pa.int32()), *[(c, pa.binary()) for c in columns]])

    def pack(held: list[tuple]) -> pa.RecordBatch:
        ids, kind, need, code = (np.concatenate(x) for x in zip(*held))
        part = (code >> np.uint64(64 - bits)).astype(np.int32)
        order = np.argsort(part, kind="stable")
        present, starts = np.unique(part[order], return_index=True)
        rows = []
        for at in np.split(order, starts[1:]):
            fresh = np.r_[True, (ids[at][1:] != ids[at][:-1]) | (kind[at][1:] != kind[at][:-1])]
            first = at[fresh]
            rows.append((ids[first], kind[first], need[first], np.cumsum(fresh) - 1, code[at] & np.uint64(0xFFFFFFFF)))
        packed = [pa.array([r[i].astype(t).tobytes() for r in rows], pa.binary()) for i, t in enumerate(columns.values())]
        return pa.RecordBatch.from_arrays([pa.array(present, pa.int32()), *packed], schema=schema)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in slices(batches):
            rows, hashes, sizes, ids = _sets(batch, n)
            once = np.zeros(len(ids), dtype=bool)
            once[np.unique(ids, return_index=True)[1]] = True
            row, kind, need, code = signatures(rows[once[rows]], hashes[once[rows]], np.where(once, sizes, 0), classes)
            if len(row):
                held.append((ids[row].view(np.int64), kind, need, code))
            if sum(len(h[0]) for h in held) >= GROUP_SIGNATURES // 2:
                yield pack(held)
                held = []
        if held:
            yield pack(held)

    def compare(table: pa.Table) -> pa.Table:
        part = table.column("part")[0].as_py()
        blobs = {c: [np.frombuffer(x, t) for x in table.column(c).to_pylist()] for c, t in columns.items()}
        before = np.cumsum([0, *[len(x) for x in blobs["set_id"]]])
        sender = np.concatenate([x.astype(np.int64) + b for x, b in zip(blobs["sender"], before)])
        ids, kind, need, code = (np.concatenate(blobs[c]) for c in ("set_id", "kind", "need", "code"))
        order = np.lexsort((ids[sender], code))
        sender, code = sender[order], code[order]
        fresh = np.r_[True, code[1:] != code[:-1]]
        new = fresh | np.r_[True, ids[sender][1:] != ids[sender][:-1]]  # copies of a set send the same
        sender, code, group = sender[new], code[new], (np.cumsum(fresh) - 1)[new]
        sets = np.bincount(group)[group]
        many = sets > 1
        sender, code = sender[many], code[many].astype(np.int64) | (part << 32)
        return pa.table({"set_id": ids[sender], "kind": kind[sender], "need": need[sender], "code": code, "sets": sets[many]})

    sent = docs.select("text").mapInArrow(send, "part int, set_id binary, kind binary, need binary, sender binary, code binary")
    return sent.groupBy("part").applyInArrow(compare, "set_id long, kind short, need int, code long, sets long")


def _clusters(shared: DataFrame) -> DataFrame:
    """(set_id, cluster): sets that could link are in one cluster.

    A set needs ``need`` matches. Each set may leave out just under half of those, and leaves out its
    most common signatures, so that two linked sets still have one in common.
    """
    held = shared.groupBy("set_id", "kind", "need").agg(F.sort_array(F.collect_list(F.struct("sets", "code"))).alias("found"))
    held = held.filter(F.size("found") >= F.greatest("need", F.lit(1)))
    keep = F.size("found") - F.greatest(F.floor((F.col("need") - 1) / 2), F.lit(0)).cast("int")
    kept = materialize(held.select("set_id", F.explode(F.slice("found", F.lit(1), keep)).alias("s")).select("set_id", "s.code"))
    centre = kept.groupBy("code").agg(F.min("set_id").alias("b"))
    edges = kept.join(centre, "code").select(F.col("set_id").alias("a"), "b").filter("a <> b").distinct()
    return connected(edges).select(F.col("node").alias("set_id"), F.col("root").alias("cluster"))


def _spot(ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    return (mix64(ids.view(np.uint64) + mix64(doc_ids.view(np.uint64))) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _keys(batch: pa.RecordBatch) -> np.ndarray:
    return pc.fill_null(batch.column("doc_id"), -1).to_numpy().astype(np.int64)


def _chosen_sets(docs: DataFrame, n: int, wanted: DataFrame) -> DataFrame:
    """(set_id, elements) for the wanted (set_id, doc_id), and for a few others.

    A bitmap of fixed size tells the tasks which documents are surely not wanted, so that only the
    others' sets are sent.
    """

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spot = np.unique(_spot(batch.column("set_id").to_numpy().astype(np.int64), _keys(batch)))
            yield pa.RecordBatch.from_arrays([pa.array(spot >> 5), pa.array(np.int64(1) << (spot & 31))], ["word", "mask"])

    marks = wanted.select("set_id", "doc_id").mapInArrow(mark, "word long, mask long").groupBy("word").agg(F.bit_or("mask").alias("mask")).toPandas()
    bitmap = np.zeros(1 << (FILTER_BITS - 5), dtype=np.uint32)
    bitmap[marks["word"].to_numpy(np.int64)] = marks["mask"].to_numpy(np.int64).astype(np.uint32)
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows, hashes, sizes, ids = _sets(batch, n)
            spot = _spot(ids.view(np.int64), _keys(batch))
            chosen = (sizes > 0) & ((shared.value[spot >> 5] >> (spot & 31).astype(np.uint32)) & np.uint32(1)).astype(bool)
            parts = np.split(hashes, np.cumsum(sizes)[:-1])
            at = np.flatnonzero(chosen)
            yield pa.RecordBatch.from_arrays([pa.array(ids.view(np.int64)[at]), pa.array([parts[i].tobytes() for i in at], pa.binary())], ["set_id", "elements"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "set_id long, elements binary")


def _join_clusters(sets: DataFrame, clusters: DataFrame, percent: int) -> DataFrame:
    """(set_id, root) of every set in a cluster, by exact joins within the clusters."""
    counts = clusters.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / PIECE_SETS).cast("int").alias("pieces"))
    placed = materialize(clusters.join(counts, "cluster"))
    size = placed.agg(F.sum("pieces").alias("n"), F.max("pieces").alias("most")).first()
    if not size["n"]:
        return clusters.select("set_id", F.col("cluster").alias("root"))
    jobs = max(1, math.ceil(size["n"] / 500))
    own = F.pmod(F.xxhash64("set_id"), F.col("pieces")).cast("int")
    both = placed.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
    both = both.select("set_id", "cluster", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    both = both.withColumn("job", F.pmod(F.xxhash64("cluster", "i", "j"), F.lit(jobs)).cast("int"))

    def join(table: pa.Table) -> pa.Table:
        table = table.sort_by([("cluster", "ascending"), ("i", "ascending"), ("j", "ascending"), ("set_id", "ascending")])
        key = np.column_stack([table.column(c).to_numpy() for c in ("cluster", "i", "j", "set_id")])
        new = np.r_[True, (key[1:] != key[:-1]).any(1)]  # a set sent by several of its copies counts once
        table, key = table.filter(pa.array(new)), key[new]
        starts = np.flatnonzero(np.r_[True, (key[1:, :3] != key[:-1, :3]).any(1)])
        elements = table.column("elements").to_pylist()
        roots = key[:, 3].copy()
        for a, b in zip(starts, np.r_[starts[1:], len(key)]):
            label = link_sets([np.frombuffer(e, np.uint64) for e in elements[a:b]], percent)
            least = np.full(b - a, np.iinfo(np.int64).max)
            np.minimum.at(least, label, key[a:b, 3])
            roots[a:b] = least[label]
        return pa.table({"set_id": key[:, 3], "root": roots})

    links = both.join(sets, "set_id").groupBy("job").applyInArrow(join, "set_id long, root long")
    if size["most"] == 1:
        return links
    return connected(materialize(links).select(F.col("set_id").alias("a"), F.col("root").alias("b"))).select(F.col("node").alias("set_id"), "root")


def link_documents(docs: DataFrame, n: int = 4, percent: int = 85, keep: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    Two documents link when 100 * shared >= ``percent`` * all of their distinct ``n``-word shingles; a
    text with fewer words is one shingle. component_id is the smallest doc_id reachable by links. Texts
    that are null, empty or blank link with nothing. A null doc_id stays null and never names a component
    that has another. Repeated rows are all returned. Columns of ``docs`` named in ``keep`` follow.
    """
    sized = materialize(shingle_sets(docs, n, keep))
    total = sized.agg(F.sum("n_shingles")).first()[0] or 0
    clusters = materialize(_clusters(_shared_signatures(docs, n, Classes(percent), total)))
    least = sized.filter("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    wanted = materialize(clusters.join(least, "set_id"))
    roots = materialize(_join_clusters(_chosen_sets(docs, n, wanted), clusters, percent))
    lowest = wanted.select("set_id", "doc_id").join(roots, "set_id").groupBy("root").agg(F.min("doc_id").alias("lowest"))
    named = roots.join(lowest, "root").select("set_id", "lowest")
    classes = least.join(named, "set_id", "left").select("set_id", F.coalesce("lowest", "doc_id").alias("component_id"))
    full = sized.filter("n_shingles > 0").join(classes, "set_id").select("doc_id", "n_shingles", "component_id", *keep)
    return full.unionByName(sized.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"), *keep))


def document_links(spark: SparkSession, folder: str) -> DataFrame:
    """Components of all documents linked at a Jaccard similarity of 0.85 on four-word shingles."""
    return link_documents(read(spark, folder, "documents").select("doc_id", "text"))


def one_of_each(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near copies: of each component one row stays, one with the smallest doc_id.

    Rows are told apart by doc_id and text, so a text that shares its doc_id with a copy is not lost with
    it. Texts without words stay, and so do linked rows none of which has a doc_id.
    """
    key, gone_id, gone_key = (free_name(docs, name) for name in ("_text_key", "_id", "_key"))
    marked = docs.withColumn(key, F.xxhash64("text"))
    links = materialize(link_documents(marked, n, percent, (key,)).filter("n_shingles > 0 AND component_id IS NOT NULL"))
    named = F.col("doc_id").eqNullSafe(F.col("component_id"))
    groups = links.groupBy("component_id").agg(F.min(F.when(named, F.col(key))).alias("_first"), F.count(F.lit(1)).alias("_rows"))
    copies = links.join(groups.filter("_rows > 1"), "component_id").filter(~(named & (F.col(key) == F.col("_first"))))
    copies = copies.select(F.col("doc_id").alias(gone_id), F.col(key).alias(gone_key)).distinct()
    kept = marked.join(copies, F.col("doc_id").eqNullSafe(F.col(gone_id)) & (F.col(key) == F.col(gone_key)), "left_anti")
    columns = [F.col(f"`{c}`") for c in docs.columns]
    repeated = materialize(links.filter(named).groupBy("doc_id", key).count().filter("count > 1").select("doc_id", key))
    if repeated.isEmpty():
        return kept.select(*columns)
    # Only rows that repeat both ID and text are brought together.
    once = kept.join(repeated, ["doc_id", key], "left_semi").dropDuplicates(["doc_id", key])
    return kept.join(repeated, ["doc_id", key], "left_anti").unionByName(once).select(*columns)
