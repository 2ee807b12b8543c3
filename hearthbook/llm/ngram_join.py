"""Similarity join of documents on the Jaccard similarity of their word n-grams.

All shingles have one order, about from rare to frequent. Two documents that
are similar enough share at least m shingles among the first few of each, its
prefix, whose length grows with m. Every document picks the m for which its
expected cost is least: longer prefixes make more rows, but demand more shared
shingles before a pair becomes a candidate.

Pairs are then checked where their documents meet. Candidates that hang
together are brought into one place, once, or in blocks when there are many,
and compared there exactly. So a group of thousands of near copies gives a row
for each document and not for each pair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.shipping import ship_by_value
from hearthbook.llm.components import components
from hearthbook.llm.filtering import drop_marked
from hearthbook.llm.storage import bound_batches, materialize
from hearthbook.llm.words import WordHashes, shingle_hashes

ship_by_value(__name__)

# Counters of the frequency estimate: 4 MB, whatever the size of the corpus.
COUNTERS, CHUNK = 1 << 20, 1 << 12
MAX_MATCHES = 8
# Cost of comparing one shingle, relative to that of one prefix row, and the
# chance that two documents that share a rare shingle by accident share another.
COMPARE_COST, ACCIDENT = 0.1, 0.05
# Documents with a shingle that is in more prefixes than this are compared by their sketches, not counted in pairs.
PAIRED = 16
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 2048, 2_000_000


def shingle_set(text: str | bytes | None, size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted hashes of the different shingles of a whole text."""
    return np.unique(shingle_hashes(hashes.of((text or b"").lower().split()), size))


def sketch(shingles: np.ndarray) -> bytes:
    """Whether an odd number of shingles falls on each of 1 to 2 bits per shingle (a power of two, 256 at least).

    Two sketches differ in no more bits than their sets differ in shingles.
    """
    bits = 1 << max(8, len(shingles).bit_length())
    return np.packbits(np.bincount((shingles >> np.uint64(20)).astype(np.int64) & (bits - 1), minlength=bits) & 1 > 0).tobytes()


def shingle_counts(docs: DataFrame, size: int) -> np.ndarray:
    """Estimated number of documents with a shingle, by its last 20 bits; covers all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, total = WordHashes(), np.zeros(COUNTERS, np.int64)
        for batch in batches:
            sets = [shingle_set(t, size, hashes) for t in batch.column("text").cast(pa.binary()).to_pylist()]
            if sets:
                total += np.bincount((np.concatenate(sets) & np.uint64(COUNTERS - 1)).astype(np.int64), minlength=COUNTERS)
        parts = [p.astype("<u4").tobytes() for p in np.minimum(total, (1 << 32) - 1).reshape(-1, CHUNK)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())],
                                         names=["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, part = np.zeros(CHUNK, np.int64), None
        for batch in batches:
            part = batch.column("part")[:1]
            for counts in batch.column("counts").to_pylist():
                total += np.frombuffer(counts, "<u4")
        yield pa.RecordBatch.from_arrays([part, pa.array([total.astype("<i8").tobytes()], pa.binary())],
                                         names=["part", "counts"])

    schema = "part int, counts binary"
    rows = docs.select("text").mapInArrow(count, schema).groupBy("part").applyInArrow(add, schema).collect()
    out = np.zeros(COUNTERS, np.int64)
    for part, counts in rows:
        out[part * CHUNK:(part + 1) * CHUNK] = np.frombuffer(counts, "<i8")
    return out


def least_overlap(count: int, percent: int) -> int:
    """Shingles that a set of ``count`` must share with any set at ``percent`` similarity."""
    return -(-count * percent // 100)


def prefix(shingles: np.ndarray, counts: np.ndarray, background: float, percent: int) -> tuple[int, np.ndarray]:
    """Matches to demand and the prefix in which they must lie, for the least expected cost."""
    need = least_overlap(len(shingles), percent)
    seen = counts[(shingles & np.uint64(COUNTERS - 1)).astype(np.int64)]
    order = np.lexsort((shingles, seen))
    spare, most = len(shingles) - need, min(MAX_MATCHES, need)
    partners = np.cumsum(np.maximum(seen[order[:spare + most]] - background, 0.5))
    matches = np.arange(1, most + 1)
    cost = spare + matches + COMPARE_COST * len(shingles) * partners[spare:spare + most] * ACCIDENT ** (matches - 1)
    best = int(np.argmin(cost)) + 1
    return best, shingles[order[:spare + best]]


def shingle_table(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """For each row: a number of its own, text_hash, n_shingles, set_id (digest of the set), sketch, matches and prefix."""
    counts = docs.sparkSession.sparkContext.broadcast(shingle_counts(docs, size))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, seen, row = WordHashes(), counts.value, TaskContext.get().partitionId() << 40
        background = float(np.median(seen)) + 3 * float(np.median(seen)) ** 0.5
        for batch in batches:
            sets = [shingle_set(t, size, hashes) for t in batch.column("text").cast(pa.binary()).to_pylist()]
            chosen = [prefix(s, seen, background, percent) if len(s) else (0, s) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(row, row + len(sets)), pa.int64()), batch.column("doc_id"), batch.column("text_hash"),
                 pa.array(map(len, sets), pa.int64()),
                 pa.array([hashlib.blake2b(s, digest_size=16).digest() for s in sets], pa.binary()),
                 pa.array(map(sketch, sets), pa.binary()),
                 pa.array([m for m, _ in chosen], pa.int32()),
                 pa.array([p.view(np.int64) for _, p in chosen], pa.list_(pa.int64()))],
                names=["row", "doc_id", "text_hash", "n_shingles", "set_id", "sketch", "matches", "prefix"])
            row += len(sets)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    return materialize(rows.mapInArrow(run, "row long, doc_id long, text_hash long, n_shingles long, set_id binary, "
                                            "sketch binary, matches int, prefix array<long>"), "shingles")


def alike(sizes: np.ndarray, sketches: list[bytes], percent: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Edges (positions) that connect all sets which may be similar by their sizes and sketches.

    Sketches of one length are compared with each other and with longer ones,
    folded, as far as sets of such sizes can be similar.
    """
    lengths, out = np.array([len(s) for s in sketches]), []
    for length in np.unique(lengths):
        own = np.flatnonzero(lengths == length)
        place = np.concatenate([own, np.flatnonzero((lengths > length) & (lengths * percent < 200 * length))])
        bits = np.array([np.bitwise_xor.reduce(np.frombuffer(sketches[i], np.uint64).reshape(-1, length // 8)) for i in place])
        size, folded, left = sizes[place], np.arange(len(place)) >= len(own), np.arange(len(place))
        front: list[int] = []
        while len(left) and (front or left[0] < len(own)):
            if not front:
                front, left = [int(left[0])], left[1:]
            i = front.pop()
            apart = np.bitwise_count(bits[left] ^ bits[i]).sum(axis=1, dtype=np.int64)
            near = ((100 + percent) * apart <= (100 - percent) * (size[left] + size[i])) & (
                100 * np.minimum(size[left], size[i]) >= percent * np.maximum(size[left], size[i]))
            if folded[i]:
                near &= ~folded[left]
            if near.any():
                found, left = left[near], left[~near]
                out.append((np.full(len(found), place[i]), place[found]))
                front += found.tolist()
    return out


def crowd_edges(crowds: DataFrame, percent: int) -> DataFrame:
    """Edges u, v between the documents of each shingle (shingle, row, n_shingles, sketch) that may be similar."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingle, rows, sizes, sketches = None, [], [], []

        def edges() -> Iterator[pa.RecordBatch]:
            names = np.array(rows, np.int64)
            if found := alike(np.array(sizes, np.int64), sketches, percent):
                u, v = (names[np.concatenate(side)] for side in zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(u), pa.array(v)], names=["u", "v"])

        for batch in batches:
            for now, row, size, bits in zip(*(c.to_pylist() for c in batch.columns)):
                if now != shingle:
                    yield from edges()
                    shingle, rows, sizes, sketches = now, [], [], []
                rows.append(row)
                sizes.append(size)
                sketches.append(bits)
        yield from edges()

    width = int(crowds.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (crowds.select("shingle", "row", "n_shingles", "sketch").repartition(width, "shingle")
            .sortWithinPartitions("shingle").mapInArrow(run, "u long, v long"))


def near_pairs(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (u, v) that may be similar by their sizes and sketches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.column("u_size").to_numpy() + batch.column("v_size").to_numpy()
            sketches = [batch.column(c).to_pylist() for c in ("u_sketch", "v_sketch")]
            lengths = np.array([[len(s) for s in side] for side in sketches]).reshape(2, -1)
            apart = np.zeros(len(size), np.int64)
            for pair in np.unique(lengths, axis=1).T:
                at = np.flatnonzero((lengths == pair[:, None]).all(axis=0))
                bits = [np.frombuffer(b"".join([side[i] for i in at]), np.uint64) for side in sketches]
                # The longer sketch is folded to the length of the shorter one.
                u, v = (np.bitwise_xor.reduce(b.reshape(len(at), -1, pair.min() // 8), axis=1) for b in bits)
                apart[at] = np.bitwise_count(u ^ v).sum(axis=1, dtype=np.int64)
            near = pa.array((100 + percent) * apart <= (100 - percent) * size)
            yield batch.select(["u", "v"]).filter(near)

    u, v = (nodes.select(F.col("row").alias(c), F.col("n_shingles").alias(f"{c}_size"), F.col("sketch").alias(f"{c}_sketch"))
            for c in ("u", "v"))
    alike_sizes = 100 * F.least("u_size", "v_size") >= percent * F.greatest("u_size", "v_size")
    return pairs.join(u, "u").join(v, "v").where(alike_sizes).mapInArrow(run, "u long, v long")


def candidate_edges(nodes: DataFrame, percent: int) -> DataFrame:
    """Edges u, v that connect every two documents with enough shared prefix shingles.

    A shingle that is in few prefixes gives all its pairs, which count until
    they reach the smaller number of matches of the two. One in many prefixes
    connects its documents at once. Both only connect documents whose sketches
    are near enough: phrases shared by chance would otherwise chain different
    texts into groups that grow much faster than the corpus.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None

        def pairs(shingle, node, matches):
            edges = np.flatnonzero(np.r_[True, shingle[1:] != shingle[:-1], True])
            start, size = edges[:-1], np.diff(edges)
            out = []
            for length in np.unique(size[(size > 1) & (size <= PAIRED)]):
                at = start[size == length][:, None]
                i, j = np.triu_indices(length, 1)
                a, b = (at + i).ravel(), (at + j).ravel()
                out.append((node[a], node[b], np.minimum(matches[a], matches[b])))
            crowded = np.repeat(size > PAIRED, size)
            out.append((shingle[crowded], node[crowded], np.zeros(crowded.sum(), np.int64)))
            for u, v, least in out:
                for i in range(0, len(u), 1 << 17):
                    yield pa.RecordBatch.from_arrays([pa.array(x[i:i + (1 << 17)].astype(np.int64)) for x in (u, v, least)],
                                                     names=["u", "v", "least"])

        for batch in batches:
            now = [batch.column(c).to_numpy() for c in ("shingle", "row", "matches")]
            held = now if held is None else [np.concatenate(x) for x in zip(held, now)]
            if not len(held[0]):
                continue
            cut = int(np.searchsorted(held[0], held[0][-1]))
            if cut:
                yield from pairs(*(x[:cut] for x in held))
                held = [x[cut:] for x in held]
            if len(held[0]) > 100_000:
                yield from pairs(*held)
                held = [x[:PAIRED + 1] for x in held]
        if held is not None and len(held[0]):
            yield from pairs(*held)

    width = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Pairs u, v with the matches they need or, where least is 0, a shingle u in many prefixes and a row v with it.
    met = materialize(nodes.select(F.explode("prefix").alias("shingle"), "row", "matches")
                      .repartition(width, "shingle").sortWithinPartitions("shingle", "row")
                      .mapInArrow(run, "u long, v long, least long"), "shared-shingles")
    crowds = (met.where("least = 0").select(F.col("u").alias("shingle"), F.col("v").alias("row"))
              .join(nodes.select("row", "n_shingles", "sketch"), "row"))
    pairs = (met.where("least > 0").groupBy("u", "v").agg(F.count(F.lit(1)).alias("shared"), F.min("least").alias("least"))
             .where("shared >= least").select("u", "v"))
    # Stored, so that the next step in Python doesn't run in the same tasks: each would keep two Python workers.
    return materialize(near_pairs(pairs, nodes, percent).unionByName(crowd_edges(crowds, percent)), "candidate-edges")


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Matrix of the number of shingles that each two sets share (not counted for a set with itself)."""
    count = len(sets)
    _, where, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(count), [len(s) for s in sets])
    order = np.argsort(where, kind="stable")
    owner, starts = owner[order], np.cumsum(seen) - seen
    total = np.zeros((count, count), np.float32)
    dense = np.flatnonzero(seen > max(4, count // 16))
    for i in range(0, len(dense), 1024):
        columns = dense[i:i + 1024]
        flags = np.zeros((count, len(columns)), np.float32)
        for c, t in enumerate(columns):
            flags[owner[starts[t]:starts[t] + seen[t]], c] = 1
        total += flags @ flags.T
    for size in np.unique(seen[(seen > 1) & (seen <= max(4, count // 16))]):
        a, b = np.triu_indices(size, 1)
        rows = starts[seen == size]
        step = max(1, (1 << 20) // len(a))
        for i in range(0, len(rows), step):
            at = rows[i:i + step, None]
            flat = owner[at + a] * count + owner[at + b]
            if count <= 64:
                total += np.bincount(flat.ravel(), minlength=count * count).reshape(count, count)
            else:
                places, times = np.unique(flat, return_counts=True)
                total.ravel()[places] += times
    return np.maximum(total, total.T)


def similar_sets(common: np.ndarray, lengths: np.ndarray, percent: int) -> np.ndarray:
    """Matrix of the pairs that are similar enough, found some rows at a time to save memory."""
    out = np.empty(common.shape, bool)
    for i in range(0, len(common), 256):
        shared = common[i:i + 256].astype(np.int64)
        out[i:i + 256] = 100 * shared >= percent * (lengths[i:i + 256, None] + lengths - shared)
    return out


def linked(adjacent: np.ndarray) -> np.ndarray:
    """Smallest reachable index of each row of a symmetric matrix of links."""
    label = np.full(len(adjacent), -1)
    for i in range(len(adjacent)):
        if label[i] < 0:
            label[i], front = i, np.array([i])
            while len(front):
                reached = adjacent[front].any(axis=0) & (label < 0)
                front = np.flatnonzero(reached)
                label[front] = i
    return label


def verified_links(docs: DataFrame, nodes: DataFrame, groups: DataFrame, size: int, percent: int) -> DataFrame:
    """Compare all documents of each candidate group and return exact results.

    Large groups are cut into blocks by a hash, and each two blocks meet in one
    task. Returns u, v (an edge to the first document that hangs together with
    u there) and links (documents that u links with there, copies included).
    """
    sized = nodes.join(groups, nodes["row"] == groups["node"]).select("row", "doc_id", "text_hash", "n_shingles", "copies", "component")
    blocks = sized.groupBy("component").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / BLOCK_DOCUMENTS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int")
    meet = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                       lambda j: F.struct(F.least(F.col("own"), j).alias("low"), F.greatest(F.col("own"), j).alias("high")))
    wanted = sized.join(blocks, "component").withColumn("own", own)
    texts = (docs.select(F.col("doc_id").cast("long").alias("_doc_id"), F.xxhash64("text").alias("_hash"), "text")
             .join(wanted, F.col("_doc_id").eqNullSafe(F.col("doc_id")) & (F.col("_hash") == F.col("text_hash")))
             .select("component", "row", "copies", "own", F.explode(meet).alias("meet"), "text")
             .select("component", "meet.low", "meet.high", "row", "copies", "own", "text"))

    def compare(rows: list[tuple], hashes: WordHashes) -> Iterator[tuple[int, int, int]]:
        rows = list({r[3]: r for r in rows}.values())
        sets = [shingle_set(r[6], size, hashes) for r in rows]
        lengths = np.array([len(s) for s in sets], np.int64)
        adjacent = similar_sets(common_counts(sets), lengths, percent)
        np.fill_diagonal(adjacent, False)
        if rows[0][1] != rows[0][2]:
            own = np.array([r[5] for r in rows])
            adjacent &= own[:, None] != own[None, :]
        copies = np.array([r[4] for r in rows], np.int64)
        links = [copies[near].sum() for near in adjacent]
        for i, label in enumerate(linked(adjacent)):
            if links[i]:
                yield rows[i][3], rows[label][3], int(links[i])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, held, out = WordHashes(), [], []

        def batch_of(out):
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names=["u", "v", "links"])

        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("component", "low", "high", "row", "copies", "own")),
                           batch.column("text").cast(pa.binary()).to_pylist()):
                if held and held[0][:3] != row[:3]:
                    out += compare(held, hashes)
                    held = []
                held.append(row)
            if out:
                yield batch_of(out)
                out = []
        if held and (out := list(compare(held, hashes))):
            yield batch_of(out)

    width = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize(texts.repartition(width, "component", "low", "high").sortWithinPartitions("component", "low", "high")
                       .mapInArrow(run, "u long, v long, links long"), "links")


def similarity_classes(docs: DataFrame, size: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """The rows with words (doc_id, text_hash, n_shingles, class, n_links), where
    rows connected by links share a class, and the rows without words (doc_id)."""
    bound_batches(docs.sparkSession)
    table = shingle_table(docs, size, percent)
    sets = table.where("n_shingles > 0").groupBy("set_id").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("copies"))
    sets = materialize(sets, "shingle-sets")
    nodes = (table.join(sets.select("first", "copies"), F.col("row") == F.col("first"))
             .select("row", "doc_id", "text_hash", "n_shingles", "copies", "sketch", "matches", "prefix"))
    groups = components(candidate_edges(nodes, percent))
    links = verified_links(docs, nodes, groups, size, percent)
    joined = components(links.select("u", "v")).select(F.col("node").alias("first"), "component")
    counts = links.groupBy(F.col("u").alias("first")).agg(F.sum("links").alias("links"))
    classes = (sets.join(joined, "first", "left").join(counts, "first", "left")
               .select("set_id", F.coalesce("component", "first").alias("class"),
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    labelled = (table.select("doc_id", "text_hash", "n_shingles", "set_id").where("n_shingles > 0").join(classes, "set_id")
                .select("doc_id", "text_hash", "n_shingles", "class", "n_links"))
    return labelled, table.where("n_shingles = 0").select("doc_id")


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents connected by links between similar texts.

    A text's set holds the hashes of its different runs of ``size`` words, A-Z
    lower-cased; a shorter text is one run, and a text without words has none
    and links with nothing. Two documents link when their sets' intersection is
    at least ``percent`` % of their union. Rows with equal sets link and are
    compared with others only once.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable
    over links, itself included) and n_links (documents it links with), a row
    for each row of ``docs``. Rows without a doc_id take part; a component of
    such rows alone has a null component_id.
    """
    labelled, wordless = similarity_classes(docs, size, percent)
    names = labelled.groupBy("class").agg(F.min("doc_id").alias("component_id"))
    none = F.lit(0).cast("long")
    single = wordless.select("doc_id", none.alias("n_shingles"), F.col("doc_id").alias("component_id"), none.alias("n_links"))
    return (labelled.join(names, "class").select("doc_id", "n_shingles", "component_id", "n_links")
            .unionByName(single))


def drop_similar(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of similar texts: that with the smallest doc_id.

    A row without a doc_id stays only if its group has no row with one. Rows
    without words all stay.
    """
    labelled, _ = similarity_classes(docs, size, percent)
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    first = labelled.groupBy("class").agg(F.min(place).alias("first"))
    return drop_marked(docs, labelled.join(first, "class").select(
        "doc_id", "text_hash", place.eqNullSafe(F.col("first")).alias("stays")))


def ngram_report(docs: DataFrame) -> DataFrame:
    """Components of documents whose sets of three-word shingles are at least 90 % similar."""
    return similar_documents(docs, size=3, percent=90)
