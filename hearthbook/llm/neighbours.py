"""Approximate nearest neighbours by largest inner product, over balanced posting lists.

Vectors are divided into lists of similar ones. A vector near the border of its
list is also entered in lists next to it. The lists' centres are held in memory
as a graph; a query walks from centre to centre towards the nearest and then
reads all lists that are at most a certain factor farther away than that one.
The factor is measured when the index is built.

Inner products are turned into distances first: vectors are scaled into a ball
of radius 1 and lifted onto the sphere above it, queries are scaled to length 1.
Then the largest inner product is the smallest distance. Results are scored in
double precision on the original vectors.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthbook.functions.shipping import ship_by_value
from hearthbook.llm.storage import bound_batches, materialize

ship_by_value(__name__)

# Vectors of one list, on average, until MOST_LISTS is reached; lists grow from there.
LIST_VECTORS, MOST_LISTS = 512, 16_384
# The index is fitted on a sample of at most this many vectors and bytes.
SAMPLE_VECTORS, SAMPLE_BYTES = 32_768, 16 << 20
# A vector is entered in at most COPIES lists, no farther than BORDER times its nearest.
COPIES, BORDER = 4, 1.1
# Links of a centre in the graph, and how far beyond the best centre a walk looks around.
LINKS, MARGIN = 24, 1.1
# Share of true neighbours in the sample whose lists a query must reach.
REACHED = 0.98
# A query's nearest lists are searched first; the others then return only what can still be among its results.
FIRST_LISTS = 4
# Vectors and queries of a list that meet in one task.
PART_VECTORS, PART_QUERIES = 4096, 1024


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of an array column in double precision; shorter ones end in zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distance of every row of ``a`` to every row of ``b``."""
    squares = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


def balanced_centres(points: np.ndarray, count: int) -> np.ndarray:
    """Centres of ``count`` groups of nearly equal size, by repeated division in two.

    A group is divided along the line between the centres of its two halves,
    at the place that gives each side its share of the points.
    """
    if count == 1 or len(points) < 2:
        return points.mean(0, keepdims=True)
    along = points[np.argmax(((points - points.mean(0)) ** 2).sum(1))] - points.mean(0)
    cut = len(points) * (count // 2) // count
    for _ in range(8):
        order = np.argsort(points @ along, kind="stable")
        before, along = along, points[order[cut:]].mean(0) - points[order[:cut]].mean(0)
        if np.allclose(before, along):
            break
    return np.concatenate([balanced_centres(points[order[:cut]], count // 2),
                           balanced_centres(points[order[cut:]], count - count // 2)])


@dataclass
class CentreGraph:
    """Centres of all lists, each linked to others near it."""

    centres: np.ndarray
    links: np.ndarray
    entries: np.ndarray

    @classmethod
    def build(cls, centres: np.ndarray) -> CentreGraph:
        """Link each centre to its nearest ones; every so many centres, in the order of division, are entries."""
        links = []
        for i in range(0, len(centres), 512):
            near = _distances(centres[i:i + 512], centres)
            near[np.arange(len(near)), np.arange(i, i + len(near))] = np.inf
            most = min(LINKS, len(centres) - 1)
            links.append(np.argpartition(near, most - 1, axis=1)[:, :most] if most else np.zeros((len(near), 0), np.int64))
        return cls(centres, np.concatenate(links), np.arange(0, len(centres), max(1, math.isqrt(len(centres)) // 2)))

    def near(self, points: np.ndarray, factor: float) -> np.ndarray:
        """Distance of each point to the centres at most ``factor`` times as far as its nearest; infinite for others.

        All points walk at once. A point looks at the links of every centre
        that is near enough, until no such centre is left unvisited.
        """
        found = np.full((len(points), len(self.centres)), np.inf)
        found[:, self.entries] = _distances(points, self.centres[self.entries])
        done = np.zeros(found.shape, bool)
        while True:
            reach = found.min(1, keepdims=True) * max(factor, MARGIN)
            point, centre = np.nonzero((found <= reach) & ~done)
            if not len(point):
                return np.where(found <= found.min(1, keepdims=True) * factor, found, np.inf)
            done[point, centre] = True
            new = np.zeros(found.shape, bool)
            new[point[:, None], self.links[centre]] = True
            point, centre = np.nonzero(new & np.isinf(found))
            for i in range(0, len(point), 1 << 16):
                p, c = point[i:i + (1 << 16)], centre[i:i + (1 << 16)]
                found[p, c] = np.sqrt(((points[p] - self.centres[c]) ** 2).sum(1))

    def lists_of(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Points, their lists and the place of each list, 0 for the nearest.

        A point near a border is stored several times, but not in two lists
        whose centres are nearer to each other than to the point.
        """
        near = self.near(points, BORDER)
        order = np.argsort(near, axis=1)[:, :2 * COPIES]
        far = np.take_along_axis(near, order, 1)
        kept = np.zeros(order.shape, bool)
        kept[:, 0] = True
        for j in range(1, order.shape[1]):
            apart = np.sqrt(((self.centres[order[:, j]][:, None] - self.centres[order[:, :j]]) ** 2).sum(2))
            covered = ((apart < far[:, j:j + 1]) & kept[:, :j]).any(1)
            kept[:, j] = np.isfinite(far[:, j]) & ~covered & (kept.sum(1) < COPIES)
        point, column = np.nonzero(kept)
        return point, order[point, column], np.arange(len(point)) - np.searchsorted(point, point)


@dataclass
class ListFinder:
    """Names the lists of stored vectors and of queries; small enough to send to every task."""

    graph: CentreGraph
    width: int
    longest: float
    factor: float = 1.0

    def stored_points(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.longest
        return np.column_stack([scaled, np.sqrt(np.maximum(1 - (scaled ** 2).sum(1), 0))])

    def query_points(self, vectors: np.ndarray) -> np.ndarray:
        return np.column_stack([vectors / np.sqrt((vectors ** 2).sum(1, keepdims=True)), np.zeros(len(vectors))])

    def stored_in(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows of ``vectors``, the lists they belong in and the place of each list, 0 for the nearest."""
        return self.graph.lists_of(self.stored_points(vectors))

    def searched_in(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The same for queries and the lists that may hold their neighbours."""
        near = self.graph.near(self.query_points(vectors), self.factor)
        row, lists = np.nonzero(np.isfinite(near))
        order = np.lexsort((near[row, lists], row))
        return row, lists[order], np.arange(len(row)) - np.searchsorted(row, row)


@dataclass
class VectorIndex:
    """A fitted index; ``postings`` is the stored table of its lists (list, place, vec_id, vector)."""

    finder: ListFinder
    postings: DataFrame
    most: int


def usable_vectors(rows: DataFrame) -> DataFrame:
    """vec_id and vector of all rows that have both, without missing, infinite or only zero components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return (rows.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector")))


def _fit(sample: pa.Table, count: int, width: int, longest: float, most: int) -> ListFinder:
    """Graph of ``count`` centres and the factor at which the sample's queries reach their true neighbours' lists."""
    vectors = _matrix(sample.column("vector").combine_chunks(), width)
    vectors = vectors[np.argsort(sample.column("vec_id").to_numpy(), kind="stable")]
    finder = ListFinder(None, width, longest)
    points = finder.stored_points(vectors)
    finder.graph = CentreGraph.build(balanced_centres(points, count))
    entered = np.full((len(points), COPIES), -1)
    for i in range(0, len(points), 256):
        row, lists, place = finder.graph.lists_of(points[i:i + 256])
        entered[i + row, place] = lists
    needed = []
    for i in np.linspace(0, len(points) - 1, min(len(points), 512)).astype(int):
        scores = vectors @ vectors[i]
        scores[i] = -np.inf
        wanted = np.argsort(-scores)[:min(most, len(points) - 1)]
        far = _distances(finder.query_points(vectors[i:i + 1]), finder.graph.centres)[0]
        reached = np.where(entered[wanted] >= 0, far[entered[wanted]], np.inf).min(1)
        needed.append(reached / max(far.min(), 1e-12))
    if len(points) > 1:
        finder.factor = float(np.quantile(np.concatenate(needed), REACHED)) + 1e-9
    return finder


def build_index(rows: DataFrame, most: int = 20, list_vectors: int = LIST_VECTORS) -> VectorIndex | None:
    """Index of all usable vectors (columns vec_id, embedding) for searches of up to ``most`` neighbours.

    Centres are fitted on a sample of up to SAMPLE_VECTORS vectors chosen by a
    hash of vec_id; every vector is then entered in its lists. Of equal vectors only
    the ``most`` + 1 with the smallest vec_id are entered, since the others can't be
    among anyone's nearest. Shorter vectors count as ending in zeros. None if
    no vector is usable.
    """
    bound_batches(rows.sparkSession)
    equal = Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("vec_id")
    vectors = materialize(usable_vectors(rows).withColumn("copy", F.dense_rank().over(equal))
                          .where(F.col("copy") <= most + 1).drop("copy"), "vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    n, width, longest = vectors.agg(F.count(F.lit(1)), F.max(F.size("vector")), F.sqrt(F.max(square))).first()
    if not n:
        return None
    size = min(SAMPLE_VECTORS, max(1000, SAMPLE_BYTES // (4 * width)))
    chosen = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < min(1.0, size / n) * (1 << 30)
    sample = vectors.where(chosen).limit(size + size // 10).toArrow()
    if not len(sample):
        sample = vectors.limit(1).toArrow()
    count = min(-(-n // list_vectors), MOST_LISTS, max(1, len(sample) // 3))
    finder = _fit(sample, count, width, longest, most)
    return VectorIndex(finder, materialize(_entered(vectors, "vec_id", finder, finder.stored_in), "posting-lists"), most)


def _entered(vectors: DataFrame, key: str, finder: ListFinder,
             lists_of: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]) -> DataFrame:
    """One row (list, place, key, vector) for each list that ``lists_of`` names for a vector."""
    width, block = finder.width, max(16, (1 << 21) // len(finder.graph.centres))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, block):
                part = batch.slice(i, block)
                row, *where = lists_of(_matrix(part.column("vector"), width))
                for j in range(0, len(row), 4096):
                    again = part.take(pa.array(row[j:j + 4096]))
                    yield pa.RecordBatch.from_arrays([*(pa.array(x[j:j + 4096].astype(np.int32)) for x in where), *again.columns],
                                                     names=["list", "place", key, "vector"])

    return vectors.select(key, "vector").mapInArrow(run, f"list int, place int, {key} long, vector {dict(vectors.dtypes)['vector']}")


def _best(query: pa.Table, stored: pa.Table, width: int, most: int) -> pa.Table:
    """The ``most`` stored vectors with the largest inner product for each query, ties to the smaller vec_id.

    Those below the query's ``least`` score are left out.
    """
    asked, held = (_matrix(t.column("vector").combine_chunks(), width) for t in (query, stored))
    ids = stored.column("vec_id").to_numpy()
    rough = asked @ held.T
    # The product's last digits depend on a row's place, so near ties are kept and scored one by one.
    slack = 1e-12 * np.sqrt((asked ** 2).sum(1) * (held ** 2).sum(1).max())
    least = query.column("least").to_numpy()
    if len(ids) > most:
        least = np.maximum(least, np.partition(rough, -most, axis=1)[:, -most])
    row, found = np.nonzero(rough >= (least - slack)[:, None])
    score = np.concatenate([np.zeros(0), *((asked[row[i:i + 8192]] * held[found[i:i + 8192]]).sum(1) for i in range(0, len(row), 8192))])
    order = np.lexsort((ids[found], -score, row))
    row, found, score = row[order], found[order], score[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < most
    return pa.table({"query_id": query.column("query_id").to_numpy()[row[first]], "vec_id": ids[found[first]],
                     "score": score[first]})


def nearest(index: VectorIndex, queries: DataFrame, k: int = 20) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` stored vectors found nearest to each query.

    ``queries`` has vec_id and embedding; a query's own vec_id is not among its
    results, and unusable vectors give none. If a vec_id is repeated with other
    vectors, its smallest vector is searched, and the best score of each stored vec_id
    counts. A list and its queries meet in parts of bounded size, so neither a
    common vector nor a common query makes a large task.
    """
    if k > index.most:
        raise ValueError(f"the index holds copies for {index.most} neighbours, not {k}")
    finder = index.finder
    asked = usable_vectors(queries).groupBy(F.col("vec_id").alias("query_id")).agg(F.min("vector").alias("vector"))
    asked = asked.withColumn("vector", F.slice("vector", 1, finder.width))
    probes = materialize(_entered(asked, "query_id", finder, finder.searched_in), "probes")
    first = materialize(_search(index, probes.where(F.col("place") < FIRST_LISTS)
                                .withColumn("least", F.lit(float("-inf"))), k + 1), "nearest-lists")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    least = (first.groupBy("query_id", "vec_id").agg(F.max("score").alias("least"))
             .withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("least"))))
             .where(F.col("rank") == k + 1).select("query_id", "least"))
    others = (probes.where(F.col("place") >= FIRST_LISTS).join(least, "query_id", "left")
              .withColumn("least", F.coalesce("least", F.lit(float("-inf")))))
    return (first.unionByName(_search(index, others, k + 1)).where("query_id <> vec_id").repartition("query_id")
            .groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _search(index: VectorIndex, probes: DataFrame, most: int) -> DataFrame:
    """The best ``most`` vectors of each list for each query of ``probes`` (list, query_id, vector, least)."""
    width = index.finder.width
    # One row for each list, so at most MOST_LISTS.
    parts = F.broadcast(
        index.postings.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / PART_VECTORS).cast("int").alias("n_stored"))
        .join(probes.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / PART_QUERIES).cast("int").alias("n_asked")), "list"))

    def one(key: str, count: str) -> Column:
        return F.pmod(F.xxhash64(key), F.col(count)).cast("int")

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    stored = (index.postings.join(parts, "list").withColumn("asked_part", every("n_asked"))
              .select("list", one("vec_id", "n_stored").alias("stored_part"), "asked_part", "vec_id", "vector"))
    probes = (probes.join(parts, "list").withColumn("stored_part", every("n_stored"))
              .select("list", "stored_part", one("query_id", "n_asked").alias("asked_part"), "query_id", "vector", "least"))
    keys = ["list", "stored_part", "asked_part"]

    def run(query: pa.Table, held: pa.Table) -> pa.Table:
        return _best(query, held, width, most)

    return probes.groupBy(*keys).cogroup(stored.groupBy(*keys)).applyInArrow(run, "query_id long, vec_id long, score double")


def neighbour_report(rows: DataFrame, every: int = 20, k: int = 20) -> DataFrame:
    """The ``k`` nearest vectors of every row whose vec_id is divisible by ``every``, among all other rows."""
    index = build_index(rows, k)
    if index is None:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return nearest(index, rows.where(F.col("vec_id") % every == 0), k)
