"""Near duplicates among embeddings: links by cosine similarity within each label.

Vectors of a label are dealt into tiles, and each pair of tiles is one group of
rows, so any two vectors of a label meet in exactly one task.  There the vectors are
quantised to 8-bit integers and a whole tile is multiplied by another at once.  Each
vector knows how much quantising changed it, which bounds the error of every product:
pairs that the bound leaves open are worked out again in full precision, all others
are settled already.

No pair leaves its task.  A tile pair returns how many links each vector has and just
enough edges to keep linked vectors connected.  Equal vectors are compared as one, so
thousands of copies cost as much as one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrecon.llm.graphs import components
from payrecon.llm.tables import read_table, stored
from payrecon.operators.joins import find_hot_keys, join_tables

SIMILARITY = 0.93
#: Vectors in a tile, about.
TILE_ROWS = 4096
#: Products held at a time.
_BLOCK_CELLS = 1 << 22
#: Dimensions whose 8-bit products add up exactly in single precision.
_EXACT = 1024
#: More than single precision can change a quantised product or its bound.
_ROUNDING = 1e-5

TILE_SCHEMA = "node string, other string, links long"


class Quantised:
    """Vectors of length 1 as 8-bit integers, with a bound on what that changed."""

    def __init__(self, vectors: np.ndarray):
        unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        self.unit = unit / np.sqrt((unit * unit).sum(axis=1, keepdims=True))
        self.scale = np.abs(self.unit).max(axis=1, keepdims=True) / 127
        self.codes = np.rint(self.unit / self.scale).astype(np.int8)
        rough = self.codes * self.scale
        self.length = np.sqrt((rough * rough).sum(axis=1, keepdims=True))
        self.error = np.sqrt(((self.unit - rough) ** 2).sum(axis=1, keepdims=True))

    def products(self, rows: slice, other: Quantised) -> tuple[np.ndarray, np.ndarray]:
        """Estimated cosines of ``rows`` with all of ``other``, and the greatest error of each.

        With ``a = r + e`` and ``b = s + f``, where r and s are the rounded vectors,
        ``a.b - r.s = r.f + e.b``, which is at most ``|r||f| + |e|`` as b has length 1.
        """
        total = np.zeros((len(self.codes[rows]), len(other.codes)), np.float32)
        for at in range(0, self.codes.shape[1], _EXACT):
            dims = slice(at, at + _EXACT)
            total += self.codes[rows, dims].astype(np.float32) @ other.codes[:, dims].astype(np.float32).T
        total *= (self.scale[rows] * other.scale.T).astype(np.float32)
        return total, (self.length[rows] * other.error.T + self.error[rows] + _ROUNDING).astype(np.float32)


def linked(a: Quantised, b: Quantised, rows: slice, similarity: float) -> np.ndarray:
    """Which of ``rows`` of ``a`` and all of ``b`` have a cosine of ``similarity`` or more."""
    cosine, error = a.products(rows, b)
    found = cosine - error >= similarity
    i, j = np.nonzero((cosine + error >= similarity) & ~found)
    step = max(1, _BLOCK_CELLS // a.unit.shape[1])
    for at in range(0, len(i), step):
        p, q = i[at : at + step], j[at : at + step]
        found[p, q] = np.einsum("ij,ij->i", a.unit[rows][p], b.unit[q]) >= similarity
    return found


def compare_tiles(a: Quantised, b: Quantised | None, copies_a: np.ndarray, copies_b: np.ndarray,
                  similarity: float = SIMILARITY) -> tuple[np.ndarray, np.ndarray]:
    """Links of every vector of two tiles, copies included, and edges that connect the linked ones.

    Vectors of ``b`` are numbered after those of ``a``.  ``b=None`` compares ``a`` with itself.
    """
    n, same = len(a.codes), b is None
    b, copies_b = (a, copies_a) if same else (b, copies_b)
    links = np.zeros(n if same else n + len(b.codes), np.int64)
    group = np.arange(len(links))
    shift, edges = 0 if same else n, []
    step = max(1, _BLOCK_CELLS // len(b.codes))
    for first in range(0, n, step):
        found = linked(a, b, slice(first, first + step), similarity)
        if same:
            found[np.arange(len(found)), first + np.arange(len(found))] = False
        i, j = np.nonzero(found)
        links += np.bincount(first + i, copies_b[j], len(links)).astype(np.int64)
        if not same:
            links += np.bincount(n + j, copies_a[first + i], len(links)).astype(np.int64)
        starts = np.flatnonzero(np.diff(i, prepend=-1))
        for row, others in zip(i[starts], np.split(j, starts[1:]), strict=len(starts) > 0):
            joined = np.unique(np.append(group[others + shift], group[first + row]))
            if len(joined) > 1:
                edges += [(joined[0], other) for other in joined[1:]]
                group[np.isin(group, joined[1:])] = joined[0]
    return links, np.array(edges, np.int64).reshape(-1, 2)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy().astype(np.float64).reshape(len(values), -1)


def _usable(vector: Column) -> Column:
    """Neither null, empty nor all zero, and every component a finite number."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def link_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
                 similarity: float = SIMILARITY, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Per vector: ``id``, ``n_links`` (other vectors linked to it) and ``component_id``.

    Two vectors are linked when their labels are equal and not null, they have the
    same number of components and their cosine is ``similarity`` or more.
    ``component_id`` is the least id that links lead to.  Vectors without an id, and
    those that are null, zero or hold a null or a number that is not finite, are
    linked with nothing.  Repeated rows count as vectors of their own.
    """
    vector, label = F.col(vector_column), F.col(label_column)
    usable = _usable(vector) & label.isNotNull() & F.col(id_column).isNotNull()
    digest = F.concat(*[F.lpad(F.hex(F.xxhash64(F.lit(seed), label, vector)), 16, "0") for seed in (1, 2)])
    keyed = vectors.select(F.col(id_column).alias("id"), F.when(usable, digest).alias("node"), label.alias("label"), vector.alias("vector"))
    rows = stored(keyed.select("id", "node"), "vector-ids")
    nodes = stored(keyed.where("node is not null").groupBy("node").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector"))
        .withColumn("size", F.size("vector")), "distinct-vectors")

    tiles = stored(nodes.groupBy("label", "size").agg(F.ceil(F.count("*") / tile_rows).alias("tiles")), "vector-tiles")
    dealt = nodes.join(tiles, ["label", "size"]).withColumn("tile", F.pmod(F.xxhash64("node"), "tiles"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
    pairs = dealt.select("label", "size", F.least("tile", "other").alias("upper"), F.greatest("tile", "other").alias("lower"),
                         "tile", "node", "copies", "vector")

    def compare(rows: pa.Table) -> pa.Table:
        tile, copies = rows["tile"].to_numpy(), rows["copies"].to_numpy()
        order = np.argsort(tile, kind="stable")
        at = int(np.searchsorted(tile[order], tile.max())) if rows["upper"][0] != rows["lower"][0] else len(order)
        units, copies, names = _matrix(rows["vector"])[order], copies[order], rows["node"].to_numpy()[order]
        if at == 0:  # hashing left the other tile of the pair empty
            return schema.empty_table()
        b = Quantised(units[at:]) if at < len(order) else None
        links, edges = compare_tiles(Quantised(units[:at]), b, copies[:at], copies[at:], similarity)
        some = np.flatnonzero(links)
        return pa.table({
            "node": np.concatenate((names[some], names[edges[:, 0]])),
            "other": pa.array([None] * len(some) + names[edges[:, 1]].tolist(), pa.string()),
            "links": np.concatenate((links[some], np.zeros(len(edges), np.int64)))}, schema)

    schema = pa.schema([("node", pa.string()), ("other", pa.string()), ("links", pa.int64())])
    found = stored(pairs.groupBy("label", "size", "upper", "lower").applyInArrow(compare, TILE_SCHEMA), "vector-links")
    roots = components(found.where("other is not null").select(F.col("node").alias("a"), F.col("other").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = nodes.select("node", "id", "copies").join(links, "node", "left").join(roots, "node", "left")
    known = known.withColumn("root", F.coalesce("root", "node"))
    least = known.groupBy("root").agg(F.min("id").alias("component_id"))
    known = known.join(least, "root").select(
        "node", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")

    compared = join_tables(rows.where("node is not null"), known, "node", hot=find_hot_keys(rows, "node"))
    alone = rows.where("node is null").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return compared.select("id", "n_links", "component_id").union(alone)


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its links, its component and whether it stands for the component."""
    found = link_vectors(read_table(spark, folder, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
