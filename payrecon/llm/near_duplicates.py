"""Classes of documents whose word shingles are nearly the same.

Two texts are linked when the Jaccard similarity of their five-word shingles
is 0.8 or more, and a class is everything connected by links.

1. Every text gets a dart-throwing MinHash signature (:mod:`.darts`), cut into
   bands.  Texts that share a band fall into one bucket; a linked pair misses
   all buckets with a chance below 1 in 60,000.
2. Equal texts are one node from here on, so thousands of copies cost as much
   as one.
3. Small buckets compare all their pairs.  Texts of a large bucket either are
   alike or only share a common passage.  They get a longer signature with
   longer bands, which rarely puts unlike texts together and still misses a
   linked pair with a chance below 1 in 60,000.
4. A large bucket of that second kind compares one node with all others; what
   is still unconnected is compared again from other nodes, until all pairs are
   in one class or known to differ.  So a bucket that is one class, however
   large, costs about one comparison a member, and no link is given up.
5. Texts made from one template may all be a little too different.  Their rare
   shingles tell so without comparing them: nodes that share a rare shingle are
   compared, and for all others the shingles that are not rare bound what two
   nodes can have in common.  Only pairs within that bound are left for step 4.
6. Comparisons use the exact shingle sets, not the signatures.  A short bitmap
   of each set bounds what two sets can have in common, so the sets themselves
   only travel for pairs that are within that bound.

Words are separated by spaces and the ASCII controls 9 to 13.  A text of fewer
than five words is one shingle.  A null text or one without words is a class of
its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrecon.llm.darts import dart_signatures
from payrecon.llm.graphs import components
from payrecon.llm.tables import read_table, stored
from payrecon.llm.words import SPACED, Texts, find_words, mix, text_runs, window_hashes, windows
from payrecon.llm.workers import release_kept

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Number of bands and coordinates in each.
BANDS = (28, 5)
#: The same for texts that share large buckets.
LONG_BANDS = (60, 8)
#: Buckets up to this size compare all pairs at once.
SMALL_BUCKET = 12
#: Nodes of a larger bucket that are compared with all its others in one round.
CENTRES = 32
#: Nodes that may hold a shingle for it to count as rare.
RARE = 128
#: 64-bit words in the bitmap of a shingle set.
BITMAP_WORDS = 32
#: Bits that tell which texts may be among some given ones.
MARKS = 1 << 25


def shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Owning text and hash of every shingle; repeats are included."""
    words = find_words(texts, SPACED)
    first, hashes = windows(words, SHINGLE_WORDS)
    counts = np.bincount(words.text, minlength=len(texts))
    owner = words.text[first]
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    if len(short):
        at = np.cumsum(counts) - counts
        whole = [window_hashes(words.hash[at[i] : at[i] + counts[i]], int(counts[i]))[0] for i in short]
        owner, hashes = np.concatenate((owner, short)), np.concatenate((hashes, np.array(whole, np.uint64)))
    return owner, hashes


def band_hashes(owner: np.ndarray, elements: np.ndarray, n: int, shape: tuple[int, int]) -> list[np.ndarray | None]:
    """One bucket number per band for each of ``n`` sets; None for an empty set."""
    bands, rows = shape
    grouped = dart_signatures(elements, owner, n, bands * rows).reshape(n * bands, rows)
    keys = mix(np.tile(np.arange(1, bands + 1, dtype=np.uint64), n))
    for row in range(rows):
        keys = mix(keys + grouped[:, row])
    buckets = keys.view(np.int64).reshape(n, bands)
    filled = np.bincount(owner, minlength=n) > 0
    return [buckets[i] if filled[i] else None for i in range(n)]


def _shingle_sets(texts: Texts) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """The set of shingles of every text, and its bitmap."""
    owner, hashes = shingles(texts)
    order = np.argsort(owner, kind="stable")
    parts = np.split(hashes[order].view(np.int64), np.cumsum(np.bincount(owner, minlength=len(texts)))[:-1])
    bitmaps = np.zeros(len(texts) * BITMAP_WORDS, np.uint64)
    word = (hashes >> np.uint64(6)) % np.uint64(BITMAP_WORDS)
    np.bitwise_or.at(bitmaps, owner * BITMAP_WORDS + word.astype(np.int64), np.uint64(1) << (hashes & np.uint64(63)))
    return [np.unique(part) for part in parts], list(bitmaps.view(np.int64).reshape(-1, BITMAP_WORDS))


def _per_text(rows: DataFrame, names: tuple[str, ...], values) -> DataFrame:
    """``rows`` (text last) with the text replaced by the columns of arrays that ``values`` gives for it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_kept()
        for batch in batches:
            for texts in text_runs(batch.column(batch.num_columns - 1)):
                part = batch.slice(texts.first, len(texts))
                found = [pa.array(column, pa.list_(pa.int64())) for column in values(texts)]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *found], [*part.schema.names[:-1], *names])

    schema = rows.drop("text").schema
    for name in names:
        schema = schema.add(name, T.ArrayType(T.LongType()))
    return rows.mapInArrow(run, schema)


def _perhaps_among(rows: DataFrame, nodes: DataFrame, how: str = "left_semi") -> DataFrame:
    """``rows`` whose node may be one of ``nodes``; with ``left_anti``, those whose node is none.

    Every node marks a bit by its hash.  The marks go to all tasks and take at most
    ``MARKS / 64`` rows, so texts that match nothing need not be shuffled to find that out.
    """
    at = lambda node: F.pmod(F.xxhash64(node), F.lit(MARKS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (at("node") % 64).cast("int"))
    marks = nodes.groupBy(F.shiftright(at("node"), 6).alias("word")).agg(F.bit_or(bit).alias("bits"))
    marked = (F.shiftright(at(rows["node"]), 6) == marks["word"]) & (F.getbit(marks["bits"], (at(rows["node"]) % 64).cast("int")) == 1)
    return rows.join(F.broadcast(marks), marked, how)


def _long_bands(sets: DataFrame) -> DataFrame:
    """``node`` and long ``bands`` of stored shingle sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_kept()
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                part = batch.slice(at, 100)
                sizes = part.column(1).value_lengths().to_numpy(zero_copy_only=False)
                elements = part.column(1).flatten().to_numpy().view(np.uint64)
                bands = band_hashes(np.repeat(np.arange(len(sizes)), sizes), elements, len(sizes), LONG_BANDS)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(bands, pa.list_(pa.int64()))], ["node", "bands"])

    return sets.select("node", "shingles").mapInArrow(run, "node binary, bands array<bigint>")


def _buckets(nodes: DataFrame) -> DataFrame:
    """Buckets of two or more nodes: ``bucket``, ``node``, ``size`` and whether the node is its ``centre``."""
    members = nodes.select("node", F.explode("bands").alias("bucket")).withColumn("draw", F.xxhash64("node", "bucket"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size"), F.min("draw").alias("first")).where("size > 1")
    centre = (F.col("draw") == F.col("first")).alias("centre")
    return stored(members.join(sizes, "bucket").select("bucket", "node", "size", centre), "buckets")


def _alike(both: Column, size_a: Column, size_b: Column, similarity: float) -> Column:
    """Whether sets of these sizes with ``both`` elements in common are similar enough."""
    return both >= similarity * (size_a + size_b - both) - 1e-9


class _Links:
    """Exact comparison of node pairs by their stored shingle sets."""

    def __init__(self, sets: DataFrame, similarity: float):
        self.sets, self.similarity = sets, similarity

    def among(self, pairs: DataFrame) -> DataFrame:
        pairs = self._possible(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
        if pairs.isEmpty():
            return pairs
        a = self.sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a"))
        b = self.sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b")).join(pairs.select("b"), "b", "left_semi")
        alike = _alike(F.size(F.array_intersect("set_a", "set_b")), F.size("set_a"), F.size("set_b"), self.similarity)
        return stored(pairs.join(a, "a").join(b, "b").where(alike).select("a", "b"), "links")

    def _possible(self, pairs: DataFrame) -> DataFrame:
        """``pairs`` without those whose bitmaps differ too much.

        Each bit that differs stands for at least one shingle that only one of the two has.
        """
        a, b = (self.sets.select(F.col("node").alias(side), F.col("total").alias(f"total_{side}"), F.col("bitmap").alias(f"bitmap_{side}"))
                for side in "ab")
        differing = F.aggregate(F.zip_with("bitmap_a", "bitmap_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)
        most = (F.col("total_a") + F.col("total_b") - differing) / 2
        possible = _alike(most, F.col("total_a"), F.col("total_b"), self.similarity)
        return stored(pairs.join(a, "a").join(b, "b").where(possible).select("a", "b"), "possible-links")


def _first_pairs(shared: DataFrame) -> DataFrame:
    """All pairs of small buckets, and the centre with each other node of large ones."""
    small = F.col("size") <= SMALL_BUCKET
    a = shared.where(small | F.col("centre")).select("bucket", F.col("node").alias("a"))
    b = shared.select("bucket", F.col("node").alias("b"), "size")
    return a.join(b, "bucket").where((small & (F.col("a") < F.col("b"))) | (~small & (F.col("a") != F.col("b")))).select("a", "b")


def _in_mixed_buckets(members: DataFrame, roots: DataFrame) -> DataFrame:
    """``members`` with their ``root``, of buckets that hold more than one."""
    rooted = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = rooted.groupBy("bucket").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least != most")
    return stored(rooted.join(mixed, "bucket", "left_semi"), "mixed-buckets")


def _rare_shingles(nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """Rare shingles of ``nodes``: ``shingle``, ``node``, ``root``, ``total`` and ``common``.

    ``total`` counts all shingles of the node, ``common`` those that are not rare.
    """
    held = sets.join(nodes, "node").select("node", "root", "total", F.explode("shingles").alias("shingle"))
    rare = held.groupBy("shingle").agg(F.count("*").alias("holders")).where(F.col("holders") <= RARE)
    common = F.col("total") - F.count("*").over(Window.partitionBy("node"))
    return stored(held.join(rare.select("shingle"), "shingle").withColumn("common", common), "rare-shingles")


def _pairs_by_rare_shingles(rare: DataFrame, similarity: float) -> DataFrame:
    """Pairs that share a rare shingle and can be similar enough, not yet in one class."""
    sides = [rare.select("shingle", *(F.col(c).alias(f"{c}_{side}") for c in ("node", "root", "total", "common"))) for side in "ab"]
    pairs = sides[0].join(sides[1], "shingle").where("node_a < node_b and root_a != root_b")
    counted = pairs.groupBy("node_a", "node_b", "total_a", "total_b", "common_a", "common_b").agg(F.count("*").alias("both"))
    most = F.col("both") + F.least("common_a", "common_b")
    return counted.where(_alike(most, F.col("total_a"), F.col("total_b"), similarity)).select(
        F.col("node_a").alias("a"), F.col("node_b").alias("b"))


def _with_possible_partners(members: DataFrame, similarity: float) -> DataFrame:
    """``members`` that can be similar to one of their bucket without sharing a rare shingle.

    A bucket is summed up by the most common shingles of its nodes of each size.
    """
    kinds = members.groupBy("bucket", "total").agg(F.max("common").alias("common"))
    kinds = kinds.groupBy("bucket").agg(F.collect_list(F.struct("total", "common")).alias("kinds"))
    possible = F.exists("kinds", lambda k: _alike(F.least("common", k["common"]), F.col("total"), k["total"], similarity))
    return members.join(kinds, "bucket").where(possible).drop("kinds")


def _connect(shared: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Components over all links within the buckets: ``node`` and ``root``."""
    links = _Links(sets, similarity)
    small = shared.where(F.col("size") <= SMALL_BUCKET)
    crowded = shared.where(F.col("size") > SMALL_BUCKET).select("node").distinct()
    shared = _buckets(_long_bands(sets.join(crowded, "node", "left_semi")))
    roots = components(links.among(_first_pairs(small).union(_first_pairs(shared))))
    rest = _in_mixed_buckets(shared.where((F.col("size") > SMALL_BUCKET) & ~F.col("centre")).select("bucket", "node"), roots)
    if rest.isEmpty():
        return roots
    rare = _rare_shingles(rest.select("node", "root").distinct(), sets)
    found = links.among(_pairs_by_rare_shingles(rare, similarity))
    if not found.isEmpty():
        roots = components(found.union(roots))
    sizes = sets.select("node", "total").join(rare.select("node", "common").distinct(), "node", "left")
    rest = rest.drop("root").join(sizes.withColumn("common", F.coalesce("common", "total")), "node")
    rest = _with_possible_partners(rest, similarity)
    possible = _alike(F.least("common", "common_a"), F.col("total"), F.col("total_a"), similarity)
    turn = 0
    while True:
        turn += 1
        rooted = rest.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        draw = F.xxhash64("node", "bucket", F.lit(turn))
        groups = rooted.groupBy("bucket", "root").agg(F.min(draw).alias("draw"))
        apart = groups.groupBy("bucket").agg(F.count("*").alias("groups")).where("groups > 1")
        rest = stored(rooted.join(apart, "bucket"), "unconnected")
        if rest.isEmpty():
            return roots
        chosen = F.pmod(F.xxhash64("root", "bucket", F.lit(turn)), F.col("groups")) < CENTRES
        centres = stored(rest.join(groups, ["bucket", "root"]).where(chosen & (draw == F.col("draw")))
                         .select("bucket", *(F.col(c).alias(f"{c}_a") for c in ("node", "root", "total", "common"))), "centres")
        pairs = centres.join(rest, "bucket").where((F.col("root") != F.col("root_a")) & possible)
        found = links.among(pairs.select(F.col("node_a").alias("a"), F.col("node").alias("b")))
        if not found.isEmpty():
            roots = components(found.union(roots))
        rest = rest.join(centres, (rest["bucket"] == centres["bucket"]) & (rest["node"] == centres["node_a"]), "left_anti") \
            .select("bucket", "node", "total", "common")


def find_classes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 similarity: float = SIMILARITY) -> tuple[DataFrame, DataFrame]:
    """Rows and nodes of the near-duplicate classes.

    The first result has a row per document: ``id``, ``node`` (digest of its
    text) and ``worded``.  The second has a row per distinct text with words:
    ``node``, ``id`` (least id of its copies), ``copies`` and ``root``, equal
    for all nodes of a class.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.unhex(F.md5(text_column)).alias("node"), F.col(text_column).alias("text"))
    sketched = stored(_per_text(rows, ("bands",), lambda texts: (band_hashes(*shingles(texts), len(texts), BANDS),)), "signatures")
    worded = sketched.where(F.col("bands").isNotNull())
    nodes = stored(worded.groupBy("node").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("bands").alias("bands")),
                   "distinct-texts")

    shared = _buckets(nodes)
    wanted = stored(nodes.join(shared.select("node").distinct(), "node", "left_semi").select("id", "node"), "compared-texts")
    match = rows["node"].eqNullSafe(wanted["node"]) & rows["id"].eqNullSafe(wanted["id"])
    texts = _perhaps_among(rows, wanted).join(wanted, match, "left_semi").dropDuplicates(["node"]).select("node", "text")
    sets = stored(_per_text(texts, ("shingles", "bitmap"), _shingle_sets).withColumn("total", F.size("shingles")), "shingles")

    roots = _connect(shared, sets, similarity)
    classes = nodes.drop("bands").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    return sketched.select("id", "node", F.col("bands").isNotNull().alias("worded")), classes


def near_duplicate_classes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``class_id`` (least id of its class) and ``class_size``.

    Repeated documents give repeated rows of one class.
    """
    rows, nodes = find_classes(docs, id_column, text_column)
    whole = nodes.groupBy("root").agg(F.min("id").alias("class_id"), F.sum("copies").alias("class_size"))
    by_node = nodes.join(whole, "root").select("node", "class_id", "class_size")
    found = rows.where("worded").join(by_node, "node").select(F.col("id").alias("doc_id"), "class_id", "class_size")
    alone = rows.where("not worded").select(F.col("id").alias("doc_id"), F.col("id").alias("class_id"), F.lit(1).cast("long"))
    return found.union(alone)


def keep_one_per_class(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One document of every class, the one of least id, with all its columns.

    Documents without words all stay.
    """
    rows, nodes = find_classes(docs, id_column, text_column)
    best = nodes.groupBy("root").agg(F.min(F.struct("id", "node")).alias("best")).select("best.id", "best.node")
    best = stored(best.withColumn("stays", F.lit(True)), "kept-documents")
    counted = rows.where("worded").groupBy("id", "node").agg(F.count("*").alias("rows"))
    same = counted["id"].eqNullSafe(best["id"]) & (counted["node"] == best["node"])
    marked = counted.join(best, same, "left").select(counted["id"], counted["node"], "rows", "stays")
    out = stored(marked.where(F.col("stays").isNull() | (F.col("rows") > 1)), "removed-documents")

    keyed = docs.select(F.struct("*").alias("document"), F.col(id_column).alias("id"), F.unhex(F.md5(text_column)).alias("node"))
    perhaps = _perhaps_among(keyed, out)
    match = perhaps["id"].eqNullSafe(out["id"]) & perhaps["node"].eqNullSafe(out["node"])
    kept = _perhaps_among(keyed, out, "left_anti").union(perhaps.join(out, match, "left_anti"))
    # Rows repeated with all values: one of them stays.
    again = out.where("stays")
    if again.isEmpty():
        return kept.select("document.*")
    match = perhaps["id"].eqNullSafe(again["id"]) & perhaps["node"].eqNullSafe(again["node"])
    return kept.union(perhaps.join(again, match, "left_semi").dropDuplicates(["id", "node"])).select("document.*")


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its near-duplicate class."""
    return near_duplicate_classes(read_table(spark, folder, "documents"))
