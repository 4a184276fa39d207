"""Which tokens of two tokenizers cover the same text.

Each text is encoded by a byte-level BPE tokenizer and by a sentencepiece model.  Both
see the same bytes, a space and then the text, so tokens have places in common.  The
start of every token is matched with the token of the other side that covers it, by an
as-of merge per document; both directions together give all overlapping pairs.  Where
tokens of both sides end together, the text falls into groups that translate as wholes.

How often two tokens meet says which pairs fit best.  Counting that takes the whole
corpus, and frequent pairs stand in nearly every document.  So documents are kept in
blocks that list each of their pairs once: the counts are joined to these lists, and
every document looks its pairs up within its own block.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from functools import cache, cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrecon.llm.chunks import ChunkTable, runs
from payrecon.llm.tables import read_table, stored
from payrecon.llm.words import Texts, text_runs

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
#: Bytes of text aligned at a time, more only where a single text is longer.
RUN_BYTES = 1 << 18
#: Bytes of text in a block, about.  Larger blocks list fewer pairs in all.
BLOCK_BYTES = 2 << 20

BLOCK_SCHEMA = ("doc_ids array<long>, n_a array<int>, n_b array<int>, n_groups array<int>, n_links array<int>, "
                "groups_sha256 array<string>, pairs array<long>, documents array<int>, places binary")


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Side:
    """One tokenizer: ``encode`` gives the ids of chunks, ``spelled`` the bytes of each token."""

    def __init__(self, spelled: list[bytes], encode: Callable[[list[str]], list[list[int]]]):
        self.spelled, self.encode = spelled, encode
        self.lengths = np.array([len(s) for s in spelled], np.int64)
        self.names = [str(i) for i in range(len(spelled))]


def byte_side(path: str) -> Side:
    """The side of a byte-level BPE tokenizer file."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    byte = byte_characters()
    tokens = [tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())]
    return Side([bytes(byte[c] for c in token) if set(token) <= byte.keys() else token.encode() for token in tokens],
                lambda chunks: [e.ids for e in tokenizer.encode_batch_fast(chunks, add_special_tokens=False)])


def piece_side(path: str) -> Side:
    """The side of a sentencepiece model file, which puts a space before each text by itself."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = [bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
              for i, piece in ((i, model.id_to_piece(i)) for i in range(model.get_piece_size()))]
    return Side(pieces, lambda chunks: model.encode([chunk[1:] for chunk in chunks], num_threads=1))


class Pair:
    """Two tokenizers that encode the same chunks."""

    def __init__(self, a: Side, b: Side):
        self.sides = (a, b)
        self.chunks = ChunkTable(self._encode)
        #: Every id of both sides as text, each with a comma and with the sign that ends its half of a group.
        self.written = [name + sign for side, signs in ((a, ",|"), (b, ",;")) for sign in signs for name in side.names]

    def _encode(self, chunks: list[str]) -> list[tuple[int, ...]]:
        """Per chunk the number of the first side's ids, these ids and those of the second side.

        The number alone, and 0, where the tokens of a side do not spell the chunk.
        """
        a, b = self.sides
        out, spelled_a, spelled_b = [], a.spelled.__getitem__, b.spelled.__getitem__
        for chunk, ids_a, ids_b in zip(map(str.encode, chunks), a.encode(chunks), b.encode(chunks), strict=True):
            faithful = b"".join(map(spelled_b, ids_b)) == chunk == b"".join(map(spelled_a, ids_a))
            out.append((len(ids_a), *ids_a, *ids_b) if faithful else (0,))
        return out


@cache
def load_pair(byte_path: str, piece_path: str) -> Pair:
    """Both tokenizers, read once per worker process."""
    return Pair(byte_side(byte_path), piece_side(piece_path))


class Alignment:
    """Tokens of both sides for a run of texts, each text with a space before it."""

    def __init__(self, pair: Pair, texts: Texts):
        self.pair, self.sides, self.n_texts = pair, pair.sides, len(texts)
        values, start, size, owner = pair.chunks(texts)
        first = values[start].astype(np.int64)
        odd = np.diff(texts.offsets) <= 1  # a null or empty text
        odd[owner[first == 0]] = True
        start, size, first, owner = (column[~odd[owner]] for column in (start, size, first, owner))
        spans = (start + 1, first), (start + 1 + first, size - 1 - first)
        self.ids = [runs(values, *span).astype(np.int64) for span in spans]
        self.owner = [np.repeat(owner, length) for _, length in spans]
        self.end = [np.cumsum(side.lengths[ids]) for side, ids in zip(self.sides, self.ids, strict=True)]

    def counts(self, side: int) -> np.ndarray:
        return np.bincount(self.owner[side], minlength=self.n_texts)

    @cached_property
    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions of all overlapping tokens of the two sides, by their place in the text."""
        tokens = [pd.DataFrame({
            "document": self.owner[s], "start": self.end[s] - self.sides[s].lengths[self.ids[s]], f"token_{s}": np.arange(len(self.ids[s]))})
            for s in (0, 1)]
        keys = []
        for s in (0, 1):
            met = pd.merge_asof(tokens[s], tokens[1 - s], on="start", by="document")
            a, b = met["token_0"].to_numpy(np.int64), met["token_1"].to_numpy(np.int64)
            if s:  # tokens that start together have met already
                later = tokens[0]["start"].to_numpy()[a] < met["start"].to_numpy()
                a, b = a[later], b[later]
            keys.append(a << 32 | b)
        both = np.sort(np.concatenate(keys), kind="stable")  # merges the two, which are in order
        return both >> 32, both & 0xFFFFFFFF

    @cached_property
    def group(self) -> list[np.ndarray]:
        """The group of every token, per side; a group ends where tokens of both sides end."""
        ends = [np.zeros(end[-1] + 1 if len(end) else 1, dtype=bool) for end in self.end]
        for found, end in zip(ends, self.end, strict=True):
            found[end] = True
        common = [ends[1 - s][self.end[s]] for s in (0, 1)]
        return [np.cumsum(c) - c for c in common]

    def written_groups(self) -> list[str]:
        """Per text its groups as ``a1,a2|b1;a3|b2,b3``; empty without tokens."""
        words, places = [], []
        sizes = [np.bincount(group) for group in self.group]
        for s, ahead in ((0, np.cumsum(sizes[1]) - sizes[1]), (1, np.cumsum(sizes[0]))):
            group = self.group[s]
            last = np.append(group[1:] != group[:-1], True)[: len(group)]
            words.append(self.ids[s] + (s * len(self.sides[0].names) * 2) + last * len(self.sides[s].names))
            # Tokens of side a stand before those of side b in the same group.
            places.append(np.arange(len(group)) + ahead[group])
        text = np.empty(len(words[0]) + len(words[1]), np.int64)
        text[places[0]], text[places[1]] = words
        pieces = list(map(self.pair.written.__getitem__, text.tolist()))
        ends = np.cumsum(self.counts(0) + self.counts(1)).tolist()
        return ["".join(pieces[start:end])[:-1] for start, end in zip([0, *ends], ends, strict=False)]


def _aligned(pair: Pair, texts: Texts) -> tuple[np.ndarray, ...]:
    """Per text the tokens of both sides, the groups, the links and the groups' digest; then each link's pair of ids."""
    found = Alignment(pair, texts)
    left, right = found.links
    group = found.group[0]
    last = np.append(group[1:] != group[:-1], True)[: len(group)]
    count = lambda owner: np.bincount(owner, minlength=len(texts))
    digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in found.written_groups()]
    return (found.counts(0), found.counts(1), count(found.owner[0][last]), count(found.owner[0][left]), np.array(digests, object),
            found.ids[0][left] << 32 | found.ids[1][right])


def _block(parts: list[tuple[np.ndarray, ...]], doc_ids: pa.Array) -> dict:
    """One row of :data:`BLOCK_SCHEMA`: the documents of some runs and each pair of ids they link."""
    n_a, n_b, n_groups, n_links, digests, pairs = map(np.concatenate, zip(*parts, strict=True))
    order = np.argsort(pairs, kind="stable")
    ordered, held_by = pairs[order], np.repeat(np.arange(len(n_links)), n_links)[order]
    new = np.append(True, ordered[1:] != ordered[:-1])[: len(order)]
    number = np.cumsum(new) - 1
    place = np.empty(len(order), np.min_scalar_type(len(order) and number[-1]))
    place[order] = number
    # A document counts once for a pair, however often it links it.
    first = new | np.append(True, held_by[1:] != held_by[:-1])[: len(order)]
    return {
        "doc_ids": doc_ids.to_pylist(), "n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": n_links, "groups_sha256": digests,
        "pairs": ordered[new], "documents": np.bincount(number[first]), "places": place.tobytes()}


def align_blocks(docs: DataFrame, byte_path: str, piece_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Documents aligned and kept in blocks: :data:`BLOCK_SCHEMA` and a number ``block``.

    ``places`` tells for each link, in document order, which of the block's ``pairs``
    it is, in as many bytes as their number needs; ``documents`` counts the block's documents that hold a pair.  A pair is
    the first side's id times 2**32 plus the second's.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = load_pair(byte_path, piece_path)
        for batch in batches:
            spaced = pc.binary_join_element_wise(" ", pc.fill_null(batch.column(1), ""), "")
            parts, size, first = [], 0, 0
            for texts in text_runs(spaced, RUN_BYTES):
                parts.append(_aligned(pair, texts))
                size, end = size + len(texts.data), texts.first + len(texts)
                if size >= BLOCK_BYTES or end == len(spaced):
                    row = _block(parts, batch.column(0).slice(first, end - first))
                    yield pa.RecordBatch.from_pydict({name: [value] for name, value in row.items()}, schema)
                    parts, size, first = [], 0, end

    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    fields = [field.split() for field in BLOCK_SCHEMA.split(", ")]
    schema = pa.schema([(name, kinds[kind] if kind in kinds else pa.list_(kinds[kind[6:-1]])) for name, kind in fields])
    rows = docs.select(F.col(id_column).cast("long"), F.col(text_column))
    return rows.mapInArrow(run, BLOCK_SCHEMA).withColumn("block", F.monotonically_increasing_id())


def _score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of blocks joined with the counts of their pairs."""
    for batch in batches:
        for row in range(batch.num_rows):
            value = {name: batch.column(name)[row] for name in batch.schema.names}
            known = value["known"].values
            order = np.argsort(known.field("place").to_numpy())
            count, best = (known.field(name).to_numpy(zero_copy_only=False)[order] for name in ("count", "best"))
            n_links = value["n_links"].values.to_numpy()
            places = value["places"].as_py()
            place = np.frombuffer(places, f"<u{len(places) // max(1, n_links.sum())}" if places else "u1")
            owner = np.repeat(np.arange(len(n_links)), n_links)
            total = lambda weights: np.concatenate(([0], np.cumsum(weights[place], dtype=np.int64)))[
                np.append(0, np.cumsum(n_links))]
            yield pa.RecordBatch.from_arrays(
                [value["doc_ids"].values, *(value[c].values.cast(pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")),
                 pa.array(np.diff(total(best.astype(np.int64)))), pa.array(np.diff(total(count))), value["groups_sha256"].values],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])


def pair_counts(blocks: DataFrame) -> DataFrame:
    """How many documents link each ``pair``, and whether that is the ``best`` of its first id."""
    listed = blocks.select(F.explode(F.arrays_zip("pairs", "documents")).alias("p"))
    counts = stored(listed.groupBy("p.pairs").agg(F.sum("p.documents").alias("count")).withColumnRenamed("pairs", "pair"), "pair-counts")
    first = F.shiftright("pair", 32)
    most = counts.groupBy(first.alias("first")).agg(F.max("count").alias("most"))  # one row per id of the vocabulary
    return counts.join(F.broadcast(most), first == F.col("first")).select("pair", "count", (F.col("count") == F.col("most")).alias("best"))


def align_documents(docs: DataFrame, byte_path: str, piece_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document its tokens on both sides, groups and links, and how common the links are.

    ``n_best`` counts links whose pair no other pair of the same first id exceeds,
    ``count_sum`` adds up the documents that hold each link's pair.  Null and empty texts,
    and those that one of the tokenizers does not spell exactly, have no tokens.
    """
    blocks = stored(align_blocks(docs, byte_path, piece_path, id_column, text_column), "aligned-blocks")
    listed = blocks.select("block", F.posexplode("pairs").alias("place", "pair"))
    known = listed.join(pair_counts(blocks), "pair").groupBy("block").agg(
        F.collect_list(F.struct("place", "count", "best")).alias("known"))  # at most the pairs of one block
    none = F.array().cast("array<struct<place:int,count:bigint,best:boolean>>")
    joined = blocks.drop("pairs", "documents").join(known, "block", "left").withColumn("known", F.coalesce("known", none))
    return joined.mapInArrow(_score, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
                                     "groups_sha256 string")


def aligned_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document aligned between the byte-level and the sentencepiece tokenizer."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    return align_documents(read_table(spark, folder, "documents"), os.path.join(tokenizers, BYTE_TOKENIZER),
                           os.path.join(tokenizers, PIECE_TOKENIZER))
