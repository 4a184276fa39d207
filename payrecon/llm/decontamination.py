"""Finding and removing benchmark passages in training documents.

The benchmark's word n-grams form a hash set that is broadcast; each task
slides a window over the words of its documents, looks the window's hash up
and confirms a hit word by word.  Documents are never shuffled.

Words are runs of ASCII letters and digits (A-Z lower-cased) and of all
characters beyond ASCII.  A benchmark item shorter than the window counts as
one window of its own length; an item without words never occurs.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrecon.llm.tables import per_text, read_table
from payrecon.llm.words import ALPHANUMERIC, Texts, Words, covered, find_words, text_runs, windows

WINDOW_WORDS = 10
MAX_BENCHMARK_BYTES = 256 << 20
_FILTER_BITS = 22


class BenchmarkWindows:
    """Windows of the benchmark items by length, with the items each occurs in."""

    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW_WORDS):
        found: dict[int, dict[int, set]] = defaultdict(lambda: defaultdict(set))
        self.exact: dict[tuple[int, bytes], set[str]] = defaultdict(set)
        for texts in text_runs(pa.array([text for _, text in items], pa.string())):
            words = _words(texts)
            counts = np.bincount(words.text, minlength=len(texts))
            for size in {min(window, int(n)) for n in counts if n}:
                first, hashes = windows(words, size)
                wanted = (counts == size) | (counts > size if size == window else False)
                for i, h in zip(first.tolist(), hashes.tolist(), strict=True):
                    if wanted[words.text[i]]:
                        passage = _passage(texts, words, i, size)
                        self.exact[size, passage].add(items[texts.first + words.text[i]][0])
                        found[size][h].add(passage)
        self.exact = dict(self.exact)
        self.sorted = {size: np.array(sorted(by), dtype=np.uint64) for size, by in found.items()}
        self.filters = {size: self._filter(hashes) for size, hashes in self.sorted.items()}

    @staticmethod
    def _filter(hashes: np.ndarray) -> np.ndarray:
        seen = np.zeros(1 << _FILTER_BITS, dtype=bool)
        seen[hashes >> np.uint64(64 - _FILTER_BITS)] = True
        return seen

    def candidates(self, size: int, hashes: np.ndarray) -> np.ndarray:
        """Positions of the hashes that belong to a benchmark window."""
        maybe = np.flatnonzero(self.filters[size][hashes >> np.uint64(64 - _FILTER_BITS)])
        known = self.sorted[size]
        at = np.minimum(np.searchsorted(known, hashes[maybe]), len(known) - 1)
        return maybe[known[at] == hashes[maybe]]


def _words(texts: Texts) -> Words:
    return find_words(texts, ALPHANUMERIC, ignore_case=True)


def _passage(texts: Texts, words: Words, first: int, size: int) -> bytes:
    ends = zip(words.start[first : first + size].tolist(), words.end[first : first + size].tolist(), strict=True)
    return b" ".join(texts.data[s:e].tobytes() for s, e in ends).lower()


def benchmark_windows(benchmark: DataFrame, id_column: str = "item_id", text_column: str = "text",
                      window: int = WINDOW_WORDS, max_bytes: int = MAX_BENCHMARK_BYTES) -> BenchmarkWindows:
    """Gather the benchmark's windows for broadcasting.

    The benchmark's texts must not exceed ``max_bytes`` in total; their size
    is summed first, and a larger benchmark raises ``ValueError`` and should
    be checked in parts.
    """
    items = benchmark.select(F.col(id_column).cast("string"), F.col(text_column)).where(F.col(text_column).isNotNull())
    size = items.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    if size > max_bytes:
        raise ValueError(f"The benchmark holds {size} bytes of text, more than the {max_bytes} that are broadcast")
    return BenchmarkWindows([(r[0] or "", r[1]) for r in items.collect()], window)


def scan_texts(known: BenchmarkWindows, column: pa.Array) -> dict[str, list]:
    """Counts of words, hit words and occurring items for each text of a column."""
    out: dict[str, list] = {"n_words": [], "n_hit": [], "items": []}
    for texts in text_runs(column):
        words = _words(texts)
        hit = np.zeros(len(words.text), dtype=bool)
        items: dict[int, set[str]] = defaultdict(set)
        for size in known.sorted:
            first, hashes = windows(words, size)
            sure = []
            for i in first[known.candidates(size, hashes)].tolist():
                if owners := known.exact.get((size, _passage(texts, words, i, size))):
                    sure.append(i)
                    items[int(words.text[i])] |= owners
            if sure:
                hit |= covered(len(hit), np.array(sure), size)
        out["n_words"] += np.bincount(words.text, minlength=len(texts)).tolist()
        out["n_hit"] += np.bincount(words.text[hit], minlength=len(texts)).tolist()
        out["items"] += [sorted(items.get(i, ())) for i in range(len(texts))]
    return out


def find_contamination(docs: DataFrame, known: Broadcast, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """Per document: id, ``n_words``, ``n_hit`` and ``items``, the benchmark items found.

    A null or empty text has no words and no hits.  Repeated documents give
    repeated rows; other columns are ignored.
    """
    kind = "n_words long, n_hit long, items array<string>"

    def scan(column: pa.Array) -> pa.Array:
        found = scan_texts(known.value, column)
        return pa.StructArray.from_arrays(
            [pa.array(found["n_words"], pa.int64()), pa.array(found["n_hit"], pa.int64()),
             pa.array(found["items"], pa.list_(pa.string()))], names=["n_words", "n_hit", "items"])

    return docs.select(F.col(id_column).alias("doc_id"), per_text(scan, kind)(F.col(text_column)).alias("found")) \
        .select("doc_id", "found.*")


def remove_contaminated(docs: DataFrame, known: Broadcast, text_column: str = "text") -> DataFrame:
    """The documents in which no benchmark window occurs, with all their columns.

    Documents stay in the task that read them.  Null and empty texts are kept.
    """

    def clean(column: pa.Array) -> pa.Array:
        return pa.array([n == 0 for n in scan_texts(known.value, column)["n_hit"]], pa.bool_())

    return docs.where(per_text(clean, "boolean")(F.col(text_column)))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its words, benchmark hits and a digest of the items found."""
    known = spark.sparkContext.broadcast(benchmark_windows(read_table(spark, folder, "benchmark")))
    found = find_contamination(read_table(spark, folder, "documents"), known)
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
