"""How quality filters interact: what each removes, whichever order they run in.

Every document gets a mask of the filters that it fails.  Per part of the corpus
the masks are counted and become a decision diagram: one level per filter, two
branches per node (passed, failed), equal branches shared, and the documents below
each node counted on it.  The path that passes every level gives what each filter
removes in the order of the levels.  Swapping two neighbouring levels rebuilds just
these two, and a sequence of such swaps visits every order.

Filters: ``A`` fewer than 200 words, ``B`` less than half of the words distinct,
``C`` more than 2 % capitals, ``D`` any of ``#$%&*|``, ``E`` a copy of the text of
a smaller document id anywhere in the table.  A word is a run of characters other
than the space and the ASCII controls 9 to 13.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrecon.llm.tables import per_text, read_table, stored
from payrecon.llm.words import SPACED, Texts, find_words, mix, text_runs

FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 2
_COPY = 1 << FILTERS.index("E")

_CAPITALS = np.zeros(256, dtype=bool)
_CAPITALS[65:91] = True
_MARKUP = np.zeros(256, dtype=bool)
_MARKUP[[ord(c) for c in "#$%&*|"]] = True

#: What is counted: all documents, those labelled good and those labelled toxic.
MEASURES = ("documents", "good", "toxic")
STEP_SCHEMA = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
               "good_lost long, toxic_lost long, shapley long")


def failure_masks(texts: Texts) -> np.ndarray:
    """Bit ``i`` is set where a text fails filter ``i``, for the filters that look at one text alone."""
    words = find_words(texts, SPACED)
    n_words = np.bincount(words.text, minlength=len(texts))
    _, first = np.unique(words.hash ^ mix(words.text.astype(np.uint64) + np.uint64(1)), return_index=True)
    distinct = np.bincount(words.text[first], minlength=len(texts))
    characters = texts.per_text((texts.data & 0xC0) != 0x80)
    fails = (
        n_words < MIN_WORDS,
        100 * distinct < MIN_DISTINCT_PERCENT * n_words,
        100 * texts.per_text(_CAPITALS[texts.data]) > MAX_CAPITAL_PERCENT * characters,
        texts.per_text(_MARKUP[texts.data]) > 0,
    )
    return sum(failed.astype(np.int32) << i for i, failed in enumerate(fails))


def _mask_column(column: pa.Array) -> pa.Array:
    return pa.array(np.concatenate([np.zeros(0, np.int32), *map(failure_masks, text_runs(column))]), pa.int32())


def mask_counts(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                part_column: str = "source") -> DataFrame:
    """Documents per part and failure mask: ``part``, ``mask`` and :data:`MEASURES`.

    A null text counts as empty, a null part as the empty string.  Copies share all
    other filters' verdicts, so a text's first document is found by aggregation and
    no group of copies is gathered: copies are all documents less the first ones.
    Of rows that share an id and a text, one counts as the first.  A document with
    several labels is good or toxic if one of them says so.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(
        F.col(id_column).alias("id"), F.coalesce(F.col(part_column).cast("string"), F.lit("")).alias("part"),
        F.unhex(F.md5(text)).alias("digest"), per_text(_mask_column, "int")(text).alias("mask"))
    flag = lambda name: F.max((F.col(name) == 1).cast("long")).alias("good" if name == "quality" else name)
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(flag("quality"), flag("toxic"))
    rows = stored(rows.join(marks, "id", "left").fillna(0, ["good", "toxic"]), "failure-masks")

    first = rows.groupBy("digest").agg(F.min(F.struct("id", "part", "mask", "good", "toxic")).alias("first")).select("first.*")
    counted = lambda of, sign, mask: of.groupBy("part", mask.alias("mask")).agg(*[
        (sign * total).alias(name) for name, total in zip(MEASURES, (F.count("*"), F.sum("good"), F.sum("toxic")), strict=True)])
    mask, copy = F.col("mask"), F.col("mask") + _COPY
    parts = counted(rows, 1, copy).union(counted(first, -1, copy)).union(counted(first, 1, mask))
    return parts.groupBy("part", "mask").agg(*[F.sum(m).alias(m) for m in MEASURES]).where("documents > 0")


class Diagram:
    """A decision diagram over failure masks, with counts on every node.

    ``levels[i]`` maps the pair of a node's branches (passed, failed) to the node,
    so equal branches are one node.  Below the last level nodes stand for counts.
    """

    def __init__(self, counts: dict[int, Sequence[int]], n_filters: int):
        self.order = list(range(n_filters))
        self.total: list[np.ndarray] = []
        self.branches: list[tuple[int, int] | None] = []
        self.levels: list[dict[tuple[int, int], int]] = [{} for _ in range(n_filters)]
        leaves: dict[tuple[int, ...], int] = {}
        none = (0,) * len(next(iter(counts.values())))

        def build(level: int, mask: int) -> int:
            if level < n_filters:
                return self._node(level, build(level + 1, mask), build(level + 1, mask | 1 << level))
            value = tuple(int(v) for v in counts.get(mask, none))
            if value not in leaves:
                leaves[value] = self._add(np.array(value, np.int64), None)
            return leaves[value]

        self.root = build(0, 0)

    def _add(self, total: np.ndarray, branches: tuple[int, int] | None) -> int:
        self.total.append(total)
        self.branches.append(branches)
        return len(self.total) - 1

    def _node(self, level: int, passed: int, failed: int) -> int:
        key = (passed, failed)
        if key not in self.levels[level]:
            self.levels[level][key] = self._add(self.total[passed] + self.total[failed], key)
        return self.levels[level][key]

    def swap(self, level: int) -> None:
        """Exchange the filters of ``level`` and the next one; all other levels stay as they are."""
        upper, self.levels[level], self.levels[level + 1] = self.levels[level], {}, {}
        for (passed, failed), node in upper.items():
            (pp, pf), (fp, ff) = self.branches[passed], self.branches[failed]
            key = (self._node(level + 1, pp, fp), self._node(level + 1, pf, ff))
            self.branches[node] = key
            self.levels[level][key] = node
        self.order[level], self.order[level + 1] = self.order[level + 1], self.order[level]

    def steps(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per level the counts kept and removed on the path that passes every filter."""
        out, node = [], self.root
        while self.branches[node] is not None:
            node, failed = self.branches[node]
            out.append((self.total[node], self.total[failed]))
        return out


def adjacent_swaps(n: int) -> Iterator[int]:
    """Levels to swap with the next one, so that all orders of ``n`` are met once.

    The largest item sweeps through each order of the others; between two sweeps,
    the others move on by one swap.
    """
    if n < 2:
        return
    down = True
    others = adjacent_swaps(n - 1)
    while True:
        yield from range(n - 2, -1, -1) if down else range(n - 1)
        step = next(others, None)
        if step is None:
            return
        yield step + down  # the largest item stands first after a sweep down
        down = not down


def audit(counts: dict[int, Sequence[int]], filters: str = FILTERS) -> list[tuple]:
    """Rows of :data:`STEP_SCHEMA` without ``part``: every order of the filters, step by step."""
    diagram = Diagram(counts, len(filters))
    orders = {tuple(diagram.order): diagram.steps()}
    for level in adjacent_swaps(len(filters)):
        diagram.swap(level)
        orders[tuple(diagram.order)] = diagram.steps()
    fails, alone, shapley = {}, {}, dict.fromkeys(range(len(filters)), 0)
    for order, steps in orders.items():
        fails[order[0]], alone[order[-1]] = int(steps[0][1][0]), int(steps[-1][1][0])
        for f, (_, removed) in zip(order, steps, strict=True):
            shapley[f] += int(removed[0])
    return [
        ("".join(filters[f] for f in order), step, int(kept[0]), int(gone[0]), fails[f] - int(gone[0]), alone[f],
         int(gone[1]), int(gone[2]), shapley[f])
        for order, steps in orders.items() for step, (f, (kept, gone)) in enumerate(zip(order, steps, strict=True), 1)]


def filter_steps(counts: DataFrame) -> DataFrame:
    """The audit of every part, one row per part, order and step (:data:`STEP_SCHEMA`).

    ``removed`` counts what a filter removes at its step, ``redundant`` what it would
    have removed had an earlier filter not done so, ``unique_fails`` what fails it
    alone, and ``shapley`` adds up ``removed`` over all orders.
    """
    masks = F.collect_list(F.struct("mask", *MEASURES)).alias("masks")  # at most one per mask, 32 in all

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in STEP_SCHEMA.split(", ")]
        for batch in batches:
            for part, found in zip(batch["part"], batch["masks"], strict=True):
                rows = audit({m["mask"]: [m[name] for name in MEASURES] for m in found})
                yield pd.DataFrame([(part, *row) for row in rows], columns=names)

    return counts.groupBy("part").agg(masks).mapInPandas(run, STEP_SCHEMA)


def audited_filters(spark: SparkSession, folder: str) -> DataFrame:
    """The five filters' audit for every source of ``documents``."""
    return filter_steps(mask_counts(read_table(spark, folder, "documents"), read_table(spark, folder, "labels")))
