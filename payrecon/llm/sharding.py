"""Spreading a corpus over shards through a fixed set of virtual slots.

Every record hashes into one of 4,096 slots for good.  A small table maps slots
to shards; only this table is weighed and edited.  The first version deals slots
out so that all shards hold nearly the same bytes, and a rebalancing moves as few
slots as it can and is saved as the next version, so readers of an older version
are not disturbed.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrecon.llm.tables import read_table, stored
from payrecon.sources.sinks import fresh_folder

SLOTS = 4096
SHARDS = 8


def deal_slots(sizes: dict[int, int], shards: int, slots: int = SLOTS) -> dict[int, int]:
    """A first map of slots to shards: the largest slot left goes to the lightest shard."""
    heap = [(0, shard) for shard in range(shards)]
    out = {}
    for slot in sorted(range(slots), key=lambda s: (-sizes.get(s, 0), s)):
        size, shard = heapq.heappop(heap)
        out[slot] = shard
        heapq.heappush(heap, (size + sizes.get(slot, 0), shard))
    return out


def rebalance(current: dict[int, int], sizes: dict[int, int], shards: int, tolerance: float = 0.01) -> dict[int, int]:
    """An edited map in which no shard is heavier than the mean by more than ``tolerance``.

    Slots move one at a time from the heaviest to the lightest shard, always the
    largest one that does not overfill it; the rest stay where they are.
    """
    out = dict(current)
    load = dict.fromkeys(range(shards), 0)
    held: dict[int, list[tuple[int, int]]] = {shard: [] for shard in range(shards)}
    for slot, shard in out.items():
        load[shard] += sizes.get(slot, 0)
        held[shard].append((sizes.get(slot, 0), slot))
    mean = sum(load.values()) / shards
    while True:
        top, low = max(load, key=load.get), min(load, key=load.get)
        fits = [x for x in held[top] if 0 < x[0] < load[top] - load[low] and load[low] + x[0] <= mean * (1 + tolerance)]
        if load[top] <= mean * (1 + tolerance) or not fits:
            return out
        size, slot = max(fits)
        held[top].remove((size, slot))
        held[low].append((size, slot))
        load[top] -= size
        load[low] += size
        out[slot] = low


def save_map(spark: SparkSession, folder: str, version: int, slots: dict[int, int]) -> None:
    """Write one version of the map; versions are never changed once written."""
    rows = spark.createDataFrame(sorted(slots.items()), "slot int, shard int")
    rows.coalesce(1).write.parquet(f"{folder}/version={version}")


def read_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    """``slot`` and ``shard`` of one version."""
    return spark.read.schema("slot int, shard int").parquet(f"{folder}/version={version}")


def hash_into_slots(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", slots: int = SLOTS) -> DataFrame:
    """``doc_id``, ``size`` in bytes plus one, ``text_crc32`` and ``virtual_slot`` of every document.

    The slot follows from the id and the text's checksum, so documents without
    an id spread as well.  A null text counts as empty.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"))
    return rows.withColumn("virtual_slot", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(slots)).cast("int"))


def place(rows: DataFrame, slot_map: DataFrame) -> DataFrame:
    """``rows`` with their ``shard`` and ``slot``, their place in it counted from 0.

    Places run through a shard's virtual slots one after another, so no task has
    to number a whole shard.
    """
    counts = rows.groupBy("virtual_slot").agg(F.count("*").alias("n"))
    by_shard = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    mapped = counts.join(slot_map.withColumnRenamed("slot", "virtual_slot"), "virtual_slot").select(
        "virtual_slot", "shard", F.coalesce(F.sum("n").over(by_shard), F.lit(0)).alias("first"))
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size"))
    numbered = rows.withColumn("within", within)
    # The map has one row per virtual slot, a fixed number.
    return numbered.join(F.broadcast(mapped), "virtual_slot").withColumn("slot", F.col("first") + F.col("within") - 1)


def sharded_documents(spark: SparkSession, folder: str, shards: int = SHARDS, map_folder: str | None = None) -> DataFrame:
    """Every document with its shard, under a new map that evens out bytes."""
    rows = stored(hash_into_slots(read_table(spark, folder, "documents")), "slots")
    sizes = {r[0]: r[1] for r in rows.groupBy("virtual_slot").agg(F.sum("size")).collect()}
    map_folder = map_folder or fresh_folder(spark, "slot-map")
    save_map(spark, map_folder, 1, deal_slots(sizes, shards))
    return place(rows, read_map(spark, map_folder, 1)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
