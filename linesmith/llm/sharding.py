"""Even shards through a fixed number of virtual slots.

Every record is hashed into one of a few thousand slots, for good.  A small map says which
shard holds a slot.  Its versions are kept as a table; balancing edits the last one, so most slots, and their
records, stay where they are.  All work on records is done by Spark's own expressions; only one row per slot
reaches the driver.
"""

from __future__ import annotations

import heapq

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linesmith.llm.storage import stored
from linesmith.session import work_dir

SLOTS = 4096


def balanced_map(slot_bytes: list[int], shards: int, before: list[int] | None = None) -> list[int]:
    """The shard of every slot, edited from ``before`` (or slot modulo shards) until bytes are near equal.

    A shard keeps its largest slots as long as they fit an equal share; the others move to
    the emptiest shards, largest first.
    """
    shard_of = [s % shards for s in range(len(slot_bytes))] if before is None else list(before)
    share = sum(slot_bytes) / shards
    load, moving = [0] * shards, []
    for slot in sorted(range(len(slot_bytes)), key=lambda s: (-slot_bytes[s], s)):
        shard = shard_of[slot]
        if shard < shards and load[shard] + slot_bytes[slot] <= share:
            load[shard] += slot_bytes[slot]
        else:
            moving.append(slot)
    heap = [(n, shard) for shard, n in enumerate(load)]
    heapq.heapify(heap)
    for slot in moving:
        n, shard_of[slot] = heapq.heappop(heap)
        heapq.heappush(heap, (n + slot_bytes[slot], shard_of[slot]))
    return shard_of


def _saved(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def shard_documents(docs: DataFrame, shards: int, map_path: str | None = None) -> DataFrame:
    """(doc_id, size, text_crc32, shard, position, virtual_slot) for every row of ``docs`` (doc_id, text).

    ``size`` is the text's UTF-8 bytes plus 1; a null text has none.  Positions count from 0
    in each shard without gaps.  The map is appended to the table at ``map_path`` as its next
    version, edited from the last; without a path a new one is written to the shared folder.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    # Repeated rows become one row with a count, are spread in blocks, and get a slot each.
    same = ["doc_id", "size", "text_crc32"]
    rows = rows.groupBy(*same).agg(F.count("*").alias("n"))
    rows = rows.select(*same, "n", F.explode(F.sequence(F.lit(0), F.col("n") - 1, F.lit(10_000))).alias("block"))
    last = F.least(F.col("n"), F.col("block") + 10_000) - 1
    rows = rows.select(*same, F.explode(F.sequence("block", last)).alias("copy"))
    rows = stored(rows.withColumn("virtual_slot", F.pmod(F.xxhash64(*same, "copy"), F.lit(SLOTS)).cast("int")), "sizes")

    used = {r[0]: (r[1], r[2]) for r in rows.groupBy("virtual_slot").agg(F.sum("size"), F.count("*")).collect()}
    version, before = 0, None
    map_path = map_path or work_dir(spark, "slot-map")
    if (maps := _saved(spark, map_path)) is not None:
        version = maps.agg(F.max("version")).first()[0]
        before = [r[0] for r in maps.where(F.col("version") == version).orderBy("virtual_slot").select("shard").collect()]
    shard_of = balanced_map([used.get(s, (0, 0))[0] for s in range(SLOTS)], shards, before)
    first, entries = [0] * shards, []
    for slot, shard in enumerate(shard_of):
        entries.append((version + 1, slot, shard, used.get(slot, (0, 0))[0], first[shard]))
        first[shard] += used.get(slot, (0, 0))[1]
    slot_map = spark.createDataFrame(entries, "version int, virtual_slot int, shard int, bytes long, first_position long")
    slot_map.coalesce(1).write.mode("append").parquet(map_path)

    place = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(*same, "copy")) - 1
    # The map has one row per slot, so its size is fixed.
    rows = rows.withColumn("place", place).join(F.broadcast(slot_map.drop("version", "bytes")), "virtual_slot")
    return rows.select(*same, "shard", (F.col("first_position") + F.col("place")).alias("position"), "virtual_slot")
