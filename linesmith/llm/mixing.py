"""Mixing documents of several sources to target amounts of words by entropy balancing.

Every source has a target.  Among all ways to reach it, the mix stays closest to taking
each document once: the document rates minimise relative entropy, bounded by the allowed
repeats, under one constraint per source.  The dual solution tilts the odds of each rate
exponentially by document size, with one multiplier per source.  Newton steps find the
multipliers from sums over the documents, which Spark computes for all sources at once;
only one row per source reaches the driver.  The rates are then rounded into whole copies
whose rounding errors cancel within a source.
"""

from __future__ import annotations

from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linesmith.llm.quality import words
from linesmith.llm.storage import stored

if TYPE_CHECKING:
    import pandas as pd

#: No document is taken more often than this.
MAX_COPIES = 3
#: Documents of one source and size are counted in groups of about this many to find the last one with an extra copy.
GROUP = 500
#: Rows that are wholly alike are written out in blocks of this many.
BLOCK = 10_000
TOLERANCE = 1e-7
#: Up to this many figures per source and size are sent to all tasks; more are joined by a shuffle.
FEW_SHARES = 1 << 18
MAX_STEPS = 80


def source_targets(sizes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Shares of the sum of ``sizes`` by weight; what would exceed MAX_COPIES times a size is shared again."""
    caps = MAX_COPIES * sizes.astype(float)
    order = np.argsort(caps / weights, kind="stable")
    filled, targets = 0.0, caps.copy()
    for i, source in enumerate(order):
        rest = order[i:]
        level = (sizes.sum() - filled) / weights[rest].sum()
        if caps[source] > level * weights[source]:
            targets[rest] = level * weights[rest]
            break
        filled += caps[source]
    return targets


def _rate(tilt):
    """Copies per document: 1 without tilt, and always between 0 and the limit."""
    return MAX_COPIES / (1 + (MAX_COPIES - 1) * np.exp(-np.clip(tilt, -500, 500)))


def _multipliers(sizes: DataFrame, sources: pd.DataFrame) -> np.ndarray:
    """The tilt per word that makes each source's expected words meet its target."""
    spark = sizes.sparkSession
    low, high = np.full(len(sources), -np.inf), np.full(len(sources), np.inf)
    target = sources["target"].to_numpy(float)
    full = target >= MAX_COPIES * sources["source_size"].to_numpy(float)
    # At first the steps are measured in documents of typical size.
    scale = 1 / np.maximum(sources["typical"].to_numpy(float), 1.0)
    now = np.where(full, np.inf, 0.0)
    for _ in range(MAX_STEPS):
        if full.all():
            break
        state = pa.table({"source_id": sources["source_id"][~full], "multiplier": now[~full]})
        tilt = F.greatest(F.lit(-500.0), F.least(F.lit(500.0), F.col("multiplier") * F.col("size")))
        rate = F.lit(float(MAX_COPIES)) / (1 + (MAX_COPIES - 1) * F.exp(-tilt))
        taken = F.col("n") * F.col("size") * rate
        sums = sizes.join(spark.createDataFrame(state), "source_id").groupBy("source_id")
        sums = sums.agg(F.sum(taken).alias("taken"), F.sum(taken * F.col("size") * (1 - rate / MAX_COPIES)).alias("slope"))
        got = sources[["source_id"]].merge(sums.toPandas(), how="left", on="source_id")
        error = got["taken"].to_numpy(float) - target
        done = full | ~(np.abs(error) > TOLERANCE * target)
        if done.all():
            break
        low, high = np.where(error < 0, now, low), np.where(error > 0, now, high)
        step = np.clip(-error / np.maximum(got["slope"].to_numpy(float), 1e-300), -8 * scale, 8 * scale)
        new = now + step
        with np.errstate(invalid="ignore"):
            middle = np.where(np.isfinite(low) & np.isfinite(high), (low + high) / 2, new)
        now = np.where(done, now, np.where((new > low) & (new < high), new, middle))
    return now


def _copies(sizes: DataFrame, multipliers: np.ndarray) -> DataFrame:
    """(source_id, size, n, copies): whole copies for all documents of one source and size.

    From the largest size to the smallest, each takes over the words that rounding left before.
    """

    def round_all(batches):
        for batch in batches:
            for source, entries in zip(batch.column(0).to_pylist(), batch.column(1)):
                size, n = (np.asarray(entries.values.field(i)) for i in range(2))
                exact = n * _rate(np.where(size > 0, multipliers[source] * np.maximum(size, 1), 0.0))
                out, carry = np.empty(len(size), np.int64), 0.0
                for i, (words_each, documents, wanted) in enumerate(zip(size.tolist(), n.tolist(), exact.tolist())):
                    copies = round(wanted + (carry / words_each if words_each else 0))
                    out[i] = min(max(copies, 0), MAX_COPIES * documents)
                    carry += (wanted - out[i]) * words_each
                columns = [pa.array(np.full(len(size), source)), pa.array(size), pa.array(n), pa.array(out)]
                yield pa.RecordBatch.from_arrays(columns, names=["source_id", "size", "n", "copies"])

    # One entry per distinct size, however many documents have it.
    lists = sizes.groupBy("source_id").agg(F.sort_array(F.collect_list(F.struct("size", "n")), asc=False).alias("entries"))
    return lists.mapInArrow(round_all, "source_id long, size long, n long, copies long")


def _last_extras(copies: DataFrame, alike: DataFrame) -> DataFrame:
    """(source_id, size, last, rest, held): the last hash in order whose rows get extra copies.

    ``rest`` of the ``held`` rows with that hash get one, and all rows with smaller hashes.
    ``alike`` (source_id, size, order, n) counts the rows of every hash.  The running totals are
    taken over groups of neighbouring hashes first, then within the one group that holds the last.
    """
    key = ["source_id", "size"]

    def last_of(counts: DataFrame, by: str) -> DataFrame:
        upto = F.sum("n").over(Window.partitionBy(*key).orderBy(by))
        found = counts.withColumn("before", upto - F.col("n")).where("before < extra and extra <= before + n")
        return found.withColumn("rest", F.col("extra") - F.col("before"))

    wanted = copies.select(*key, (F.col("copies") % F.col("n")).alias("extra"), F.ceil(F.col("n") / GROUP).alias("groups"))
    group = F.floor((F.col("order") / 2.0**64 + 0.5) * F.col("groups"))
    hashes = alike.join(wanted.where("extra > 0"), key).withColumn("group", group)
    groups = last_of(hashes.groupBy(*key, "group", "extra").agg(F.sum("n").alias("n")), "group")
    inner = hashes.drop("extra").join(groups.select(*key, "group", F.col("rest").alias("extra")), [*key, "group"])
    return last_of(inner, "order").select(*key, F.col("order").alias("last"), "rest", F.col("n").alias("held"))


def _share_among_alike(rows: DataFrame) -> DataFrame:
    """``rows`` of last hashes, ``rest`` of each with one more in ``copies``; alike rows are counted, not ranked one by one."""
    columns = rows.columns
    counted = rows.groupBy(*columns).agg(F.count("*").alias("alike"))
    upto = F.sum("alike").over(Window.partitionBy("source_id", "size").orderBy("kept").rowsBetween(Window.unboundedPreceding, 0))
    counted = counted.withColumn("before", upto - F.col("alike"))
    blocks = counted.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("alike") - 1, F.lit(BLOCK))))
    blocks = blocks.repartition("source_id", "size", "before", "block")
    end = F.least(F.col("alike"), F.col("block") + BLOCK)
    placed = blocks.withColumn("place", F.explode(F.sequence(F.col("before") + F.col("block"), F.col("before") + end - 1)))
    return placed.withColumn("copies", F.col("copies") + (F.col("place") < F.col("rest")).cast("long")).select(columns)


def n_words(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def mix_documents(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of ``docs`` (doc_id, text, source) with size, source_size, target, copies and taken.

    ``size`` counts words; a null text has none.  Sources in code point order, null last,
    weigh 1, 2, 3, 1, 2, ... and share the sum of all sizes, none above MAX_COPIES times its
    own.  ``copies`` says how often the mix takes a document and ``taken`` how many words
    that makes.  The choice depends on the rows alone, so reruns agree.  An added column
    replaces one of the same name.
    """
    spark = docs.sparkSession
    keep = [c for c in keep if c not in ("size", "source_size", "target", "copies", "taken")]
    sized = docs.select(F.struct(*keep).alias("kept"), "source", F.xxhash64("doc_id", "text").alias("order"), n_words(F.col("text")).alias("size"))
    alike = stored(sized.groupBy("source", "size", "order").agg(F.count("*").alias("n")), "alike")
    counted = stored(alike.groupBy("source", "size").agg(F.sum("n").alias("n")), "sizes")
    amount = F.col("n") * F.col("size")
    sources = counted.groupBy("source").agg(
        F.sum(amount).alias("source_size"), (F.sum(amount * F.col("size").cast("double")) / F.greatest(F.sum(amount), F.lit(1))).alias("typical")
    )
    sources = sources.toPandas()
    sources = sources.iloc[sorted(range(len(sources)), key=lambda i: (sources["source"][i] is None, sources["source"][i] or ""))]
    sources = sources.reset_index(drop=True).assign(source_id=np.arange(len(sources), dtype=np.int64))
    sources["target"] = source_targets(sources["source_size"].to_numpy(), np.arange(len(sources)) % 3 + 1)
    # An Arrow table becomes part of the plan, while a list of rows would start Python processes on the executors.
    names = pa.table({"named": pa.array(sources["source"].tolist(), pa.string())} | {c: sources[c] for c in ("source_id", "source_size", "target")})
    named = spark.createDataFrame(names, "named string, source_id long, source_size long, target double")
    by_source = F.col("source").eqNullSafe(F.col("named"))
    sizes = stored(counted.join(named, by_source).select("source_id", "size", "n"), "sizes")
    copies = stored(_copies(sizes, _multipliers(sizes, sources)), "copies")

    # Within one source and size, the extra copies go to the first documents in hash order.
    last = _last_extras(copies, alike.join(named, by_source).select("source_id", "size", "order", "n"))
    shares = stored(copies.join(last, ["source_id", "size"], "left"), "shares")
    # Whole texts stay where they are while the figures per source and size are few.
    figures = F.broadcast(shares) if shares.count() <= FEW_SHARES else shares
    rows = sized.join(named, by_source).join(figures, ["source_id", "size"])
    first = F.coalesce((F.col("order") < F.col("last")) | ((F.col("order") == F.col("last")) & (F.col("rest") == F.col("held"))), F.lit(False))
    rows = rows.withColumn("copies", F.floor(F.col("copies") / F.col("n")) + first.cast("long"))
    rows = rows.withColumn("split", F.coalesce((F.col("order") == F.col("last")) & (F.col("rest") < F.col("held")), F.lit(False)))
    rows = rows.select("kept", "source_id", "size", "source_size", "target", "copies", "rest", "split")
    if not shares.where("rest < held").isEmpty():
        rows = rows.where(~F.col("split")).union(_share_among_alike(rows.where("split")))
    return rows.select("kept.*", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
