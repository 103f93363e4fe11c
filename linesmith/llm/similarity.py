"""Groups of documents whose word shingles overlap: an exact Jaccard self-join.

A document's set holds its distinct runs of ``width`` words (A-Z lower-cased); a
shorter text is one run, and a text without words has an empty set and links with
nothing.  Two documents link when ``100 * |A & B| >= percent * |A | B|``.

How the join works:

1. Documents with equal sets form one class, named by a 64-bit hash of the set.
   Only classes are compared.
2. Shingles are ordered rare first.  Two sets that link share one of their first
   ``n - ceil(t * n) + 1`` shingles, so classes meet on those alone.
3. Two classes that alone meet on a shingle are a pair.  Where more of similar size meet, all are
   compared once with one of them, the leader: the class with the fewest shingles of its own, usually the original of a
   family of copies.  Comparing everyone with everyone would grow with the square
   of the family.
4. Two classes x and y compared with leader L overlap by at most
   ``min(|x & L|, |y & L|)`` plus what they share outside L.  Only pairs in different
   components that pass this bound, the length filter, the positional filter
   outside L and the suffix filter are compared as well.  No other pair can link, so the components are
   exact.  Leaders whose classes already form one component leave nothing open.
5. The suffix filter needs no texts, so only those of pairs that pass it are moved: it deals the shingles of a set into ``SLOTS`` slots by hash.  Where the counts
   of two sets differ by d in all, at least d shingles belong to only one of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linesmith.llm.components import connected_components
from linesmith.llm.storage import stored
from linesmith.llm.wordhash import shingle_hashes, sorted_distinct, text_parts, word_hashes

#: The most common shingles, up to this many, are known to every task for the rare-first order.
COMMON_SHINGLES = 1 << 18
#: Slots of the suffix filter, a byte each.
SLOTS = 512
#: Up to this many classes of one leader are paired before the suffix filter; more meet on shingles outside the leader.
FEW = 32
#: Size of the table that spares a join rows without a match.
FILTER_BITS = 1 << 20


def _sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes, sorted; texts are hashed a few MB at a time."""
    for part in text_parts([pa.RecordBatch.from_arrays([texts], names=["text"])], 0):
        words, offsets = word_hashes(part.column(0))
        for lo, hi in zip(offsets, offsets[1:]):
            yield sorted_distinct(shingle_hashes(words[lo:hi], width))


def _set_hash(shingles: np.ndarray) -> int:
    return int(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).astype(np.int64))


def _prefix_length(n: int, percent: int) -> int:
    return n - -(-percent * n // 100) + 1


def _slots(shingles: np.ndarray) -> bytes:
    """How many ``shingles`` fall into each slot, at most 255."""
    return np.minimum(np.bincount(shingles % np.uint64(SLOTS), minlength=SLOTS), 255).astype(np.uint8).tobytes()


def _rare_first(shingles: np.ndarray, common: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted ``shingles`` by how many documents hold them (0 unless ``common``), then hash; with those counts."""
    known, seen = common
    counts = np.zeros(len(shingles), np.int64)
    if len(known):
        at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
        counts = np.where(known[at] == shingles, seen[at], 0)
    order = np.argsort(counts, kind="stable")
    return shingles[order], counts[order]


def _repeated(sets: dict[int, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The shingles that several of ``sets`` hold, and how many do; empties ``sets``, so that few copies are in memory."""
    shingles = np.concatenate(list(sets.values()))
    sets.clear()
    shingles.sort()
    again, more = np.unique(shingles[1:][shingles[1:] == shingles[:-1]], return_counts=True)
    return again, more.astype(np.int64) + 1


def _profiles(docs: DataFrame, width: int) -> DataFrame:
    """A row (doc_id, row_key, n, class) per document, and (shingle, seen) per shingle that several classes of a batch hold."""

    def profile(batches):
        for batch in batches:
            n, classes, distinct = [], [], {}
            for shingles in _sets(batch.column(2), width):
                n.append(len(shingles))
                classes.append(_set_hash(shingles) if len(shingles) else None)
                if len(shingles):
                    distinct[classes[-1]] = shingles
            none = pa.nulls(len(n), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(n, pa.int64()), pa.array(classes, pa.int64()), none, none],
                names=names,
            )
            if distinct:
                shingles, seen = _repeated(distinct)
                none = pa.nulls(len(seen), pa.int64())
                yield pa.RecordBatch.from_arrays([none, none, none, none, pa.array(shingles.view(np.int64)), pa.array(seen)], names=names)

    names = ["doc_id", "row_key", "n", "class", "shingle", "seen"]
    return docs.mapInArrow(profile, ", ".join(f"{x} long" for x in names))


def _prefixes(docs: DataFrame, common, width: int, percent: int) -> DataFrame:
    """(shingle, class, n, known) for the rare-first prefix of every class; known: several classes surely hold it."""

    def prefixes(batches):
        for batch in batches:
            done = set()
            # Few prefixes are held at a time, however many long texts come together.
            for part in text_parts([batch], 2):
                rows = []
                for shingles in _sets(part.column(2), width):
                    name = _set_hash(shingles) if len(shingles) else None
                    if name is None or name in done:
                        continue
                    done.add(name)
                    keys, counts = _rare_first(shingles, common.value)
                    p = _prefix_length(len(keys), percent)
                    rows.append((keys[:p], np.full(p, name), np.full(p, len(keys)), counts[:p] > 0))
                if rows:
                    keys, classes, n, known = (np.concatenate(x) for x in zip(*rows))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys.view(np.int64)), pa.array(classes), pa.array(n), pa.array(known)],
                        names=["shingle", "class", "n", "known"],
                    )

    return docs.mapInArrow(prefixes, "shingle long, class long, n long, known boolean")


def _compared(pairs: DataFrame, texts: DataFrame, common, width: int, percent: int) -> DataFrame:
    """Each pair (a, b) of classes with its overlap, whether it links, and the prefix of b outside a."""

    def compare(batches):
        for batch in text_parts(batches, 3):
            left, right, rows = {}, {}, []
            a, b = batch.column(0).to_pylist(), batch.column(2).to_pylist()
            for held, names, column in ((left, a, 1), (right, b, 3)):
                first = {}
                for i, name in enumerate(names):
                    first.setdefault(name, i)
                held.update(zip(first, _sets(batch.column(column).take(pa.array(list(first.values()))), width)))
            for x, y in zip(a, b):
                mine, theirs = left[x], right[y]
                own = np.setdiff1d(theirs, mine, assume_unique=True)
                shared = len(theirs) - len(own)
                linked = 100 * shared >= percent * (len(mine) + len(own))
                keys = _rare_first(own, common.value)[0][: _prefix_length(len(theirs), percent)]
                rows.append((x, y, len(theirs), shared, linked, keys.view(np.int64)))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names=["a", "b", "n", "shared", "linked", "own"]
                )

    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.list_(pa.int64())]
    # Only texts in use are shuffled; few of them are leaders.
    a, b = (texts.select(F.col("class").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab")
    a = a.join(pairs.select("a").distinct(), "a", "left_semi")
    rows = pairs.select("a", "b").join(b, "b").join(a, "a").select("a", "text_a", "b", "text_b")
    return rows.mapInArrow(compare, "a long, b long, n long, shared long, linked boolean, own array<long>")


def _sketches(docs: DataFrame, width: int) -> DataFrame:
    """(row_key, n, slots) of ``docs`` (text, row_key): all that the suffix filter needs."""

    def sketch(batches):
        for part in text_parts(batches, 0):
            sets = [(len(s), _slots(s)) for s in _sets(part.column(0), width)]
            n, slots = zip(*sets)
            yield pa.RecordBatch.from_arrays([part.column(1), pa.array(n, pa.int64()), pa.array(slots)], names=["row_key", "n", "slots"])

    return docs.select("text", "row_key").mapInArrow(sketch, "row_key long, n long, slots binary")


def _texts(docs: DataFrame, rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """(class, text) of the classes in ``pairs`` (a, b); ``rows`` (class, row_key) names a row of each."""
    used = stored(rows.join(pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct(), "class"), "used")
    found = docs.where(_maybe_among(used, "row_key")).join(used, "row_key")
    # Grouping by the join's key as well needs no further shuffle of the texts.
    return stored(found.groupBy("row_key", "class").agg(F.first("text").alias("text")).drop("row_key"), "texts")


def _pass_suffix_filter(pairs: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (b_x, n_x, slots_x, b_y, n_y, slots_y) whose slots leave room for enough overlap, as (a, b)."""

    def check(batches):
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(f"slots_{s}").to_pylist()), np.uint8).reshape(-1, SLOTS) for s in "xy")
            apart = np.abs(x.astype(np.int16) - y).sum(1, dtype=np.int64)
            total = batch.column("n_x").to_numpy() + batch.column("n_y").to_numpy()
            kept = pa.array((100 + percent) * (total - apart) >= 2 * percent * total)
            yield pa.RecordBatch.from_arrays([batch.column("b_x").filter(kept), batch.column("b_y").filter(kept)], names=["a", "b"])

    return pairs.select("b_x", "n_x", "slots_x", "b_y", "n_y", "slots_y").mapInArrow(check, "a long, b long")


def _remaining_pairs(pairs: DataFrame, stars: DataFrame, sketches: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Pairs that the comparisons with leaders leave open: different components, and an overlap that may suffice.

    ``pairs`` (a, b, classes) holds every leader a with its classes b, and ``stars`` the compared ones.
    """
    t = F.lit(percent)
    names = components.select(F.col("node").alias("b"), "component")
    members = pairs.join(names, "b", "left").withColumn("component", F.coalesce("component", "b"))
    among = members.groupBy("a").agg(F.min("component").alias("lo"), F.max("component").alias("hi"))
    members = stored(members.join(among.where("lo < hi").select("a"), "a"), "open")

    def sides(df: DataFrame, keys: list[str]) -> DataFrame:
        x, y = (df.select(*keys, *(F.col(c).alias(f"{c}_{s}") for c in df.columns if c not in keys)) for s in "xy")
        return x.join(y, keys).where(F.col("component_x") != F.col("component_y"))

    def may_link(outside) -> F.Column:
        overlap = F.least("shared_x", "shared_y") + outside
        return (F.lit(100) + t) * overlap >= t * (F.col("n_x") + F.col("n_y"))

    length = (100 * F.least("n_x", "n_y")) >= t * F.greatest("n_x", "n_y")
    few = members.where(F.col("classes") <= FEW).drop("classes").join(sketches.withColumnRenamed("class", "b"), "b")
    near = sides(few, ["a"]).where("b_x < b_y").where(length)

    many = stars.join(members.where(F.col("classes") > FEW).drop("classes"), ["a", "b"])
    # Enough in common with the leader alone: such sets lie almost wholly inside it.
    inside = many.where(100 * F.col("shared") >= t * F.col("n")).drop("own")
    close = sides(inside, ["a"]).where(~F.col("linked_x") & may_link(F.lit(0)))
    # Or they meet on a shingle outside the leader.
    outside = many.select("a", "b", "n", "shared", "component", F.posexplode("own").alias("pos", "shingle"))
    met = outside.groupBy("a", "shingle").agg(F.min("component").alias("lo"), F.max("component").alias("hi"))
    met = met.where("lo < hi").select("a", "shingle")
    left_x, left_y = (F.col(f"n_{s}") - F.col(f"shared_{s}") - F.col(f"pos_{s}") for s in "xy")
    positional = F.least("pos_x", "pos_y") + F.least(left_x, left_y)
    apart = sides(outside.join(met, ["a", "shingle"]), ["a", "shingle"])
    apart = apart.where(F.col("b_x") < F.col("b_y")).where(length & may_link(positional))
    pairs = close.select("b_x", "b_y").union(apart.select("b_x", "b_y")).union(_pass_suffix_filter(near, percent))
    return pairs.select(F.least("b_x", "b_y").alias("a"), F.greatest("b_x", "b_y").alias("b")).distinct()


def _maybe_among(rows: DataFrame, key: str) -> F.Column:
    """Whether a key may be among ``rows``: a bit per hash value, in a table of fixed size.

    It only spares the following join rows that cannot match; the join decides.
    """
    slot = F.pmod(key, F.lit(FILTER_BITS))
    bits = rows.select(slot.alias("slot")).groupBy(F.expr("slot div 64").alias("at"))
    bits = dict(bits.agg(F.expr("bit_or(shiftleft(1L, int(slot % 64)))")).collect())
    table = F.split(F.lit(",".join(str(bits.get(i, 0)) for i in range(FILTER_BITS // 64))), ",").cast("array<bigint>")
    return F.getbit(F.get(table, F.floor(slot / 64).cast("int")), (slot % 64).cast("int")) == 1


def similarity_groups(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """(doc_id, row_key, n, component) for every row; ``component`` is null for texts without words."""
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), "text")
    profiles = stored(_profiles(docs, width), "profiles")
    seen = profiles.where("shingle is not null").groupBy("shingle").agg(F.sum("seen").alias("seen"))
    top = seen.orderBy(F.desc("seen"), "shingle").limit(COMMON_SHINGLES).toArrow()
    shingles, counts = top["shingle"].to_numpy().view(np.uint64), top["seen"].to_numpy()
    order = np.argsort(shingles)
    common = spark.sparkContext.broadcast((shingles[order], counts[order]))
    profiles = profiles.where("shingle is null").drop("shingle", "seen")

    entries = _prefixes(docs, common, width, percent)
    # Whether a shingle is shared is known for the common ones, so no long list of classes is gathered
    # here: each of their classes is a group of its own.
    entries = entries.withColumn("group", F.when(F.col("known"), F.col("class")))
    holders = "over (partition by shingle, group)"
    entries = entries.selectExpr("*", *(f"{x} {holders} {y}" for x, y in (("min(class)", "lo"), ("max(class)", "hi"), ("min(n)", "least"), ("max(n)", "most"))))
    entries = entries.where("known or lo < hi").selectExpr("*", f"max(known or class not in (lo, hi)) {holders} many")
    # Most shared shingles have two classes, which are a pair already; the others are needed to find a leader.
    partner = F.when(~F.col("many") & (F.col("class") == F.col("lo")) & (100 * F.col("least") >= percent * F.col("most")), F.col("hi"))
    kept = entries.dropDuplicates(["shingle", "group", "class"])
    entries = stored(kept.select(F.when(F.col("many"), F.col("shingle")).alias("shingle"), "class", "n", partner.alias("partner")), "entries")
    couples = entries.where("partner is not null").select(F.col("class").alias("a"), F.col("partner").alias("b")).distinct()

    # The more of its prefix others share, the more central a class is.
    prefix = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    classes = entries.groupBy("class", "n").agg((F.count("*") / F.first(prefix)).alias("central"))
    entries = entries.where("shingle is not null").drop("partner")
    # Sets that link differ in size by at most one step, so each step meets the next one only.
    step = F.floor(F.log("n") / (1.01 * math.log(100 / min(percent, 99)))).cast("int")
    steps = F.explode(F.array(step, step + 1))
    leaders = entries.join(classes, ["class", "n"]).withColumn("step", steps).groupBy("shingle", "step")
    leaders = leaders.agg(F.max(F.struct("central", "class")).getField("class").alias("a"))
    pairs = entries.withColumn("step", steps).join(leaders, ["shingle", "step"]).where("a != class").select("a", F.col("class").alias("b"))
    pairs = stored(pairs.distinct(), "pairs")
    pairs = stored(pairs.join(pairs.groupBy("a").agg(F.count("*").alias("classes")), "a"), "pairs")
    few = pairs.where(F.col("classes") <= FEW).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    few = stored(few.union(couples).distinct(), "few")

    # Texts stay where they are until the suffix filter leaves room for a link, or a leader has many classes.
    met = pairs.select("a", "b").union(few).select(F.explode(F.array("a", "b")).alias("class")).distinct()
    rows = stored(profiles.join(met, "class", "left_semi").groupBy("class").agg(F.min("row_key").alias("row_key")), "rows")
    sketches = _sketches(docs.where(_maybe_among(rows, "row_key")), width).join(rows, "row_key").groupBy("row_key", "class")
    sketches = stored(sketches.agg(F.first("n").alias("n"), F.first("slots").alias("slots")).drop("row_key"), "sketches")
    x, y = (sketches.select(F.col("class").alias(f"b_{s}"), F.col("n").alias(f"n_{s}"), F.col("slots").alias(f"slots_{s}")) for s in "xy")
    few = few.toDF("b_x", "b_y")
    likely = _pass_suffix_filter(few.join(x, "b_x").join(y, "b_y"), percent)
    likely = stored(likely.union(pairs.where(F.col("classes") > FEW).select("a", "b")), "likely")
    stars = stored(_compared(likely, _texts(docs, rows, likely), common, width, percent), "stars")
    links = stars.where("linked").select("a", "b")
    components = connected_components(links)
    remaining = stored(_remaining_pairs(pairs, stars, sketches, components, percent), "remaining")
    more = _compared(remaining, _texts(docs, rows, remaining), common, width, percent)
    more = stored(more.where("linked").select("a", "b"), "links")
    if not more.isEmpty():
        components = connected_components(components.toDF("a", "b").union(more))

    named = profiles.join(components.withColumnRenamed("node", "class"), "class", "left")
    return named.select("doc_id", "row_key", "n", F.coalesce("component", "class").alias("component"))


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id reachable over links, the row's own
    included; a row without words is alone.  Repeated rows and copies share a
    component; null texts have no words; rows with a null doc_id take part and are
    never the name of a component.  Other columns are ignored.
    """
    groups = similarity_groups(docs, width, percent)
    smallest = groups.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return groups.join(smallest, "component", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("smallest", "doc_id").alias("component_id")
    )


def without_similar(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of every group of similar documents: the one with the smallest doc_id.

    Rows without words belong to no group and all stay.
    """
    groups = stored(similarity_groups(docs, width, percent).where("component is not null"), "groups")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).getField("row_key").alias("kept_row")
    chosen = groups.groupBy("component").agg(first)
    # All rows stay but those of groups that are not the chosen one; rows that are wholly alike share a key, and one is enough.
    doubtful = groups.join(chosen, "component").groupBy("row_key").agg(F.count("*").alias("rows"), F.max(F.expr("row_key = kept_row")).alias("chosen"))
    doubtful = stored(doubtful.where("rows > 1 or not chosen").select(F.col("row_key").alias("kept_row"), "chosen"), "doubtful")
    has_words = F.coalesce(F.col("text").rlike("[^ \\t\\n\\x0B\\f\\r]"), F.lit(False))
    keyed = docs.withColumn("kept_row", F.xxhash64("doc_id", "text"))
    # Only texts that may be left out are moved.
    unsure = has_words & _maybe_among(doubtful, "kept_row")
    kept = keyed.where(unsure).join(doubtful, "kept_row", "left").where(F.coalesce("chosen", F.lit(True))).dropDuplicates(["kept_row"])
    return kept.select(docs.columns).union(keyed.where(~unsure).select(docs.columns))
