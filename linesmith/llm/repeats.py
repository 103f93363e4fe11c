"""Removal of passages that documents repeat word for word, found with suffix automata.

A window of ``window`` words that starts in two places is repeated, and every word that it covers
goes.  All windows are judged on the input, across documents and within one.

1. Every document is cut into pieces: runs of windows that share the same seed, which is the
   run of ``SEED`` words with the smallest hash in a window.  Equal windows have equal seeds, so only pieces with the same
   seed need to meet.  A piece names about a dozen windows in a few bytes.
2. A piece found twice in the same words is repeated as a whole.
3. Seeds with different pieces, as where two copies part, form the reference shards.  A task
   holds one shard at a time: it streams every passage through the suffix automaton of those before it, whose matching
   statistics tell how many words up to each one are known, and then adds the passage.
4. A seed with very many different pieces, such as a licence line amid changing text, would fill one task.
   Its windows are counted one by one instead.

The automata are built where their shard lies.  Sending each to every task would take time that grows with the
square of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linesmith.llm.storage import stored
from linesmith.llm.wordhash import BASE, BASE_INVERSE, byte_table, mix, shingle_hashes, span_hashes, text_parts, word_spans

WINDOW = 35
SEED = 12
#: A seed with more different pieces than this has its windows counted.
MOST_PIECES = 1024
#: A shard is closed at the next seed when it holds this many words.
SHARD_WORDS = 1 << 16

AS_WRITTEN = (np.arange(256, dtype=np.uint8), byte_table()[1])
#: What tells documents apart: hashes of the id and the text, since ids may repeat or be null.
KEY = ["row_key", "row_check"]


class PassageAutomaton:
    """A suffix automaton over the words of several passages; a state knows where it was first reached."""

    def __init__(self):
        self.steps: list[dict[bytes, int]] = [{}]
        self.link, self.length, self.end = [-1], [0], [-1]

    def _state(self, steps: dict[bytes, int], link: int, length: int, end: int) -> int:
        self.steps.append(steps)
        self.link.append(link)
        self.length.append(length)
        self.end.append(end)
        return len(self.steps) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """A state of its own for what ``word`` makes of ``state``, apart from longer strings that end alike."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(dict(self.steps[target]), self.link[target], self.length[state] + 1, self.end[target])
        self.link[target] = copy
        while state >= 0 and self.steps[state].get(word) == target:
            self.steps[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, words: list[bytes], position: int) -> None:
        """Learns a passage whose first word has this position."""
        last = 0
        for end, word in enumerate(words, position):
            if word in self.steps[last]:
                last = self._split(last, word, self.steps[last][word])
                continue
            new = self._state({}, 0, self.length[last] + 1, end)
            while last >= 0 and word not in self.steps[last]:
                self.steps[last][word] = new
                last = self.link[last]
            if last >= 0:
                self.link[new] = self._split(last, word, self.steps[last][word])
            last = new

    def matches(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """For each word how many words up to it are known as a run, and where that run first ended."""
        state = matched = 0
        for word in words:
            while state and word not in self.steps[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.steps[state]:
                state = self.steps[state][word]
                matched += 1
            yield matched, self.end[state]


def repeated_in(passages: list[list[bytes]], window: int) -> list[list[tuple[int, int]]]:
    """Per passage the spans of words under windows that several of the passages hold."""
    automaton, position, marked = PassageAutomaton(), 0, bytearray(sum(map(len, passages)))
    for words in passages:
        for end, (matched, first) in enumerate(automaton.matches(words), position):
            if matched >= window:
                marked[end] = marked[first] = 1
        automaton.add(words, position)
        position += len(words)
    found, position = [], 0
    for words in passages:
        spans: list[tuple[int, int]] = []
        for stop in range(1, len(words) + 1):
            if marked[position + stop - 1]:
                if spans and spans[-1][1] == stop - 1:
                    spans[-1] = spans[-1][0], stop
                else:
                    spans.append((stop - window, stop))
        found.append(spans)
        position += len(words)
    return found


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Where the first smallest value of every run of ``width`` values lies."""
    best, reach = np.arange(len(values)), 1
    while reach < width:
        step = min(reach, width - reach)
        left, right = best[:-step], best[step:]
        best = np.where(values[right] < values[left], right, left)
        reach += step
    return best


def cut_pieces(words: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """(row, start, windows, seed, piece) of all pieces in rows of word hashes."""
    total = len(words) - window + 1
    if total < 1:
        return tuple(np.empty(0, np.int64) for _ in range(5))
    powers = np.cumprod(np.full(len(words), BASE, np.uint64), dtype=np.uint64)
    back = np.cumprod(np.full(len(words), BASE_INVERSE, np.uint64), dtype=np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers, dtype=np.uint64)])
    width = min(SEED, window)
    seeds = mix((sums[width:] - sums[:-width]) * back[: len(words) - width + 1])
    seed_at = _smallest(seeds, window - width + 1)
    # A window may not reach into the next row.
    inside = np.arange(window, len(words) + 1) <= np.repeat(offsets[1:], np.diff(offsets))[:total]
    edge = np.ones(total + 1, bool)
    edge[1:-1] = (seed_at[1:] != seed_at[:-1]) | (inside[1:] != inside[:-1])
    edges = np.flatnonzero(edge)
    starts, stops = edges[:-1], edges[1:]
    starts, stops = starts[inside[starts]], stops[inside[starts]]
    count = stops - starts
    pieces = mix((sums[stops + window - 1] - sums[starts]) * back[starts] + mix(count.astype(np.uint64)))
    rows = np.searchsorted(offsets, starts, "right") - 1
    return rows, starts - offsets[rows], count, seeds[seed_at[starts]].view(np.int64), pieces.view(np.int64)


def _pieces(docs: DataFrame, window: int) -> DataFrame:
    def cut(batches):
        for part in text_parts(batches, 2):
            data, starts, stops, offsets = word_spans(part.column(2), AS_WRITTEN)
            rows, *columns = cut_pieces(span_hashes(data, starts, stops), offsets, window)
            keys = [part.column(i).take(pa.array(rows)) for i in (0, 1)]
            start, count, seed, piece = columns
            values = [start.astype(np.int32), count.astype(np.int32), seed, piece]
            yield pa.RecordBatch.from_arrays(keys + [pa.array(x) for x in values], names=[*KEY, "start", "windows", "seed", "piece"])

    return docs.mapInArrow(cut, "row_key long, row_check int, start int, windows int, seed long, piece long")


def _passages(wanted: DataFrame, window: int) -> DataFrame:
    """The words of wanted pieces; of crowded ones the hash of every window, as a seed of its own."""
    names = ["seed", "piece", *KEY, "start", "passage"]

    def fetch(batches):
        for part in text_parts(batches, 2):
            data, starts, stops, offsets = word_spans(part.column(2), AS_WRITTEN)
            rows = []
            for key, check, pieces, first in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), part.column(3).to_pylist(), offsets):
                for p in pieces:
                    a = first + p["start"]
                    b = a + p["windows"] + window - 1
                    if p["crowded"]:
                        hashes = shingle_hashes(span_hashes(data, starts[a:b], stops[a:b]), window).view(np.int64)
                        rows += [(h, p["piece"], key, check, p["start"] + i, None) for i, h in enumerate(hashes.tolist())]
                    else:
                        rows.append((p["seed"], p["piece"], key, check, p["start"], data[starts[a] : stops[b - 1]].tobytes()))
            if rows:
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), kinds)], names=names)

    return wanted.mapInArrow(fetch, "seed long, piece long, row_key long, row_check int, start int, passage binary")


def _matched(passages: DataFrame, window: int) -> DataFrame:
    """(row_key, row_check, start, stop) of the spans that passages of one seed share."""

    def spans(shard):
        repeated = repeated_in([row[-1].split() for row in shard], window)
        rows = [(key, check, start + a, start + b) for (_, _, key, check, start, _), found in zip(shard, repeated) for a, b in found]
        kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int32()]
        columns = zip(*rows) if rows else [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(list(x), t) for x, t in zip(columns, kinds)], names=[*KEY, "start", "stop"])

    def match(batches):
        shard, words = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if shard and row[:2] == shard[-1][:2]:
                    continue  # The same piece of a document that is there twice.
                if words >= SHARD_WORDS and row[0] != shard[-1][0]:
                    yield spans(shard)
                    shard, words = [], 0
                shard.append(row)
                words += row[-1].count(b" ") + 1
        if shard:
            yield spans(shard)

    ordered = passages.repartition("seed").sortWithinPartitions("seed", "piece")
    return ordered.mapInArrow(match, "row_key long, row_check int, start int, stop int")


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(row_key, row_check, start, stop): words of ``docs`` (row_key, row_check, text) under repeated windows."""
    pieces = stored(_pieces(docs, window), "pieces")
    first = F.min(F.struct(*KEY, "start", "windows")).alias("first")
    kinds = pieces.groupBy("seed", "piece").agg(F.count("*").alias("found"), first)
    seeds = kinds.groupBy("seed").agg(F.count("*").alias("kinds"), F.sum("found").alias("all")).where("all > 1").drop("all")
    kinds = stored(kinds.join(seeds, "seed"), "piece-kinds")

    span_end = (F.col("start") + F.col("windows") + (window - 1)).alias("stop")
    whole = pieces.join(kinds.where("found > 1").select("piece"), "piece", "left_semi").select(*KEY, "start", span_end)

    crowded = (F.col("kinds") > MOST_PIECES).alias("crowded")
    wanted = kinds.where("kinds > 1").select("first.*", "seed", "piece", crowded)
    wanted = wanted.groupBy(*KEY).agg(F.collect_list(F.struct("start", "windows", "seed", "piece", "crowded")).alias("pieces"))
    passages = stored(_passages(docs.join(wanted, KEY).select(*KEY, "text", "pieces"), window), "passages")
    matched = _matched(passages.where("passage is not null"), window)

    windows = passages.where("passage is null").drop("passage")
    shared = windows.groupBy("seed").agg(F.min("piece").alias("a"), F.max("piece").alias("b")).where("a <> b")
    counted = windows.join(shared, "seed", "left_semi").select(*KEY, "start", (F.col("start") + window).alias("stop"))
    return whole.union(matched).union(counted)


def without_repeats(docs: DataFrame, keep: list[str], window: int = WINDOW) -> DataFrame:
    """``keep`` with (kept_text, n_words, n_removed): every row of ``docs`` without its repeated passages.

    Words are runs of characters other than ASCII white space; those kept are joined by single spaces.  A null
    text counts as one without words.  A row that is there twice repeats all its windows.  Columns of ``docs`` that are not in
    ``keep`` are dropped, whatever their names.
    """
    row = docs.select(
        F.struct(*keep).alias("kept_columns"),
        F.xxhash64(*keep, "text").alias("row_key"), F.hash("text", *keep).alias("row_check"), "text",
    )
    spans = repeated_spans(row.select(*KEY, "text"), window)
    spans = spans.groupBy(*KEY).agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    kept_type = row.schema["kept_columns"].dataType.simpleString()

    def cut_out(batches):
        for part in text_parts(batches, 1):
            texts, totals, removed = [], [], []
            for text, found in zip(part.column(1).cast(pa.large_binary()).to_pylist(), part.column(2).to_pylist()):
                words = (text or b"").split()
                kept, upto = [], 0
                for span in sorted(found or [], key=lambda s: s["start"]):
                    kept += words[upto : span["start"]]
                    upto = max(upto, span["stop"])
                kept += words[upto:]
                texts.append(b" ".join(kept).decode())
                totals.append(len(words))
                removed.append(len(words) - len(kept))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(texts), pa.array(totals), pa.array(removed)],
                names=["kept_columns", "kept_text", "n_words", "n_removed"],
            )

    joined = row.join(spans, KEY, "left").select("kept_columns", "text", "spans")
    schema = f"kept_columns {kept_type}, kept_text string, n_words long, n_removed long"
    return joined.mapInArrow(cut_out, schema).select("kept_columns.*", "kept_text", "n_words", "n_removed")
