"""Packing token sequences of bounded length with cuts at document and sentence ends.

Documents keep their order.  Their tokens form one stream, which is cut into windows of at
most ``length`` tokens.  A dynamic programme over the possible cuts minimises padding plus a
penalty per cut: none after a document, little after a sentence, more elsewhere.  Its best
predecessor is the minimum over a sliding range of cuts, which a monotone queue yields in
constant time, so a stream takes time linear in its length.

Every partition of the input packs its own stream, so no text is shuffled.  The last tokens of
a partition go to sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import os
import zlib
from collections import deque
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from linesmith.llm.wordhash import span_hashes, text_parts, word_spans

LENGTH = 4096
#: The token after every document.
END = 2
SENTENCE_PENALTY = 4
INNER_PENALTY = 64
#: A sentence longer than this may be cut inside, too.
LONGEST_UNIT = 64
#: ASCII letters and digits are 1, ASCII punctuation is 2.  All else stays with its neighbours: the apostrophe, control
#: characters and non-ASCII bytes, which may be letters as well as punctuation.
PIECES = np.array([0 if chr(b) == "'" or not 32 < b < 127 else 1 if chr(b).isalnum() else 2 for b in range(256)], np.uint8)
#: Texts are tokenized in batches of about this many bytes.
BATCH_BYTES = 2 << 20
#: A task starts its table of known pieces anew when these hold more token ids than this.
KNOWN_IDS = 1 << 22
#: Windows are settled whenever about this many tokens wait.
STREAM = 1 << 19


class StreamTokenizer:
    """Token ids of many texts at once, for a tokenizer that never joins text across white
    space or between ASCII letters or digits and ASCII punctuation.

    Every distinct piece is tokenized once and remembered, which suits text with repeated words.
    """

    def __init__(self, path: str):
        # A task has one core; threads beside it would each keep memory of their own.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        with open(path, encoding="utf-8") as file:
            self._tokenizer = Tokenizer.from_str(file.read())
        stops = [i for word, i in self._tokenizer.get_vocab().items() if word.endswith("</w>") and set(word[:-4]) & set(".!?")]
        self.sentence_ends = np.zeros(max(self._tokenizer.get_vocab_size(), END + 1), bool)
        self.sentence_ends[stops] = True
        self._specials = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        """Empties the table of pieces: sorted hashes, where each one's ids begin and how many it has, and all ids."""
        self._known, self._ids = np.empty(0, np.uint64), np.empty(0, np.uint32)
        self._begins, self._sizes = np.empty(0, np.int64), np.empty(0, np.int64)

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        ids, sizes = self._encode(texts)
        begins = len(self._ids) + np.cumsum(sizes) - sizes
        known = np.append(self._known, hashes)
        order = np.argsort(known)
        self._known, self._ids = known[order], np.append(self._ids, ids)
        self._begins, self._sizes = np.append(self._begins, begins)[order], np.append(self._sizes, sizes)[order]

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and how many each text has; a few texts at a time, as full encodings are large."""
        sizes, flat = [], [np.empty(0, np.uint32)]
        for i in range(0, len(texts), 5000):
            found = [e.ids for e in self._tokenizer.encode_batch_fast(texts[i : i + 5000], add_special_tokens=False)]
            sizes += map(len, found)
            flat.append(np.fromiter(chain.from_iterable(found), np.uint32))
        return np.concatenate(flat), np.array(sizes, np.int64)

    def ids(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, then :data:`END`."""
        sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        done = 0
        while done < len(texts):
            upto = max(done + 1, int(np.searchsorted(sizes, (sizes[done - 1] if done else 0) + BATCH_BYTES, side="right")))
            yield from self._batch_ids(texts.slice(done, upto - done))
            done = upto

    def _batch_ids(self, texts: pa.Array) -> Iterator[np.ndarray]:
        data, starts, stops, offsets = word_spans(texts, kinds=PIECES)
        coded = pc.dictionary_encode(pa.array(span_hashes(data, starts, stops)))
        back, distinct = coded.indices.to_numpy(), coded.dictionary.to_numpy()
        first = np.empty(len(distinct), np.int64)
        first[back] = np.arange(len(back))
        raw = data.tobytes()
        if len(self._ids) > KNOWN_IDS:
            self._forget()
        at = np.searchsorted(self._known, distinct)
        unknown = at == len(self._known)
        unknown[~unknown] = self._known[at[~unknown]] != distinct[~unknown]
        new = np.flatnonzero(unknown)
        self._learn(distinct[new], [raw[a:b].decode() for a, b in zip(starts[first[new]].tolist(), stops[first[new]].tolist())])
        at = np.searchsorted(self._known, distinct)
        begins, sizes, flat = self._begins[at], self._sizes[at], self._ids
        for row, (lo, hi) in enumerate(zip(offsets, offsets[1:])):
            text = texts[row].as_py() if hi - lo > 2 and b"<|" in raw[starts[lo] : stops[hi - 1]] else ""
            if any(s in text for s in self._specials):
                ids, _ = self._encode([text])
            else:
                pieces = back[lo:hi]
                n = sizes[pieces]
                shift = np.repeat(begins[pieces] - (np.cumsum(n) - n), n)
                ids = flat[shift + np.arange(len(shift))]
            yield np.append(ids, np.uint32(END))


def choose_cuts(cuts: np.ndarray, penalties: np.ndarray, length: int) -> list[int]:
    """Indices of the cuts that end a window, the last cut included.

    ``cuts`` are rising positions, at most ``length`` apart and from 0; minimises the sum of
    ``length`` less each window's tokens, plus ``penalties`` of the cuts used.
    """
    at, penalty = [0, *cuts.tolist()], [0, *penalties.tolist()]
    best, previous = [0.0] * len(at), [0] * len(at)
    # A window from i to j costs length - (at[j] - at[i]); only best[i] + at[i] depends on i.
    queue = deque([0])
    for j in range(1, len(at)):
        while at[j] - at[queue[0]] > length:
            queue.popleft()
        i = queue[0]
        previous[j] = i
        best[j] = best[i] + at[i] + length - at[j] + penalty[j]
        value = best[j] + at[j]
        while queue and best[queue[-1]] + at[queue[-1]] >= value:
            queue.pop()
        queue.append(j)
    chosen, j = [], len(at) - 1
    while j:
        chosen.append(j - 1)
        j = previous[j]
    return chosen[::-1]


def possible_cuts(ids: np.ndarray, ends: np.ndarray, sentence_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in a stream where a window may end, with their penalties; ``ends`` are the documents' ends."""
    penalty = np.full(len(ids) + 1, -1, np.int64)
    penalty[np.flatnonzero(sentence_ends[ids]) + 1] = SENTENCE_PENALTY
    penalty[ends] = 0
    cuts = np.flatnonzero(penalty >= 0)
    gaps = np.diff(np.append(0, cuts))
    for i in np.flatnonzero(gaps > LONGEST_UNIT):
        penalty[np.arange(cuts[i] - gaps[i] + LONGEST_UNIT, cuts[i], LONGEST_UNIT)] = INNER_PENALTY
    cuts = np.flatnonzero(penalty >= 0)
    return cuts, penalty[cuts]


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = LENGTH, with_ids: bool = True) -> DataFrame:
    """Pieces of ``docs`` (doc_id, text), each in one place of one sequence of at most ``length`` tokens.

    A null or empty text is its end token alone.  Columns: doc_id, start (the document's
    tokens before the piece), length, ids_crc32 (of the piece's ids as little-endian 32-bit
    numbers), doc_tokens, sequence_id, offset (tokens before it in the sequence) and, unless
    left out, ids.
    Repeated rows are packed as often as they occur.  ``tokenizer_path`` must be readable
    on every executor.
    """
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"] + ["ids"] * with_ids

    def pack(batches):
        tokenizer = StreamTokenizer(tokenizer_path)
        sequence = TaskContext.get().partitionId() << 40
        waiting: list[tuple] = []  # (doc_id, start, doc_tokens, ids) of what no sequence has yet

        def settle(last: bool):
            nonlocal sequence, waiting
            ids = np.concatenate([w[3] for w in waiting])
            begins = np.cumsum([0, *(len(w[3]) for w in waiting)])
            cuts, penalties = possible_cuts(ids, begins[1:], tokenizer.sentence_ends)
            stops = cuts[choose_cuts(cuts, penalties, length)].tolist()
            if last:
                # What is left of the last window fills sequences of 2**k tokens.
                at = stops[-2] if len(stops) > 1 else 0
                rest = len(ids) - at
                stops[-1:] = at + np.cumsum([1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1])
            elif len(stops) > 1:
                stops.pop()  # its window may still grow
            else:
                return None
            rows, low, doc = [], 0, 0
            for stop in map(int, stops):
                while low < stop:
                    name, start, total, own = waiting[doc]
                    a, b = low - int(begins[doc]), min(stop - int(begins[doc]), len(own))
                    offset = low - (window if rows and rows[-1][5] == sequence else low)
                    if not offset:
                        window = low
                    rows.append((name, start + a, b - a, zlib.crc32(own[a:b].astype("<u4").tobytes()), total, sequence, offset))
                    low += b - a
                    doc += b == len(own)
                sequence += 1
            left = waiting[doc:]
            if left:
                name, start, total, own = left[0]
                used = low - int(begins[doc])
                left[0] = (name, start + used, total, own[used:])
            waiting = left
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
            if with_ids:
                # The pieces follow one another in the stream.
                places = np.cumsum([0, *(r[2] for r in rows)], dtype=np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(places), pa.array(ids[:low].astype(np.int32))))
            return pa.RecordBatch.from_arrays(columns, names=names)

        held = 0
        for batch in text_parts(batches, 1):
            for name, ids in zip(batch.column(0).to_pylist(), tokenizer.ids(batch.column(1))):
                waiting.append((name, 0, len(ids), ids))
                held += len(ids)
                if held >= STREAM:
                    if (out := settle(False)) is not None:
                        yield out
                    held = sum(len(w[3]) for w in waiting)
        if waiting:
            yield settle(True)

    kinds = ", ".join(f"{x} {'array<int>' if x == 'ids' else 'long'}" for x in names)
    return docs.select("doc_id", "text").mapInArrow(pack, kinds)
