"""Hashes of the words of whole texts, computed on Arrow string columns without a loop per word.

A word is a run of bytes other than space, tab, LF, VT, FF and CR.  Its hash is a
polynomial of its bytes modulo 2**64, taken from running sums over the column's
buffer and mixed.  Two different words share a hash with a chance of about 2**-64.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\x0b\x0c\r"
WINDOW = 1 << 17
#: Texts are hashed in batches of about this many bytes, since hashes take several times their space.
BATCH_BYTES = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def byte_table(separators: bytes = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """What each byte becomes for hashing, A-Z as a-z, and whether it belongs to a word."""
    table, inside = np.arange(256, dtype=np.uint8), np.ones(256, bool)
    table[65:91] += 32
    inside[list(separators)] = False
    return table, inside


LOWER = byte_table()


def give_back_memory() -> None:
    """Returns freed buffers to the system, since idle Python processes stay beside the tasks of later steps."""
    pa.default_memory_pool().release_unused()
    # The C library keeps freed memory, too; only glibc has, and needs, this call.
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def text_parts(batches: Iterable[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """``batches`` in slices of about BATCH_BYTES of text in ``column``; a longer text is a slice of its own."""
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        done = 0
        while done < batch.num_rows:
            before = sizes[done - 1] if done else 0
            upto = max(done + 1, int(np.searchsorted(sizes, before + BATCH_BYTES, "right")))
            yield batch.slice(done, upto - done)
            done = upto
        give_back_memory()


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values over the whole word (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.cumprod(np.full(n, base, dtype=np.uint64), dtype=np.uint64)


_TABLES = [_powers(BASE, 1 << 12), _powers(BASE_INVERSE, 1 << 12)]


def word_spans(
    texts: pa.Array, table: tuple[np.ndarray, np.ndarray] = LOWER, kinds: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(bytes, starts, stops, offsets): where the words of all ``texts`` lie, and each row's first word.

    ``bytes`` went through ``table``; null texts have no words.  The offsets have one more entry
    than there are rows.  With ``kinds`` a word also ends where the kind of a byte changes,
    except next to a byte of kind 0.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    empty = np.empty(0, np.int64)
    rows = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    first, last = int(rows[0]), int(rows[-1])
    if first == last:
        return np.empty(0, np.uint8), empty, empty, np.zeros(len(texts) + 1, np.int64)
    raw = np.frombuffer(texts.buffers()[2], np.uint8)[first:last]
    data = table[0][raw]
    rows = rows - first
    inside = np.zeros(len(data) + 1, bool)
    np.take(table[1], raw, out=inside[:-1])
    # A word begins or ends where separators do, and where a row begins.
    change = np.empty(len(data) + 1, bool)
    change[0] = True
    np.not_equal(inside[1:], inside[:-1], out=change[1:])
    change[rows] = True
    if kinds is not None:
        kind = kinds[raw]
        change[1:-1] |= (kind[1:] != kind[:-1]) & (kind[1:] != 0) & (kind[:-1] != 0)
    begins = change & inside
    change[1:] &= inside[:-1]
    change[0] = False
    starts, stops = np.flatnonzero(begins), np.flatnonzero(change)
    return data, starts, stops, np.searchsorted(starts, rows).astype(np.int64)


def word_hashes(
    texts: pa.Array, table: tuple[np.ndarray, np.ndarray] = LOWER, opening: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of :func:`word_spans` and the rows' offsets; with ``opening`` only that many first bytes count."""
    data, starts, stops, offsets = word_spans(texts, table)
    if opening:
        stops = np.minimum(stops, starts + opening)
    return span_hashes(data, starts, stops), offsets


def span_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    out = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        lo = int(starts[done])
        upto = max(int(np.searchsorted(stops, lo + WINDOW, side="right")), done + 1)
        hi = int(stops[upto - 1])
        while len(_TABLES[0]) < hi - lo + 1:
            size = 2 * len(_TABLES[0])
            _TABLES[:] = [_powers(BASE, size), _powers(BASE_INVERSE, size)]
        sums = np.zeros(hi - lo + 1, np.uint64)
        # Bytes count from 1, so that a U+0000 at the end of a word makes a difference.
        values = data[lo:hi].astype(np.uint64)
        values += np.uint64(1)
        np.cumsum(values * _TABLES[0][: hi - lo], out=sums[1:])
        a, b = starts[done:upto] - lo, stops[done:upto] - lo
        out[done:upto] = (sums[b] - sums[a]) * _TABLES[1][a]
        done = upto
    return mix(out)


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of one text's runs of ``width`` words; a shorter text is one run; no words, none."""
    if not len(words):
        return words
    n = min(width, len(words))
    out = np.full(len(words) - n + 1, np.uint64(n))
    for i in range(n):
        out = out * BASE + words[i : len(words) - n + 1 + i]
    return mix(out)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """The distinct ``values``, sorted; for hashes this is several times faster than ``np.unique``."""
    values = np.sort(values)
    first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=first[1:])
    return values[first]
