"""Words and word windows of many texts at once, as numpy arrays.

Texts travel to Python workers as UTF-8 bytes.  Hashing many texts at once
costs some ten nanoseconds a word; the arrays grow with the text of one
record batch, never with a partition.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Keeps ASCII letters and digits and every byte of a multi-byte character,
# lower-cases A-Z and turns every other byte into a space.
_ALNUM = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256)
)
_GAP = re.compile(rb"[\x20\x09-\x0D]")
_SOLID = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])
_BASE = 0x9E3779B97F4A7C15
_CHUNK = 1 << 18
_PART_BYTES = 1 << 20


def alnum(text: bytes | None) -> bytes:
    """Lower-cased letters, digits and non-ASCII characters; the rest as spaces."""
    return text.translate(_ALNUM) if text else b""


def folded(text: bytes | None) -> bytes:
    """The text with A-Z lower-cased."""
    return text.lower() if text else b""


def plain(text: bytes | None) -> bytes:
    """The text unchanged; nothing for null."""
    return text or b""


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    for _ in range(2):
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_COEF = mix(np.arange(1, 257, dtype=np.uint64))


def _powers(base: int, size: int) -> np.ndarray:
    return np.cumprod(np.full(size, base, np.uint64))


_UP, _DOWN = _powers(_BASE, 2 * _CHUNK), _powers(pow(_BASE, -1, 2**64), 2 * _CHUNK)


def _slices(text: bytes) -> Iterator[bytes]:
    """A long text in slices of about a chunk, cut at white space only."""
    at = 0
    while len(text) - at > _CHUNK:
        gap = _GAP.search(text, at + _CHUNK)
        end = gap.start() if gap else len(text)
        yield text[at:end]
        at = end
    yield text[at:]


def _chunks(texts: Iterable[bytes]) -> Iterator[tuple[list[bytes], list[int]]]:
    """Slices of texts that make up a chunk together, with the numbers of their texts."""
    part, owners, size = [], [], 0
    for number, text in enumerate(texts):
        for piece in _slices(text):
            if part and size + len(piece) > _CHUNK:
                yield part, owners
                part, owners, size = [], [], 0
            part.append(piece)
            owners.append(number)
            size += len(piece)
    if part:
        yield part, owners


def word_hashes(texts: Iterable[bytes], sizes: list[np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words between white space, and where each text starts.

    The hashes of all texts lie end to end; the starts have one entry more
    than there are texts, the number of all words.  ``sizes``, if given, gets
    arrays of the words' lengths in bytes.  Besides these results, memory is
    needed for one chunk at a time, or for a single word that is longer.
    """
    texts = list(texts)
    hashes, counts = [np.empty(0, np.uint64)], np.zeros(len(texts) + 1, np.int64)
    for part, owners in _chunks(texts):
        data = np.frombuffer(b" ".join(part) + b" ", np.uint8)
        up, down = _UP, _DOWN
        if len(data) > len(up):
            up, down = _powers(_BASE, len(data)), _powers(pow(_BASE, -1, 2**64), len(data))
        edges = np.flatnonzero(np.diff(_SOLID[data], prepend=False))
        begin, end = edges[::2], edges[1::2]
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_COEF[data] * up[: len(data)], out=sums[1:])
        hashes.append(mix((sums[end] - sums[begin]) * down[begin]))
        if sizes is not None:
            sizes.append(end - begin)
        limits = np.cumsum([len(piece) + 1 for piece in part])
        np.add.at(counts, np.array(owners) + 1, np.diff(np.searchsorted(begin, limits), prepend=0))
    return np.concatenate(hashes), np.cumsum(counts)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each ``size`` consecutive words, also across texts."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out, done, power = np.zeros(n, np.uint64), 0, 1
    part, width, step = hashes, 1, _BASE
    while True:  # part: hashes of windows of 1, 2, 4 ... words
        if size & width:
            out += np.uint64(power) * part[done : done + n]
            done, power = done + width, power * step % 2**64
        if width * 2 > size:
            return mix(out)
        part = part[:-width] + np.uint64(step) * part[width:]
        width, step = width * 2, step * step % 2**64


def window_starts(starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the windows that lie within one text, and that text's number."""
    counts = np.maximum(np.diff(starts) - size + 1, 0)
    owner = np.repeat(np.arange(len(counts)), counts)
    return np.arange(counts.sum()) + (starts[:-1] - np.cumsum(counts) + counts)[owner], owner


def text_parts(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows in slices of about a megabyte of text, a longer text alone."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy().astype(np.int64))
        cuts = np.flatnonzero(np.diff(size // _PART_BYTES)) + 1 if len(size) else []
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
            if b > a:
                yield batch.slice(a, b - a)


def sorted_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each key, from batches that are sorted by the keys.

    Only one group is held at a time, so groups must have a bounded size.
    """
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        cols = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        change = np.zeros(batch.num_rows, bool)
        for c in cols:
            change[1:] |= c[1:] != c[:-1]
        first = tuple(c[0] for c in cols)
        if held and first != last:
            yield pa.Table.from_batches(held)
            held = []
        cuts = [0, *np.flatnonzero(change), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if a and held:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
        last = tuple(c[-1] for c in cols)
    if held:
        yield pa.Table.from_batches(held)
