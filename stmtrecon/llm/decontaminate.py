"""Find and remove test items of benchmarks in training texts.

A suffix automaton holds every word sequence of the test items.  Each training
text is streamed through it; the automaton tells, word by word, how long a
stretch ending there also stands in an item.  Stretches of at least ``window``
words, and whole items shorter than that, are hits.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stmtrecon.llm.tables import stored
from stmtrecon.llm.text import alnum, text_parts, word_hashes

WINDOW = 10
#: Item words that one automaton holds: about 60 MB in each Python worker.
BLOCK_WORDS = 100_000
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


class ItemAutomaton:
    """Generalised suffix automaton of item texts, with the items of each window."""

    def __init__(self, items: list[tuple[str | None, np.ndarray]], window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        ends = []
        for _, words in items:
            state = 0
            for word in words.tolist():
                state = self._extend(state, word)
            ends.append(state)
        self._name_windows(items, ends)
        self.shortest = min([window, *(len(words) for _, words in items)])
        self.known = np.zeros(1 << 20, bool)  # by the first 20 bits of a word's hash
        if vocabulary := [word for word in self.next[0]]:
            self.known[np.array(vocabulary, np.uint64) >> np.uint64(44)] = True

    def _add(self, length: int, link: int, moves: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(moves)
        return len(self.length) - 1

    def _split(self, state: int, word: int) -> int:
        """The state for exactly the strings of ``state`` followed by ``word``."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._add(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._add(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def _name_windows(self, items: list[tuple[str | None, np.ndarray]], ends: list[int]) -> None:
        """Which items each window stands in; which short items end at each state."""
        size = self.window
        self.at = list(range(len(self.link)))  # the state of the last ``window`` words
        self.whole: list[tuple[tuple[int, str | None], ...]] = [()] * len(self.link)
        for (name, words), end in zip(items, ends, strict=True):
            if len(words) < size:
                self.whole[end] += ((len(words), name),)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            up = self.link[state]
            self.whole[state] += self.whole[up]
            if self.length[up] >= size:
                self.at[state] = self.at[up]
        self.items: dict[int, set[str | None]] = {}
        for name, words in items:
            state = 0
            for k, word in enumerate(words.tolist(), 1):
                state = self.next[state][word]
                if k >= size:
                    self.items.setdefault(self.at[state], set()).add(name)

    def scan(self, words: np.ndarray) -> tuple[list[tuple[int, int]], set[str | None]]:
        """Hit stretches (start, end), in order and disjoint, and the items found."""
        spans: list[tuple[int, int]] = []
        found: set[str | None] = set()
        seen: set[int] = set()
        edges = np.flatnonzero(np.diff(self.known[words >> np.uint64(44)], prepend=False, append=False))
        for begin, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if end - begin < self.shortest:
                continue
            state = length = 0
            for k, word in enumerate(words[begin:end].tolist(), begin + 1):
                while state and word not in self.next[state]:
                    state = self.link[state]
                    length = self.length[state]
                if word not in self.next[state]:
                    continue
                state, length = self.next[state][word], length + 1
                hit = length if length >= self.window else 0
                if hit:
                    seen.add(self.at[state])
                for size, name in self.whole[state]:
                    if size <= length:
                        found.add(name)
                        hit = max(hit, size)
                if hit:
                    start = k - hit
                    while spans and spans[-1][1] >= start:
                        start = min(start, spans.pop()[0])
                    spans.append((start, k))
        return spans, found.union(*(self.items[state] for state in seen))


def _blocks(items: DataFrame, window: int, block_words: int) -> Iterator[list[tuple[str | None, np.ndarray]]]:
    """Items in blocks of bounded size; a longer item comes in overlapping pieces."""
    block, size = [], 0
    rows = items.select(F.col("item_id").cast("string").alias("name"), F.col("text").cast("binary").alias("text"))
    for row in rows.where("text is not null").toLocalIterator():
        words, _ = word_hashes([alnum(bytes(row.text))])
        for at in range(0, max(1, len(words) - window + 1), block_words):
            piece = words[at : at + block_words + window - 1]
            if block and size + len(piece) > block_words:
                yield block
                block, size = [], 0
            if len(piece):
                block.append((row.name, piece))
                size += len(piece)
    if block:
        yield block


def mark_items(docs: DataFrame, items: DataFrame, window: int = WINDOW, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Add to each text which stretches of it stand in test items.

    Words are runs of letters, digits and non-ASCII characters, A-Z
    lower-cased.  ``docs`` needs a column ``text``, ``items`` the columns
    ``item_id`` and ``text``.  The result has the rows of ``docs`` with
    ``n_words``, ``hits`` (disjoint word ranges, ends exclusive) and
    ``hit_items`` (sorted ids as text); columns of ``docs`` with these names
    are replaced.  Null and empty texts have no words; items without words are
    passed over, those without id are hit but not listed; without items nothing
    is hit.

    No row is shuffled.  Items beyond ``block_words`` words are taken in
    blocks, each a pass of its own, so memory does not grow with them.
    """
    return _marked(docs, items, window, block_words)


def _marked(
    docs: DataFrame,
    items: DataFrame,
    window: int,
    block_words: int = BLOCK_WORDS,
    finish: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None,
) -> DataFrame:
    """:func:`mark_items`, with ``finish`` applied to the marked rows in the last pass."""
    docs = docs.withColumns({
        "n_words": F.lit(0).cast("long"),
        "hits": F.lit([]).cast("array<struct<start:long,end:long>>"),
        "hit_items": F.lit([]).cast("array<string>"),
    })
    automaton = None
    for block in _blocks(items, window, block_words):
        if automaton:
            docs = stored(_scan(docs, automaton), "decontaminate")
        automaton = ItemAutomaton(block, window)
    return _scan(docs, automaton or ItemAutomaton([], window), finish)


def _scan(
    docs: DataFrame, automaton: ItemAutomaton, finish: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None
) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(automaton)
    schema, names = docs.schema, docs.columns

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = shared.value
        for batch in text_parts(batches):
            cols = dict(zip(batch.schema.names, batch.columns))
            texts = cols["text"].cast(pa.binary()).to_pylist()
            words, starts = word_hashes(map(alnum, texts))
            hits, found = cols["hits"].to_pylist(), cols["hit_items"].to_pylist()
            for k, (a, b) in enumerate(zip(starts.tolist(), starts[1:].tolist())):
                spans, names_found = finder.scan(words[a:b])
                if spans:
                    old = [(x["start"], x["end"]) for x in hits[k]]
                    hits[k] = [{"start": x, "end": y} for x, y in _merged(old + spans)]
                    found[k] = sorted(names_found.union(found[k]) - {None})
            cols["n_words"] = pa.array(np.diff(starts), pa.int64())
            cols["hits"] = pa.array(hits, cols["hits"].type)
            cols["hit_items"] = pa.array(found, cols["hit_items"].type)
            batch = pa.RecordBatch.from_arrays([cols[n] for n in names], names)
            yield finish(batch) if finish else batch

    return docs.mapInArrow(scan, schema)


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def decontaminate(docs: DataFrame, items: DataFrame, max_coverage: float = 0.5, window: int = WINDOW) -> DataFrame:
    """Cut hit stretches out of the texts; drop texts that consist of them.

    A text with more than ``max_coverage`` of its words hit goes as a whole.
    From others each hit stretch is cut, from its first word up to the next
    word kept.  Untouched texts and all other columns stay as they are.
    """
    aside = {c: f"{c} as given" for c in docs.columns if c.lower() in ("n_words", "hits", "hit_items")}

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        hits, words = batch.column("hits").to_pylist(), batch.column("n_words").to_pylist()
        if not any(hits):
            return batch
        covered = [sum(x["end"] - x["start"] for x in h) for h in hits]
        at, texts = batch.schema.get_field_index("text"), batch.column("text").to_pylist()
        texts = [_cut(t, h) if h else t for t, h in zip(texts, hits)]
        batch = batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))
        return batch.filter(pa.array([c <= max_coverage * n for c, n in zip(covered, words)]))

    cleaned = _marked(docs.withColumnsRenamed(aside), items, window, finish=cut).drop("n_words", "hits", "hit_items")
    return cleaned.withColumnsRenamed({new: old for old, new in aside.items()})


def _cut(text: str, hits: list[dict]) -> str:
    data = text.encode()
    starts = [m.start() for m in _WORD.finditer(data)] + [len(data)]
    kept, at = [], 0
    for hit in hits:
        kept.append(data[at : starts[hit["start"]]])
        at = starts[hit["end"]]
    return b"".join([*kept, data[at:]]).decode()
