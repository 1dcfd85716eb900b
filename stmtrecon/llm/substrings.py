"""Remove long word sequences that an earlier document already has.

Every ``WINDOW`` consecutive words are an edge of a De Bruijn graph, and each
document is a walk in it.  Neighbouring edges whose smallest inner word group
(their anchor) is the same form a path without branches; a path, not each of
its edges, is what gets shuffled.  Paths whose anchor occurs once are unique
and leave early.  Equal paths compact into one.  Only where different paths
have the same anchor, which is where the graph branches, are they opened into
edges and those compared.  Source coordinates (document, word) say which
occurrence comes first.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stmtrecon.llm.tables import doc_id, placed, stored
from stmtrecon.llm.text import mix, plain, text_parts, window_hashes, window_starts, word_hashes

WINDOW = 20
#: Words of an anchor.  Longer ones are rarer by chance, shorter ones make longer paths.
ANCHOR = 6
_PLACE = ["doc", "version", "start"]


def _anchored(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Paths of each text: place, number of edges, anchor and hash of all words."""
    for batch in text_parts(batches):
        words, starts = word_hashes(map(plain, batch.column("text").to_pylist()))
        at, owner = window_starts(starts, window)
        if not len(at):
            continue
        edges = window_hashes(words, window)[at]
        # The place of each edge's smallest word group, the leftmost of equal ones.
        groups, want = window_hashes(words, ANCHOR), window - ANCHOR + 1
        low, width = np.arange(len(groups)), 1
        while width < want:
            step = min(width, want - width)
            left, right = low[:-step], low[step:]
            low, width = np.where(groups[left] <= groups[right], left, right), width + step
        low = low[at]
        anchor = groups[low]
        new = np.ones(len(at), bool)
        new[1:] = low[1:] != low[:-1]
        first = np.flatnonzero(new)
        size = np.diff(first, append=len(at))
        # All edges of a path hold its anchor, so the first and last show all its words.
        whole = mix(mix(edges[first]) + edges[first + size - 1] + size.astype(np.uint64))
        source = pa.array(owner[first])
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc").take(source),
                batch.column("version").take(source),
                pa.array(at[first] - starts[owner[first]], pa.int32()),
                pa.array(size, pa.int32()),
                pa.array(anchor[first].view(np.int64)),
                pa.array(whole.view(np.int64)),
            ],
            [*_PLACE, "size", "anchor", "path"],
        )


def _opened(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Each edge of the listed paths with its place."""
    for batch in text_parts(batches):
        words, starts = word_hashes(map(plain, batch.column("text").to_pylist()))
        edges = window_hashes(words, window)
        lists = batch.column("paths")
        rows = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy())
        begin, size, anchor = (c.to_numpy() for c in lists.flatten().flatten())
        edge_row = np.repeat(rows, size)
        start = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size - begin, size)
        source = pa.array(edge_row)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc").take(source),
                batch.column("version").take(source),
                pa.array(start, pa.int32()),
                pa.array(np.repeat(anchor, size)),
                pa.array(edges[starts[edge_row] + start].view(np.int64)),
            ],
            [*_PLACE, "anchor", "edge"],
        )


def _first_places(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.min(F.struct(*_PLACE)).alias("first"), F.count("*").alias("n"))


def _later(rows: DataFrame, firsts: DataFrame, *keys: str) -> DataFrame:
    """The occurrences that are not the first of their key."""
    return rows.join(firsts, [*keys]).where(F.struct(*_PLACE) > F.col("first"))


def repeated_spans(texts: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per text (``doc``, ``version``), the runs of edges that start earlier elsewhere."""
    place = "doc long, version long, start int"
    paths = texts.mapInArrow(lambda b: _anchored(b, window), f"{place}, size int, anchor long, path long")
    # Stored, so that the join can split the paths of a busy anchor.
    shared = stored(paths.groupBy("anchor").count().where("count > 1").select("anchor"), "shared-anchors")
    paths = stored(paths.join(shared, "anchor", "left_semi"), "paths")
    compact = stored(
        paths.groupBy("anchor", "path", "size").agg(F.min(F.struct(*_PLACE)).alias("first")), "compact-paths"
    )
    copies = _later(paths, compact.select("anchor", "path", "first"), "anchor", "path")

    # Equal edges have the same anchor, so both hashes together tell edges apart.
    forks = compact.groupBy("anchor").count().where("count > 1").select("anchor")
    listed = (
        compact.join(forks, "anchor", "left_semi")
        .groupBy("first.doc", "first.version")
        .agg(F.collect_list(F.struct("first.start", "size", "anchor")).alias("paths"))
    )
    edges = stored(
        texts.join(listed, ["doc", "version"]).mapInArrow(lambda b: _opened(b, window), f"{place}, anchor long, edge long"), "edges"
    )
    firsts = stored(_first_places(edges, "anchor", "edge").where("n > 1").select("anchor", "edge", "first"), "first-edges")
    return (
        copies.select(*_PLACE, "size")
        .unionByName(_later(edges, firsts, "anchor", "edge").select(*_PLACE, F.lit(1).alias("size")))
        .groupBy("doc", "version")
        .agg(F.collect_list(F.struct("start", "size")).alias("spans"))
    )


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every word within ``window`` words that also start earlier.

    Earlier means in a document of smaller ``doc_id`` or further ahead in the
    same one; all sequences are judged on the texts as given.  Words are runs
    of anything but ASCII white space.  Returns ``doc_id``, ``n_words``,
    ``n_removed`` and ``kept``, the other words joined by single spaces, for
    each row of ``docs`` (columns ``doc_id``, an integer, and ``text``; others
    are ignored).

    Null and empty texts have no words.  Null ids come before all others.
    Rows equal in id and text count as one document; of different texts with
    one id the order is fixed but arbitrary.
    """
    texts = placed(docs, F.col("text").cast("binary").alias("text"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_parts(batches):
            counts, removed, kept = [], [], []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                words = plain(text).split()
                counts.append(len(words))
                if spans:
                    edge = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edge, [s["start"] for s in spans], 1)
                    np.add.at(edge, [s["start"] + s["size"] + window - 1 for s in spans], -1)
                    stay = np.cumsum(edge[:-1]) == 0
                    words = list(compress(words, stay))
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words))
            doc = batch.column("doc")
            yield pa.RecordBatch.from_arrays(
                [doc, pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary())],
                ["doc", "n_words", "n_removed", "kept"],
            )

    joined = texts.join(repeated_spans(texts, window), ["doc", "version"], "left")
    out = joined.mapInArrow(keep, "doc long, n_words long, n_removed long, kept binary")
    return out.select(doc_id(), "n_words", "n_removed", F.col("kept").cast("string").alias("kept"))
