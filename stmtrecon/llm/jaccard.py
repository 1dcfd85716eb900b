"""Link texts whose sets of word shingles overlap, and group what is linked.

Similar sets must share some of their rarest shingles.  Small sets enumerate
all pairs of these (few, and selective); large sets are put on the lists of
single ones, where pairs would be too many.  The boundary between the two comes
from their estimated costs.  All lists of similar sizes with the same smallest
member make one group, and within a group the overlaps of all its sets are counted at once from
an inverted list of their shingles; no pairs of rows are made.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stmtrecon.llm.components import components
from stmtrecon.llm.tables import NO_ID, doc_id, placed, stored
from stmtrecon.llm.text import folded, mix, sorted_groups, text_parts, window_hashes, word_hashes

SHINGLE = 5
#: Least similarity, as a fraction.
SHARE, OF = 75, 100
#: Cells of the table of frequencies that every worker has (a byte each).  It only
#: sets the order in which shingles are tried, never which links are found.
CELLS = 1 << 24
#: One of so many places of a shingle is counted over the whole corpus.
SAMPLED = 16
#: Sets and shingles of a block; a task compares two blocks.
BLOCK_SETS, BLOCK_SHINGLES = 1_500, 1_000_000
_COUNTED = 4_000_000
_SLICE = 1 << 16
#: Width of a size level as a logarithm; linked sets differ less, by 4 / 3 at most.
LEVEL = math.log(1.34)


def shingle_sets(texts: list[bytes | None]) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text, longest shingles first.

    Short ones consist of common words and stand in many unrelated texts.
    """
    sizes = [np.zeros(1, np.int64)]
    words, starts = word_hashes(map(folded, texts), sizes)
    shingles, out = window_hashes(words, SHINGLE), []
    if len(shingles):
        ends = np.cumsum(np.concatenate(sizes))
        short = 63 - np.minimum(ends[SHINGLE:] - ends[:-SHINGLE], 63).astype(np.uint64)
        shingles = shingles >> np.uint64(6) | short << np.uint64(58)
    for a, b in zip(starts.tolist(), starts[1:].tolist()):
        if b - a >= SHINGLE:
            out.append(np.unique(shingles[a : b - SHINGLE + 1]))
        else:
            out.append(window_hashes(words[a:b], b - a) if b > a else words[:0])
    return out


def _batch(names: list[str], columns: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, pa.int64()) for c in columns], names)


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each text (size and hash of its set) and for some places of shingles.

    ``seen`` counts a shingle that repeats nearby.  One that is spread thinly does
    not, so a fixed share of all places is listed too, as ``sampled``.
    """
    names = ["doc", "version", "n_shingles", "set_id", "shingle", "seen", "sampled"]
    held, size = np.empty(_COUNTED, np.uint64), 0

    def repeated(shingles: np.ndarray) -> pa.RecordBatch:
        shingles.sort()
        shingles, n = np.unique(shingles[1:][shingles[1:] == shingles[:-1]], return_counts=True)
        empty = pa.nulls(len(n), pa.int64())
        return _batch(names, [empty, empty, empty, empty, shingles.view(np.int64), n + 1, empty])

    for batch in text_parts(batches):
        sets = shingle_sets(batch.column("text").to_pylist())
        ids = np.array([mix(s).sum() if len(s) else 0 for s in sets], np.uint64).view(np.int64)
        counts, empty = np.array([len(s) for s in sets]), pa.nulls(len(sets), pa.int64())
        yield _batch(names, [batch.column("doc"), batch.column("version"), counts, ids, empty, empty, empty])
        picked = np.concatenate([s[mix(s + np.uint64(i % 2**64)) % np.uint64(SAMPLED) == 0] for s, i in zip(sets, ids.tolist())])
        empty = pa.nulls(len(picked), pa.int64())
        yield _batch(names, [empty, empty, empty, empty, picked.view(np.int64), empty, np.ones(len(picked), np.int64)])
        for shingles in sets:
            while len(shingles):
                part, shingles = shingles[: _COUNTED - size], shingles[_COUNTED - size :]
                held[size : size + len(part)] = part
                size += len(part)
                if size == _COUNTED:
                    yield repeated(held)
                    size = 0
    yield repeated(held[:size])


def _need(n: int, share: int = SHARE, of: int = OF) -> int:
    """Shingles that a set of size ``n`` shares with any set it is linked to."""
    return -(-share * n // of)


def _level_slices(cells: DataFrame) -> DataFrame:
    """The table of frequencies in slices, for the driver to put together.

    They are compressed, as most cells of a small corpus are empty and a single
    task may return all slices.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["slice"]):
            levels = np.zeros(_SLICE, np.uint8)
            levels[group["cell"].to_numpy() % _SLICE] = np.minimum(8 * np.log2(group["seen"].to_numpy()), 255)
            packed = pa.array([zlib.compress(levels.tobytes(), 1)])
            yield pa.RecordBatch.from_arrays([group["slice"][:1].combine_chunks(), packed], ["slice", "levels"])

    slices = cells.withColumn("slice", F.floor(F.col("cell") / _SLICE)).repartition("slice").sortWithinPartitions("slice")
    return slices.mapInArrow(pack, "slice long, levels binary")


def _frequencies(profiles: DataFrame) -> tuple[np.ndarray, float]:
    """How frequent the shingles of each cell are, and the usual count of repeated ones.

    A cell has the logarithm of the count of its most frequent shingle, so rare
    ones that share it are tried late, but frequent ones never early.
    """
    estimate = F.when(F.sum("sampled") > 1, F.sum("sampled") * SAMPLED)
    repeated = (
        profiles.where("shingle is not null")
        .groupBy("shingle")
        .agg(F.greatest(F.sum("seen"), estimate).alias("seen"))
        .where("seen is not null")
    )
    cell = F.col("shingle").bitwiseAND(CELLS - 1)
    cells = stored(repeated.groupBy(cell.alias("cell")).agg(F.max("seen").alias("seen")), "shingle-cells")
    usual = cells.agg(F.percentile_approx("seen", 0.5)).first()[0]

    table = np.zeros(CELLS, np.uint8)
    for row in _level_slices(cells).toLocalIterator():
        table[row.slice * _SLICE : (row.slice + 1) * _SLICE] = np.frombuffer(zlib.decompress(row.levels), np.uint8)
    return table, float(usual or 1)


class _Signatures:
    """What similar sets have in common, rarest shingles first."""

    def __init__(self, levels: np.ndarray, boundary: int):
        self.levels, self.boundary = levels, boundary

    def rarest(self, shingles: np.ndarray, n: int) -> np.ndarray:
        seen = self.levels[shingles & np.uint64(CELLS - 1)]
        return shingles[np.argsort(seen, kind="stable")[:n]]

    def of(self, shingles: np.ndarray) -> np.ndarray:
        n = len(shingles)
        spare, out = n - _need(n), []
        if n > self.boundary:
            out.append(mix(self.rarest(shingles, spare + 1)))
        # Sets just above the boundary may be linked to sets below it.
        if _need(n) <= self.boundary:
            first = self.rarest(shingles, spare + 2)
            pairs = np.array(list(combinations(range(len(first)), 2)), int).reshape(-1, 2)
            out.append(mix(first[pairs[:, 0]] * np.uint64(3) + first[pairs[:, 1]] + np.uint64(1)))
        return np.concatenate(out)


def _boundary(partners: float) -> int:
    """Largest size at which pairs of shingles cost less than the lists of single ones.

    A pair costs one row; a single shingle one row and its ``partners``, the
    other sets on its list, which are mostly not similar.
    """
    sizes = range(1, 200)
    light = [n for n in sizes if math.comb(n - _need(n) + 2, 2) <= (n - _need(n) + 1) * (1 + partners)]
    return max(light, default=0)


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each group of sets, every set's links and the smallest set it is connected to."""
    for group in sorted_groups(batches, ["pivot", "left", "right"]):
        ids, first = np.unique(group["set_id"].to_numpy(), return_index=True)
        if len(ids) < 2:
            continue
        group = group.take(pa.array(first))
        pivot, left, right = (group[c][0].as_py() for c in ("pivot", "left", "right"))
        sets = [s for part in text_parts(group.select(["text"]).to_batches()) for s in shingle_sets(part.column(0).to_pylist())]
        sizes, block = np.array([len(s) for s in sets]), group["block"].to_numpy()
        linked = 100 * (both := _overlaps(sets)) >= 75 * (sizes[:, None] + sizes - both)
        np.fill_diagonal(linked, False)
        if left != right:
            linked &= block[:, None] != block
        root, last = np.arange(len(ids)), None
        while last is None or (root != last).any():
            last = root
            root = np.minimum(root, np.where(linked, root, len(ids)).min(axis=1))
        # A pair that also meets in the group of a smaller pivot is counted there.
        others = group["pivots"].combine_chunks()
        rows = np.repeat(np.arange(len(ids)), others.value_lengths().to_numpy())
        values = others.flatten().to_numpy()
        rows, values = rows[values < pivot], values[values < pivot]
        if len(rows):
            smaller = np.zeros((len(ids), len(np.unique(values))), np.float32)
            smaller[rows, np.unique(values, return_inverse=True)[1]] = 1
            linked &= smaller @ smaller.T == 0
        yield _batch(["set_id", "links", "root"], [ids, linked @ group["copies"].to_numpy(), ids[root]])


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, number, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, number = owner[n[number] > 1], number[n[number] > 1]
    order = np.argsort(number, kind="stable")
    owner, number = owner[order], np.unique(number[order], return_inverse=True)[1]
    columns = int(number[-1]) + 1 if len(number) else 0
    out, width = np.zeros((len(sets), len(sets)), np.float32), max(1, min(columns, 4_000_000 // len(sets)))
    for start in range(0, columns, width):
        a, b = np.searchsorted(number, [start, start + width])
        part = np.zeros((len(sets), width), np.float32)
        part[owner[a:b], number[a:b] - start] = 1
        out += part @ part.T
    return out.astype(np.int64)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The class of near copies that each text belongs to.

    A text's set holds its distinct shingles of five words (anything but ASCII
    white space, A-Z lower-cased), or all its words as one if it has fewer.
    Texts are linked when 100 * shared >= 75 * distinct shingles of both.
    Returns for each row ``doc_id``, ``n_shingles``, ``component_id`` (smallest
    ``doc_id`` reachable by links) and ``n_links``.  Texts that are null or
    without words are linked with nothing.  Rows with a null id take part, but
    their id names no class unless nothing else is linked.

    Every link between different sets is found and counted.  Equal sets are
    told by a 64-bit hash and compared once.  A group of different but similar
    texts costs work in proportion to its square, spread over blocks.
    """
    return _classified(docs).select(
        doc_id(),
        "n_shingles",
        F.coalesce("smallest.doc", doc_id()).alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def _classified(docs: DataFrame) -> DataFrame:
    """``doc`` and ``version`` of each row, with those of the ``smallest`` text of its class."""
    texts = placed(docs, F.col("text").cast("binary").alias("text"))
    long = lambda *names: ", ".join(f"{name} long" for name in names)
    profiles = stored(
        texts.mapInArrow(_profiles, long("doc", "version", "n_shingles", "set_id", "shingle", "seen", "sampled")), "shingle-sets"
    )
    rows = profiles.where("n_shingles is not null").drop("shingle", "seen", "sampled")
    sets = rows.where("n_shingles > 0").groupBy("set_id").agg(
        F.min(F.struct("doc", "version")).alias("first"),
        F.min(F.when(F.col("doc") != NO_ID, F.struct("doc", "version"))).alias("smallest"),
        F.count("*").alias("copies"),
        F.first("n_shingles").alias("n_shingles"),
    )

    members = _groups(texts, profiles)
    found = stored(_placed_groups(members, sets, texts).mapInArrow(_links, long("set_id", "links", "root")), "links")

    roots = components(found.select(F.col("set_id").alias("a"), F.col("root").alias("b")))
    classes = (
        sets.join(roots, F.col("set_id") == F.col("node"), "left")
        .join(found.groupBy("set_id").agg(F.sum("links").alias("links")), "set_id", "left")
        .select("set_id", "smallest", F.coalesce("root", "set_id").alias("root"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    classes = stored(classes, "set-classes")
    smallest = classes.groupBy("root").agg(F.min("smallest").alias("smallest"))
    classes = stored(classes.drop("smallest").join(smallest, "root").select("set_id", "smallest", "n_links"), "classes")
    key = F.when(F.col("n_shingles") > 0, F.col("set_id"))
    return rows.withColumn("set_id", key).join(classes, "set_id", "left")


def _groups(texts: DataFrame, profiles: DataFrame) -> DataFrame:
    """The sets (``set_id``) of each group (``pivot``) whose members may be linked."""
    frequencies, usual = _frequencies(profiles)
    shared = texts.sparkSession.sparkContext.broadcast(_Signatures(frequencies, _boundary(usual - 1)))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()  # copies in one task need no second signature
        for batch in text_parts(batches):
            keys, ids, levels = ([np.empty(0, np.uint64)] for _ in range(3))
            for shingles in shingle_sets(batch.column("text").to_pylist()):
                set_id = int(mix(shingles).sum()) if len(shingles) else 0
                if len(shingles) and set_id not in done:
                    done.add(set_id)
                    keys.append(shared.value.of(shingles))
                    ids.append(np.full(len(keys[-1]), set_id, np.uint64))
                    levels.append(np.full(len(keys[-1]), int(np.log(len(shingles)) / LEVEL), np.uint64))
            yield _batch(["key", "set_id", "level"], [np.concatenate(c).view(np.int64) for c in (keys, ids, levels)])

    signatures = texts.select("text").mapInArrow(sign, "key long, set_id long, level long")
    several = stored(signatures.groupBy("key").count().where("count > 1").select("key"), "shared-keys")
    lists = stored(signatures.join(several, "key", "left_semi"), "shingle-lists")
    # Linked sets are at most one level apart, so each list is read level by
    # level, together with the next one.
    lists = lists.select("key", "set_id", F.col("level").alias("own"), F.explode(F.array("level", F.col("level") - 1)).alias("level"))
    pivots = (
        lists.groupBy("key", "level")
        .agg(F.min("set_id").alias("first"), F.max("set_id").alias("last"), F.min("own").alias("least"))
        .where("first <> last and least = level")
        .select("key", "level", F.xxhash64("first", "level").alias("pivot"))
    )
    pivots = stored(pivots, "list-pivots")
    return stored(lists.join(pivots, ["key", "level"]).select("pivot", "set_id").distinct(), "group-members")


def _placed_groups(members: DataFrame, sets: DataFrame, texts: DataFrame) -> DataFrame:
    """The texts of each group, with large groups dealt out as pairs of blocks."""
    rows = members.join(sets, "set_id")
    blocks = rows.groupBy("pivot").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks")
    )
    pivots = members.groupBy("set_id").agg(F.collect_set("pivot").alias("pivots"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    placed_rows = (
        rows.join(blocks, "pivot")
        .join(pivots, "set_id")
        .withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"))
        .select("pivot", "set_id", "copies", "pivots", "block", "first.doc", "first.version", other)
        .withColumns({"left": F.least("block", "other"), "right": F.greatest("block", "other")})
        .drop("other")
    )
    group = ["pivot", "left", "right"]
    return texts.join(placed_rows, ["doc", "version"]).drop("doc", "version").repartition(*group).sortWithinPartitions(*group)


def one_of_each(docs: DataFrame) -> DataFrame:
    """One row for each class of near copies: that of the smallest ``doc_id``.

    Texts without words are no copies and stay, as do rows with a null id.  Of
    unlike texts with one id each is judged for itself; of several rows with the
    same id and text one stays.  All columns are kept as they are.
    """
    found = _classified(docs).where("n_shingles > 0").where(F.col("doc") != NO_ID)
    texts = found.groupBy("doc", "version").agg(F.first("smallest").alias("smallest"), F.count("*").alias("rows"))
    copy = F.col("smallest") != F.struct("doc", "version")
    texts = stored(texts.select("doc", "version", copy.alias("copy"), "rows").where("copy or rows > 1"), "near-copies")
    same = (docs["doc_id"].cast("long") == texts["doc"]) & (F.xxhash64(docs["text"]) == texts["version"])
    repeated = docs.join(texts.where("not copy"), same, "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(texts, same, "left_anti").unionByName(repeated)
