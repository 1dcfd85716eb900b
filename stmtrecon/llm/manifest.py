"""A Merkle manifest of a dataset, with a proof for every row.

Each row is a leaf.  The leaves of a source form a tree in which up to 16
neighbours have one parent, and the roots of the sources form another such
tree.  To prove rows, each partition of neighbouring leaves works out which
nodes all of its proofs lack together, fetches these once, derives all other
nodes from its own leaves, and expands the proof of each row from both.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stmtrecon.llm.tables import stored
from stmtrecon.llm.text import sorted_groups
from stmtrecon.operators.joins import broadcast_if_small
from stmtrecon.operators.ranks import ranked

FANOUT = 16
#: Neighbouring leaves of one source that are proved together.
PART_LEAVES = FANOUT**3
#: The number of the tree over the sources; those of the sources start at 0.
TOP = -1
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PROVED = {
    "doc_id": pa.int64(),
    "leaf": pa.string(),
    "subroot": pa.string(),
    "root": pa.string(),
    "proof_sha256": pa.string(),
    "folded_root": pa.string(),
    "verified": pa.bool_(),
}


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of the values, each as its length in bytes, a colon and itself; ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(
        F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]).cast("binary"),
        256,
    )


def joined_digest(parts: list[str]) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def missing_nodes(first: int, last: int, size: int) -> list[tuple[int, int, int]]:
    """Nodes that the proofs of the leaves ``first`` to ``last`` lack together.

    ``size`` is the number of leaves in the tree.  Returned are runs of nodes,
    as (level, first node, last node); everything else on the way to the root
    follows from the leaves and from these.
    """
    runs, level = [], 0
    while size > 1:
        begin, end = first // FANOUT * FANOUT, min(last // FANOUT * FANOUT + FANOUT, size) - 1
        runs += [(level, a, b) for a, b in ((begin, first - 1), (last + 1, end)) if a <= b]
        first, last, size, level = first // FANOUT, last // FANOUT, -(-size // FANOUT), level + 1
    return runs


class Proofs:
    """All nodes on the way from some neighbouring leaves to the root."""

    def __init__(self, leaves: list[str], first: int, size: int, fetched: dict[tuple[int, int], str]):
        self.levels: list[dict[int, str]] = []
        nodes = dict(enumerate(leaves, first))
        while True:
            nodes |= {at: digest for (level, at), digest in fetched.items() if level == len(self.levels)}
            self.levels.append(nodes)
            if size == 1:
                break
            runs: dict[int, list[str]] = {}
            for at in sorted(nodes):
                runs.setdefault(at // FANOUT, []).append(nodes[at])
            nodes, size = {at: joined_digest(run) for at, run in runs.items()}, -(-size // FANOUT)

    @property
    def root(self) -> str:
        return self.levels[-1][0]

    def siblings(self, at: int) -> list[tuple[list[str], list[str]]]:
        """Left and right siblings of a leaf and of each node above it, up to the root."""
        path = []
        for nodes in self.levels[:-1]:
            begin = at // FANOUT * FANOUT
            run = range(begin, begin + FANOUT)
            path.append(([nodes[k] for k in run if k < at], [nodes[k] for k in run if k > at and k in nodes]))
            at //= FANOUT
        return path


def fold(leaf: str, path: list[tuple[list[str], list[str]]]) -> str:
    """The root that a leaf leads to, given its siblings."""
    for left, right in path:
        leaf = joined_digest([*left, leaf, *right])
    return leaf


def _tree_nodes(leaves: DataFrame) -> DataFrame:
    """Every node (``tree``, ``level``, ``at``, ``digest``) above and including the leaves.

    ``leaves`` has ``tree``, ``at``, ``digest`` and ``size``, the number of leaves
    in the tree.  Each level is a sixteenth of the one before.
    """
    row = leaves.select("tree", F.lit(0).alias("level"), "at", "digest", "size")
    levels, level = [row], 0
    most = row.agg(F.max("size")).first()[0] or 0
    while most > 1:
        run = F.array_sort(F.collect_list(F.struct("at", "digest")))
        row = (
            levels[-1].where("size > 1")
            .groupBy("tree", F.floor(F.col("at") / FANOUT).alias("parent"))
            .agg(F.array_join(run["digest"], "").alias("digests"), F.first("size").alias("size"))
            .select(
                "tree",
                F.lit(level := level + 1).alias("level"),
                F.col("parent").alias("at"),
                F.sha2(F.col("digests").cast("binary"), 256).alias("digest"),
                F.ceil(F.col("size") / FANOUT).alias("size"),
            )
        )
        levels.append(stored(row, "tree-level"))
        most = -(-most // FANOUT)
    nodes = levels[0]
    for row in levels[1:]:
        nodes = nodes.unionByName(row)
    return nodes


def _prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Check the rows of each partition of leaves against the nodes fetched for it."""
    for group in sorted_groups(batches, ["tree", "part"]):
        rows = group.to_pylist()
        own = sorted((r for r in rows if r["level"] is None), key=lambda r: r["at"])
        fetched = {(r["of"], r["level"], r["at"]): r["digest"] for r in rows if r["level"] is not None}
        tree, size, trees = (own[0][name] for name in ("tree", "size", "trees"))
        source = Proofs([r["digest"] for r in own], own[0]["at"], size, {k[1:]: d for k, d in fetched.items() if k[0] == tree})
        top = Proofs([source.root], tree, trees, {k[1:]: d for k, d in fetched.items() if k[0] == TOP})
        above, out = top.siblings(tree), []
        for r in own:
            path = source.siblings(r["at"]) + above
            proof = joined_digest([digest for left, right in path for digest in left + right])
            folded = fold(r["offered"] or r["digest"], path)
            out.append((r["doc_id"], r["digest"], source.root, top.root, proof, folded, folded == top.root))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], list(PROVED)).cast(pa.schema(PROVED))


def prove_rows(docs: DataFrame, offered: dict[str, Column] | None = None) -> DataFrame:
    """Put ``docs`` into a manifest and check each row against its root.

    A leaf is the digest of ``doc_id``, ``source``, ``lang``, ``n_chars`` and
    ``text``; other columns do not count.  ``offered`` replaces some of these
    for the check, as a copy of the data may hold them; the manifest is always
    that of ``docs``.  Returns for each row ``doc_id``, ``leaf``, ``subroot`` (of
    its source), ``root``, ``proof_sha256`` (digest of all siblings from the
    bottom up, left to right), ``folded_root`` (what the offered row and the
    siblings give) and ``verified``.

    Leaves ascend by ``doc_id``, null first, and rows that share one by their
    digest; sources ascend by their UTF-8 bytes, null first.  A source of one
    row has its leaf as root.  An empty table gives no rows.

    Texts are read once, to take their digests.  A large source is spread over
    many partitions, both to number its rows and to prove them.
    """
    offered = offered or {}
    same = F.lit(True)
    for name, value in offered.items():
        same &= value.eqNullSafe(F.col(name))
    digest = leaf_digest(*[F.col(name) for name in FIELDS])
    changed = leaf_digest(*[offered.get(name, F.col(name)) for name in FIELDS])
    leaves = stored(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            "source",
            digest.alias("digest"),
            F.when(~same, changed).alias("offered"),
            F.monotonically_increasing_id().alias("row"),  # spreads many copies of one row
        ),
        "leaves",
    )
    leaves = ranked(leaves, ["source", "doc_id", "digest", "row"], "place")
    sources = leaves.groupBy("source").agg(F.min("place").alias("first"), F.count("*").alias("size"))
    sources = stored(ranked(stored(sources, "sources"), ["source"], "tree"), "source-trees")
    trees = sources.count()
    leaves = stored(
        leaves.join(broadcast_if_small(sources), leaves["source"].eqNullSafe(sources["source"]))
        .withColumns({"at": F.col("place") - F.col("first"), "trees": F.lit(trees).cast("long")})
        .select("tree", "at", "size", "trees", "doc_id", "digest", "offered"),
        "placed-leaves",
    )
    nodes = _tree_nodes(leaves)
    roots = nodes.where("size = 1").select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("at"), "digest", F.lit(trees).cast("long").alias("size"))
    nodes = nodes.unionByName(_tree_nodes(stored(roots, "source-roots")))

    part = F.floor(F.col("at") / PART_LEAVES).alias("part")
    parts = leaves.groupBy("tree", part).agg(F.min("at").alias("first"), F.max("at").alias("last"), F.first("size").alias("size"))

    def list_missing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [
                (r["tree"], r["part"], of, level, at)
                for r in batch.to_pylist()
                for of, runs in (
                    (r["tree"], missing_nodes(r["first"], r["last"], r["size"])),
                    (TOP, missing_nodes(r["tree"], r["tree"], trees)),
                )
                for level, a, b in runs
                for at in range(a, b + 1)
            ]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], ["tree", "part", "of", "level", "at"])

    wanted = parts.mapInArrow(list_missing, "tree long, part long, of long, level long, at long")
    # Partitions end where nodes of this level do, so that they lack none below.
    whole = round(math.log(PART_LEAVES, FANOUT))
    kept = nodes.where((F.col("level") >= whole) | (F.col("tree") == TOP))
    kept = kept.select(F.col("tree").alias("of"), F.col("level").cast("long").alias("level"), "at", "digest")
    fetched = wanted.join(kept, ["of", "level", "at"])
    both = leaves.withColumn("part", part).unionByName(fetched, allowMissingColumns=True)
    key = ["tree", "part"]
    schema = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    return both.repartition(*key).sortWithinPartitions(*key).mapInArrow(_prove, schema)
