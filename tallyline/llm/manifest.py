"""A Merkle manifest of a dataset: one root for all rows, a proof for each, and the root that each changed row leads to.

Rows are the leaves of one binary tree per language, and the roots of these are the leaves of a tree above them.  Trees
are cut into aligned blocks of leaves, whose roots form the next tier of blocks, so that each task holds one block.
Blocks are persistent: a changed leaf makes a new version that shares every node off its path and copies the others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
BLOCK_LEVELS = 10
_NODES = "tree string, place long, size long, digest string"
_PATHS = "tree string, place long, top string, path array<struct<left: string, right: string>>"
_PATH = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def digest(*parts: str) -> str:
    """SHA-256 of joined digests, all as lower-case hex text."""
    return hashlib.sha256("".join(parts).encode()).hexdigest()


class Node(NamedTuple):
    digest: str
    left: Node | None = None
    right: Node | None = None

    @staticmethod
    def above(left: Node, right: Node | None) -> Node:
        return Node(digest(left.digest, right.digest if right else ""), left, right)

    def path(self, levels: int, place: int) -> list[tuple[str, str]]:
        """Digests to the left and right of a leaf's ancestors, from the leaf up; empty where there is no neighbour."""
        node, path = self, []
        for level in reversed(range(levels)):
            if place >> level & 1:
                path.append((node.left.digest, ""))
                node = node.right
            else:
                path.append(("", node.right.digest if node.right else ""))
                node = node.left
        return path[::-1]

    def with_leaf(self, levels: int, place: int, leaf: Node) -> Node:
        """A version of the tree with another leaf; all nodes but the leaf's ancestors are shared."""
        if not levels:
            return leaf
        if place >> (levels - 1) & 1:
            return Node.above(self.left, self.right.with_leaf(levels - 1, place, leaf))
        return Node.above(self.left.with_leaf(levels - 1, place, leaf), self.right)


def levels_of_block(tree_size: int, block_levels: int) -> int:
    """A tree that fits in one block ends at its root; blocks of larger trees all have the same height."""
    return min(block_levels, (tree_size - 1).bit_length())


def grow(digests: Iterable[str], levels: int) -> Node:
    """The tree over one block of leaves."""
    nodes = [Node(d) for d in digests]
    for _ in range(levels):
        nodes = [Node.above(nodes[i], nodes[i + 1] if i + 1 < len(nodes) else None) for i in range(0, len(nodes), 2)]
    return nodes[0]


def climb(leaf: str, path: Iterable[tuple[str, str]]) -> str:
    """The root that a leaf leads to along its path."""
    for left, right in path:
        leaf = digest(left, leaf, right)
    return leaf


def _block(levels: int) -> Column:
    return F.shiftright("place", levels)


def block_roots(nodes: DataFrame, levels: int) -> DataFrame:
    """The next tier: one node for each block of ``nodes`` (tree, place, size, digest)."""

    def root(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        first, size = table.column("place")[0].as_py(), table.column("size")[0].as_py()
        top = grow(table.column("digest").to_pylist(), levels_of_block(size, levels)).digest
        row = {"tree": table.column("tree")[0].as_py(), "place": first >> levels, "size": -(-size >> levels), "digest": top}
        return pa.Table.from_pylist([row], pa.schema([("tree", pa.string()), ("place", pa.int64()), ("size", pa.int64()), ("digest", pa.string())]))

    return nodes.select("tree", "place", "size", "digest").groupBy("tree", _block(levels).alias("block")).applyInArrow(root, _NODES)


def node_paths(nodes: DataFrame, largest: int, levels: int) -> DataFrame:
    """(tree, place, top, path) of every node: the root of its tree and the digests beside its way there.

    ``largest`` is the size of the largest tree.
    """

    def paths(own: pa.Table, above: pa.Table | None = None) -> pa.Table:
        own = own.sort_by("place")
        height = levels_of_block(own.column("size")[0].as_py(), levels)
        root = grow(own.column("digest").to_pylist(), height)
        top, rest = (above.column("top")[0].as_py(), _as_path(above.column("path")[0])) if above else (root.digest, [])
        places = own.column("place").to_pylist()
        found = [[{"left": a, "right": b} for a, b in root.path(height, place & ((1 << levels) - 1)) + rest] for place in places]
        return pa.Table.from_arrays([own.column("tree"), own.column("place"), pa.array([top] * len(places)), pa.array(found, _PATH)], ["tree", "place", "top", "path"])

    own = nodes.select("tree", "place", "size", "digest").groupBy("tree", _block(levels).alias("block"))
    if largest <= 1 << levels:
        return own.applyInArrow(lambda table: paths(table), _PATHS)
    above = node_paths(block_roots(nodes, levels), -(-largest >> levels), levels)
    return own.cogroup(above.groupBy("tree", F.col("place").alias("block"))).applyInArrow(paths, _PATHS)


def _as_path(value: pa.Scalar) -> list[tuple[str, str]]:
    return [(step["left"], step["right"]) for step in value.as_py()]


def numbered(rows: DataFrame, order: list[str]) -> tuple[DataFrame, int]:
    """Add each row's ``place`` in its ``tree`` and the tree's ``size``; also the size of the largest tree.

    Rows are dealt out by ranges of (tree, order), so that a large tree is spread over many tasks; only row counts of
    these ranges are added up.
    """
    # The last key lets a range end between rows that are alike.
    keyed = rows.withColumn("_row", F.monotonically_increasing_id())
    by = ["tree", *order, "_row"]
    placed = keyed.repartitionByRange(*by).sortWithinPartitions(*by).drop("_row").checkpoint().withColumn("_at", F.monotonically_increasing_id())
    part = F.shiftright("_at", 33)
    spans = placed.groupBy("tree", part.alias("_part")).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    before = Window.partitionBy("tree").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(
        "tree", "_part", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_n").over(Window.partitionBy("tree")).alias("size")
    ).checkpoint()
    largest = spans.agg(F.max("size")).first()[0] or 0
    found = placed.withColumn("_part", part).join(spans, ["tree", "_part"]).withColumn("place", F.col("_at") + F.col("_shift"))
    return found.drop("_part", "_at", "_shift"), largest


def leaf_digest(values: Mapping[str, Column]) -> Column:
    """SHA-256 of a row: each value as text after its length in bytes and a colon, or "-" for null."""
    texts = [value.cast("string") for value in values.values()]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-")) for text in texts]), 256)


def audit(docs: DataFrame, found: Mapping[str, str] | None = None, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified) of every row.

    ``leaf`` is the digest of the row's five fields, ``subroot`` that of its language's tree, in which leaves ascend by
    doc_id, and ``root`` that of all languages in order, null first.  Two nodes make one above them; a last one without a
    partner makes one alone.  ``proof_sha256`` is the digest of all digests beside the leaf's way to the root.

    ``found`` names, for some fields, the column that holds the value found now instead of the recorded one.
    ``folded_root`` is the root with that row's found values and all other rows as recorded, and ``verified`` tells
    whether it equals ``root``.

    Null fields are part of the digest.  Rows without a doc_id come first in their language; rows that share one follow
    each other by digest.  No rows give no result.  Other columns are ignored.
    """
    now = {field: F.col((found or {}).get(field, field)) for field in FIELDS}
    # "=" keeps a null language apart from an empty one, and first.
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit("")).alias("tree"),
        F.col("doc_id").cast("long").alias("doc_id"),
        leaf_digest({field: F.col(field) for field in FIELDS}).alias("digest"),
        leaf_digest(now).alias("now"),
    )
    leaves, largest = numbered(leaves, ["doc_id", "digest"])
    blocks = block_roots(leaves, block_levels)
    ways = node_paths(blocks, -(-largest >> block_levels), block_levels).checkpoint()
    trees = ways.where("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("top").alias("digest"))
    trees, n_trees = numbered(trees, ["name"])
    roots = node_paths(trees, n_trees, block_levels).select("place", F.col("top").alias("root"), F.col("path").alias("rest"))
    roots = trees.select("place", F.col("name").alias("tree")).join(roots, "place").drop("place")
    ways = ways.join(roots, "tree").select("tree", "place", F.col("top").alias("subroot"), "root", F.concat("path", "rest").alias("path"))

    def prove(own: pa.Table, above: pa.Table) -> pa.Table:
        own = own.sort_by("place")
        height = levels_of_block(own.column("size")[0].as_py(), block_levels)
        leaves = own.column("digest").to_pylist()
        block = grow(leaves, height)
        subroot, root, rest = above.column("subroot")[0].as_py(), above.column("root")[0].as_py(), _as_path(above.column("path")[0])
        beyond = "".join(left + right for left, right in rest)
        proofs, folded = [], []
        for place, (leaf, changed) in enumerate(zip(leaves, own.column("now").to_pylist(), strict=True)):
            proofs.append(digest(*[left + right for left, right in block.path(height, place)], beyond))
            # The version of the block goes on as a version of every tier above it.
            folded.append(root if changed == leaf else climb(block.with_leaf(height, place, Node(changed)).digest, rest))
        n = len(leaves)
        columns = [own.column("doc_id"), own.column("digest"), pa.array([subroot] * n), pa.array([root] * n), pa.array(proofs), pa.array(folded)]
        return pa.Table.from_arrays(columns, ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root"])

    fields = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    own = leaves.groupBy("tree", _block(block_levels).alias("block"))
    proven = own.cogroup(ways.groupBy("tree", F.col("place").alias("block"))).applyInArrow(prove, fields)
    return proven.withColumn("verified", F.col("folded_root") == F.col("root"))
