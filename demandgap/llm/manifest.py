"""A manifest that proves which rows a dataset holds: a Merkle tree for each source, and one over them.

A row's leaf is the digest of its values. In a source's tree, every ``FANOUT`` consecutive nodes have
one parent, the digest of theirs, up to a single subroot; the subroots have a root in the same way.
A row's path lists its siblings at each level, so anyone who holds the root can check one row
without the others.

Nodes find their siblings with lag and lead columns at fixed offsets. A node stands in the row of its
first leaf, so at the second level the siblings are 16 rows apart, and so on. A slot number and the
length of the run mask what lies outside the node's own run. One shuffle deals the rows in chunks that
each hold whole subtrees of ``LEVELS`` levels, so a source of any size is spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandgap.llm.tables import read_table
from demandgap.session import keep

FANOUT = 16
#: Levels of a tree that one shuffle serves.
LEVELS = 2
CHUNK = FANOUT**LEVELS
#: The columns a leaf covers, in order.
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
NO_PATH = "array<struct<before:string,after:string>>"


def digest_of(values: Sequence[Column]) -> Column:
    """Digest of a row's values, each with its length in bytes, so that no two rows read alike."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to."""
    return F.aggregate(path, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def proof_digest(path: Column) -> Column:
    """One digest for all siblings of a path, from the leaf's level up, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``i``, a row's number from 0 within its ``tree`` by ``order``, and ``n``, the tree's rows.

    Rows are sorted in ranges and stored. Only the number of rows that each range has of each tree
    is then added up, so no tree is gathered in one task.
    """
    by = ["tree", *order]
    ranged = rows.repartitionByRange(*by).sortWithinPartitions(*by)
    placed = keep(ranged.select("*", F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("place")), "tree-leaves")
    counts = placed.groupBy("tree", "range").agg(F.count("*").alias("here"), F.min("place").alias("first"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("here").over(tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select("tree", "range", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"), F.sum("here").over(tree).alias("n"))
    return placed.join(keep(starts, "tree-ranges"), ["tree", "range"]).withColumn("i", F.col("place") + F.col("shift")).drop("range", "place", "shift")


def _climb(nodes: DataFrame) -> DataFrame:
    """Add ``chunk``, the ``path`` inside it, and ``top``: the chunk's own node, in its first row."""
    rows = nodes.withColumn("chunk", F.expr(f"i div {CHUNK}")).withColumn("node_0", F.col("node"))
    in_chunk = Window.partitionBy("tree", "chunk").orderBy("i")
    so_far = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    path = []
    for level in range(LEVELS):
        step, node = FANOUT**level, F.col(f"node_{level}")
        size = F.expr(f"(n + {step - 1}) div {step}")
        slot = F.expr(f"i div {step} % {FANOUT}")
        run = F.least(F.lit(FANOUT), size - F.expr(f"i div {step}") + slot)
        before = [F.when(slot >= j, F.lag(node, j * step).over(in_chunk)) for j in range(FANOUT - 1, 0, -1)]
        after = [F.when(slot + j < run, F.lead(node, j * step).over(in_chunk)) for j in range(1, FANOUT)]
        siblings = F.struct(F.concat_ws("", *before).alias("before"), F.concat_ws("", *after).alias("after"))
        rows = rows.withColumn(f"siblings_{level}", F.when((size > 1) & (F.col("i") % step == 0), siblings))
        parent = F.when(size > 1, F.sha2(F.concat(node, F.col(f"siblings_{level}.after")), 256)).otherwise(node)
        rows = rows.withColumn(f"node_{level + 1}", F.when(F.col("i") % (step * FANOUT) == 0, parent))
        # All leaves below a node take its siblings from its row, the last one that has any.
        path.append(F.last(f"siblings_{level}", ignorenulls=True).over(so_far) if level else F.col("siblings_0"))
    return rows.select(*nodes.columns, "chunk", F.array_compact(F.array(*path)).alias("path"), F.col(f"node_{LEVELS}").alias("top"))


def _paths(nodes: DataFrame, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Replace ``i`` and ``n`` of ``nodes`` (``tree, i, n, node`` and others) by the whole ``path``.

    ``finish`` gets the trees' top nodes and gives their own path and further columns, which every
    node of the tree receives. A chunk's node is a leaf of the next, ``CHUNK`` times smaller, table.
    """
    climbed = _climb(nodes)
    tops = climbed.where(F.col("i") % CHUNK == 0)
    tops = keep(tops.select("tree", F.col("chunk").alias("i"), F.expr(f"(n + {CHUNK - 1}) div {CHUNK}").alias("n"), F.col("top").alias("node")), "tree-nodes")
    above = finish(tops) if tops.where("n > 1").isEmpty() else _paths(tops, finish)
    further = [name for name in above.columns if name not in ("tree", "i", "n", "node", "path")]
    above = keep(above.select("tree", F.col("i").alias("chunk"), F.col("path").alias("above"), *further), "tree-paths")
    # A merge join uses the chunks as they are dealt already, so only the small side is shuffled.
    both = climbed.join(above.hint("merge"), ["tree", "chunk"])
    return both.select(*[c for c in nodes.columns if c != "n"], F.concat("path", "above").alias("path"), *further)


def _join_trees(tops: DataFrame) -> DataFrame:
    """The paths from the sources' top nodes to the root, found like those inside a source."""
    nodes = numbered(tops.select(F.lit("").alias("tree"), F.col("tree").alias("member"), "node"), ["member"])
    found = _paths(nodes, lambda top: top.select("tree", "i", F.array().cast(NO_PATH).alias("path"), F.col("node").alias("root")))
    return found.select(F.col("member").alias("tree"), F.lit(0).cast("long").alias("i"), "path", F.col("node").alias("subroot"), "root")


def build_manifest(leaves: DataFrame) -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` to ``leaves`` (``source, doc_id, leaf`` and others).

    Sources are ordered by their UTF-8 bytes, rows without one first, as a source of their own. In
    a source, leaves ascend by ``doc_id``, missing ids first and equal ids by leaf, so repeated
    rows are leaves of their own and the root does not depend on the order of the table. An empty
    table gives no rows. Other columns are carried along and may have any name but ``tree``,
    ``node``, ``i``, ``n``, ``chunk``, ``path`` and ``top``.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    nodes = numbered(leaves.withColumn("tree", tree).withColumnRenamed("leaf", "node"), ["doc_id", "node"])
    return _paths(nodes, _join_trees).withColumnRenamed("node", "leaf").select(*leaves.columns, "subroot", "root", "path")


def row_leaf(text: Column | None = None) -> Column:
    """The leaf of a documents row, or the one it would have with another ``text``."""
    return digest_of([text if name == "text" and text is not None else F.col(name) for name in LEAF_COLUMNS])


def verified_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus's manifest, tried out: a fifth of the rows present an altered text and must fail.

    ``folded_root`` is what a row's presented leaf and its stored path lead to.
    """
    docs = read_table(spark, data_dir, "documents")
    altered = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    presented = F.when(altered, row_leaf(F.translate("text", ascii_uppercase, ascii_lowercase))).otherwise(row_leaf())
    leaves = docs.select(F.col("source").cast("string").alias("source"), F.col("doc_id").cast("long").alias("doc_id"), row_leaf().alias("leaf"), presented.alias("presented"))
    found = build_manifest(leaves).withColumn("folded_root", fold(F.col("presented"), F.col("path")))
    return found.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
