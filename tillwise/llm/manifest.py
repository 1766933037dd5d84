"""A manifest of a dataset as a tree of digests, against which single rows can be checked.

Rows are the leaves. Every 16 neighbours become one node, whose digest is that of their digests,
until each source has one node left; the sources' nodes are then joined likewise into the root.
A row is checked by folding it up the tree: its digest takes the place of the stored one and the
digests above are computed again from its neighbours' digests alone.

To fold many rows, a node keeps a copy of the hash state before each of its slots. Folding a row
resumes the state of its slot, so only the row's digest and the neighbours to its right are hashed.

Leaves are numbered and cut into blocks of 4,096, three levels of the tree, which one task builds
and folds at a time. Only a digest for each block goes on to the levels above.
"""

from __future__ import annotations

from hashlib import sha256
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.session import cut_lineage

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Nodes that become one on the next level.
RUN = 16
#: Levels within a block of leaves.
BLOCK_LEVELS = 3


def leaf_digest(where: str = "") -> Column:
    """The digest of a row: each field as its length in bytes, a colon and its text, or ``-``."""
    texts = [F.col(f"{where}{field}").cast("string") for field in FIELDS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def numbered(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """The rows with ``index``, their place from 0 within their tree, and ``size``, its rows.

    Rows are sorted over all partitions. Those of a tree before a partition are counted in a
    table with a row for each tree in each partition, so no task ever holds a whole tree.
    """
    rows = cut_lineage(rows).repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
    rows = cut_lineage(rows.select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_id")))
    counts = rows.groupBy(F.col(tree).alias("_tree"), F.col("_part").alias("_in")).agg(F.count(F.lit(1)).alias("_rows"), F.min("_id").alias("_first"))
    parts = Window.partitionBy("_tree")
    before = F.sum("_rows").over(parts.orderBy("_in")) - F.col("_rows")
    counts = counts.select("_tree", "_in", (before - F.col("_first")).alias("_shift"), F.sum("_rows").over(parts).alias("size"))
    same = F.col(tree).eqNullSafe(F.col("_tree")) & (F.col("_part") == F.col("_in"))
    return rows.join(counts, same).withColumn("index", F.col("_id") + F.col("_shift")).drop("_part", "_id", "_tree", "_in", "_shift")


class Node:
    """A node above some digests, with the hash state before each of them."""

    def __init__(self, digests: list[str]):
        state, self.before = sha256(), []
        for digest in digests:
            self.before.append(state.copy())
            state.update(digest.encode())
        self.digest, self.digests = state.hexdigest(), digests

    def folded(self, slot: int, digest: str) -> str:
        """The node's digest with another one in a slot."""
        state = self.before[slot].copy()
        state.update("".join([digest, *self.digests[slot + 1 :]]).encode())
        return state.hexdigest()

    def siblings(self, slot: int) -> str:
        return "".join(self.digests[:slot] + self.digests[slot + 1 :])


def levels_above(leaves: pa.Table, block_levels: int) -> list[list[Node]]:
    """The nodes above the sorted leaves of a block, level by level. A block that is a whole
    tree ends with its only node, others after all levels of a block."""
    digests, levels = leaves["leaf"].to_pylist(), []
    whole = leaves["size"][0].as_py() <= RUN**block_levels
    while len(digests) > 1 if whole else len(levels) < block_levels:
        levels.append([Node(list(run)) for run in batched(digests, RUN)])
        digests = [node.digest for node in levels[-1]]
    return levels


def with_paths(nodes: DataFrame) -> DataFrame:
    """Nodes (tree, index, size, digest) with ``top``, their tree's last digest, and ``path``.

    The path has an entry for each level up to the top, nearest first: the digests to the
    ``left`` and to the ``right`` of the node, or of what it has become on that level. Levels
    are checkpointed, and each has a sixteenth of the rows below it.
    """
    levels, level = [], nodes.select("tree", "index", "size", "digest")
    while level.where("size > 1").limit(1).count():
        run = F.array_sort(F.collect_list(F.struct("index", "digest")))["digest"]
        runs = level.groupBy("tree", F.floor(F.col("index") / RUN).alias("index"), "size").agg(run.alias("run"))
        joined = F.when(F.col("size") > 1, F.sha2(F.array_join("run", ""), 256)).otherwise(F.col("run")[0])
        levels.append(cut_lineage(runs.withColumn("digest", joined)))
        level = levels[-1].select("tree", "index", F.ceil(F.col("size") / RUN).alias("size"), "digest")
    found = level.select("tree", "index", F.col("digest").alias("top"), F.expr("cast(array() as array<struct<left:string,right:string>>)").alias("path"))
    for below in reversed(levels):
        slots = below.select(F.col("tree").alias("_tree"), F.col("index").alias("_index"), "size", "run", F.posexplode("run").alias("slot", "digest"))
        same = F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("index") == F.col("_index"))
        left = F.array_join(F.slice("run", F.lit(1), F.col("slot")), "")
        right = F.array_join(F.slice("run", F.col("slot") + 2, F.lit(RUN)), "")
        path = F.when(F.col("size") > 1, F.concat(F.array(F.struct(left.alias("left"), right.alias("right"))), "path")).otherwise(F.col("path"))
        found = cut_lineage(slots.join(found, same).select("tree", (F.col("index") * RUN + F.col("slot")).alias("index"), "top", path.alias("path")))
    return found


def block_digest(leaves: pa.Table, block_levels: int) -> pa.Table:
    """The one digest that a block of leaves comes to."""
    leaves = leaves.sort_by("index")
    levels, blocks = levels_above(leaves, block_levels), -(-leaves["size"][0].as_py() // RUN**block_levels)
    digest = levels[-1][0].digest if levels else leaves["leaf"][0].as_py()
    first = leaves.slice(0, 1)
    return pa.table([first["tree"], first["block"], pa.array([blocks]), pa.array([digest])], ["tree", "index", "size", "digest"])


def folded_block(leaves: pa.Table, above: pa.Table, block_levels: int) -> pa.Table:
    """The proofs of a block's leaves, and the roots that their current digests fold into.

    ``above`` has one row with the block's path to the root. The state behind the digests to its
    left is the same for all leaves of the block, so it is computed once on each level.
    """
    leaves = leaves.sort_by("index")
    levels = levels_above(leaves, block_levels)
    path = above["path"][0].as_py()
    resumed = [(sha256(step["left"].encode()), step["right"].encode()) for step in path]
    beside = "".join(step["left"] + step["right"] for step in path)
    proofs, roots = [], []
    for place, digest in enumerate(leaves["current"].to_pylist()):
        siblings = []
        for level in levels:
            place, slot = divmod(place, RUN)
            siblings.append(level[place].siblings(slot))
            digest = digest and level[place].folded(slot, digest)
        for left, right in resumed if digest else []:
            state = left.copy()
            state.update(digest.encode() + right)
            digest = state.hexdigest()
        proofs.append(sha256("".join([*siblings, beside]).encode()).hexdigest())
        roots.append(digest)
    rows = len(leaves)
    columns = {"doc_id": leaves["doc_id"], "leaf": leaves["leaf"]}
    columns |= {name: pa.array(above[name].to_pylist() * rows, pa.string()) for name in ("subroot", "root")}
    columns |= {"proof_sha256": pa.array(proofs, pa.string()), "folded_root": pa.array(roots, pa.string())}
    return pa.table(columns)


def check_rows(rows: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Each row's place in the manifest of ``rows``, and whether its current version fits it.

    ``rows`` has the columns in FIELDS as the manifest records them, and ``current``, a struct of
    the same fields as they are found now, or null for a row that is gone. Returns doc_id, leaf,
    subroot (its source's digest), root, proof_sha256 (the digest of all neighbours' digests
    that its folding needs), folded_root and verified.

    Nulls and empty texts are told apart. Rows without source are a source of their own, the
    first one. Within a source rows are ordered by doc_id, null first; repeated rows are leaves
    of their own. A row that is gone has no folded_root and isn't verified. Other columns are
    ignored.
    """
    current = F.when(F.col("current").isNotNull(), leaf_digest("current."))
    leaves = rows.select("doc_id", F.col("source").alias("tree"), leaf_digest().alias("leaf"), current.alias("current"))
    leaves = numbered(leaves, "tree", ["doc_id", "leaf"]).withColumn("block", F.floor(F.col("index") / RUN**block_levels))

    blocks = leaves.drop("doc_id", "current").groupBy("tree", "block")
    blocks = blocks.applyInArrow(lambda block: block_digest(block, block_levels), "tree string, index long, size long, digest string")
    sources = with_paths(cut_lineage(blocks))
    subroots = sources.where("index = 0").select(F.lit("").alias("tree"), F.col("tree").alias("source"), F.col("top").alias("digest"))
    subroots = cut_lineage(numbered(subroots, "tree", ["source"]))
    root = with_paths(subroots).select(F.col("index").alias("_index"), F.col("top").alias("root"), F.col("path").alias("above"))
    root = subroots.select("source", "index").join(root, F.col("index") == F.col("_index")).drop("index", "_index")
    paths = sources.join(root, F.col("tree").eqNullSafe(F.col("source")))
    paths = paths.select("tree", F.col("index").alias("block"), F.col("top").alias("subroot"), "root", F.concat("path", "above").alias("path"))

    id_type = dict(rows.dtypes)["doc_id"]
    schema = f"doc_id {id_type}, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    found = leaves.groupBy("tree", "block").cogroup(paths.groupBy("tree", "block"))
    found = found.applyInArrow(lambda block, above: folded_block(block, above, block_levels), schema)
    return found.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
