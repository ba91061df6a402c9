"""A Merkle manifest of a dataset: one hash that vouches for every row.

Rows are leaves.  In every tree (a source, say) each ``FAN_OUT`` consecutive nodes become one
node of the next level, until one is left; these in turn are the leaves of a last tree, whose
top is the root of the dataset.  The manifest stores every node with its siblings' hashes and a
link to its parent.

A recursive query climbs from the leaves to the root along these links.  On its way it appends
the siblings' hashes, which are the proof, and folds the hash that is claimed for the leaf, so
that it ends at the true root only if the claim is true.  Leaves with one parent share their way
up, so a row of the climb holds up to ``FAN_OUT`` of them.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from clickledger.llm.frames import saved

FAN_OUT = 16
_NODE = "struct<tree:long,level:int,place:long>"
_LAST_TREE = -1


def row_hash(*values: Column) -> Column:
    """SHA-256 in lower-case hex over the values as text: ``-`` for null, else UTF-8 length, colon and value."""
    told = [F.coalesce(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")), F.lit("-")) for v in values]
    return F.sha2(F.concat(*told), 256)


def _numbered(df: DataFrame, order: list[str]) -> DataFrame:
    """``df``, stored, with ``row``: its place from 0 in the order of these columns, ties in any order.

    Rows are dealt by ranges of the order, so one large source is numbered by many tasks.
    """
    ranged = saved(df.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "ordered")
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # over one row per task
    before = ranged.groupBy("range").count().select("range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    nth = F.row_number().over(Window.partitionBy("range").orderBy(*order))
    return ranged.withColumn("nth", nth).join(before, "range").withColumn("row", F.col("nth") + F.col("before") - 1).drop("range", "nth", "before")


def _joined(hashes: Column) -> Column:
    return F.array_join(hashes, "")


def _siblings(hashes: Column, at: Column) -> tuple[Column, Column]:
    """The hashes left and right of a place, each as one text."""
    return _joined(F.slice(hashes, F.lit(1), at)), _joined(F.slice(hashes, at + 2, F.lit(FAN_OUT)))


def _runs(nodes: DataFrame, level: int, *more: str) -> DataFrame:
    """The parents on ``level`` of all nodes that have siblings in their tree, with the nodes as ``members``."""
    members = F.sort_array(F.collect_list(F.struct("place", "node", "hash", *more)))
    above = F.floor(F.col("place") / FAN_OUT)
    runs = nodes.where("size > 1").groupBy("tree", above.alias("place")).agg(F.ceil(F.first("size") / FAN_OUT).alias("size"), members.alias("members"))
    return runs.select("tree", "place", "size", F.struct("tree", F.lit(level).alias("level"), "place").alias("node"),
                       F.sha2(_joined(F.col("members.hash")), 256).alias("hash"), "members")


def _links(runs: DataFrame) -> DataFrame:
    """Every member with its parent and its siblings' hashes."""
    each = runs.select(F.col("node").alias("up"), F.col("members.hash").alias("hashes"), F.posexplode("members").alias("at", "member"))
    left, right = _siblings(F.col("hashes"), F.col("at"))
    return each.select(F.col("member.node").alias("node"), "up", left.alias("left"), right.alias("right"))


def _raised(nodes: DataFrame, level: int, size: int) -> tuple[DataFrame, list[DataFrame]]:
    """The top node of every tree of at most ``size`` nodes, and the links of all nodes below."""
    tops, links = nodes.where("size = 1"), []
    while size > 1:
        level, size = level + 1, -(-size // FAN_OUT)
        runs = saved(_runs(nodes, level), "nodes")
        nodes = runs.drop("members")
        tops = tops.union(nodes.where("size = 1"))
        links.append(_links(runs))
    return tops, links


_CLIMB = """
WITH RECURSIVE climb(run, node, folded, proof) AS (
    SELECT node, node, folded, '' FROM {runs}
    UNION ALL
    SELECT run, up, transform(folded, f -> sha2(concat(left, f, right), 256)), concat(proof, left, right)
    FROM climb JOIN {links} AS link ON climb.node = link.node)
SELECT run, folded, proof FROM climb WHERE node = named_struct('tree', {tree}L, 'level', {level}, 'place', {place}L)
"""


def _climbed(runs: DataFrame, links: DataFrame, top: Row) -> DataFrame:
    """(run, folded, proof): where the folded hashes of every run arrive at the top, and the siblings met on the way."""
    spark = runs.sparkSession
    limit = "spark.sql.cteRecursionRowLimit"  # counts the rows of all levels, which grow with the data
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        return saved(spark.sql(_CLIMB, runs=runs, links=links, **top.asDict()), "climb")
    finally:
        spark.conf.set(limit, before)


def prove(leaves: DataFrame, tree_col: str, order: list[str]) -> DataFrame:
    """Every row of ``leaves`` with ``subroot``, ``root``, ``proof_sha256``, ``folded_root`` and ``verified``.

    The manifest is built from the hashes in the column ``leaf``; ``claimed`` holds the hashes to
    be checked against it.  Each value of ``tree_col`` has a tree of its own.  Trees are
    ordered by it, null first, and leaves by ``order``, then by hash.  ``proof_sha256`` covers
    the siblings on the way up, from left to right on each level.  ``folded_root`` is where the
    claimed hash leads, and ``verified`` tells whether that is the root.
    """
    spark = leaves.sparkSession
    kept = [c for c in leaves.columns if c not in ("leaf", "claimed")]
    by = [f"by_{k}" for k in range(len(order))]
    packed = leaves.select(F.col(tree_col).alias("of"), *[F.col(c).alias(b) for c, b in zip(order, by)],
                           F.col("leaf").alias("hash"), "claimed", F.struct(*kept).alias("kept"))
    rows = _numbered(packed, ["of", *by, "hash"])
    trees = saved(rows.groupBy(F.col("of").alias("name")).agg(F.min("row").alias("tree"), F.count(F.lit(1)).alias("size")), "trees")
    count, largest = trees.agg(F.count(F.lit(1)), F.coalesce(F.max("size"), F.lit(0))).first()
    placed = rows.join(trees, F.col("of").eqNullSafe(F.col("name"))).withColumn("place", F.col("row") - F.col("tree"))
    placed = placed.withColumn("node", F.struct("tree", F.lit(0).alias("level"), "place"))

    # The leaves stay in their runs on the way up; a tree of one leaf is a run of its own.
    alone = placed.where("size = 1").select("tree", "place", "size", "node", "hash", F.array(F.struct("place", "node", "hash", "claimed", "kept")).alias("members"))
    runs = saved(_runs(placed, 1, "claimed", "kept").union(alone), "runs")
    tops, links = _raised(runs.drop("members"), 1, -(-largest // FAN_OUT))
    subroots = saved(_numbered(tops.select("tree", "node", "hash"), ["tree"]), "subroots")
    last = subroots.select(F.lit(_LAST_TREE).cast("long").alias("tree"), F.col("row").alias("place"), F.lit(count).cast("long").alias("size"), "node", "hash")
    tops, more = _raised(last, 0, count)
    top = tops.select("node.*", "hash").first() or Row(tree=0, level=0, place=0, hash=None)

    none = spark.createDataFrame([], f"node {_NODE}, up {_NODE}, left string, right string")
    links = saved(functools.reduce(DataFrame.union, links + more, none), "links")
    hashes = F.col("members.hash")
    folded = F.transform("members", lambda m, k: F.when(F.col("node.level") == 0, m["claimed"]).otherwise(
        F.sha2(F.concat(_siblings(hashes, k)[0], m["claimed"], _siblings(hashes, k)[1]), 256)))
    climbed = _climbed(runs.select("node", folded.alias("folded")), links, top)

    members = (runs.join(climbed, F.col("node") == F.col("run")).join(subroots.select("tree", F.col("hash").alias("subroot")), "tree")
               .select("subroot", "folded", "proof", hashes.alias("hashes"), F.posexplode("members").alias("at", "member")))
    left, right = _siblings(F.col("hashes"), F.col("at"))
    found = members.select("member.kept.*", F.col("member.hash").alias("leaf"), "subroot", F.lit(top["hash"]).cast("string").alias("root"),
                           F.sha2(F.concat(left, right, "proof"), 256).alias("proof_sha256"), F.get("folded", F.col("at")).alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root").eqNullSafe(F.col("root")))
