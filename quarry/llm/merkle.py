"""A hash tree over the rows of a table, and proofs that single rows belong to it.

Publish the root once; a holder of any row can later show, with a few hashes, that the row
was part of the table, and a changed row no longer leads to the root. Rows form one tree per
partition value (``lang`` by default), and the roots of those form the tree on top.
"""

from __future__ import annotations

from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.stored import stored_table
from quarry.operators.joins import bounded_broadcast

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FANOUT = 8
# Levels with at most this many nodes are shipped to every task. A node of a larger level has
# too small a share of the rows below it to hold up a shuffled join.
SMALL_LEVEL = 4096
PROOF = ("doc_id {id}, leaf string, subroot string, root string, proof_sha256 string, "
         "folded_root string, verified boolean")

# A row is a run of leaves with the same parent. They share every sibling above it, so these are
# appended once a run; ``folded`` holds the hash that each of its leaves leads to so far.
CLIMB = """
WITH RECURSIVE climb (tree, run, slot, up_tree, up_level, up_place, folded, siblings) AS (
  SELECT tree, run, slot, up_tree, up_level, up_place, folded, siblings FROM {start}
  UNION ALL
  SELECT c.tree, c.run, n.slot, n.up_tree, n.up_level, n.up_place,
         transform(c.folded, f -> sha2(concat(
             array_join(slice(n.children, 1, c.slot), ''), f, array_join(slice(n.children, c.slot + 2, {fanout}), '')), 256)),
         concat(c.siblings, unhex(array_join(slice(n.children, 1, c.slot), '')),
                unhex(array_join(slice(n.children, c.slot + 2, {fanout}), '')))
  FROM climb c JOIN {nodes} n ON c.up_tree = n.tree AND c.up_level = n.level AND c.up_place = n.place
)
SELECT * FROM climb WHERE up_level IS NULL OR up_level >= {stop}
"""


def row_hash(fields: list[Column]) -> Column:
    """SHA-256 of the fields, each written as its length in bytes, a colon and its text; null as a dash."""
    def entry(field: Column) -> Column:
        text = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(entry, fields)), 256)


def _digest(children: Column) -> Column:
    return F.sha2(F.array_join(children, ""), 256)


def _placed(rows: DataFrame) -> DataFrame:
    """Add ``tree`` (1, 2, ... in order of ``part``), ``place`` in the tree and the tree's ``width``.

    Sorted ranges are numbered where they lie; only the sizes of a range's parts, at most one
    row per task and tree, are added up over all tasks.
    """
    rows = stored_table(rows.orderBy("part", "id", "leaf", "row").drop("row")
                        .withColumn("at", F.monotonically_increasing_id()), "leaves")
    task = F.shiftright("at", 33)
    sizes = rows.groupBy("part", task.alias("task")).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("part")
    before = F.sum("n").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    sizes = sizes.select(
        F.col("part").alias("_part"), F.col("task").alias("_task"), (F.coalesce(before, F.lit(0)) - F.col("first")).alias("_shift"),
        F.sum("n").over(tree).alias("width"), F.dense_rank().over(Window.orderBy("part")).alias("tree"))
    return (rows.join(F.broadcast(sizes), F.col("part").eqNullSafe(F.col("_part")) & (task == F.col("_task")))
            .select("tree", "width", (F.col("at") + F.col("_shift")).alias("place"), "id", "leaf", "claimed"))


def _parents(nodes: DataFrame) -> DataFrame:
    """The level above ``nodes``: every run of neighbours in a tree becomes one node."""
    members = F.sort_array(F.collect_list(F.struct("place", "hash")))
    return (nodes.where("width > 1")
            .groupBy("tree", F.expr(f"place div {FANOUT}").alias("place"), F.ceil(F.col("width") / FANOUT).alias("width"))
            .agg(F.transform(members, lambda m: m["hash"]).alias("children"))
            .withColumn("hash", _digest(F.col("children"))))


def _linked(nodes: DataFrame, level: int, top: int, trees: int) -> DataFrame:
    """Add each node's level, its parent and its slot there; the root of a tree hangs below level ``top``."""
    inside, above = F.col("width") > 1, F.lit(trees > 1) & (F.col("tree") > 0)
    link = lambda here, over: F.when(inside, F.expr(here)).when(above, F.expr(over))
    return nodes.withColumns({
        "level": F.lit(level), "up_level": link(str(level + 1), str(top)), "up_tree": link("tree", "0"),
        "up_place": link(f"place div {FANOUT}", f"(tree - 1) div {FANOUT}"),
        "slot": link(f"int(place % {FANOUT})", f"int((tree - 1) % {FANOUT})")})


@contextmanager
def _unlimited_recursion(spark: SparkSession):
    """By default, Spark ends a recursive query after a million rows."""
    name = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "-1")
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def _climb(start: DataFrame, nodes: list[DataFrame], stop: int) -> DataFrame:
    """Every run where its way up leaves ``nodes``: at level ``stop``, or at the root."""
    columns = ["tree", "level", "place", "slot", "up_tree", "up_level", "up_place", "children"]
    every = reduce(DataFrame.union, [n.select(columns) for n in nodes])
    with _unlimited_recursion(start.sparkSession):
        return stored_table(start.sparkSession.sql(CLIMB, start=start, nodes=every, stop=stop, fanout=FANOUT), "climb")


def prove_rows(docs: DataFrame, claimed_text: Column, part: str = "lang", fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """Each row's hash, its proof and the root that its claimed text leads to.

    Leaves are hashes of ``fields``. In each value of ``part`` they are ordered by ``doc_id``;
    every ``FANOUT`` neighbours become one node, level by level. ``proof_sha256`` is the hash of
    all siblings on the way up. ``folded_root`` starts from the row with ``claimed_text`` for its
    text, and ``verified`` says whether it is the ``root``.

    Null ids come first, and equal ids are ordered by leaf; repeated rows stay apart, each with
    its own proof. Null and empty texts differ. Texts of any length are hashed in place and never
    shuffled. Other columns of ``docs`` play no part. An empty table gives no rows.
    """
    spark, kind = docs.sparkSession, docs.schema["doc_id"].dataType.simpleString()
    leaf = row_hash([F.col(f) for f in fields])
    claimed = row_hash([claimed_text if f == "text" else F.col(f) for f in fields])
    hashed = stored_table(docs.select(
        F.col(part).alias("part"), F.col("doc_id").alias("id"), leaf.alias("leaf"),
        F.when(~claimed_text.eqNullSafe(F.col("text")), claimed).alias("claimed"),
        F.monotonically_increasing_id().alias("row")), "hashes")
    runs = (_placed(hashed).groupBy("tree", "width", F.expr(f"place div {FANOUT}").alias("run"))
            .agg(F.sort_array(F.collect_list(F.struct("place", "id", "leaf", "claimed"))).alias("leaves")))
    runs = stored_table(runs, "runs")
    widest, trees, rows = runs.agg(F.max("width"), F.max("tree"), F.sum(F.size("leaves"))).first()
    if not rows:
        return spark.createDataFrame([], PROOF.format(id=kind))

    lone, leaves = F.col("width") == 1, F.transform("leaves", lambda x: x["leaf"])
    levels = [runs.select("tree", F.col("run").alias("place"), F.ceil(F.col("width") / FANOUT).alias("width"),
                          F.when(lone, leaves[0]).otherwise(_digest(leaves)).alias("hash"))]
    while (widest := -(-widest // FANOUT)) > 1:
        levels.append(stored_table(_parents(levels[-1]), "nodes"))
    top, width = len(levels) + 1, trees
    subroots = stored_table(reduce(DataFrame.union, [n.where("width = 1").select("tree", "hash") for n in levels]), "subroots")
    highest = subroots.select(F.lit(0).alias("tree"), (F.col("tree") - 1).alias("place"), F.lit(trees).alias("width"), "hash")
    while width > 1:
        width = -(-width // FANOUT)
        levels.append(highest := stored_table(_parents(highest), "nodes"))
    root = F.lit(highest.first()["hash"])

    most = [rows // FANOUT ** k + trees if k < top else trees // FANOUT ** (k - top + 1) + 1 for k in range(1, len(levels) + 1)]
    small = max(2, sum(nodes > SMALL_LEVEL for nodes in most) + 1)
    linked = [_linked(nodes, k, top, trees) for k, nodes in enumerate(levels, 1)]
    claims = F.transform("leaves", lambda x: F.coalesce(x["claimed"], x["leaf"]))
    swapped = lambda claim, i: _digest(F.concat(F.slice(leaves, F.lit(1), i), F.array(claim), F.slice(leaves, i + 2, F.lit(FANOUT))))
    way = (_linked(runs.withColumn("place", F.col("run")).withColumn("lone", lone)
                   .withColumn("width", F.ceil(F.col("width") / FANOUT)), 1, top, trees)
           .withColumn("folded", F.when(F.col("lone"), claims).otherwise(F.transform(claims, swapped)))
           .withColumn("siblings", F.lit(b"")))
    if small > 2:
        way = _climb(way, linked[1:small - 1], small)
    if len(levels) >= small:
        way = _climb(way, [F.broadcast(n) for n in linked[small - 1:]], len(levels) + 1)

    below = F.array_join(F.filter(leaves, lambda _, k: k != F.col("i")), "")
    return (runs.select("tree", "run", "leaves").join(way.select("tree", "run", "folded", "siblings"), ["tree", "run"])
            .join(bounded_broadcast(subroots.withColumnRenamed("hash", "subroot")), "tree")
            .select("*", F.posexplode("leaves").alias("i", "row"))
            .select(F.col("row.id").alias("doc_id"), "row.leaf", "subroot", root.alias("root"),
                    F.sha2(F.concat(below, F.lower(F.hex("siblings"))), 256).alias("proof_sha256"),
                    F.get("folded", F.col("i")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
