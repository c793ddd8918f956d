"""The prefix tree of conversations, by peeling off last turns.

A conversation is a path of turns; conversations that begin alike share the
first nodes of their paths. The tree is made from its deepest level upwards.
At each depth the conversations that end there meet the nodes left from below,
equal paths merge, and their last turn is stripped for the next level. So a
node is found and its whole subtree summed up in the same step, and nothing is
read twice. Turns that only one path has, at the end of long conversations, are
stripped in one piece, so the steps follow the depth to which conversations agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakelayers.llm.texts import step_folder, written

#: A turn in a path: the MD5 of role and text, then the text's length, in hexadecimal.
DIGEST, TURN = 32, 48
#: Conversation ids are joined in blocks of so many values, however many conversations are equal.
IDS = 4096


def paths(turns: DataFrame, id_column: str, place_column: str, role_column: str, text_column: str) -> DataFrame:
    """Each conversation's id as ``conv_id``, and its ``path``."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_column, text_column))
    turn = F.concat(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(" "), role, text)), F.lpad(F.hex(F.octet_length(text).cast("long")), TURN - DIGEST, "0"))
    placed = F.when(F.col(place_column).isNotNull(), F.struct(F.col(place_column).alias("place"), turn.alias("turn")))
    rows = turns.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("conv_id"), placed.alias("turn"))
    return rows.groupBy("conv_id").agg(F.array_join(F.array_sort(F.collect_list("turn"))["turn"], "").alias("path"))


def ended(conversations: DataFrame) -> DataFrame:
    """One row for each whole ``path``: how many conversations it has, the smallest id, and a digest of all ids."""
    block = F.floor(F.col("conv_id") / IDS).alias("block")
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    blocks = conversations.groupBy("path", block).agg(F.count("*").alias("n"), F.min("conv_id").alias("conv_id"), ids.alias("ids"))

    def run(batches):
        """Blocks of a path follow each other, in order; only one path's digest is open."""
        import hashlib

        import pyarrow as pa

        names = ["path", "n_convs", "conv_id", "ends_sha256"]
        path = None
        for batch in batches:
            done = []
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if row[0] != path:
                    if path is not None:
                        done.append((path, count, least, digest.hexdigest()))
                    path, count, least, digest = row[0], row[2], row[3], hashlib.sha256(row[4].encode())
                else:
                    count += row[2]
                    digest.update(b"," + row[4].encode())
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], names=names) if done else empty(names)
        if path is not None:
            yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (path, count, least, digest.hexdigest())], names=names)

    def empty(names):
        import pyarrow as pa

        return pa.RecordBatch.from_arrays([pa.array([], t) for t in (pa.string(), pa.int64(), pa.int64(), pa.string())], names=names)

    blocks = blocks.select("path", "block", "n", "conv_id", "ids").repartition("path").sortWithinPartitions("path", "block")
    return blocks.mapInArrow(run, "path string, n_convs long, conv_id long, ends_sha256 string")


def text_bytes(path: Column, depth: Column) -> Column:
    """The length of the last text of a path's first ``depth`` turns; 0 at the root."""
    size = F.conv(F.substring(path, (depth - 1) * TURN + (DIGEST + 1), F.lit(TURN - DIGEST)), 16, 10).cast("long")
    return F.when(depth > 0, size).otherwise(F.lit(0))


def with_lone_tails(ends: DataFrame) -> DataFrame:
    """``ends`` with ``alone``: a depth from which on no other path shares its turns, if one is found.

    Prefixes of 1, 2, 4, 8, ... turns are counted, so the depth is at most
    twice the least one.
    """
    powers = F.transform(F.sequence(F.lit(0), F.floor(F.log2("depth")).cast("int")), lambda k: F.pow(F.lit(2), k).cast("int"))
    prefixes = ends.where("depth > 0").select("conv_id", "path", F.explode(powers).alias("alone"))
    prefix = F.xxhash64(F.substring("path", F.lit(1), F.col("alone") * TURN))
    lone = prefixes.groupBy("alone", prefix.alias("prefix")).agg(F.count("*").alias("n"), F.min("conv_id").alias("conv_id")).where("n = 1")
    return ends.join(lone.groupBy("conv_id").agg(F.min("alone").alias("alone")), "conv_id", "left")


def prefix_tree(
    turns: DataFrame, id_column: str = "conv_id", place_column: str = "turn", role_column: str = "role", text_column: str = "text"
) -> DataFrame:
    """One row for each node of the prefix tree of all conversations.

    A node is a sequence of first turns (role and text) that at least one
    conversation begins with; the root has none. Turns are ordered by
    ``place_column``, those at one place by their content. A row without a
    place adds no turn but makes its conversation a member of the root. A null
    role or text counts as empty; rows without an id are left out. No rows at
    all give no tree.

    Returns the smallest member as ``conv_id``, ``depth``, the parent's
    ``parent_conv_id`` (null at the root), ``n_convs`` members, ``n_children``,
    ``n_leaves`` of the subtree, ``saved_tokens`` (bytes that need no second
    copy: each node's last text for all members but one, summed over the
    subtree) and ``ends_sha256`` (a digest of the ids, in order, of the
    conversations that end here).
    """
    spark = turns.sparkSession
    depth = (F.length("path") / TURN).cast("int")
    ends = ended(paths(turns, id_column, place_column, role_column, text_column)).withColumn("depth", depth)
    ends = written(with_lone_tails(written(ends)))
    tails = lone_nodes(ends)
    # A lone tail comes off in one piece; its first node then meets the others like any node.
    stripped = tails.where("depth = alone").select("depth", "path", "conv_id", "n_convs", F.lit(1), "n_leaves", "saved_tokens", F.lit(None))
    waiting = ends.where("alone IS NULL").selectExpr(
        "depth", "path", "conv_id", "n_convs", "0L AS n_children", "0L AS n_leaves", "0L AS saved_tokens", "ends_sha256"
    )
    above = F.substring("path", F.lit(1), F.length("path") - TURN)
    waiting = written(waiting.union(stripped.withColumns({"path": above, "depth": F.col("depth") - 1})))
    folder, below = step_folder(spark), None
    for level in range(waiting.agg(F.coalesce(F.max("depth"), F.lit(-1))).first()[0], -1, -1):
        here = waiting.where(F.col("depth") == level).drop("depth")
        if below is not None:
            here = here.union(below.select(above, "conv_id", "n_convs", F.lit(1), "n_leaves", "saved_tokens", F.lit(None)))
        sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
        nodes = here.groupBy("path").agg(F.min("conv_id").alias("conv_id"), *sums, F.max("ends_sha256").alias("ends_sha256"))
        saved = F.col("saved_tokens") + (F.col("n_convs") - 1) * text_bytes(F.col("path"), F.lit(level))
        nodes = nodes.withColumns({"n_leaves": F.greatest("n_leaves", F.lit(1)), "saved_tokens": saved})
        nodes.write.parquet(f"{folder}/depth={level}")
        below = spark.read.parquet(f"{folder}/depth={level}")
    columns = ["conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    tree = tails.select("path", *columns, (F.col("depth") > F.col("alone")).alias("lone"))
    if below is not None:
        shared = spark.read.parquet(folder)
        parents = shared.where("n_children > 0").select(F.col("path").alias("above"), F.col("conv_id").alias("parent"))
        tree = tree.union(shared.select("path", *columns, F.lit(False)))
        tree = tree.withColumn("above", F.when(~F.col("lone") & (F.col("depth") > 0), above)).join(parents, "above", "left")
    else:
        tree = tree.withColumn("parent", F.lit(None).cast("long"))
    return tree.select(
        "conv_id",
        F.col("depth").cast("long").alias("depth"),
        F.when(F.col("lone"), F.col("conv_id")).otherwise(F.col("parent")).alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )


def lone_nodes(ends: DataFrame) -> DataFrame:
    """The nodes of all lone tails; only a tail's first node has its ``path``."""
    rows = ends.where("alone IS NOT NULL").withColumnsRenamed({"depth": "last", "path": "whole"}).withColumn("depth", F.explode(F.sequence("alone", "last")))
    sizes = F.transform(F.sequence("depth", "last"), lambda d: text_bytes(F.col("whole"), d))
    saved = F.when(F.col("n_convs") > 1, (F.col("n_convs") - 1) * F.aggregate(sizes, F.lit(0).cast("long"), lambda a, b: a + b)).otherwise(0)
    ending = F.col("depth") == F.col("last")
    return rows.select(
        F.when(F.col("depth") == F.col("alone"), F.substring("whole", F.lit(1), F.col("depth") * TURN)).alias("path"),
        "depth",
        "alone",
        "conv_id",
        "n_convs",
        F.when(ending, 0).otherwise(1).cast("long").alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"),
        saved.cast("long").alias("saved_tokens"),
        F.when(ending, F.col("ends_sha256")).alias("ends_sha256"),
    )
