"""A trie of the turns that conversations share from their start, built as burst tries.

Conversations first lie in one container, as suffixes under the root. A container with too many of them bursts: its top
becomes a node of the trie's head, and its suffixes move to new containers, by their next turn. Containers that are small
enough are sorted and swept once, which yields their nodes. Head nodes are summed up from the containers below them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.llm.common import stored

#: Bytes of a turn's token: a digest of its role and text, then its number of words.
TOKEN = 20
NODES = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, path binary"
#: Ids of conversations that end alike are joined, up to two to this power of them at a time, before they are hashed.
IDS_TOGETHER = 9
NO_IDS = hashlib.sha256(b"").hexdigest()


def turn_token(role: Column, text: Column) -> Column:
    """Tells turns apart and knows their length; it travels in place of the text."""
    role, text = (F.coalesce(c.cast("string"), F.lit("")) for c in (role, text))
    digest = F.md5(F.concat_ws(":", F.length(role).cast("string"), role, text).cast("binary"))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    return F.unhex(F.concat(digest, F.lpad(F.hex(words.cast("long")), 8, "0")))


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Equal paths follow each other with their ids in order: one row for each path, its ids hashed as they pass."""
    held = None
    for batch in batches:
        done = []
        for path, conv_id, n, ids in zip(*(batch.column(c).to_pylist() for c in ("path", "conv_id", "n", "ids")), strict=True):
            if held is not None and held[0] == path:
                held[2] += n
                held[3].update(b"," + ids.encode())
                continue
            if held is not None:
                done.append(held)
            held = [path, conv_id, n, hashlib.sha256(ids.encode())]
        if done:
            yield _classes(done)
    if held is not None:
        yield _classes([held])


def _classes(rows: list[list]) -> pa.RecordBatch:
    path, conv_id, n, ends = zip(*rows, strict=True)
    return pa.RecordBatch.from_pydict({"path": pa.array(path, pa.binary()), "conv_id": conv_id, "n": n, "ends": [e.hexdigest() for e in ends]})


class _Node:
    """An open node of the sweep. Its children wait for its smallest conversation, which is known once it closes."""

    __slots__ = ("children", "conv_id", "ends", "leaves", "n", "saved", "waiting")

    def __init__(self):
        self.conv_id, self.n, self.children, self.leaves, self.saved, self.ends, self.waiting = None, 0, 0, 0, 0, NO_IDS, []

    def take(self, conv_id: int, n: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n += n


def _sweep(container: Iterator[tuple], top: int) -> Iterator[tuple]:
    """Nodes of one container, whose conversations come sorted by path; its top lies at depth ``top``."""
    open_, last = [_Node()], b""

    def close(depth: int) -> Iterator[tuple]:
        """Closes the nodes below ``depth``, deepest first."""
        while len(open_) + top - 1 > depth:
            node, at = open_.pop(), len(open_) + top
            node.leaves = node.leaves or 1
            node.saved += (node.n - 1) * int.from_bytes(last[at * TOKEN - 4 : at * TOKEN], "big")
            yield from ((*row[:2], node.conv_id, *row[3:]) for row in node.waiting)
            row = (node.conv_id, at, None, node.n, node.children, node.leaves, node.saved, node.ends, last[: at * TOKEN] if at == top else None)
            if open_:
                above = open_[-1]
                above.take(node.conv_id, node.n)
                above.children += 1
                above.leaves += node.leaves
                above.saved += node.saved
                above.waiting.append(row)
            else:
                yield row

    for _, _, path, conv_id, n, ends in container:
        shared, most = top, min(len(path), len(last)) // TOKEN
        while shared < most and path[shared * TOKEN : (shared + 1) * TOKEN] == last[shared * TOKEN : (shared + 1) * TOKEN]:
            shared += 1
        yield from close(shared)
        last = path
        open_.extend(_Node() for _ in range(len(path) // TOKEN - top - len(open_) + 1))
        open_[-1].take(conv_id, n)
        open_[-1].ends = ends
    yield from close(top - 1)


def _node_batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [c.split()[0] for c in NODES.split(", ")]
    kinds = {"ends_sha256": pa.string(), "path": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array(c, kinds.get(name, pa.int64())) for name, c in zip(names, zip(*rows, strict=True), strict=True)], names=names)


def _sweep_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("head", "top", "path", "conv_id", "n", "ends")), strict=True))
    found = []
    for (_, top), container in groupby(rows, itemgetter(0, 1)):
        for node in _sweep(container, top):
            found.append(node)
            if len(found) == 20_000:
                yield _node_batch(found)
                found = []
    if found:
        yield _node_batch(found)


def _paths(turns: DataFrame, conversations: DataFrame | None, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    said = turns.select(turns[id_col].cast("long").alias("conv_id"), F.struct(turns[turn_col].alias("turn"), turn_token(turns[role_col], turns[text_col]).alias("token")).alias("said"))
    if conversations is not None:
        silent = conversations.select(conversations[id_col].cast("long").alias("conv_id"), F.lit(None).cast(said.schema["said"].dataType).alias("said"))
        said = said.unionByName(silent)
    tokens = F.transform(F.sort_array(F.collect_list("said")), lambda t: F.hex(t["token"]))
    return said.where("conv_id is not null").groupBy("conv_id").agg(F.unhex(F.array_join(tokens, "")).alias("path"))


def conversation_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    container_rows: int = 65536,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row for each distinct sequence of first turns, from the root, which has none.

    - ``conv_id``: the smallest conversation that starts so; ``n_convs``: how many do.
    - ``depth``: the number of turns; ``parent_conv_id``: the ``conv_id`` of the node one turn shorter.
    - ``n_children``; ``n_leaves``: nodes without children at or below this one.
    - ``saved_tokens``: words that need not be computed again if shared turns are kept, at or below this node.
    - ``ends_sha256``: checksum of the conversations that end here, as decimal ids in order with commas between.

    Turns are equal if role and text are; null ones are empty. Null turn numbers come first, and turns with equal numbers
    are ordered by a digest of what they say. ``conversations`` may name ids that have no turns; they count at the root.
    Rows without a conversation id are left out. No conversations give no nodes.

    Texts stay where they are read: 20 bytes stand for a turn. Those of one conversation are held together, whatever its
    length. Equal conversations travel as one, with their number, however many there are.
    """
    paths = _paths(turns, conversations, id_col, turn_col, role_col, text_col)
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")), ",")
    ended = paths.groupBy("path", F.shiftright("conv_id", IDS_TOGETHER).alias("part")).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n"), ids.alias("ids"))
    rest = stored(ended.repartition("path").sortWithinPartitions("path", "part").mapInArrow(_hash_ends, "path binary, conv_id long, n long, ends string"), "conversations")

    full, heads, top = [], [], 0
    while True:
        rest = rest.withColumn("head", F.expr(f"substring(path, 1, {top * TOKEN})"))
        big = stored(rest.groupBy("head").count().where(F.col("count") > container_rows).select("head"), "burst-containers")
        if big.isEmpty():
            full.append(rest.withColumn("top", F.lit(top)))
            break
        full.append(rest.join(big, "head", "left_anti").withColumn("top", F.lit(top)))
        heads.append(big)
        rest = stored(rest.join(big, "head", "left_semi").drop("head"), "burst-conversations")
        top += 1
    placed = full[0]
    for part in full[1:]:
        placed = placed.unionByName(part)
    # A conversation that ends where its container burst belongs to the head node itself.
    inside = F.length("path") >= F.col("top") * TOKEN
    swept = placed.where(inside).select("head", "top", "path", "conv_id", "n", "ends").repartition("head").sortWithinPartitions("head", "top", "path")
    nodes = swept.mapInArrow(_sweep_all, NODES)
    if not heads:
        return nodes.drop("path")
    nodes = stored(nodes, "trie-nodes")
    return _with_heads(nodes, placed.where(~inside), heads)


def _above(rows: DataFrame, least: int) -> DataFrame:
    """Each row once for each node at least ``least`` turns above it, with that node's path as ``head``."""
    levels = F.sequence(F.lit(0), (F.length("path") / TOKEN).cast("int") - least)
    return rows.where(F.length("path") >= least * TOKEN).withColumn("level", F.explode(levels)).withColumn("head", F.expr(f"substring(path, 1, level * {TOKEN})"))


def _with_heads(nodes: DataFrame, ended: DataFrame, heads: list[DataFrame]) -> DataFrame:
    """``nodes`` with those of the head, which are summed up from the tops of the containers and the conversations that end there."""
    tops = _above(nodes.where("path is not null"), 1).select("head", "path", "conv_id", "n_convs", "n_leaves", "saved_tokens", F.lit(None).cast("string").alias("ends"))
    ended = _above(ended, 0).select("head", "path", "conv_id", F.col("n").alias("n_convs"), F.lit(0).alias("n_leaves"), F.lit(0).alias("saved_tokens"), "ends")
    words = F.conv(F.hex(F.substring("head", -4, 4)), 16, 10).cast("long")
    sums = tops.unionByName(ended).groupBy("head").agg(
        F.min("conv_id").alias("conv_id"),
        F.sum("n_convs").alias("n_convs"),
        F.sum("n_leaves").alias("n_leaves"),
        F.sum("saved_tokens").alias("below"),
        F.count_if((F.length("path") == F.length("head") + TOKEN) & F.col("ends").isNull()).alias("containers"),
        F.max(F.when(F.col("path") == F.col("head"), F.col("ends"))).alias("ends"),
    )
    own = F.when(F.length("head") > 0, (F.col("n_convs") - 1) * words).otherwise(0)
    sums = stored(sums.withColumn("own", own), "trie-head")
    among = _above(sums.select(F.col("head").alias("path"), "own"), 0).groupBy("head").agg(F.sum("own").alias("saved"), F.count_if(F.length("path") == F.length("head") + TOKEN).alias("heads"))
    parents = sums.select(F.col("head").alias("parent"), F.col("conv_id").alias("parent_id"))
    parent_of = lambda path: F.when(F.length(path) > 0, F.expr(f"substring({path}, 1, length({path}) - {TOKEN})"))
    head_nodes = sums.join(among, "head").withColumn("parent", parent_of("head")).join(parents, "parent", "left").select(
        "conv_id",
        (F.length("head") / TOKEN).cast("long").alias("depth"),
        F.col("parent_id").alias("parent_conv_id"),
        "n_convs",
        (F.col("containers") + F.col("heads")).alias("n_children"),
        "n_leaves",
        (F.col("below") + F.col("saved")).alias("saved_tokens"),
        F.coalesce("ends", F.lit(NO_IDS)).alias("ends_sha256"),
    )
    held = nodes.withColumn("parent", parent_of("path")).join(parents, "parent", "left")
    return held.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "parent_id")).select(head_nodes.columns).unionByName(head_nodes)
