"""The tree of common beginnings of conversations, and what caching them would save.

Turns are encoded by a dictionary, so a conversation is a short row of
numbers.  Equal conversations collapse into one entry.  The entries are sorted
over all tasks, and each run of neighbours (a shard) builds a ternary search tree:
inserting the median first keeps it balanced.  One pass over its nodes from the
last to the first adds up members, leaves and savings without recursion.

A shard sees all of a node unless the node lies on the path of its first or
last entry; only such nodes can go on in the next shard.  These boundary nodes
are merged in the order of the shards, with one open path in memory.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from staffline.llm.arrow import map_rows
from staffline.llm.staging import stored

#: Turns of one shard, but for an entry that alone has more.
SHARD_TURNS = 200_000


class TernaryTree:
    """Sequences of turn numbers; node 0 is the root, later nodes never lie above earlier ones."""

    def __init__(self) -> None:
        self.turn, self.chars, self.up, self.depth = [-1], [0], [-1], [0]
        self.low, self.high, self.down = [0], [0], [0]
        self.members, self.smallest, self.ends = [0], [None], [None]

    def child(self, node: int, turn: int, chars: int | None = None) -> int:
        """The child of a node for a turn; it is made if `chars` says how long the turn is."""
        links, at = self.down, node
        while links[at]:
            at = links[at]
            if turn == self.turn[at]:
                return at
            links = self.low if turn < self.turn[at] else self.high
        if chars is None:
            raise KeyError(turn)
        new = links[at] = len(self.turn)
        for values, value in ((self.turn, turn), (self.chars, chars), (self.up, node), (self.depth, self.depth[node] + 1), (self.low, 0),
                              (self.high, 0), (self.down, 0), (self.members, 0), (self.smallest, None), (self.ends, None)):
            values.append(value)
        return new

    def insert(self, turns: list[int], chars: list[int], copies: int, smallest: int, key: bytes) -> None:
        at = 0
        for turn, size in zip(turns, chars):
            at = self.child(at, turn, size)
        self.members[at], self.smallest[at], self.ends[at] = copies, smallest, key

    def path(self, turns: list[int]) -> list[int]:
        """The nodes from the root to where a sequence ends."""
        nodes = [0]
        for turn in turns:
            nodes.append(self.child(nodes[-1], turn))
        return nodes


def balanced(n: int) -> Iterator[int]:
    """0 to n - 1, each range by its median first."""
    ranges = [(0, n)]
    for first, end in ranges:
        if first < end:
            middle = (first + end) // 2
            yield middle
            ranges += (first, middle), (middle + 1, end)


def shard_nodes(entries: list[tuple]) -> Iterator[tuple]:
    """(place, depth, turn, chars, smallest, above, above_place, members, children, leaves, saved, ends) per node.

    Entries are (turns, chars, copies, smallest id, key) in order.  Boundary
    nodes have a place, from the root on; their sums leave out what lies below
    other boundary nodes, except for the members.  Other nodes have none, and name
    what is above them by its smallest id or, for a boundary node, by its place.
    """
    tree = TernaryTree()
    for at in balanced(len(entries)):
        tree.insert(*entries[at])
    boundary = list(dict.fromkeys(tree.path(entries[0][0]) + tree.path(entries[-1][0])))
    place: list[int | None] = [None] * len(tree.turn)
    for at, node in enumerate(boundary):
        place[node] = at
    children, leaves, saved = ([0] * len(tree.turn) for _ in range(3))
    for node in range(len(tree.turn) - 1, -1, -1):
        above = tree.up[node]
        if place[node] is None:
            leaves[node] += not children[node]
            saved[node] += (tree.members[node] - 1) * tree.chars[node]
            children[above] += 1
            leaves[above] += leaves[node]
            saved[above] += saved[node]
        if node:
            tree.members[above] += tree.members[node]
            known = tree.smallest[above]
            tree.smallest[above] = tree.smallest[node] if known is None else min(known, tree.smallest[node])
    rest = (node for node in range(len(tree.turn)) if place[node] is None)
    for node in (*boundary, *rest):
        above = tree.up[node]
        inner = place[node] is None and place[above] is None
        yield (place[node], tree.depth[node], tree.turn[node], tree.chars[node], tree.smallest[node], tree.smallest[above] if inner else None,
               place[above] if place[node] is None else None, tree.members[node], children[node], leaves[node], saved[node], tree.ends[node])


def merged_boundaries(rows: Iterable[tuple]) -> Iterator[tuple]:
    """(node, above, depth, smallest, members, children, leaves, saved, ends, parts) from all boundary nodes in order.

    Rows are (shard, place, depth, turn, chars, smallest, members, children,
    leaves, saved, ends).  `parts` names the (shard, place) of which a node is made.
    """
    path: list[dict] = []

    def close(depth: int) -> Iterator[tuple]:
        while len(path) > depth:
            node = path.pop()
            node["leaves"] += not node["children"]
            node["saved"] += (node["members"] - 1) * node["chars"]
            if path:
                path[-1]["children"] += 1
                path[-1]["leaves"] += node["leaves"]
                path[-1]["saved"] += node["saved"]
            yield (node["node"], path[-1]["node"] if path else None, len(path), node["smallest"], node["members"], node["children"],
                   node["leaves"], node["saved"], node["ends"], node["parts"])

    for at, (shard, place, depth, turn, chars, smallest, members, children, leaves, saved, ends) in enumerate(rows):
        if len(path) > depth and path[depth]["turn"] == turn:
            node = path[depth]
            node["smallest"] = min(node["smallest"], smallest)
            node["ends"] = node["ends"] or ends
        else:
            yield from close(depth)
            node = {"node": at, "turn": turn, "chars": chars, "smallest": smallest, "ends": ends, "members": 0, "children": 0, "leaves": 0,
                    "saved": 0, "parts": []}
            path.append(node)
        for name, value in (("members", members), ("children", children), ("leaves", leaves), ("saved", saved)):
            node[name] += value
        node["parts"].append({"shard": shard, "place": place})
    yield from close(0)


def encoded_conversations(turns: DataFrame, id_column: str, turn_column: str, role_column: str, text_column: str) -> DataFrame:
    """(conv_id, turns, chars, sequence): turn numbers in order, how long each text is, and a digest of the numbers."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_column, text_column))
    digest = F.unhex(F.sha2(F.concat_ws("\n", F.length(role).cast("string"), role, text), 256))
    rows = turns.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("conv_id"), F.col(turn_column).alias("at"),
        F.when(F.col(turn_column).isNotNull() | F.col(role_column).isNotNull() | F.col(text_column).isNotNull(), digest).alias("digest"),
        F.length(text).alias("chars"))
    rows = stored(rows, "turn-digests")
    words = stored(rows.where("digest IS NOT NULL").select("digest").distinct().withColumn("turn", F.monotonically_increasing_id()),
                   "turn-dictionary")
    place = F.when(F.col("turn").isNotNull(), F.struct("at", "digest", "turn", "chars"))
    lists = rows.join(words, "digest", "left").groupBy("conv_id").agg(F.sort_array(F.collect_list(place)).alias("found"))
    lists = lists.select("conv_id", F.col("found.turn").alias("turns"), F.col("found.chars").alias("chars"))
    return lists.withColumn("sequence", F.unhex(F.sha2(F.array_join(F.col("turns").cast("array<string>"), ","), 256)))


def prefix_trie(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role",
                text_column: str = "text", shard_turns: int = SHARD_TURNS) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree, and (conv_id, sequence): the turns that every conversation has in all.

    A node stands for a beginning that conversations share, with `depth` turns of
    equal role and text; the root has none.  It has its smallest member
    `conv_id`, that of the node above it (`parent_conv_id`), the numbers of its
    members, children and leaves, and `saved_chars`: what its subtree saves if the text
    of every node is processed once and not once per member.  `sequence` is set
    where conversations end.

    Turns count in order, null first; those of one place by a digest of
    what they say.  Null roles and texts are empty.  A row with an id alone, all
    else being null, stands for a conversation that may have no turns; rows without
    an id belong to none.  No conversations have no root.  A task holds
    the turn numbers of one conversation, never its texts.
    """
    lists = stored(encoded_conversations(turns, id_column, turn_column, role_column, text_column), "encoded-conversations")
    entries = lists.groupBy("sequence", "turns", "chars").agg(F.count("*").alias("copies"), F.min("conv_id").alias("smallest"))

    def step(rows: Iterator[tuple]) -> Iterable[tuple]:
        held, size, chunk = [], 0, 0
        for entry in rows:
            if held and size + len(entry[0]) > shard_turns:
                yield from ((shard(chunk), *node) for node in shard_nodes(held))
                held, size, chunk = [], 0, chunk + 1
            held.append(entry)
            size += len(entry[0]) + 1
        if held:
            yield from ((shard(chunk), *node) for node in shard_nodes(held))

    def shard(chunk: int) -> int:
        return (TaskContext.get().partitionId() << 32) + chunk

    long = lambda *names: [StructField(n, LongType()) for n in names]
    sums = [*long("members", "children", "leaves", "saved"), StructField("ends", BinaryType())]
    schema = StructType([*long("shard", "place", "depth", "turn", "chars", "smallest", "above", "above_place"), *sums])
    nodes = stored(map_rows(entries.repartitionByRange("turns").sortWithinPartitions("turns")
                            .select("turns", "chars", "copies", "smallest", "sequence"), step, schema), "shard-nodes")

    parts = ArrayType(StructType(long("shard", "place")))
    edges = nodes.where("place IS NOT NULL").drop("above", "above_place").repartition(1).sortWithinPartitions("shard", "place")
    merged = stored(map_rows(edges, merged_boundaries, StructType([*long("node", "above_node", "depth", "smallest"), *sums, StructField("parts", parts)])),
                    "boundary-nodes")
    above = merged.select(F.col("node").alias("above_node"), F.col("smallest").alias("above"))
    names = merged.select(F.col("smallest").alias("merged_above"), F.inline("parts")).withColumnRenamed("place", "above_place")
    inner = nodes.where("place IS NULL").join(names, ["shard", "above_place"], "left").withColumn("above", F.coalesce("merged_above", "above"))
    shown = ["smallest AS conv_id", "depth", "above AS parent_conv_id", "members AS n_convs", "children AS n_children", "leaves AS n_leaves",
             "saved AS saved_chars", "ends AS sequence"]
    return inner.selectExpr(*shown).unionByName(merged.join(above, "above_node", "left").selectExpr(*shown)), lists.select("conv_id", "sequence")


def member_digests(members: DataFrame) -> DataFrame:
    """(sequence, ends_sha256): SHA-256 of the ids with equal turns, ascending and joined by commas.

    Ids are sorted and joined in pieces over all tasks; the task that hashes a
    large group reads few pieces and holds one at a time.
    """
    def join(rows: Iterator[tuple]) -> Iterable[tuple]:
        last, ids = None, []
        for sequence, conv in rows:
            if ids and (sequence != last or len(ids) == 10_000):
                yield last, ids[0], ",".join(map(str, ids))
                ids = []
            last = sequence
            ids.append(conv)
        if ids:
            yield last, ids[0], ",".join(map(str, ids))

    def digest(rows: Iterator[tuple]) -> Iterable[tuple]:
        last, found = None, sha256()
        for sequence, _, ids in rows:
            if last is not None and sequence != last:
                yield last, found.hexdigest()
                found = sha256()
            found.update((b"," if sequence == last else b"") + ids.encode())
            last = sequence
        if last is not None:
            yield last, found.hexdigest()

    pieces = map_rows(members.select("sequence", "conv_id").repartitionByRange("sequence", "conv_id").sortWithinPartitions("sequence", "conv_id"), join,
                      StructType.fromDDL("sequence binary, first long, ids string"))
    return map_rows(pieces.repartition("sequence").sortWithinPartitions("sequence", "first"), digest,
                    StructType.fromDDL("sequence binary, ends_sha256 string"))
