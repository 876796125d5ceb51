"""Shards of nearly equal bytes whose rows have similar metadata.

A k-d tree splits the rows: each node is cut at the weighted median of its
widest metadata dimension, weights being bytes, until every leaf is one shard.
The medians come from histograms that Spark sums over all rows; the driver
sees a bounded number of histogram cells per level and never a row.  Rows of
one metadata value are told apart by a hash, so a value that a third of all
rows share is cut like any other.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from staffline.llm.staging import stored

#: Values of a dimension, and parts into which rows of the cut value fall by hash.
CODES = 1024
TIE_PARTS = 4096
#: Parts of a shard that are numbered on their own.
SLOT_PARTS = 64


@dataclass
class Node:
    """A box of the metadata space that takes `shards` shards from `first` on."""

    first: int
    shards: int
    sides: list[tuple[str, bool, int]] = field(default_factory=list)

    def holds(self) -> Column:
        inside = F.lit(True)
        for key, below, cut in self.sides:
            inside &= F.col(key) < cut if below else F.col(key) >= cut
        return inside


def _code(df: DataFrame, name: str) -> Column:
    """A dimension as one of CODES values; numbers keep their order, names are hashed."""
    if isinstance(df.schema[name].dataType, StringType):
        return F.pmod(F.xxhash64(name), F.lit(CODES))
    return F.least(F.floor(F.log2(1 + F.abs(F.coalesce(F.col(name), F.lit(0)))) * 32), F.lit(CODES - 1))


def _node_of(nodes: list[Node]) -> Column:
    found = F.lit(None).cast("int")
    for at, node in enumerate(nodes):
        found = F.when(node.holds(), at).otherwise(found)
    return found


def _halve(before: int, cells: list[tuple[int, int]], target: float) -> tuple[int, int]:
    """The cell at whose lower edge the weight comes closest to the target, and the weight before it."""
    for value, weight in cells:
        if before + weight / 2 >= target:
            return value, before
        before += weight
    return cells[-1][0] + 1, before


def _split(rows: DataFrame, nodes: list[Node], keys: list[str]) -> list[Node]:
    """Cut every node of more than one shard; two passes over the metadata."""
    wide = [n for n in nodes if n.shards > 1]
    placed = rows.withColumn("node", _node_of(wide)).where("node IS NOT NULL")
    cells: dict[tuple[int, str], list[tuple[int, int]]] = {}
    for node, key, code, weight in sorted(
            placed.select("node", "size", F.explode(F.create_map(*(x for k in keys for x in (F.lit(k), F.col(k) / TIE_PARTS)))).alias("key", "value"))
            .groupBy("node", "key", F.floor("value").alias("code")).agg(F.sum("size")).collect()):
        cells.setdefault((node, key), []).append((code, weight))
    cuts = {}
    for at, node in enumerate(wide):
        own = {k: cells[at, k] for k in keys if (at, k) in cells}
        if own:
            key = max(own, key=lambda k: own[k][-1][0] - own[k][0][0])
            target = sum(w for _, w in own[key]) * (node.shards // 2) / node.shards
            before = 0
            for code, weight in own[key]:
                if before + weight >= target:
                    break
                before += weight
            cuts[at] = key, code, before, target
    at_cut = F.lit(False)
    part = F.lit(None).cast("long")
    for at, (key, code, _, _) in cuts.items():
        here = (F.col("node") == at) & (F.floor(F.col(key) / TIE_PARTS) == code)
        at_cut, part = at_cut | here, F.when(here, F.col(key)).otherwise(part)
    fine: dict[int, list[tuple[int, int]]] = {}
    for at, value, weight in sorted(placed.where(at_cut).groupBy("node", part.alias("value")).agg(F.sum("size")).collect()):
        fine.setdefault(at, []).append((value, weight))
    halves = [n for n in nodes if n.shards == 1]
    for at, node in enumerate(wide):
        key, cut = keys[0], 0
        if at in cuts:
            key, _, before, target = cuts[at]
            cut, _ = _halve(before, fine[at], target)
        few = node.shards // 2
        halves += [Node(node.first, few, [*node.sides, (key, True, cut)]),
                   Node(node.first + few, node.shards - few, [*node.sides, (key, False, cut)])]
    return halves


def kd_shards(df: DataFrame, shards: int, dimensions: list[str], id_column: str = "doc_id",
              text_column: str = "text", row_overhead: int = 16) -> DataFrame:
    """Give every row a shard from 0 to `shards` - 1 and a gapless slot in it.

    A row's size is the UTF-8 length of its text (null: none) plus
    `row_overhead`.  Shards differ by about one row or, in large tables, by
    a few thousandths of their size.  Null keys and metadata are values like others, repeated rows
    get slots of their own, an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    tie = lambda name: F.pmod(F.xxhash64(F.lit(name), F.col(id_column), text), F.lit(TIE_PARTS))
    keys = [f"key_{i}" for i in range(len(dimensions))]
    rows = stored(df.select(
        F.col(id_column), (F.octet_length(text) + row_overhead).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        *((_code(df, name) * TIE_PARTS + tie(name)).cast("long").alias(k) for k, name in zip(keys, dimensions))), "shard-metadata")
    nodes = [Node(0, shards)]
    while any(n.shards > 1 for n in nodes):
        nodes = _split(rows, nodes, keys)
    nodes.sort(key=lambda n: n.first)
    placed = rows.withColumn("shard", _node_of(nodes)).withColumn("part", F.pmod(F.xxhash64(id_column, "text_crc32"), F.lit(SLOT_PARTS)))
    part_sizes = placed.groupBy("shard", "part").agg(F.count("*").alias("n"))
    starts = part_sizes.selectExpr("shard", "part", "sum(n) OVER (PARTITION BY shard ORDER BY part) - n AS start")
    return placed.join(F.broadcast(starts), ["shard", "part"]).select(
        id_column, "size", "text_crc32", F.col("shard").cast("int"),
        F.expr(f"start + row_number() OVER (PARTITION BY shard, part ORDER BY {id_column}, text_crc32) - 1").cast("long").alias("slot"))
