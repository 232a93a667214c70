"""Place rows on shards by weighted hash draws down a tree of regions, racks and shards."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree."""
    region: int
    rack: int
    shard: int
    weight: float = 1.0


def layout(shards: int, racks: int = 2, per_rack: int = 4) -> list[Shard]:
    """``shards`` equal shards.  Each has a fixed place, whatever their number: racks fill up one after another,
    then regions, so a larger layout holds the smaller ones."""
    return [Shard(i // (racks * per_rack), i // per_rack, i) for i in range(shards)]


def grown(tree: list[Shard], weight: float = 1.0, racks: int = 2, per_rack: int = 4) -> list[Shard]:
    """The tree with one more shard, at the next place of ``layout``."""
    i = max((s.shard for s in tree), default=-1) + 1
    return [*tree, Shard(i // (racks * per_rack), i // per_rack, i, weight)]


def arrival(key: Column, shard: Shard) -> Column:
    """When the shard arrives in the key's draw: an exponential time at the rate of its weight, set by the hash of
    the key and the shard.  A shard whose weight grows only comes earlier."""
    even = (F.xxhash64(key, F.lit(shard.shard)).bitwiseAND((1 << 52) - 1) + F.lit(0.5)) / F.lit(float(1 << 52))
    return F.struct((-F.log(even) / F.lit(float(shard.weight))).alias("time"), F.lit(shard.shard).alias("shard"))


def place(key: Column, tree: list[Shard]) -> Column:
    """The key's shard, by draws among the regions, the region's racks and the rack's shards.

    A rack arrives with its first shard and a region with its first rack.  The earliest of several exponential times
    is exponential at the rate of their sum, so every level is a weighted draw among its subtrees.  As no other
    arrival changes with a shard's weight, a new or heavier shard takes rows only into itself, and one that is lost
    or lighter only gives some away."""
    def first(arrivals: list[Column]) -> Column:
        return F.least(*arrivals) if len(arrivals) > 1 else arrivals[0]

    regions: dict[int, dict[int, list[Column]]] = {}
    for s in tree:
        if s.weight > 0:
            regions.setdefault(s.region, {}).setdefault(s.rack, []).append(arrival(key, s))
    if not regions:
        raise ValueError("the tree needs a shard with a positive weight")
    return first([first([first(shards) for shards in racks.values()]) for racks in regions.values()])["shard"]


def shard_rows(docs: DataFrame, tree: list[Shard], id_col: str = "doc_id", runs: int = 64) -> DataFrame:
    """``docs`` with ``shard`` and ``grown_shard`` (the shard after one more is added) from the id alone, and
    ``slot``, the row's place in its shard, gapless from 0.

    Slots follow a hash of the id through ``runs`` runs of each shard, numbered apart and offset by the sizes of
    the runs before, so a shard is never sorted in one task.  A null id is a key like any other; rows that share an
    id share a shard and take neighbouring slots in any order.
    """
    key = F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    placed = docs.withColumns({"shard": place(key, tree).cast("int"), "grown_shard": place(key, grown(tree)).cast("int"),
                               "_run": F.pmod(F.xxhash64(key), F.lit(runs)).cast("int")})
    before = Window.partitionBy("shard").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("shard", "_run").agg(F.count(F.lit(1)).alias("_n"))
               .select("shard", "_run", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    order = Window.partitionBy("shard", "_run").orderBy(F.col(id_col))
    # At most shards x runs offsets, whatever the number of rows.
    return (placed.withColumn("_at", F.row_number().over(order) - 1).join(F.broadcast(offsets), ["shard", "_run"])
            .withColumn("slot", (F.col("_before") + F.col("_at")).cast("long")).drop("_run", "_at", "_before"))
