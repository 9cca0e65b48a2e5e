"""Shards of near-equal bytes from groups that must stay together.

Karmarkar-Karp differencing: a partial partition lists one bin per shard. The
two partial partitions with the largest spread between their bins are combined
in opposite order, the fullest bin of one with the emptiest of the other, until
one is left. Groups are dealt by hash to cells that run this side by side, and
the cells' partitions, of one small row per bin, are combined in the same way.
"""

import heapq
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import numbered

_GROUPS_PER_CELL = 50_000
_MOST_CELLS = 4096


def difference(partitions: list[list[tuple[int, object]]], ways: int) -> list[list[object]]:
    """Combine partial partitions into ``ways`` bins; returns the members of each bin.

    A partial partition is a list of up to ``ways`` bins (size, member).
    """
    size = itemgetter(0)
    heap = []
    for number, bins in enumerate(partitions):
        bins = sorted(bins, key=size, reverse=True)
        heap.append((_spread(bins, ways), number, bins))
    heapq.heapify(heap)
    number = len(heap)
    while len(heap) > 1:
        _, _, first = heapq.heappop(heap)
        _, _, second = heapq.heappop(heap)
        apart = ways - len(second)  # bins of the first that meet an empty one
        bins = first[:apart] + second[:max(0, ways - len(first))]
        for (a, left), (b, right) in zip(first[apart:], reversed(second[max(0, ways - len(first)):])):
            bins.append((a + b, (left, right)))
        bins.sort(key=size, reverse=True)
        heapq.heappush(heap, (_spread(bins, ways), number, bins))
        number += 1
    bins = [tree for _, tree in heap[0][2]] if heap else []
    return [_members(tree) for tree in bins] + [[] for _ in range(ways - len(bins))]


def _spread(bins: list[tuple[int, object]], ways: int) -> int:
    """The spread, negated for a heap that pops the least."""
    return (bins[-1][0] if len(bins) == ways else 0) - bins[0][0]


def _members(tree: object) -> list[object]:
    """The leaves of nested pairs; a leaf is anything but a tuple."""
    found, rest = [], [tree]
    while rest:
        part = rest.pop()
        if isinstance(part, tuple):
            rest.extend(part)
        else:
            found.append(part)
    return found


def balanced_shards(docs: DataFrame, shards: int = 40, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard, slot.

    Sizes are the UTF-8 bytes of the text plus 16; equal texts share a shard,
    NULL counting as empty, and the shards' bytes are as equal as groups
    allow. Slots number the rows of a shard from 0 in order of doc_id.
    Repeated rows stay repeated; further columns of ``docs`` are ignored.
    """
    plain = F.coalesce(docs[text], F.lit(""))
    rows = docs.select(docs[doc_id].alias("doc_id"),
                       (F.octet_length(plain) + F.lit(16)).cast("long").alias("size"),
                       F.crc32(plain).alias("text_crc32"), F.md5(plain).alias("key")).checkpoint()
    groups = rows.groupBy("key").agg(F.sum("size").alias("size")).checkpoint()
    cells = min(_MOST_CELLS, 1 + groups.count() // _GROUPS_PER_CELL)

    def divide(cell: pa.Table) -> pa.Table:
        keys = cell["key"].to_pylist()
        bins = difference([[(s, i)] for i, s in enumerate(cell["size"].to_pylist())], shards)
        places = [(keys[i], part) for part, members in enumerate(bins) for i in members]
        return pa.table({"key": pa.array([k for k, _ in places], pa.string()),
                         "cell": pa.array([cell["cell"][0].as_py()] * len(places), pa.int32()),
                         "part": pa.array([p for _, p in places], pa.int32())})

    parts = (groups.withColumn("cell", F.pmod(F.xxhash64("key"), F.lit(cells)).cast("int"))
             .groupBy("cell").applyInArrow(divide, "key string, cell int, part int").checkpoint())
    sums = (parts.join(groups, "key").groupBy("cell", "part").agg(F.sum("size").alias("size"))
            .orderBy("cell", "part").collect())  # cells * shards rows at most
    cells_bins: dict[int, list[tuple[int, object]]] = {}
    for place, row in enumerate(sums):
        cells_bins.setdefault(row["cell"], []).append((row["size"], place))
    homes = [(sums[place]["cell"], sums[place]["part"], shard)
             for shard, places in enumerate(difference(list(cells_bins.values()), shards))
             for place in places]
    table = docs.sparkSession.createDataFrame(homes, "cell int, part int, shard int")
    owners = parts.join(F.broadcast(table), ["cell", "part"]).select("key", "shard")
    dealt = numbered(rows.join(owners, "key").drop("key"), "place",
                     F.col("shard"), F.col("doc_id"), F.col("text_crc32")).checkpoint()
    starts = F.broadcast(dealt.groupBy("shard").agg(F.min("place").alias("start")))  # one row per shard
    return dealt.join(starts, "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("start")).alias("slot"))
