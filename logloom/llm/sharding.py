"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

Each shard owns many arcs of a ring.  A document belongs to the shard whose
arc its id hashes into.  A shard takes no more than its share; documents that
find it full continue clockwise to the next shard with room.  So all shards
hold the same number of documents, give or take one, and most documents keep
their shard when their number or the number of documents changes.

The ring is divided into a fixed number of cells, and only the number of
documents per cell is needed to decide what each shard takes; which document
of a cell goes where is settled by its rank in the cell.  Everything that
touches documents is built from Spark's own expressions.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.common import literal_table, saved, text_or_empty, with_group_rank

_CELL_BITS = 12
_CELLS = 1 << _CELL_BITS
_ARCS_PER_SHARD = 64


def ring_owners(shards: int) -> list[int]:
    """The shard that owns each cell of the ring.

    Every shard has virtual nodes at cells given by a hash of its number; a
    cell belongs to the first node at or after it.
    """
    nodes: dict[int, int] = {}
    for shard in range(shards):
        for replica in range(_ARCS_PER_SHARD):
            nodes.setdefault(zlib.crc32(f"shard {shard} node {replica}".encode()) % _CELLS, shard)
    owners, owner = [0] * _CELLS, nodes[min(nodes)]
    for cell in range(_CELLS - 1, -1, -1):
        owner = nodes.get(cell, owner)
        owners[cell] = owner
    return owners


def bounded_loads(loads: dict[int, int], shards: int) -> list[dict]:
    """What each shard takes of each cell, given the documents per cell.

    Returns rows cell, first and last rank of the documents taken, shard, and
    slot of the first one.
    """
    total, owners = sum(loads.values()), ring_owners(shards)
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    used, taken = [0] * shards, []
    waiting = [(cell, 0, loads[cell], cell) for cell in sorted(loads)]
    while waiting:
        moved = []
        for cell, rank, left, at in waiting:
            shard = owners[at]
            fits = min(left, room[shard] - used[shard])
            if fits:
                taken.append({"cell": cell, "first": rank, "last": rank + fits - 1, "shard": shard, "slot": used[shard]})
                used[shard] += fits
            if left > fits:
                onward = (at + 1) % _CELLS
                while used[owners[onward]] == room[owners[onward]]:
                    onward = (onward + 1) % _CELLS
                moved.append((cell, rank + fits, left - fits, onward))
        waiting = moved
    return taken


def assign_shards(docs: DataFrame, shards: int = 16, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """A shard and a slot for every document.

    Returns doc_id, size (UTF-8 bytes plus 1), text_crc32, shard (from 0) and
    slot (from 0 without gaps in each shard).  The number of documents per
    shard differs by one at most.  Null texts have no bytes; null ids hash to
    one cell and spread like any full cell; repeated rows are placed as often
    as they occur; an empty table gives no rows; other columns are ignored.
    """
    text = text_or_empty(text_column)
    rows = saved(docs.select(
        F.col(id_column).alias("doc_id"), (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(F.col(id_column)), F.lit(_CELLS)).cast("int").alias("cell"),
        F.spark_partition_id().alias("part")))
    loads = {r["cell"]: r["count"] for r in rows.groupBy("cell").count().collect()}
    taken = literal_table(docs.sparkSession, bounded_loads(loads, shards),
                          "cell int, first bigint, last bigint, shard int, slot bigint")
    taken = taken.select(F.col("cell").alias("of_cell"), "first", "last", "shard", "slot")
    ranked = with_group_rank(rows, ["cell"], "part", [F.col("doc_id"), F.col("text_crc32")], "rank")
    # At most one row per cell and shard, so the table is small at any scale.
    return ranked.join(F.broadcast(taken), (F.col("cell") == F.col("of_cell"))
                       & F.col("rank").between(F.col("first"), F.col("last"))).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("slot") + F.col("rank") - F.col("first")).alias("slot"))
