"""Dealing documents to shards by a consistent-hash ring with bounded loads."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipcast.llm.common import stored

#: Row numbers within a partition are the low bits of ``monotonically_increasing_id``.
ROW_BITS = 33


def ring(shards: int, virtual_nodes: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all virtual nodes in ring order, and the shard that owns each."""
    owners = np.repeat(np.arange(shards), virtual_nodes)
    names = [f"{s}/{v}" for s in range(shards) for v in range(virtual_nodes)]
    places = np.array([xxhash.xxh64_intdigest(x) for x in names], dtype=np.uint64).view(np.int64)
    order = np.argsort(places, kind="stable")
    return places[order], owners[order]


def fill(counts: np.ndarray, owners: np.ndarray, shards: int) -> list[tuple[int, int, int]]:
    """Cut the rows in ring order into runs ``first row, shard, first slot`` so that shard sizes differ by one at most.

    ``counts[i]`` rows lie before virtual node ``i`` and after the one before it; the
    last entry wraps to the first node. Each shard first takes the rows that hash to
    it, up to its capacity. What overflows goes on clockwise to the next shard with
    room, so only as many rows leave their own shard as balance demands.
    """
    total, nodes = int(counts.sum()), len(owners)
    own = owners[np.arange(len(counts)) % nodes]
    natural = np.bincount(own, weights=counts, minlength=shards)
    room = np.full(shards, total // shards)
    room[np.argsort(-natural, kind="stable")[:total % shards]] += 1
    taken, slots, runs, spilled, start = [], np.zeros(shards, dtype=np.int64), [], [], 0
    for i, n in enumerate(counts.tolist()):
        takes = min(n, int(room[own[i]]))
        room[own[i]] -= takes
        taken.append((start, takes, int(own[i])))
        spilled.append((start + takes, n - takes, i))
        start += n
    for first, left, i in spilled:
        while left:
            while not room[own[i % nodes]]:
                i += 1
            shard = int(own[i % nodes])
            takes = min(left, int(room[shard]))
            room[shard] -= takes
            taken.append((first, takes, shard))
            first, left = first + takes, left - takes
    for first, n, shard in sorted(x for x in taken if x[1]):
        runs.append((first, shard, int(slots[shard])))
        slots[shard] += n
    return runs


def shard_rows(rows: DataFrame, key: str, shards: int = 16, virtual_nodes: int = 64) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``: row counts differ by one at most, slots count from 0 without gaps.

    A row belongs to the virtual node that follows the hash of its key on the ring.
    Null keys share one place; repeated keys stay next to each other, also when
    they overflow. Columns already named ``shard`` or ``slot`` are replaced.

    The rows are sorted by ring position once. What reaches the driver is one count
    per virtual node and one per partition.
    """
    places, owners = ring(shards, virtual_nodes)
    columns = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    whole = F.struct(*[F.col(f"`{c}`") for c in columns])

    @F.pandas_udf("int")
    def node_after(place: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(places, place.to_numpy()).astype(np.int32))

    placed = (rows.select(whole.alias("row"), F.xxhash64(F.col(f"`{key}`")).alias("place"))
              .withColumn("tie", F.monotonically_increasing_id())
              .repartitionByRange("place", "tie").sortWithinPartitions("place", "tie")
              .select("row", node_after("place").alias("node"), F.monotonically_increasing_id().alias("at")))
    placed = stored(placed, "ring-order")
    parts = placed.groupBy(F.shiftright("at", ROW_BITS).alias("part"), "node").count().toPandas()
    per_part = parts.groupby("part")["count"].sum().sort_index()
    before = dict(zip(per_part.index.tolist(), (per_part.cumsum() - per_part).tolist(), strict=True))
    counts = np.bincount(parts["node"].astype(int), weights=parts["count"].astype(float), minlength=len(owners) + 1)
    runs = np.array(fill(counts.astype(np.int64), owners, shards), dtype=np.int64).reshape(-1, 3)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch["at"].to_numpy()
            n = np.array([before[p] for p in (at >> ROW_BITS).tolist()], dtype=np.int64) + (at & ((1 << ROW_BITS) - 1))
            run = runs[np.searchsorted(runs[:, 0], n, side="right") - 1]
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(run[:, 1].astype(np.int32)),
                                              pa.array(run[:, 2] + n - run[:, 0])], ["row", "shard", "slot"])

    fields = [placed.schema["row"], T.StructField("shard", T.IntegerType()), T.StructField("slot", T.LongType())]
    return placed.select("row", "at").mapInArrow(assign, T.StructType(fields)).select("row.*", "shard", "slot")
