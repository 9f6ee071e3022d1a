"""Even, stable placement of rows on shards through a permutation-filled table.

Every shard walks the slots of a prime-sized table in an order of its own
and the shards take turns to claim their next free slot. The finished table
gives each shard the same number of slots, give or take one, and adding or
removing a shard moves few slots besides those it gains or loses. A row's
key hashes to a slot, so placement is one look-up in a broadcast table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.expressions import read_documents

#: Slots of the table. Prime, so that every step size visits every slot; its
#: size is fixed and bounds what is broadcast.
TABLE_SLOTS = 65_537
SHARDS = 128


def fill_slots(shards: list[str], slots: int = TABLE_SLOTS) -> list[int]:
    """The index of the owning shard for each slot.

    ``slots`` must be a prime no smaller than the number of shards; shard
    names must differ, as a name alone determines its preferences.
    """
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shard names must be distinct, and at least one is needed")
    if slots < len(shards) or any(slots % n == 0 for n in range(2, int(slots**0.5) + 1)):
        raise ValueError("slots must be a prime no smaller than the number of shards")
    position, step = [], []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        position.append(int.from_bytes(digest[:8], "little") % slots)
        step.append(int.from_bytes(digest[8:16], "little") % max(1, slots - 1) + 1)
    owner, free = [-1] * slots, slots
    while free:
        for shard in range(len(shards)):
            at = position[shard]
            while owner[at] >= 0:
                at = (at + step[shard]) % slots
            owner[at] = shard
            position[shard] = at
            free -= 1
            if not free:
                break
    return owner


def assign_shards(
    df: DataFrame, key: str = "doc_id", shards: list[str] | None = None, slots: int = TABLE_SLOTS
) -> DataFrame:
    """One row per input row: the key, its ``slot`` and its ``shard`` name.

    Rows with equal keys share a shard, so repeated rows stay together. Rows
    without a key are spread by a hash of all their columns. An empty table
    gives an empty result.
    """
    names = shards or [f"shard-{n:05d}" for n in range(SHARDS)]
    owner = fill_slots(names, slots)
    table = df.sparkSession.createDataFrame(
        [(slot, names[shard]) for slot, shard in enumerate(owner)], "slot int, shard string"
    )
    plain = [c for c, kind in df.dtypes if "map<" not in kind and "variant" not in kind]
    spread: Column = F.xxhash64(*[F.col(f"`{c}`") for c in plain])
    hashed = F.when(F.col(key).isNull(), spread).otherwise(F.xxhash64(F.col(key)))
    placed = df.select(F.col(key), F.pmod(hashed, F.lit(slots)).cast("int").alias("slot"))
    return placed.join(F.broadcast(table), "slot").select(key, "slot", "shard")


def document_shards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document."""
    return assign_shards(read_documents(spark, data_dir).select("doc_id", "text"))
