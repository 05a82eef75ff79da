"""Assign documents to shards with Maglev consistent hashing (Eisenbud et al., NSDI 2016).

Each shard has its own permutation of the lookup table's slots, and the shards claim their next free
slot in round-robin order. Slot counts therefore differ by at most one, and adding or removing a
shard reassigns few of the other shards' slots. A document goes to the shard that owns the slot its
key hashes to.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence
from itertools import cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit, pmod, posexplode, split, xxhash64

# Must be prime. With at least 100 slots per shard, slot counts differ by at most 1%.
DEFAULT_SLOTS = 65_537

# The lookup table is broadcast, so its size is capped. It does not depend on the data.
MAX_SLOTS = 2**22

Shards = int | Sequence[int]


def with_shard(
    df: DataFrame, shards: Shards, key: str = "doc_id", slots: int = DEFAULT_SLOTS
) -> DataFrame:
    """Add a ``shard`` column based on the hash of ``key``, without a shuffle.

    ``shards`` is either a shard count or a list of shard ids. Keep ``slots`` constant when the
    shards change, so that most rows stay in the same shard.

    Only the key column is read, so other columns may contain anything. Rows with equal keys,
    including duplicates, go to the same shard, as do all rows with a null key.
    """
    lookup = build_lookup_table(df.sparkSession, shards, slots)
    slot = pmod(xxhash64(df[key].cast("string")), lit(slots))
    return (
        df.drop("shard")
        .join(broadcast(lookup), slot == lookup["slot"])
        .drop(lookup["slot"])
    )


def write_shards(df: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by ``shard``. Large shards are split across tasks."""
    df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def build_lookup_table(
    spark: SparkSession, shards: Shards, slots: int = DEFAULT_SLOTS
) -> DataFrame:
    """Return a DataFrame that maps each ``slot`` to its ``shard``."""
    assignments_csv = lit(",".join(map(str, assign_slots(shards, slots))))
    assignments = split(assignments_csv, ",").cast("array<int>")
    return spark.range(0, 1, 1, 1).select(
        posexplode(assignments).alias("slot", "shard")
    )


def assign_slots(shards: Shards, slots: int = DEFAULT_SLOTS) -> list[int]:
    """Return the shard id of each slot. The result does not depend on the order of ``shards``."""
    shard_ids = sorted(set(range(shards) if isinstance(shards, int) else shards))
    if not 0 < len(shard_ids) <= slots <= MAX_SLOTS or not _is_prime(slots):
        raise ValueError(
            f"slots must be a prime from the number of shards up to {MAX_SLOTS}"
        )
    assignments: list[int | None] = [None] * slots
    round_robin = cycle(
        [(shard, _slot_permutation(shard, slots)) for shard in shard_ids]
    )
    for shard, preferences in islice(round_robin, slots):
        assignments[next(slot for slot in preferences if assignments[slot] is None)] = (
            shard
        )
    return assignments


def _slot_permutation(shard: int, slots: int) -> Iterator[int]:
    """Return a shard's slot preference order. ``slots`` is prime, so any stride visits every slot."""
    shard_hash = int.from_bytes(hashlib.sha256(str(shard).encode()).digest(), "big")
    quotient, offset = divmod(shard_hash, slots)
    stride = 1 + quotient % (slots - 1)
    return ((offset + i * stride) % slots for i in range(slots))


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % factor for factor in range(2, math.isqrt(number) + 1)
    )
