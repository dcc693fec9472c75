"""Shards of near equal bytes, through fixed virtual slots and a versioned slot-to-shard map.

A record's slot follows from hashes alone. Rebalancing edits the small map, so only the records of
the slots that it moves have to be copied. All work on records is done by built-in functions.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit, pmod, when, xxhash64

from placewise.sources.folder import Folder

UNASSIGNED = -1


@dataclass(frozen=True)
class ShardMap:
    """The shard of each slot, and the columns whose hashes choose a record's slot.

    Records that are equal in ``group`` share a slot. Only the groups that outweigh a shard, whose
    hashes are listed as ``oversized``, are dealt over all slots by ``key``. The groups of an
    ``overfull`` slot, which are too heavy only together, each move whole to another slot.

    A map stored without ``oversized`` deals every record of its overfull slots by ``key``.
    """

    version: int
    shards: int
    key: str
    group: str
    shard_of: list[int]
    overfull: list[int]
    oversized: list[int] | None = None

    @classmethod
    def load(cls, folder: Folder, version: int | None = None) -> "ShardMap | None":
        """The given version or the latest one; None if there is no such version."""
        stored = folder.read_report(
            f"v{len(folder.names()) if version is None else version:06}"
        )
        return stored and cls(**stored)

    def slot(self) -> Column:
        """Each record's virtual slot."""
        by_group, elsewhere, by_key = (
            pmod(xxhash64(*columns), len(self.shard_of)).cast("int")
            for columns in (
                [self.group],
                [self.group, lit("overfull")],
                [self.group, self.key],
            )
        )
        if self.oversized is None:
            return when(by_group.isin(self.overfull), by_key).otherwise(by_group)
        whole = when(by_group.isin(self.overfull), elsewhere).otherwise(by_group)
        return when(xxhash64(self.group).isin(self.oversized), by_key).otherwise(whole)

    def shard(self) -> Column:
        """Each record's shard. The map is a constant in the plan, so there is no join."""
        return from_json(lit(str(self.shard_of)), "array<int>")[self.slot()]


def balance_shards(
    records: DataFrame,
    size: Column,
    shards: int,
    folder: Folder,
    slots: int = 4096,
    tolerance: float = 0.02,
    key: str = "doc_id",
    group: str = "text",
) -> ShardMap:
    """Measure the bytes of every slot and publish the next version of the map in ``folder``.

    The first version fixes ``slots``, ``key`` and ``group``. A later one starts from the version
    before and moves slots only until no shard is lighter than another by ``tolerance`` of the mean,
    or no move helps. Each version finds the oversized groups anew. Earlier versions stay readable.

    Null is a key and a group like any other, and a null size is 0. Records that are equal in both
    always share a slot. An empty table gives a map that deals the slots evenly.
    """
    first = ShardMap(0, shards, key, group, [UNASSIGNED] * slots, [])
    current = replace(ShardMap.load(folder) or first, oversized=[])
    if not 1 <= shards <= len(current.shard_of):
        raise ValueError(
            f"cannot make {shards} shards of {len(current.shard_of)} slots"
        )
    loads = _compute_slot_loads(records, size, current)
    fair_share = sum(loads) / shards
    if overfull := _find_oversized_slots(loads, fair_share):
        # Fewer groups than there are shards can outweigh a shard's share, so few are collected.
        groups = records.where(current.slot().isin(overfull)).groupBy(
            xxhash64(current.group)
        )
        heavy = (
            groups.agg(F.sum(size).alias("load"))
            .where(col("load") > fair_share)
            .collect()
        )
        current = replace(current, oversized=sorted(hashed for hashed, _ in heavy))
        loads = _compute_slot_loads(records, size, current)
    if overfull := _find_oversized_slots(loads, fair_share):
        current = replace(current, overfull=sorted({*current.overfull, *overfull}))
        loads = _compute_slot_loads(records, size, current)
    shard_of = _rebalance_slots(current.shard_of, loads, shards, tolerance * fair_share)
    edited = replace(
        current, version=current.version + 1, shards=shards, shard_of=shard_of
    )
    folder.report(f"v{edited.version:06}", asdict(edited))
    return edited


def _compute_slot_loads(
    records: DataFrame, size: Column, shard_map: ShardMap
) -> list[int]:
    found = dict(records.groupBy(shard_map.slot()).agg(F.sum(size)).collect())
    return [found.get(slot) or 0 for slot in range(len(shard_map.shard_of))]


def _find_oversized_slots(loads: Sequence[int], limit: float) -> list[int]:
    return [slot for slot, load in enumerate(loads) if load > limit]


def _rebalance_slots(
    shard_of: Sequence[int], loads: Sequence[int], shards: int, slack: float
) -> list[int]:
    """Place the slots without a shard, heaviest first, then even out what is left to even."""
    held: list[list[int]] = [[] for _ in range(shards)]
    weight = [0] * shards

    def place(slot: int, shard: int) -> None:
        held[shard].append(slot)
        weight[shard] += loads[slot]

    def lightest() -> int:
        return min(range(shards), key=weight.__getitem__)

    def helpful_move() -> tuple[int, int] | None:
        for donor in sorted(range(shards), key=weight.__getitem__, reverse=True):
            gap = weight[donor] - min(weight)
            if gap > slack and (
                fit := [slot for slot in held[donor] if 0 < loads[slot] < gap]
            ):
                return donor, min(fit, key=lambda slot: abs(2 * loads[slot] - gap))
        return None

    homeless = []
    for slot, shard in enumerate(shard_of):
        if 0 <= shard < shards:
            place(slot, shard)
        else:
            homeless.append(slot)
    for slot in sorted(homeless, key=loads.__getitem__, reverse=True):
        # Empty slots are dealt by number, so that records to come spread evenly too.
        place(
            slot,
            (
                lightest()
                if loads[slot]
                else min(range(shards), key=lambda s: len(held[s]))
            ),
        )
    while move := helpful_move():
        donor, slot = move
        place(slot, lightest())
        held[donor].remove(slot)
        weight[donor] -= loads[slot]
    owner = {slot: shard for shard, own in enumerate(held) for slot in own}
    return [owner[slot] for slot in range(len(shard_of))]


def assign_shards(records: DataFrame, shard_map: ShardMap) -> DataFrame:
    """Add ``virtual_slot`` and ``shard``. Nothing is shuffled."""
    return records.withColumns(
        {"virtual_slot": shard_map.slot(), "shard": shard_map.shard()}
    )


def find_moved_records(
    records: DataFrame, before: ShardMap, after: ShardMap
) -> DataFrame:
    """The records that a rebalancing sends to another shard, with their new assignment."""
    return assign_shards(records.where(before.shard() != after.shard()), after)


def write_shards(records: DataFrame, shard_map: ShardMap, path: str) -> None:
    """Write Parquet files under ``shard=<n>/virtual_slot=<m>``, so a slot moves as a folder."""
    assigned = assign_shards(records, shard_map).hint("rebalance", "virtual_slot")
    assigned.write.partitionBy("shard", "virtual_slot").parquet(path)
