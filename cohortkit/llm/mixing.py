"""Interleave the documents of several sources so that every prefix keeps to target weights.

Each source's documents are cut into blocks of about equal size.  As in
proportionate-fair scheduling, block ``j`` of a source with weight ``w`` may
stand no earlier than slot ``floor((j - 1) / w)`` and must stand before slot
``ceil(j / w)``.  Filling each slot with the released block of the earliest
deadline keeps every source within one block of its share at every slot.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Weights are multiples of one in this many slots; the pattern then repeats.
PERIOD = 1000
BLOCK_CHARS = 1 << 16
# Characters of a source that one window task sums up.
CHUNK_CHARS = 1 << 24


def whole_slots(weights: Mapping[str | None, float], period: int) -> dict[str | None, int]:
    """Slots of each source in a period: largest remainders, one slot at least."""
    period = max(period, 10 * len(weights))
    total = sum(weights.values())
    exact = {s: w / total * period for s, w in weights.items()}
    slots = {s: max(1, int(x)) for s, x in exact.items()}
    by_remainder = sorted(exact, key=lambda s: (slots[s] - exact[s], s is not None, str(s)))
    for s in by_remainder[:max(0, period - sum(slots.values()))]:
        slots[s] += 1
    return slots


def slot_pattern(slots: Mapping[str | None, int]) -> list[tuple[str | None, int, int]]:
    """(source, block, slot) of one period, the earliest deadline first among released blocks."""
    period = sum(slots.values())
    waiting = [(0, s is not None, str(s), s, 0) for s in slots]
    heapq.heapify(waiting)
    ready: list = []
    out = []
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            _, named, text, s, block = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(block + 1) * period // slots[s]), named, text, s, block))
        _, named, text, s, block = heapq.heappop(ready)
        out.append((s, block, slot))
        if block + 1 < slots[s]:
            heapq.heappush(waiting, ((block + 1) * period // slots[s], named, text, s, block + 1))
    return out


def smoothed_shares(docs: DataFrame, source: str = "source", text: str = "text", power: float = 0.5) -> dict[str | None, float]:
    """Weights proportional to a power of each source's characters; below 1, small sources gain."""
    rows = docs.groupBy(source).agg(F.sum(F.length(text)).alias("n")).collect()
    return {r[0]: float(max(r["n"] or 0, 1)) ** power for r in rows}


def mix_sources(docs: DataFrame, weights: Mapping[str | None, float], source: str = "source", text: str = "text",
                key: str = "doc_id", block_chars: int = BLOCK_CHARS, period: int = PERIOD) -> DataFrame:
    """All rows of ``docs`` in mixed order, with columns mix_slot and mix_block.

    Within a source, rows stand in a random but repeatable order.  A block
    holds the rows whose middle character falls into its range of
    ``block_chars`` characters.  When a source runs out, the others go on in
    their proportions.  The partitions of the result are ranges of mix_slot
    and sorted by it.

    ``weights`` has an entry for each source, null included (its count bounds
    the pattern, which the driver builds); a source without one raises an
    error.  Null and empty texts have no characters but keep their place.
    Repeated rows all stay.  Columns of ``docs`` must not start with ``mix_``.
    """
    spark = docs.sparkSession
    slots = whole_slots(weights, period)
    pattern = spark.createDataFrame(slot_pattern(slots), "mix_source string, mix_turn long, mix_at long")
    share = spark.createDataFrame(list(slots.items()), "mix_source string, mix_slots long")

    def same(table: DataFrame) -> Column:
        return F.col(source).cast("string").eqNullSafe(table["mix_source"])

    chars = F.coalesce(F.length(text), F.lit(0)).cast("long")
    sizes = docs.groupBy(source).agg(F.sum(chars).alias("mix_total"))
    chunks = {r[0]: r[1] // CHUNK_CHARS + 1 for r in sizes.collect()}
    unknown = [s for s in chunks if (None if s is None else str(s)) not in slots]
    if unknown:
        raise ValueError(f"no target weight for sources {unknown[:5]}")
    count = F.lit(1)
    for s, n in chunks.items():
        if n > 1:
            count = F.when(F.col(source).eqNullSafe(F.lit(s)), F.lit(n)).otherwise(count)
    order = F.xxhash64(key, text)
    spread = docs.withColumns({"mix_order": order, "mix_chars": chars}).withColumn("mix_chunk", F.pmod("mix_order", count))
    within = Window.partitionBy(source, "mix_chunk").orderBy("mix_order", key)
    totals = spread.groupBy(F.col(source).alias("mix_of"), F.col("mix_chunk").alias("mix_part")).agg(F.sum("mix_chars").alias("mix_n"))
    before = totals.select("mix_of", "mix_part", (F.sum("mix_n").over(Window.partitionBy("mix_of").orderBy("mix_part")) - F.col("mix_n")).alias("mix_before"))
    summed = spread.withColumn("mix_sum", F.sum("mix_chars").over(within.rowsBetween(Window.unboundedPreceding, 0)))
    placed = summed.join(F.broadcast(before), F.col(source).eqNullSafe(F.col("mix_of")) & (F.col("mix_chunk") == F.col("mix_part")))
    block = F.floor((F.col("mix_before") + F.col("mix_sum") - F.col("mix_chars") / 2) / block_chars)
    dealt = placed.withColumn("mix_block", block).join(F.broadcast(share), same(share)).drop("mix_source")
    turn = F.pmod("mix_block", "mix_slots") == pattern["mix_turn"]
    slot = F.floor(F.col("mix_block") / F.col("mix_slots")) * sum(slots.values()) + F.col("mix_at")
    return (dealt.join(F.broadcast(pattern), same(pattern) & turn).withColumn("mix_slot", slot)
            .select(*docs.columns, "mix_slot", "mix_block")
            .repartitionByRange("mix_slot").sortWithinPartitions("mix_slot", F.xxhash64(key, text), key))
