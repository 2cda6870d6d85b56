"""Interleave sources so that every stretch of the output holds their target shares.

Each source's rows are dealt into equal blocks, and a block has one slot of the
output. A source of weight w may place its block k (from 0) from slot k / w on and
must have placed it before slot (k + 1) / w. In each slot goes the open block with
the earliest deadline. All weights together fill every slot, so each deadline is
met, which is the same as each source being less than one block off its target.
When a source is used up, the others share what remains in proportion.

Tasks work out the slots they need by themselves: which blocks stand before a slot
follows from the weights and a short run up to it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.rows import number_rows, pack_row, unpacked
from keyflow.session import ship_code

#: What whole-number weights add up to: fine enough to be less than a block off after a billion blocks.
WHOLE = 1 << 30
BLOCK_ROWS = 8
#: Slots that a task fills at a time, or more where a source has a block less often.
STRETCH = 1 << 14


@dataclass
class Phase:
    """A stretch in which the same sources are mixed."""
    start_row: int
    weights: dict[str | None, int]
    first: dict[str | None, int]  # block of each source at the start
    last: dict[str | None, int]  # block of each source after the end


def release(weight: int, whole: int, block: int) -> int:
    """The first slot that a source's block may have."""
    return block * whole // weight


def deadline(weight: int, whole: int, block: int) -> int:
    """The slot before which a source's block has its own."""
    return -(-(block + 1) * whole // weight)


def interleave(weights: tuple[int, ...], placed: list[int], start: int, end: int) -> Iterator[int]:
    """The source of each slot, earliest deadline first; -1 where no block is open.

    ``placed`` counts each source's blocks before ``start`` and is kept up to date.
    """
    whole = sum(weights)
    later, ready = [(release(w, whole, n), i) for i, (w, n) in enumerate(zip(weights, placed))], []
    heapify(later)
    for slot in range(start, end):
        while later and later[0][0] <= slot:
            i = heappop(later)[1]
            heappush(ready, (deadline(weights[i], whole, placed[i]), i))
        if not ready:
            yield -1
            continue
        i = heappop(ready)[1]
        placed[i] += 1
        heappush(later, (release(weights[i], whole, placed[i]), i))
        yield i


def blocks_before(weights: tuple[int, ...], slot: int) -> list[int]:
    """How many blocks of each source have a smaller slot.

    Blocks due by then have one. The slots left go to open blocks in the order of
    their deadlines, as far as these can be placed since they opened. Blocks
    released before all of them take none of their slots, so the run starts there.
    """
    whole = sum(weights)
    placed = [w * slot // whole for w in weights]
    spare = slot - sum(placed)
    if spare:
        start = min(release(w, whole, n) for w, n in zip(weights, placed) if w * slot % whole)
        reached = [-(-w * start // whole) for w in weights]
        for _ in interleave(weights, reached, start, slot):
            pass
        early = sorted((deadline(w, whole, n), i) for i, (w, n) in enumerate(zip(weights, placed)) if reached[i] > n)
        for _, i in early[:spare]:
            placed[i] += 1
    return placed


@lru_cache(maxsize=16)
def stretch_slots(weights: tuple[int, ...], start: int, end: int) -> tuple[list[int], list[np.ndarray]]:
    """Each source's blocks before ``start``, and the slots of its next ones up to ``end``."""
    before = blocks_before(weights, start)
    taken = np.fromiter(interleave(weights, list(before), start, end), np.int64, end - start)
    return before, [start + np.flatnonzero(taken == i) for i in range(len(weights))]


def slots_of_blocks(weights: tuple[int, ...], source: int, blocks: np.ndarray) -> np.ndarray:
    """The slots of some blocks of one source."""
    whole, w = sum(weights), weights[source]
    length = max(STRETCH, whole // min(weights))
    unique = np.unique(blocks).tolist()
    slots = np.full(len(blocks), -1, np.int64)
    for part in sorted({at // length for k in unique for at in (release(w, whole, k), deadline(w, whole, k) - 1)}):
        before, found = stretch_slots(weights, part * length, (part + 1) * length)
        at = blocks - before[source]
        here = (at >= 0) & (at < len(found[source]))
        slots[here] = found[source][at[here]]
    return slots


def phases(rows: dict[str | None, int], weights: dict[str | None, int], block_rows: int) -> list[Phase]:
    """The stretches of the mix, one for each source that is used up."""
    left = {name: -(-n // block_rows) for name, n in rows.items() if n}
    done = dict.fromkeys(left, 0)
    found, start = [], 0
    while left:
        own = {name: weights[name] for name in left}
        values, sizes, whole = tuple(own.values()), list(left.values()), sum(own.values())
        slot = min(release(w, whole, n - 1) for w, n in zip(values, sizes))  # no source is used up before
        taken = blocks_before(values, slot)
        for i in interleave(values, taken, slot, min(deadline(w, whole, n - 1) for w, n in zip(values, sizes))):
            if taken[i] == sizes[i]:
                break
        taken = dict(zip(left, taken))
        found.append(Phase(start, own, {k: done[k] for k in left}, {k: done[k] + taken[k] for k in left}))
        for name, n in taken.items():
            start += min(n * block_rows, rows[name] - done[name] * block_rows)
            done[name] += n
        left = {name: n - taken[name] for name, n in left.items() if n > taken[name]}
    return found


def whole_weights(weights: dict[str | None, float]) -> dict[str | None, int]:
    """Weights as whole numbers that add up to about ``WHOLE``, each at least 1."""
    if any(not w > 0 for w in weights.values()):
        raise ValueError("every source needs a weight above 0")
    total = sum(weights.values())
    return {name: max(1, round(WHOLE * w / total)) for name, w in weights.items()}


def mix_sources(rows: DataFrame, weights: dict[str | None, float] | None = None, *, source: str = "source",
                key: str = "doc_id", block_rows: int = BLOCK_ROWS, temperature: float = 0.5) -> DataFrame:
    """Every row with its ``position`` in the mix, gapless from 0.

    ``weights`` gives each source's target; without it a source weighs its row
    count to the power ``temperature``. From the start, and again from where a
    source is used up, each source stays less than one block off its target. All
    rows are kept: no source is cut or repeated. Null sources form a source of
    their own, and an empty table gives an empty mix. Texts of any length only
    travel with their rows. A column of the input named ``position`` is replaced.
    A source without a weight is an error. ``key`` should be unique: rows that
    share one are ordered in any way. Spark's driver holds the row count of every source.
    """
    ship_code(rows.sparkSession)
    counted = rows.groupBy(F.col(source).cast("string")).count().collect()
    counts = {name: n for name, n in sorted(map(tuple, counted), key=lambda x: (x[0] is None, x[0]))}
    if missing := [name for name in counts if weights is not None and name not in weights]:
        raise ValueError(f"sources without a weight: {missing}")
    whole = whole_weights({name: weights[name] if weights else n**temperature for name, n in counts.items()}) if counts else {}
    found = phases(counts, whole, block_rows)
    shares = [tuple(phase.weights.values()) for phase in found]
    schedule = rows.sparkSession.createDataFrame(
        [(name, n, i, p.start_row, p.first[name], p.last[name]) for n, p in enumerate(found) for i, name in enumerate(p.weights)],
        "name string, phase int, index int, start long, first long, last long")

    @F.pandas_udf("long")
    def slot_of(phase: pd.Series, index: pd.Series, block: pd.Series) -> pd.Series:
        slots = pd.Series(0, block.index, "int64")
        for (n, i), own in block.groupby([phase, index]):
            slots[own.index] = slots_of_blocks(shares[n], i, own.to_numpy())
        return slots

    packed = pack_row(rows, F.col(source).cast("string").alias("source"), F.col(key).alias("key"))
    numbered = number_rows(packed, "source", "key", "number").withColumn("block", F.floor(F.col("number") / block_rows))
    here = F.col("source").eqNullSafe(F.col("name")) & (F.col("block") >= F.col("first")) & (F.col("block") < F.col("last"))
    placed = numbered.join(F.broadcast(schedule), here).withColumn("slot", slot_of("phase", "index", F.col("block") - F.col("first")))
    position = F.col("start") + F.col("slot") * block_rows + F.col("number") % block_rows
    return placed.select(*unpacked(rows, "position"), position.alias("position"))
