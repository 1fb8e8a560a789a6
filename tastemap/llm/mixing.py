"""Order in which documents of all sources are read, mixed to target weights.

Each source is cut into blocks of about equal bytes. Block j of a source with
weight w may run from slot floor(j / w) and must run before slot
ceil((j + 1) / w). Running the earliest deadline first keeps every source
within one block of its share at any time. Weights are rounded to multiples of
1 / ``PERIOD``, so that one period of the schedule, made once, serves any
number of blocks. When a source ends, the others go on in the same order.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemap.llm.running import running_total
from tastemap.session import materialize

PERIOD = 1 << 14
BLOCK_BYTES = 1 << 16
#: Targets are sizes to this power, which lifts small sources.
TEMPERATURE = 0.7


def block_quotas(weights: dict[str, float], period: int = PERIOD) -> dict[str, int]:
    """Blocks of each source per period: at least one, ``period`` together."""
    if len(weights) > period:
        raise ValueError(f"{len(weights)} sources; a period has room for {period}")
    total = sum(weights.values())
    spare = period - len(weights)
    exact = {s: w / total * spare for s, w in weights.items()}
    quota = {s: 1 + int(x) for s, x in exact.items()}
    by_rest = sorted(exact, key=lambda s: (int(exact[s]) - exact[s], s))
    for source in by_rest[: period - sum(quota.values())]:
        quota[source] += 1
    return quota


def period_schedule(quotas: dict[str, int]) -> list[tuple[str, int]]:
    """(source, block) for each slot of one period, earliest deadline first."""
    period = sum(quotas.values())
    waiting = [(0, source, 0) for source in sorted(quotas)]
    heapq.heapify(waiting)
    ready: list[tuple[int, str, int]] = []
    out = []
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            _, source, block = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(block + 1) * period // quotas[source]), source, block))
        _, source, block = heapq.heappop(ready)
        out.append((source, block))
        if block + 1 < quotas[source]:
            release = (block + 1) * period // quotas[source]
            heapq.heappush(waiting, (release, source, block + 1))
    return out


def mix_sources(
    docs: DataFrame,
    size: Column,
    keys: list[str],
    weights: dict[str, float] | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``_block`` and ``_slot`` to every document; rows are not reordered.

    ``size`` is a document's weight in bytes and ``keys`` tell documents apart.

    ``weights`` maps sources to target shares; without it the target is each
    source's size to the power ``TEMPERATURE``. Sources that ``weights`` lacks
    get the smallest share. A null source counts as a source of its own. Every
    row stays once. ``docs`` is read twice.
    """
    spark = docs.sparkSession
    key = F.coalesce(F.concat(F.lit("s"), F.col("source")), F.lit(""))
    sizes = {
        r["s"]: r["n"] for r in docs.groupBy(key.alias("s")).agg(F.sum(size).alias("n"))
        .limit(PERIOD + 1).collect()  # more sources than a period holds raise an error
    }
    if not sizes:
        return docs.withColumns({"_block": F.lit(0).cast("long"), "_slot": F.lit(0).cast("long")})
    if weights is None:
        target = {s: float(n) ** TEMPERATURE for s, n in sizes.items()}
    else:
        least = min((w for w in weights.values() if w > 0), default=1.0)
        target = {s: weights.get(s[1:], least) or least for s in sizes}
    quotas = block_quotas(target)
    slots: dict[str, list[int]] = {s: [] for s in quotas}
    for slot, (source, _) in enumerate(period_schedule(quotas)):
        slots[source].append(slot)
    table = spark.createDataFrame(
        [(s, quotas[s], places) for s, places in slots.items()],
        "_source string, _quota int, _places array<int>",
    )
    ranked = running_total(
        docs.withColumn("_source", key), "_source", keys, size, "_before"
    )
    block = F.floor(F.col("_before") / block_bytes)
    place = F.get("_places", (F.col("_block") % F.col("_quota")).cast("int"))
    return (
        ranked.withColumn("_block", block)
        .join(F.broadcast(table), "_source")  # PERIOD numbers at most
        .withColumn("_slot", F.floor(F.col("_block") / F.col("_quota")) * PERIOD + place)
        .select(*docs.columns, "_block", "_slot")
    )


def _size() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)) + 1


def mixing_order(docs: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """Each document's source, block in that source and slot in the mixed order."""
    slim = materialize(docs.select(
        F.col("doc_id").cast("long"), "source", _size().cast("long").alias("size")))
    return mix_sources(slim, F.col("size"), ["doc_id", "size"], weights).select(
        "doc_id", "source", F.col("_block").alias("block"), F.col("_slot").alias("slot"))


def in_mixed_order(
    docs: DataFrame, weights: dict[str, float] | None = None, position: str | None = None
) -> DataFrame:
    """The same documents, sorted so that any stretch of them holds the target mix.

    ``position`` names a column that keeps the order for later steps; one of that
    name that the documents have is replaced. An empty table stays empty.
    """
    rows = docs.select(
        F.struct(*docs.columns).alias("doc"), "doc_id", "source", _size().cast("long").alias("size"))
    mixed = mix_sources(rows, F.col("size"), ["doc_id", "size"], weights).orderBy("_slot", "doc_id")
    if position is None:
        return mixed.select("doc.*")
    others = [F.col("doc")[name].alias(name) for name in docs.columns if name != position]
    return mixed.select(*others, F.col("_slot").alias(position))
