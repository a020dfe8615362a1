"""Resharding with the fewest moved bytes.

Rows are grouped into blocks by their old shard and a hash of their text, so
equal texts of a shard stay together.  From the old shards' sizes and the new
shards' capacities a minimum-cost flow says how many bytes have to go from
where to where; bytes that stay cost nothing.  Blocks are then assigned to
fill the flows, and only shards whose rows change are written anew.

A text whose copies fill more than ``LARGE`` of a shard is a block of its own;
above ``WHOLE`` of a shard its copies are spread over several blocks, so one
very frequent text cannot overload a shard.

The planner sees block sizes only: at most twice ``BLOCKS`` for each old shard,
and the few texts that are blocks of their own.  Null texts count as empty.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from murmur.session import run_dir

BLOCKS = 512
#: Share of a shard that the copies of one text may fill and still stay together.
WHOLE = 0.5
#: Share of a shard from which the copies of one text are a block of their own.
LARGE = 0.005
SLOT_BUCKETS = 256


def min_cost_flow(supplies: list[int], capacities: list[int], costs: list[list[int]]) -> list[list[int]]:
    """How much to send from each supply to each capacity at the lowest total cost.

    Successive cheapest paths over the bipartite graph.  The capacities must
    hold all supplies.
    """
    flow = [[0] * len(capacities) for _ in supplies]
    left, room = list(supplies), list(capacities)
    while any(left):
        price: dict[tuple[str, int], int] = {("from", i): 0 for i, s in enumerate(left) if s}
        before: dict[tuple[str, int], tuple[str, int]] = {}
        changed = True
        while changed:
            changed = False
            for i in range(len(supplies)):
                for j in range(len(capacities)):
                    a, b, cost = ("from", i), ("to", j), costs[i][j]
                    if a in price and price[a] + cost < price.get(b, 1 << 60):
                        price[b], before[b], changed = price[a] + cost, a, True
                    if b in price and flow[i][j] and price[b] - cost < price.get(a, 1 << 60):
                        price[a], before[a], changed = price[b] - cost, b, True
        end = min((("to", j) for j, r in enumerate(room) if r and ("to", j) in price), key=lambda n: price[n])
        path = [end]
        while path[-1] in before:
            path.append(before[path[-1]])
        steps = list(zip(path[1:], path))
        back = [flow[b[1]][a[1]] for a, b in steps if a[0] == "to"]
        amount = min([left[path[-1][1]], room[end[1]], *back])
        for a, b in steps:
            if a[0] == "from":
                flow[a[1]][b[1]] += amount
            else:
                flow[b[1]][a[1]] -= amount
        left[path[-1][1]] -= amount
        room[end[1]] -= amount
    return flow


def plan_moves(blocks: list[tuple[int, str, int]], shards: int) -> dict[tuple[int, str], int]:
    """A new shard for each (old shard, block, bytes), sizes as equal as the blocks allow.

    Large blocks are placed first; the flow then moves what is left.
    """
    total = sum(size for _, _, size in blocks)
    room = [total // shards + (i < total % shards) for i in range(shards)]
    placed: dict[tuple[int, str], int] = {}
    small = defaultdict(list)
    for old, block, size in sorted(blocks, key=lambda b: (-b[2], b[0], b[1])):
        if size > LARGE * total / shards:
            home = old if old < shards and room[old] >= size else max(range(shards), key=lambda j: room[j])
            placed[old, block] = home
            room[home] -= size
        else:
            small[old].append((block, size))
    olds = sorted(small)
    supplies = [sum(size for _, size in small[old]) for old in olds]
    capacities = [max(0, r) for r in room]
    capacities[capacities.index(max(capacities))] += max(0, sum(supplies) - sum(capacities))
    flow = min_cost_flow(supplies, capacities, [[int(old != new) for new in range(shards)] for old in olds])
    short = [0] * shards
    for old, wanted in zip(olds, flow):
        for block, size in small[old]:
            new = max((j for j in range(shards) if wanted[j] or not any(wanted)), key=lambda j: (wanted[j] + short[j], -j))
            placed[old, block] = new
            wanted[new] -= size
        for j in range(shards):
            short[j] += wanted[j]
    return placed


def text_size(text: Column) -> Column:
    """UTF-8 bytes of the text, null as empty, and one more for its end."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + 1


def deal(df: DataFrame, shards: int, old: str = "old_shard", id: str = "doc_id", text: str = "text") -> tuple[DataFrame, set[int]]:
    """``df`` with size and shard, and the numbers of the shards whose rows change."""
    rows = df.withColumns({"size": text_size(F.col(text)), "__text": F.xxhash64(F.coalesce(text, F.lit("")))})
    texts = rows.groupBy("__text").agg(F.sum("size").alias("__bytes"))
    shard_bytes = (texts.agg(F.sum("__bytes")).first()[0] or 0) / shards
    # At most shards / LARGE texts can be this large, so their table is small at any scale.
    large = texts.where(F.col("__bytes") > LARGE * shard_bytes)
    number = lambda key: F.pmod(key, F.lit(BLOCKS)).cast("string")
    block = (
        F.when(F.col("__bytes").isNull(), number(F.col("__text")))
        .when(F.col("__bytes") <= WHOLE * shard_bytes, F.concat(F.lit("text "), F.col("__text").cast("string")))
        .otherwise(F.concat(F.lit("part "), number(F.xxhash64(id))))
    )
    blocked = rows.join(F.broadcast(large), "__text", "left").withColumn("__block", block)
    sizes = blocked.groupBy(old, "__block").agg(F.sum("size").alias("size")).collect()
    plan = plan_moves([(r[old], r["__block"], r["size"]) for r in sizes], shards)
    moved = {number for (source, _), new in plan.items() if source != new for number in (source, new)}
    table = df.sparkSession.createDataFrame([(*key, new) for key, new in plan.items()], f"{old} int, __block string, shard int")
    dealt = blocked.join(F.broadcast(table), [old, "__block"])
    return dealt.select(*df.columns, "size", "shard"), moved


def reshard(df: DataFrame, shards: int, old: str = "old_shard", id: str = "doc_id", text: str = "text") -> DataFrame:
    """``df`` with size and shard, as it stands after the move.

    ``old`` is the column with the number of the shard that holds a row now.
    Shards that gain or lose rows are written to a new folder with one
    subfolder per shard; the rest stay where they are.
    """
    dealt, moved = deal(df, shards, old, id, text)
    changed = F.col("shard").isin(*moved) if moved else F.lit(False)
    path = run_dir(df.sparkSession, "shards")
    dealt.where(changed).write.partitionBy("shard").parquet(path)
    written = df.sparkSession.read.schema(dealt.schema).parquet(path)
    return written if moved.issuperset(range(shards)) else written.unionByName(dealt.where(~changed))


def number_rows(df: DataFrame, group: str = "shard", id: str = "doc_id", slot: str = "slot") -> DataFrame:
    """``df`` with ``slot``: 0, 1, 2, ... within each ``group``.

    Rows are numbered within hash buckets; a small table of bucket sizes gives
    each bucket its first number.
    """
    rows = df.withColumn("__bucket", F.pmod(F.xxhash64(id), F.lit(SLOT_BUCKETS)).cast("int"))
    before = Window.partitionBy(group).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(group, "__bucket").agg(F.count("*").alias("n"))
    firsts = sizes.select(group, "__bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__first"))
    own = F.row_number().over(Window.partitionBy(group, "__bucket").orderBy(id))
    numbered = rows.withColumn("__own", own).join(F.broadcast(firsts), [group, "__bucket"])
    return numbered.select(*df.columns, (F.col("__first") + F.col("__own") - 1).cast("bigint").alias(slot))
