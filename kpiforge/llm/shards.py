"""A uniform shuffle of all rows into shards whose sizes differ by one row at most.

How many rows each partition gives to each shard is drawn first, as a uniform permutation of all
rows would have it: a hypergeometric matrix. Rows are permuted in their partition, cut by its row of
the matrix, exchanged, and permuted again in their shard.
"""

from __future__ import annotations

from itertools import accumulate
from math import exp, lgamma
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from kpiforge.llm.names import apart
from kpiforge.llm.storage import stored

#: Rows of a shard that are permuted in one task, about, and the bytes of their texts.
PIECE_ROWS, PIECE_BYTES = 100_000, 64 << 20


def hypergeometric(rng: Random, good: int, bad: int, draws: int) -> int:
    """How many of `draws` rows are good, drawn without replacement from `good` and `bad` ones.

    Walks outwards from the likeliest number, so it takes about as many steps as the spread.
    """
    choose = lambda n, k: lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1)
    low, high = max(0, draws - bad), min(draws, good)
    up = down = mode = min(high, max(low, (draws + 1) * (good + 1) // (good + bad + 2)))
    above = below = exp(choose(good, mode) + choose(bad, draws - mode) - choose(good + bad, draws))
    left = rng.random() - above
    while left > 0 and (up < high or down > low):
        if up < high:
            above *= (good - up) * (draws - up) / ((up + 1) * (bad - draws + up + 1))
            up, left = up + 1, left - above
            if left <= 0:
                return up
        if down > low:
            below *= down * (bad - draws + down) / ((good - down + 1) * (draws - down + 1))
            down, left = down - 1, left - below
            if left <= 0:
                return down
    return mode


def communication_matrix(rng: Random, given: list[int], shards: int) -> list[list[int]]:
    """Rows that each partition gives to each shard; columns differ by one at most."""
    total = sum(given)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    out = []
    for rows in given:
        row, others = [], sum(room)
        for s, free in enumerate(room):
            others -= free
            row.append(hypergeometric(rng, free, others, rows))
            rows -= row[-1]
            room[s] -= row[-1]
        out.append(row)
    return out


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """The rows with the columns shard (0 to shards - 1) and slot, the row's place in its shard from 0.

    These replace columns of the same names. Every order of all rows is equally likely over the seeds.
    Repeated rows are rows of their own. The same stored files, split alike, give the same result.
    """
    names = rows.drop("shard", "slot").columns
    given = apart(rows.drop("shard", "slot"))
    # Rows in random order in their partition, numbered: the number has the partition above bit 33.
    numbered = stored(given.withColumn("row_turn", F.xxhash64(F.lit(seed), *given.columns)).sortWithinPartitions("row_turn")
                      .withColumn("row_place", F.monotonically_increasing_id()).drop("row_turn"))
    part, place = F.expr("shiftright(row_place, 33)"), F.expr("row_place & 8589934591")
    texts = [F.coalesce(F.octet_length(c), F.lit(0)).cast("long") for c, kind in given.dtypes if kind == "string"]
    sizes = sorted(numbered.groupBy(part.alias("part")).agg(F.count("*"), F.sum(sum(texts, F.lit(0)))).collect())
    matrix = communication_matrix(Random(seed), [n for _, n, _ in sizes], shards)
    cuts = rows.sparkSession.createDataFrame([(p, list(accumulate(row))[:-1]) for (p, *_), row in zip(sizes, matrix)],
                                             "row_part long, row_cuts array<long>")
    pieces = max(1, sum(n for _, n, _ in sizes) // shards // PIECE_ROWS, sum(b for *_, b in sizes) // shards // PIECE_BYTES)
    dealt = (numbered.join(F.broadcast(cuts), part == F.col("row_part"))
             .withColumn("shard", F.size(F.filter("row_cuts", lambda c: c <= place)))
             .withColumn("row_turn", F.xxhash64(F.lit(seed + 1), "row_place"))
             .withColumn("row_piece", F.pmod("row_turn", F.lit(pieces))))
    before = (dealt.groupBy("shard", "row_piece").count()
              .select("shard", "row_piece", (F.sum("count").over(W.partitionBy("shard").orderBy("row_piece")) - F.col("count")).alias("row_before")))
    order = W.partitionBy("shard", "row_piece").orderBy("row_turn", "row_place")
    return (dealt.withColumn("row_number", F.row_number().over(order)).join(before, ["shard", "row_piece"])
            .select(*given.columns, "shard", (F.col("row_before") + F.col("row_number") - 1).alias("slot")).toDF(*names, "shard", "slot"))
