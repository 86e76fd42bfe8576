"""Allow and block rules for URLs: a blocked Bloom filter first, then an exact join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A block of the filter has this many 64-bit words; a key sets one bit in each.
BLOCK_WORDS = 4
#: Keys for each block: about 16 bits a key.
BLOCK_KEYS = 16
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: str) -> tuple[F.Column, F.Column]:
    """The host (A-Z in lower case) and path of a url column; both empty without `://`."""
    rest = F.coalesce(F.regexp_extract(F.col(url), r"(?s)^.*?://(.*)$", 1), F.lit(""))
    return F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _bits(key: str, blocks: int) -> list[F.Column]:
    """The block of a key, then its bit in each of the block's words."""
    turn = F.xxhash64(F.col(key))
    bit = lambda i: F.expr(f"shiftleft(1L, cast(shiftrightunsigned(xxhash64({key}, 1), {6 * i}) & 63 as int))").alias(f"bit_{i}")
    return [F.pmod(turn, F.lit(blocks)).alias("block"), *map(bit, range(BLOCK_WORDS))]


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """pages with the columns host, path, rule and verdict, which replace others of these names.

    rules: host, path, verdict. A rule fits its host and all subdomains, if the page's path starts
    with the rule's. The rule with most characters wins, then that with the longer host; `block` wins
    over `allow` for the same address. Without a rule, `rule` is null and the verdict `otherwise`: a
    filter of listed addresses lets the others pass. A null url has an empty host and path.
    """
    listed = (rules.where("host is not null and path is not null").withColumn("rule", F.concat("host", "path"))
              .groupBy("rule").agg(F.max("verdict").alias("verdict"), F.max(F.length("host")).alias("host_length")))
    count, lengths = listed.agg(F.count("*"), F.collect_set(F.length("rule") - F.col("host_length"))).first()
    blocks = max(1, -(-count // BLOCK_KEYS))
    bloom = (listed.select(*_bits("rule", blocks)).groupBy("block")
             .agg(*(F.expr(f"bit_or(bit_{i})").alias(f"word_{i}") for i in range(BLOCK_WORDS))))

    host, path = host_and_path("url")
    judged = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host, "path": path})
    # Every address that a fitting rule may have: the host or a parent domain, with a start of the path.
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.array(*map(F.lit, sorted(lengths))).cast("array<int>"), lambda n: n <= F.length("path"))
    keys = (judged.select("host", "path").distinct().withColumn("parent", F.explode(parents)).withColumn("start", F.explode(starts))
            .select("host", "path", F.concat("parent", F.expr("substring(path, 1, start)")).alias("key")))
    possible = (keys.select("*", *_bits("key", blocks)).join(bloom, "block")
                .where(" and ".join(f"word_{i} & bit_{i} <> 0" for i in range(BLOCK_WORDS))).select("host", "path", "key"))
    fitting = (possible.join(listed, F.col("key") == F.col("rule")).groupBy("host", "path")
               .agg(F.max(F.struct(F.length("rule"), "host_length", "rule", "verdict")).alias("best"))
               .select("host", "path", "best.rule", "best.verdict"))
    return judged.join(fitting, ["host", "path"], "left").select(
        *[judged[c] for c in judged.columns], "rule", F.coalesce("verdict", F.lit(otherwise)).alias("verdict"))
