"""Order MinHash fingerprints, which follow the edit distance of texts in words.

A text's pairs of neighbouring words are numbered by occurrence, so repeats count, and hashed onto a
ring. From each of SAMPLES points on the ring, the next two pairs are taken, put back in their text
order, and hashed together. Texts share a sample when they share its pairs in the same order.

In scripts that put no spaces between words, each character counts as a word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from kpiforge.llm.names import apart

SAMPLES = 64
#: Documents in one range of ids, about; neighbours are found within a range.
RANGE_ROWS = 1000
MOST_RANGES = 10_000
#: Low bits of a packed number that hold a position; the rest holds a hash.
PLACE_BITS = 24
SPACE = r"[ \t\n\x0B\f\r]+"
#: Characters of scripts without spaces: Thai and Lao, Burmese, Khmer, kana, Chinese.
UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF]"
_HASH = lambda x: f"shiftrightunsigned({x}, {PLACE_BITS})"


def _steps(size: str) -> str:
    """Powers of two for a binary search in an array of this size, largest first."""
    return f"transform(sequence(cast(log2({size} + 1) as int), 0, -1), b -> cast(shiftleft(1L, b) as int))"


def with_samples(df: DataFrame, text: str, out: str) -> DataFrame:
    """df with an array column of SAMPLES hashes of a text; all 0 without words, or for null. It replaces a column `out`."""
    names = df.drop(out).columns
    df = apart(df.drop(out), text)
    pack = lambda value, place: f"shiftleft({_HASH(value)}, {PLACE_BITS}) | ({place})"
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.when(whole.rlike(UNSPACED), F.split(whole, f"{SPACE}|(?<={UNSPACED})|(?={UNSPACED})")).otherwise(F.split(whole, SPACE))
    df = df.withColumn("fp_words", F.transform(F.array_remove(words, ""), lambda w: F.xxhash64(w)))
    # Positions of very long texts are scaled to the bits they have.
    df = df.withColumn("fp_pairs", F.expr(f"""sort_array(transform(slice(fp_words, 1, greatest(size(fp_words) - 1, 1)),
        (w, i) -> {pack("xxhash64(w, get(fp_words, i + 1))", f"i div (1 + shiftright(size(fp_words), {PLACE_BITS}))")}))""")).drop("fp_words")
    # Equal pairs stand side by side now; a binary search for the first of them gives the occurrence number.
    same = lambda i: f"{_HASH(f'get(fp_pairs, {i})')} = {_HASH('x')}"
    number = f"""if(i > 0 and {same('i - 1')},
        aggregate({_steps('i')}, 0, (n, b) -> if(n + b <= i and {same('i - n - b')}, n + b, n)), 0)"""
    df = df.withColumn("fp_ring", F.expr(f"""sort_array(transform(fp_pairs, (x, i) ->
        {pack(f"xxhash64({_HASH('x')}, {number})", f"x & {(1 << PLACE_BITS) - 1}")}))""")).drop("fp_pairs")
    step = (1 << 64) // SAMPLES
    points = ", ".join(f"{-(1 << 63) + s * step + 1}L" for s in range(SAMPLES))
    begin = f"aggregate({_steps('size(fp_ring)')}, 0, (n, b) -> if(n + b <= size(fp_ring) and get(fp_ring, n + b - 1) < p, n + b, n))"
    pair = f"transform(array({begin}), n -> struct(get(fp_ring, n % size(fp_ring)) a, get(fp_ring, (n + 1) % size(fp_ring)) b))[0]"
    place = (1 << PLACE_BITS) - 1
    both = f"if(q.a & {place} <= q.b & {place}, xxhash64({_HASH('q.a')}, {_HASH('q.b')}), xxhash64({_HASH('q.b')}, {_HASH('q.a')}))"
    sample = f"transform(array({points}), p -> transform(array({pair}), q -> cast({both} & 65535 as int))[0])"
    return df.withColumn(out, F.expr(f"if(size(fp_ring) = 0, array_repeat(0, {SAMPLES}), {sample})")).drop("fp_ring").toDF(*names, out)


def as_text(samples: str) -> F.Column:
    """A fingerprint as hexadecimal text, four digits a sample."""
    return F.array_join(F.transform(samples, lambda x: F.lpad(F.hex(x), 4, "0")), "")


def likeness(a: str, b: str) -> F.Column:
    """Share of samples that two fingerprints have in common, 0 to 1."""
    return F.expr(f"aggregate(zip_with({a}, {b}, (x, y) -> if(x = y, 1, 0)), 0, (n, x) -> n + x) / {SAMPLES}D")


def with_next(documents: DataFrame) -> tuple[DataFrame, W]:
    """Documents in ranges of ids, and the window in which lead() finds the next of ascending doc_id.

    Each range ends with a guest, the first row of the next range; after the last comes the first of
    all. Drop the rows with `guest` when done.
    """
    count = documents.count()
    ranges = min(MOST_RANGES, max(1, count // RANGE_ROWS))
    shares = [i / ranges for i in range(1, ranges)]
    bounds = documents.agg(F.percentile_approx("doc_id", shares, 10 * ranges)).first()[0] if shares else []
    bounds = sorted(set(bounds or []))
    step = "aggregate(%s, 0, (n, b) -> if(n + b <= {0} and get(range_bounds, n + b - 1) <= doc_id, n + b, n))".format(len(bounds)) % _steps(str(len(bounds)))
    spread = (documents.withColumn("range_bounds", F.array(*map(F.lit, bounds)).cast("array<long>"))
              .withColumn("id_range", F.expr(f"coalesce({step}, 0)")).drop("range_bounds"))
    firsts = sorted(tuple(r) for r in spread.groupBy("id_range").agg(F.min("doc_id")).collect())
    before = [(first, r[0]) for (_, first), r in zip(firsts[1:] + firsts[:1], firsts)]
    guests = documents.sparkSession.createDataFrame(before, "first_id long, to_range int")
    guests = (documents.join(F.broadcast(guests), F.col("doc_id").eqNullSafe(F.col("first_id")))  # one row for each range
              .withColumn("id_range", F.col("to_range")).drop("first_id", "to_range"))
    both = spread.withColumn("guest", F.lit(False)).unionByName(guests.withColumn("guest", F.lit(True)))
    return both, W.partitionBy("id_range").orderBy("guest", "doc_id", F.xxhash64("text"))
