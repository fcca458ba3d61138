"""Pairs of records with nearly identical names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAM = 3


def similar_names(records: DataFrame, key: str, name: str, threshold: float = 0.7) -> DataFrame:
    """(id_a, id_b, similarity) for every two records whose names share enough of their runs of three characters.

    Case and extra white space don't count; records without a name are left
    out. similarity is the share of both names' runs that both have.

    Every spelling is compared once, however many records have it. Two names
    can only reach the threshold if they share one of their rarest runs (as
    many as may be missing, and one more), so only those are joined. Each name
    also has 64 bits, of which every run flips one: two names differ in at
    least as many runs as bits, which rules out nearly all pairs as they meet.
    """
    spelled = F.trim(F.regexp_replace(F.lower(name), r"\s+", " "))
    named = records.select(F.col(key).cast("bigint").alias("id"), spelled.alias("name")).filter("name <> ''")
    starts = F.sequence(F.lit(1), F.greatest(F.length("name") - (GRAM - 1), F.lit(1)))
    names = named.select("name").distinct().withColumn("grams", F.array_distinct(F.transform(starts, lambda i: F.substring("name", i, F.lit(GRAM)))))

    entries = names.select("name", F.explode("grams").alias("gram"))
    usage = entries.groupBy("gram").agg(F.count(F.lit(1)).alias("names"))
    rarest = entries.join(usage, "gram").groupBy("name").agg(F.array_sort(F.collect_list(F.struct("names", "gram"))).alias("grams"))
    size = F.size("grams")
    missing = size - F.ceil(size * threshold - 1e-9)
    bits = F.expr("aggregate(grams.gram, 0L, (found, g) -> found ^ shiftleft(1L, cast(pmod(xxhash64(g), 64) as int)))")
    prefixes = rarest.select("name", size.alias("size"), bits.alias("bits"), F.explode(F.slice("grams", F.lit(1), (missing + 1).cast("int"))["gram"]).alias("gram"))
    # Few rows make many pairs here, so the number of tasks can't follow from the size of the rows.
    prefixes = prefixes.repartition(4 * records.sparkSession.sparkContext.defaultParallelism, "gram")
    x, y = prefixes.alias("x"), prefixes.alias("y")
    differing = (1 - threshold) / (1 + threshold) + 1e-9
    close = f"x.gram = y.gram and bit_count(x.bits ^ y.bits) <= {differing}D * (x.size + y.size) and least(x.size, y.size) >= {threshold - 1e-9}D * greatest(x.size, y.size) and x.name < y.name"
    candidates = x.join(y, F.expr(close)).select(F.col("x.name").alias("a"), F.col("y.name").alias("b")).distinct()

    compared = candidates.join(names.toDF("a", "left"), "a").join(names.toDF("b", "right"), "b")
    both = F.size(F.array_intersect("left", "right"))
    found = compared.select("a", "b", (both / (F.size("left") + F.size("right") - both)).alias("similarity")).filter(F.col("similarity") >= threshold)

    left, right = named.toDF("i", "a"), named.toDF("j", "b")
    others = found.join(left, "a").join(right, "b").select("i", "j", "similarity")
    namesakes = left.join(right, F.col("a") == F.col("b")).filter("i < j").select("i", "j", F.lit(1.0).alias("similarity"))
    return others.unionByName(namesakes).select(F.least("i", "j").alias("id_a"), F.greatest("i", "j").alias("id_b"), "similarity")
