"""One-pass estimates: distinct counts, quantiles and heavy hitters.

Distinct counts use Spark's HyperLogLog sketches and quantiles its Greenwald-Khanna
summaries, both merged across partitions inside the aggregation. Heavy
hitters use weighted Misra-Gries summaries: every partition keeps at most
``k`` counters while it streams its rows, and the summaries are added up per
item. Each item's estimate is then at most W / (k + 1) below its true weight,
where W is the total weight, and never above it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def approx_distinct(col: str, bits: int = 14) -> Column:
    """HyperLogLog distinct count of non-null values over 2^``bits`` registers; small counts are exact."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(col, bits)), F.lit(0)).cast("double")


def approx_quantiles(col: str, probabilities: list[float], accuracy: int = 10000) -> Column:
    """Array of approximate quantiles; the rank error is at most rows / ``accuracy``."""
    return F.percentile_approx(col, probabilities, accuracy)


def _misra_gries(item: str, weight: str, k: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="float64")
        total = 0.0
        for pdf in batches:
            w = pdf[weight].astype("float64").fillna(0.0)
            total += float(w.sum())
            counters = counters.add(w.groupby(pdf[item]).sum(), fill_value=0.0)
            if len(counters) > k:
                cut = counters.nlargest(k + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        out = pd.DataFrame({"item": counters.index.astype("int64"), "weight": counters.values, "is_total": False})
        yield pd.concat([out, pd.DataFrame({"item": [0], "weight": [total], "is_total": [True]})], ignore_index=True)

    return summarize


def heavy_hitters(df: DataFrame, item: str, weight: str, share: float, k: int = 2000) -> DataFrame:
    """Items whose estimated weight is at least ``share`` of the total, from one pass over ``df``.

    Returns (item, weight_estimate). With k counters per partition the estimate
    of every item lies within W / (k + 1) below its true weight.
    """
    schema = T.StructType(
        [
            T.StructField("item", T.LongType()),
            T.StructField("weight", T.DoubleType()),
            T.StructField("is_total", T.BooleanType()),
        ]
    )
    from salesmart.session import shared_dir

    shared_dir(df.sparkSession)
    # At most k + 1 rows per partition; materialised so the rows are summarised in one pass.
    summaries = (
        df.select(F.col(item).cast("bigint").alias(item), F.col(weight))
        .mapInPandas(_misra_gries(item, weight, k), schema)
        .checkpoint(eager=True)
    )
    total = summaries.filter("is_total").agg(F.sum("weight")).scalar()
    merged = summaries.filter(~F.col("is_total")).groupBy("item").agg(F.sum("weight").alias("weight_estimate"))
    return merged.filter(F.col("weight_estimate") >= total * F.lit(share)).withColumnRenamed("item", item)
