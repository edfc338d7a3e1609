"""A frequent-items sketch for unbounded streams, using a fixed number of counters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A single row: total occurrences, the maximum undercount of any counter (slack), and the counters.
SUMMARY_SCHEMA = (
    "total bigint, slack bigint, counters array<struct<held: bigint, item: string>>"
)


def update_frequent_items(
    summary: DataFrame, counts: DataFrame, capacity: int
) -> DataFrame:
    """Merge exact ``item, item_count`` rows into a Misra-Gries summary, which may be empty.

    After adding the counts, the largest count outside the top ``capacity`` is subtracted from
    every counter. ``slack`` never exceeds ``total / (capacity + 1)``, regardless of batching.
    """
    # Sum the batch total under a null item, which sorts first so the limit never drops it.
    item_or_null = F.explode(F.array("item", F.lit(None))).alias("item")
    top_counts = (
        counts.select(item_or_null, F.col("item_count").alias("held"))
        .unionByName(summary.select(F.inline("counters")))
        .groupBy("item")
        .agg(F.sum("held").alias("held"))
        .orderBy(F.isnotnull("item"), F.desc("held"), "item")
        .limit(capacity + 2)
    )
    counter = F.when(F.isnotnull("item"), F.struct("held", "item")).alias("counter")
    merged = (
        top_counts.select(
            counter, F.when(F.isnull("item"), F.col("held")).alias("total")
        )
        .unionByName(summary.select("total", "slack"), allowMissingColumns=True)
        .agg(
            F.zeroifnull(F.sum("total")).alias("total"),
            F.zeroifnull(F.sum("slack")).alias("slack"),
            F.sort_array(F.collect_list("counter"), asc=False).alias("counters"),
        )
        .withColumn("cut", F.zeroifnull(F.get("counters", capacity)["held"]))
    )
    decrement = F.col("cut")
    pruned_counters = F.transform(
        F.filter("counters", lambda counter: counter["held"] > decrement),
        lambda counter: counter.withField("held", counter["held"] - decrement),
    )
    return merged.select(
        "total",
        (F.col("slack") + decrement).alias("slack"),
        pruned_counters.alias("counters"),
    )


def frequent_items(summary: DataFrame, k: int) -> DataFrame:
    """Return ``item, estimate`` for every item whose relative frequency may be at least ``1 / k``.

    The estimation error is at most half the summary's ``slack``, rounded up.
    """
    return (
        summary.select("total", "slack", F.inline("counters"))
        .filter((F.col("held") + F.col("slack")) * k >= F.col("total"))
        .selectExpr("item", "held + slack DIV 2 AS estimate")
    )
