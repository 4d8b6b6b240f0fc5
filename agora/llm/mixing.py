"""Mixing sources to target weights by repeating and dropping documents.

Words are counted per source, each source gets a target, and the ratio of the
two is how often its documents repeat. A document is taken as often as the
whole part of that rate says, and once more with a probability equal to the
rest. The draw is a hash of the document's id, or of its text where it has
none, so a rerun takes the same.
Only functions of Spark SQL are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.llm.text import WORD
from agora.session import cut_lineage


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """(source, source_size, target) from one (source, source_size) row per source.

    Sources in code-point order, null last, take `weights` in turn, starting
    again after the last. Together they get `share` times all words, but none
    more than `most` times its own; what that cuts off goes to the others by
    weight. With a common level, each target is the smaller of `most` times
    the source and weight times level. Sources reach their limit in the order
    of limit over weight, so running sums in that order give the level.
    The table has one row per source, so one task can hold it.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    ranked = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), ((number - 1) % len(weights) + 1).cast("int")))
    ranked = ranked.withColumn("limit", F.lit(float(most)) * F.col("source_size"))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    from_here = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    # The level if all sources before this one are at their limit and the rest are not.
    level = (
        F.lit(float(share)) * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    ) / F.sum("weight").over(from_here)
    ranked = ranked.withColumn("level", level).withColumn("open", F.col("level") * F.col("weight") <= F.col("limit"))
    final = F.min(F.when(F.col("open"), F.struct(F.col("limit") / F.col("weight"), "level"))).over(everything)["level"]
    target = F.coalesce(F.least(F.col("limit"), final * F.col("weight")), F.col("limit"))
    return ranked.select("source", "source_size", target.alias("target"))


def _rated(docs: DataFrame, weights: tuple[float, ...], share: float, most: float, seed: int) -> DataFrame:
    """`docs` with a column `__mix` of size, source_size, target and copies."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    totals = docs.groupBy("source").agg(F.sum(size).alias("source_size"))
    # One row per source. Written, so that Spark knows how small it is and does not move the texts.
    targets = cut_lineage(source_targets(totals, weights, share, most).toDF("__source", "__size", "__target"))
    rate = F.coalesce(F.try_divide("__target", "__size"), F.lit(0.0))
    draw = F.pmod(F.xxhash64(F.lit(seed), F.coalesce("doc_id", F.xxhash64("text"))), F.lit(1 << 52)) / F.lit(float(1 << 52))
    copies = F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")
    found = F.struct(size.alias("size"), F.col("__size").alias("source_size"), F.col("__target").alias("target"), copies.alias("copies"))
    return docs.join(targets, docs["source"].eqNullSafe(F.col("__source"))).select(*docs.columns, found.alias("__mix"))


def mix(
    docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2, seed: int = 0
) -> DataFrame:
    """How often to take each document: (doc_id, size, source_size, target, copies).

    Sizes are in words; a null or empty text has none. Every row of `docs`
    gives a row, repeated rows too, and rows with the same id are drawn
    alike. Other columns of `docs` are ignored. A source without words has
    target 0 and its documents are not taken.
    """
    return _rated(docs.select("doc_id", "source", "text"), weights, share, most, seed).select("doc_id", "__mix.*")


def repeat_documents(
    docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2, seed: int = 0
) -> DataFrame:
    """The rows of `docs`, each as often as `mix` takes it, with the same columns."""
    taken = _rated(docs, weights, share, most, seed).where("__mix.copies > 0")
    return taken.select("*", F.explode(F.sequence(F.lit(1), F.col("__mix.copies"))).alias("__copy")).select(*docs.columns)
