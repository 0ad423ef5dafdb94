"""Mix document sources to target weights by systematic sampling.

Sources share a budget of words by weight, but none is repeated more than a
set number of times. Within a source every document has the same expected
number of copies. Documents stand in order of size; their expected copies are
summed along that order from one random offset, and a document is taken once
for every whole number its own share crosses. Neighbours in the order have
nearly equal sizes, so the words taken stay within about one document of the
target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placement_analytics.llm.columns import free_name, word_count
from placement_analytics.llm.workspace import Workspace

# Sources in code-point order take these weights in turn.
SOURCE_WEIGHTS = (3, 1, 2)
BUDGET = 1.5
MOST_COPIES = 2
SEED = 17

# Random offsets are multiples of this fraction, so that sums stay exact.
_OFFSET_STEPS = 1 << 16


def source_targets(sizes: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, budget: float = BUDGET, most: float = MOST_COPIES) -> DataFrame:
    """``source``, ``source_size`` and ``target`` (words to take) per source.

    The budget is ``budget`` times all words. A source whose share exceeds
    ``most`` times its size gets just that; the others share the excess by
    weight. Sources fill up in ascending order of size to weight, so running
    sums in that order give the level at which the rest are served.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    ranked = totals.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn))
    ranked = ranked.withColumn("most", F.col("source_size") * float(most)).withColumn("full_at", F.col("most") / F.col("weight"))
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    spent = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = ranked.withColumn("level", (F.sum("source_size").over(everything) * float(budget) - spent) / open_weight)
    level = F.first(F.when(F.col("level") < F.col("full_at"), F.col("level")), ignorenulls=True).over(
        filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return levels.select("source", "source_size", F.coalesce(F.least("most", level * F.col("weight")), "most").alias("target"))


def _places(sizes: DataFrame, workspace: Workspace) -> DataFrame:
    """``sizes`` with ``place``, the number of documents before each in its source, by size.

    Rows are sorted over all tasks; what each task holds of a source gives the
    place of its first row there, so no source has to fit in one task.
    """
    order = ["source", "size", "doc_id"]
    row = F.monotonically_increasing_id()
    ordered = sizes.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", row)
    ordered = workspace.save(ordered.withColumn("task", F.shiftright("row", 33)), "ordered")
    held = ordered.groupBy("source", "task").agg(F.count("*").alias("held"), F.min("row").alias("first_row"))
    before = F.sum("held").over(Window.partitionBy("source").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    # One row per task and source in it: no more than tasks and sources together.
    starts = held.select(F.col("source").alias("of"), F.col("task").alias("in_task"), "first_row", F.coalesce(before, F.lit(0)).alias("before"))
    joined = ordered.join(F.broadcast(starts), F.col("source").eqNullSafe(F.col("of")) & (F.col("task") == F.col("in_task")))
    return joined.select("doc_id", "source", "size", (F.col("before") + F.col("row") - F.col("first_row")).alias("place"))


def mix(
    documents: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, budget: float = BUDGET, most: float = MOST_COPIES, seed: int = SEED
) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` (of its
    source) and ``copies``, one row per document. A null source is a source of
    its own, the last. Null and empty texts have size 0; a source of such texts
    alone is not taken. Reruns with the same seed agree.
    """
    workspace = Workspace(documents.sparkSession)
    sizes = documents.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), word_count(F.col("text")).alias("size"))
    sizes = workspace.save(sizes, "sizes")
    targets = workspace.save(source_targets(sizes, weights, budget, most), "targets").withColumnRenamed("source", "of_source")
    placed = _places(sizes, workspace).join(targets, F.col("source").eqNullSafe(F.col("of_source")))
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(_OFFSET_STEPS)) / _OFFSET_STEPS
    crossed = F.floor((F.col("place") + 1) * share + offset) - F.floor(F.col("place") * share + offset)
    return placed.select("doc_id", "size", "source_size", "target", F.least(crossed, F.ceil(share)).cast("long").alias("copies"))


def mixed_documents(documents: DataFrame, **settings) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with the columns of ``documents``.

    Rows that repeat a doc_id are taken equally often.
    """
    taken = mix(documents, **settings).where("copies > 0").groupBy(F.col("doc_id").alias("of_doc")).agg(F.max("copies").alias("times"))
    copies = free_name(documents, "copies")
    taken = taken.select("of_doc", F.array_repeat(F.lit(0), F.col("times").cast("int")).alias(copies))
    joined = documents.join(taken, documents["doc_id"].eqNullSafe(taken["of_doc"]))
    rows = joined.select(*(documents[c] for c in documents.columns), taken[copies])
    return rows.withColumn(copies, F.explode(copies)).drop(copies)
