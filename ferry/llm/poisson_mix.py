"""Mixing sources to target weights by Poisson replication.

Each source gets a rate: the mean number of times one of its documents appears in
the mix.  The number of copies of a document is a Poisson variable with that mean,
read from the inverse distribution function at a point that a hash of the document
gives.  No document needs to know of another one, a rerun gives the same mix, and a
source that holds a third of the corpus is drawn by as many tasks as read it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferry.llm.storage import free_name, stored, table

SEED = 17
# Weight of a source: its characters to this power. 1 keeps the shares, 0 makes them equal.
EVENNESS = 0.5


def source_rates(docs: DataFrame, weights: DataFrame | None = None, size: float = 1.0, evenness: float = EVENNESS,
                 source_col: str = "source", text_col: str = "text") -> DataFrame:
    """The repetition rate of every source: columns ``source`` and ``rate``.

    The mix holds ``size`` times the characters of ``docs``, dealt out by weight.  ``weights`` has
    the columns ``source`` and ``weight``, one row a source; sources that it lacks, or gives null or a
    negative weight, weigh nothing.  Without it a source weighs its characters to the power
    ``evenness``.  Documents without a source form one source.  Sources without any text keep rate 1.
    """
    sizes = (docs.groupBy(F.col(source_col).alias("source"))
             .agg(F.sum(F.length(text_col)).cast("double").alias("chars")).fillna(0.0, ["chars"]))
    if weights is None:
        weighed = sizes.withColumn("weight", F.pow("chars", F.lit(float(evenness))))
    else:
        asked = weights.select(F.col("source").alias("asked"), F.col("weight").cast("double").alias("weight"))
        weighed = sizes.join(asked, F.col("source").eqNullSafe(F.col("asked")), "left").drop("asked")
    weighed = stored(weighed.withColumn("weight", F.when(F.col("chars") > 0, F.greatest("weight", F.lit(0.0))).otherwise(0.0))
                     .fillna(0.0, ["weight"]))
    chars, weight = weighed.agg(F.sum("chars"), F.sum("weight")).first()
    per_weight = size * chars / weight if weight else 0.0
    return weighed.select("source", F.when(F.col("chars") > 0, F.col("weight") * per_weight / F.col("chars"))
                          .otherwise(1.0).alias("rate"))


def _distributions(rates: DataFrame) -> DataFrame:
    """For each source the Poisson distribution function at 0, 1, 2, ... until it reaches 1."""
    last = F.ceil(F.col("rate") + 10 * F.sqrt("rate") + 20)
    steps = rates.select("source", "rate", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("k"))
    so_far = Window.partitionBy("source").orderBy("k")
    log_factorial = F.sum(F.log(F.greatest("k", F.lit(1)).cast("double"))).over(so_far)
    power = F.when(F.col("k") == 0, 0.0).otherwise(F.col("k") * F.log("rate"))
    steps = steps.withColumn("log_p", power - F.col("rate") - log_factorial)
    steps = steps.withColumn("below", F.sum(F.exp(F.coalesce("log_p", F.lit(float("-inf"))))).over(so_far))
    return steps.groupBy("source").agg(F.sort_array(F.collect_list("below")).alias("below"))


def _point(*columns: Column) -> Column:
    """A number from 0 to 1, below 1, that a hash of the columns gives."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))


def replicate(docs: DataFrame, rates: DataFrame, seed: int = SEED, id_col: str = "doc_id",
              source_col: str = "source", text_col: str = "text", copy_col: str = "copy") -> DataFrame:
    """``docs`` with every row repeated by its Poisson count, in a random global order.

    ``rates`` has the columns ``source`` and ``rate``; sources that it lacks are left out.  ``copy_col`` numbers
    the copies of a row from 1 (underscores are added to its name if ``docs`` has that column).  Equal rows
    draw equal counts.  Null ids, null and empty texts draw like others.  The order is that of
    a hash of document and copy: partitions hold random rows, and each is sorted by the hash.
    """
    source, below, place, copy = (free_name(docs, n) for n in ("mix_source", "mix_below", "mix_place", copy_col))
    drawn = stored(_distributions(rates)).select(F.col("source").alias(source), F.col("below").alias(below))
    key = [F.col(id_col), F.col(text_col)]
    # The number of values below the point: its place among them.
    point = _point(F.lit(seed), *key)
    count = (F.array_position(F.sort_array(F.array_append(below, point)), point) - 1).cast("int")
    mixed = (docs.join(drawn, docs[source_col].eqNullSafe(F.col(source)))
             .withColumn(below, count).where(F.col(below) > 0)
             .withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(below))))
             .withColumn(place, F.xxhash64(F.lit(seed + 1), *key, F.col(copy))))
    return mixed.repartition(place).sortWithinPartitions(place).select(*docs.columns, copy)


def mix(docs: DataFrame, weights: DataFrame | None = None, size: float = 1.0, seed: int = SEED) -> DataFrame:
    """``docs`` replicated so that each source's share of the characters follows its weight."""
    return replicate(docs, source_rates(docs, weights, size), seed)


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents of the folder, mixed so that small sources count for more than their share."""
    return mix(table(spark, source_dir, "documents"))
