"""Mix sources to target weights: certain whole copies, then Pareto order sampling.

A source's rate is its target over its size in words. Each document is taken as
often as the rate's whole part says; the rest of the target is drawn. A document
ranks by the odds of a random number over the odds of its inclusion probability
(Pareto order sampling), and the lowest ranks are taken until the words are
reached, so the amount is fixed and longer documents are a little less likely:
one text should not fill what is left of a small source.

The random number is a hash of the key, so a second run draws the same. The cut
through a source's ranks is found in sums over ranges of ranks, refined where it
falls; no source is ever sorted or gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.shared import stored

WORD_GAP = r"[\x20\x09-\x0D]+"
RANGES = 1 << 10
MOST_COPIES = 3


def n_words(text: Column) -> Column:
    """Words of a text, as a long; none in a null text."""
    return F.coalesce(F.size(F.array_remove(F.split(text, WORD_GAP), "")), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """`sources` with `weight`: the given weights in turn over the sources by code point, null last."""
    first = sources.select("source").distinct().orderBy(F.asc_nulls_last("source"))
    numbered = first.rdd.zipWithIndex().map(lambda x: (x[0][0], float(weights[x[1] % len(weights)])))
    given = numbered.toDF(f"source {sources.schema['source'].dataType.simpleString()}, weight double")
    given = given.withColumnRenamed("source", "_s")
    return sources.join(given, F.col("source").eqNullSafe(F.col("_s"))).drop("_s")


def targets(sources: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """(source, source_size, weight) with `target`: all words shared by weight, at most `most` times a source's size.

    What a full source can't take is shared again among the others by weight.
    """
    sources = stored(sources)
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    share = 0.0
    while True:
        full = F.col("weight") * share >= most * F.col("source_size")
        taken, weight = sources.agg(F.sum(F.when(full, most * F.col("source_size"))), F.sum(F.when(~full, F.col("weight")))).first()
        now = (total - (taken or 0)) / weight if weight else share
        if now <= share:
            return sources.withColumn("target", F.least(F.col("weight") * share, (most * F.col("source_size")).cast("double")))
        share = now


def mixture(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), key: str = "doc_id", text: str = "text",
            source: str = "source", beside: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: `key`, size, source_size, target and taken, and `copies`, how often it is taken whole.

    taken is copies times size. Documents without words are never taken. Each
    source's words come within half a document of its target. Rows with equal or
    null keys share their random rank. `beside` are columns to keep.
    """
    sized = stored(docs.select(*beside, F.col(key).alias("key"), F.col(source).alias("source"), n_words(F.col(text)).alias("size")))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.max("size").alias("largest"))
    goals = stored(targets(cyclic_weights(totals, weights)))
    rate = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))
    goals = goals.select(F.col("source").alias("_s"), "source_size", "target", "largest", F.floor(rate).alias("whole"), (rate - F.floor(rate)).alias("part"))
    rows = sized.join(goals, F.col("source").eqNullSafe(F.col("_s"))).drop("_s")

    # Inclusion probability: the missing part of the rate, lower for a document that is a large share of its source.
    u = (F.pmod(F.xxhash64(F.lit(8), "key"), F.lit(1 << 52)) + 0.5) / (1 << 52)
    p = F.col("part") / (1 + F.col("size") / F.col("source_size"))
    odds = (u / (1 - u)) / (p / (1 - p))
    rows = stored(rows.withColumn("rank", F.when((F.col("part") > 0) & (F.col("size") > 0), odds / (1 + odds))))
    cuts = _cuts(rows)
    rows = rows.join(cuts, F.col("source").eqNullSafe(F.col("_s")), "left")
    drawn = F.coalesce(F.col("rank") < F.col("cut"), F.lit(False)).cast("long")
    rows = rows.withColumn("copies", F.when(F.col("size") > 0, F.col("whole") + drawn).otherwise(0))
    return rows.select(F.col("key").alias(key), "size", "source_size", "target",
                       (F.col("copies") * F.col("size")).alias("taken"), "copies", *beside)


def _cuts(rows: DataFrame) -> DataFrame:
    """(_s, cut): the ranks below which each source's documents hold the words still missing.

    A range of ranks is split into equal parts, the words of each part are summed,
    and the part in which the target falls is split again, down to the precision of
    the ranks. Every pass returns at most RANGES sums per source to one task.
    """
    goal = (F.col("part") * F.col("source_size")).alias("missing")
    state = rows.filter("part > 0").groupBy("source").agg(F.first(goal).alias("missing")).select(
        F.col("source").alias("_s"), "missing", F.lit(0.0).alias("low"), F.lit(1.0).alias("width"))
    part = lambda left, at, words: F.struct(left.alias("left"), at.cast("long").alias("at"), words.cast("long").alias("words"))
    ranked = rows.filter("rank is not null").select("source", "rank", "size")
    for _ in range(5):
        inside = ranked.join(state, F.col("source").eqNullSafe(F.col("_s")))
        place = F.floor((F.col("rank") - F.col("low")) / F.col("width") * RANGES)
        sums = inside.withColumn("at", place).filter(F.col("at").between(0, RANGES - 1)).groupBy("_s", "at").agg(F.sum("size").alias("words"))
        steps = sums.groupBy("_s").agg(F.array_sort(F.collect_list(F.struct("at", "words"))).alias("steps"))
        steps = steps.withColumnRenamed("_s", "_t")
        # Whole parts that still fit are passed; the next part is looked into.
        state = state.join(steps, F.col("_s").eqNullSafe(F.col("_t")), "left").withColumn("found", F.aggregate(
            F.coalesce("steps", F.array().cast("array<struct<at:bigint,words:bigint>>")),
            part(F.col("missing"), F.lit(RANGES), F.lit(0)),
            lambda a, x: F.when(a["at"] < RANGES, a).when(x["words"] <= a["left"], part(a["left"] - x["words"], a["at"], F.lit(0)))
            .otherwise(part(a["left"], x["at"], x["words"]))))
        state = stored(state.select("_s", F.col("found.left").alias("missing"), "found.words",
                                    (F.col("low") + F.col("width") * F.col("found.at") / RANGES).alias("low"),
                                    (F.col("width") / RANGES).alias("width")))
    # The document on the cut is taken when that comes nearer to the target.
    return state.select("_s", (F.col("low") + F.when(F.col("words") <= 2 * F.col("missing"), F.col("width")).otherwise(0.0)).alias("cut"))


def mixed(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), key: str = "doc_id", text: str = "text",
          source: str = "source") -> DataFrame:
    """`docs` with every row as often as the mixture takes it.

    Rows are told apart by a number of their own, so keys may repeat or be missing.
    """
    numbered = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    copies = mixture(numbered, weights, key, text, source, ("_row",)).filter("copies > 0").select("_row", F.col("copies").alias("_copies"))
    return numbered.join(copies, "_row").withColumn(
        "_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_copies"))).select(*docs.columns)
