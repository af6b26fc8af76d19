"""Mixing document sources to target weights by capped water-filling.

Every source gets a share of the mix in proportion to its weight, but never more
than ``max_epochs`` times what it holds. What a source can't take is shared out
again among the others, by weight, until no source is above its cap. A source's
share is then taken as whole repetitions of all its documents and one seeded
sample of them for the rest.

Only DataFrame functions run here. The rounds of sharing run on one row per
source; the driver sees three sums a round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.operators.ranking import global_row_number
from larder.session import materialize

#: Documents of a source are sampled in so many slices, so that no task sorts a whole source.
SLICES = 4096


def word_count(text: str = "text") -> Column:
    """Number of words in a text, split at ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycling_weights(sources: DataFrame, weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """Give the sources, in order of their names and null last, the weights in turn."""
    ranked = global_row_number(sources, [F.col("source").asc_nulls_last()], "__rank")
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("__rank") - 1, F.lit(len(weights))) + 1).cast("int"))
    return ranked.withColumn("weight", turn.cast("double")).drop("__rank")


def fill_to_targets(sources: DataFrame, total: float | None = None, max_epochs: float = 3.0) -> DataFrame:
    """Add each source's ``target`` to rows of (source, source_size, weight).

    ``total`` is what the mix shall hold; all sizes together where not given.
    A mix larger than all caps together gets every source at its cap.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    level, full = 0.0, -1
    while True:
        over = F.col("weight") * F.lit(level) >= cap
        held, room, count, size = sources.agg(
            F.coalesce(F.sum(F.when(over, cap)), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~over, F.col("weight"))), F.lit(0.0)),
            F.count(F.when(over, 1)),
            F.coalesce(F.sum("source_size"), F.lit(0)),
        ).first()
        if count == full or not room:
            break
        level, full = ((size if total is None else total) - held) / room, count
    return sources.withColumn("target", F.least(cap, F.when(over, cap).otherwise(F.col("weight") * F.lit(level))))


def _place(seed: int) -> Column:
    """A document's seeded place in the order in which its source is sampled."""
    return F.xxhash64(F.lit(seed), F.col("doc_id"))


def mixing_plan(sized: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """For each source, how often all its documents repeat and up to which place one more copy is taken.

    ``sized`` has doc_id, source and size. The extra copies come within half a
    document of the target.
    """
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = targets.withColumn("whole", F.floor(share + F.lit(1e-12)))
    whole = whole.withColumn("rest", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size")))
    placed = sized.select("source", "size", _place(seed).alias("place"))
    placed = placed.withColumn("slice", F.floor(F.col("place") / F.lit(float(2**64 // SLICES))))
    up_to = Window.partitionBy("source").orderBy("slice")
    slices = placed.groupBy("source", "slice").agg(F.sum("size").alias("words")).withColumn("before", F.sum("words").over(up_to) - F.col("words"))
    w, s = whole.alias("w"), slices.alias("s")
    last = (
        s.join(w, F.col("s.source").eqNullSafe(F.col("w.source")))
        .where("before < rest and before + words >= rest")
        .select("s.source", "slice", "before", "rest")
        .alias("l")
    )
    p = placed.alias("p")
    inside = p.join(last, F.col("p.source").eqNullSafe(F.col("l.source")) & (F.col("p.slice") == F.col("l.slice"))).select("p.source", "place", "size", "before", "rest")
    so_far = F.sum("size").over(Window.partitionBy("source").orderBy("place").rowsBetween(Window.unboundedPreceding, 0))
    middle = F.col("before") + so_far - F.col("size") / 2
    chosen = inside.withColumn("fits", middle <= F.col("rest")).groupBy("source").agg(
        F.coalesce(F.max(F.when(F.col("fits"), F.col("place"))), F.min("place") - 1).alias("last_place")
    )
    c = chosen.alias("c")
    return w.join(c, F.col("w.source").eqNullSafe(F.col("c.source")), "left").select("w.source", "source_size", "target", "whole", "last_place")


def with_repetitions(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Add source_size, target and ``repetitions`` to every document by its source's plan."""
    plan = plan.select(*(F.col(c).alias(f"__{c}") for c in plan.columns))
    extra = F.coalesce(_place(seed) <= F.col("__last_place"), F.lit(False)).cast("long")
    return docs.join(plan, docs["source"].eqNullSafe(F.col("__source")), "left").select(
        *(docs[c] for c in docs.columns if c not in ("source_size", "target", "repetitions")),
        F.col("__source_size").alias("source_size"),
        F.col("__target").alias("target"),
        (F.col("__whole") + extra).alias("repetitions"),
    )


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_epochs: float = 3.0, seed: int = 0) -> DataFrame:
    """Mix all documents: each with its source's size and target and its own ``repetitions``.

    The mix is as large as the input. Sources without words get nothing; null
    is a source of its own; the same seed gives the same mix. Rows that repeat
    a doc_id are taken or left together. A column of ``docs`` named like an
    added one is replaced.
    """
    sized = materialize(docs.select("doc_id", "source", word_count().alias("size")), "document_sizes")
    sources = materialize(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "source_sizes")
    targets = fill_to_targets(materialize(cycling_weights(sources, weights), "source_weights"), max_epochs=max_epochs)
    plan = materialize(mixing_plan(sized, targets, seed), "mixing_plan")
    return with_repetitions(docs, plan, seed)


def mixed_sizes(docs: DataFrame) -> DataFrame:
    """How many words the mix takes of every document, with its source's size and target."""
    sized = docs.select("doc_id", "source", "text")
    mixed = mix_sources(sized).withColumn("size", word_count())
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repetitions")).alias("taken"), "source", "repetitions")
