"""Mixing sources to target weights by weighted random order.

Each source gets a target number of words. Whole passes over the source come
first; what is left of the target is filled in the order of Efraimidis and
Spirakis, in which every document draws an exponential number divided by its
quality weight, and every document that still fits is taken. Everything
is built-in column functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bedside.llm.corpus import corpus_table, stored
from bedside.llm.sharding import uniform
from bedside.operators.ordering import running_totals

WORD = r"[^\x20\x09-\x0D]+"
ODD_MARKS = r"[#$%&*+/<=>@\\^_`{|}~!\[\]]"


def quality_weight(text: str) -> Column:
    """Between 0.1 and 1: lower the more of a text's characters are marks that prose rarely has."""
    odd = F.regexp_count(F.col(text), F.lit(ODD_MARKS)) / F.greatest(F.char_length(text), F.lit(1))
    return F.greatest(F.lit(0.1), 1.0 - 5.0 * F.coalesce(odd, F.lit(0.0)))


def source_targets(sizes: DataFrame, weights: Sequence[float], most_repeats: int) -> DataFrame:
    """``source_key, source_size, target`` for the summed sizes of every source (source, source_key, source_size).

    Sources in code-point order, NULL last, take ``weights`` in turn and share
    the sum of all sizes by them. A target stops at ``most_repeats`` times its
    source's size, and the rest is shared again among the others. Ordered by
    size for each unit of weight, the sources that stop come first, so running
    sums find them without repeated sharing.
    """
    ranked = running_totals(sizes, [], [F.col("source").isNull(), F.col("source")], [])
    turn = F.array(*[F.lit(float(w)) for w in weights])
    ranked = ranked.withColumn("weight", F.element_at(turn, ((F.col("position") - 1) % len(weights) + 1).cast("int")))
    ranked = ranked.withColumn("cap", F.col("source_size") * float(most_repeats)).drop("position")
    filled = stored(running_totals(ranked, [], [F.col("cap") / F.col("weight"), F.col("source_key")],
                                   ["cap", "weight"]), "levels")
    total = filled.agg(F.sum("source_size").alias("size"), F.sum("weight").alias("weight")).first()
    size, weight = float(total["size"] or 0), float(total["weight"] or 0)
    left = F.lit(size) - (F.col("cum_cap") - F.col("cap"))
    weight_left = F.lit(weight) - (F.col("cum_weight") - F.col("weight"))
    full = F.col("cap") * weight_left <= left * F.col("weight")
    capped = filled.where(full).agg(F.sum("cap").alias("cap"), F.sum("weight").alias("weight")).first()
    level = (size - (capped["cap"] or 0)) / max(weight - (capped["weight"] or 0), 1e-9)
    return filled.select("source_key", "source_size", F.when(full, F.col("cap")).otherwise(
        F.col("weight") * level).alias("target"))


def mix_sources(docs: DataFrame, size: Column, quality: Column, weights: Sequence[float] = (1, 2, 3),
                most_repeats: int = 3, seed: int = 7) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``repeats`` to every row of ``docs`` (doc_id, source, ...).

    ``repeats`` says how often the mix takes the row: all rows of a source as
    often as the target holds the whole source, and some once more: each that
    still fits, in drawing order, or fewer and one row that fills the gap
    better. So a source misses its target by no more than it would by taking
    every row that fits. A row of size 0 is taken with the
    whole passes only. Columns of the same names are replaced.
    """
    added = ["size", "source_size", "target", "repeats"]
    rows = stored(docs.select(
        F.struct(*[c for c in docs.columns if c not in added]).alias("document"), "source",
        size.cast("bigint").alias("size"), F.monotonically_increasing_id().alias("_row"),
        F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("_key"),
        (-F.log(uniform(F.col("doc_id"), F.lit(seed))) / quality).alias("_draw")), "sized")
    sizes = rows.groupBy(F.col("_key").alias("source_key"), "source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, most_repeats)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(F.lit(1))
    targets = stored(targets.withColumn("passes", passes).withColumn(
        "rest", F.greatest(F.col("target") - F.col("passes") * F.col("source_size"), F.lit(0.0))), "targets")
    place = F.struct("_draw", "_row")
    gaps = targets.select(F.col("source_key").alias("_key"), F.col("rest").alias("gap"))
    drawn = rows.where("size > 0").select("_key", "_draw", "_row", "size")
    # Each round takes rows up to the first that does not fit, and leaves those behind it that still can.
    left = stored(drawn.join(gaps, on="_key").where("size <= gap"), "left")
    nowhere = F.lit(None).cast("struct<_draw: double, _row: bigint>")
    spans = gaps.select("_key", nowhere.alias("last"), F.col("gap").alias("most"), F.col("gap").alias("rest"))
    while not left.isEmpty():
        summed = running_totals(left, ["_key"], [F.col("_draw"), F.col("_row")], ["size"]).where("cum_size <= gap")
        span = stored(summed.groupBy("_key").agg(F.max(place).alias("last"), F.max("gap").alias("most"), (
            F.max("gap") - F.max("cum_size")).alias("rest")), "span")
        spans = spans.union(span)
        left = stored(left.drop("gap").join(span.withColumnRenamed("rest", "gap"), on="_key").where(
            (place > F.col("last")) & (F.col("size") <= F.col("gap"))).drop("last", "most"), "left")
    spans = stored(spans.groupBy("_key").agg(F.collect_list(F.struct("last", "most", "rest")).alias("spans"),
                                             F.min("rest").alias("gap")), "spans")

    def taken(until: Column) -> Column:
        """Whether the rounds took a row; later ones take smaller rows only, so any that went as far tells."""
        return F.coalesce(F.exists("spans", lambda s: (place <= s["last"]) & (F.col("size") <= s["most"]) & (
            s["rest"] >= until)), F.lit(False))

    # One more row may fill the gap that some round left better than the rounds after it do.
    ever = taken(F.lit(0.0))
    fills = F.array_min(F.transform(
        F.filter("spans", lambda s: ~ever | F.coalesce(place > s["last"], F.lit(True))),
        lambda s: F.struct(F.abs(s["rest"] - F.col("size")).alias("off"), s["rest"].alias("until"))))
    filler = drawn.join(spans, on="_key").withColumn("fills", fills).where(F.col("fills.off") < F.col("gap")).groupBy(
        "_key").agg(F.min(F.struct("fills", "_draw", "_row")).alias("filler"))
    cuts = stored(targets.withColumnRenamed("source_key", "_key").join(spans, on="_key").join(
        filler, on="_key", how="left").select("_key", "source_size", "target", "passes", "spans", F.coalesce(
            "filler.fills.until", F.lit(0.0)).alias("until"), F.col("filler._row").alias("filler")), "cuts")
    more = (F.col("size") > 0) & taken(F.col("until")) | F.coalesce(F.col("_row") == F.col("filler"), F.lit(False))
    mixed = rows.join(cuts, on="_key").withColumn("repeats", (F.col("passes") + more.cast("int")).cast("int"))
    return mixed.select("document.*", *added)


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words the mix takes of every document: ``doc_id, size, source_size, target, taken``.

    Sizes are numbers of words, and all targets together are as large as all
    documents.
    """
    docs = corpus_table(spark, base_dir, "documents")
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    sized = docs.select("doc_id", "source", words.alias("size"), quality_weight("text").alias("quality"))
    mixed = mix_sources(sized, F.col("size"), F.col("quality"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, with their columns unchanged."""
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
    renamed = docs.select(F.col("doc_id"), F.col("source"), F.struct(*docs.columns).alias("_document"),
                          words.alias("_words"), quality_weight("text").alias("_quality"))
    mixed = mix_sources(renamed, F.col("_words"), F.col("_quality"))
    taken = mixed.where("repeats > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("repeats"))))
    return taken.select("_document.*")
