"""Line deduplication within one character edit, by a join of deletion variants.

Two lines are within one insertion, deletion or replacement exactly if they
become equal when each loses at most one character at the same place. So every
line gives the hashed variants that lack one character, and itself as the
variant that lacks none, each together with the place. Lines that meet in a
variant are all within one edit of each other, so the earliest one of them can
stand for the pair-by-pair comparison.

Giving all variants of all lines would be as many rows as characters. Before
that, lines are cut into windows, and only windows whose surroundings two
different lines have in common go on; an edit changes one window and leaves its
surroundings as they are. Everything is built-in column functions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bedside.llm.corpus import corpus_table, stored

WINDOW = 1024


def text_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, line_no`` (from 0), ``line`` and its two hashes ``h, g`` for every line that is not blank."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return lines.where(F.col("line").rlike(r"\S")).withColumns(
        {"h": F.xxhash64("line"), "g": F.xxhash64(F.lit(1), "line")})


def _surroundings(lines: DataFrame) -> DataFrame:
    """Every window of every line, both as it is (``gone`` 0) and for the loss of one of its characters (1).

    ``start`` and ``end`` bound the window in what is left of the line; a line
    has at least two windows if it has two characters, and none is longer than
    ``WINDOW``.
    """
    rows = lines.select("h", "g", "line", F.char_length("line").alias("size"),
                        F.explode(F.array(F.lit(0), F.lit(1))).alias("gone"))
    rows = rows.withColumn("left", F.col("size") - F.col("gone"))
    rows = rows.withColumn("width", F.greatest(F.lit(1), F.least(F.ceil(F.col("left") / 2).cast("int"), F.lit(WINDOW))))
    rows = rows.withColumn("last", F.greatest(F.lit(0), F.ceil(F.col("left") / F.col("width")).cast("int") - 1))
    rows = rows.select("*", F.explode(F.sequence(F.lit(0), F.col("last"))).alias("window"))
    start = F.col("window") * F.col("width")
    end = F.when(F.col("window") == F.col("last"), F.col("left")).otherwise(start + F.col("width"))
    rows = rows.withColumns({"start": start, "end": end})
    before = F.when(F.col("start") > 0, F.substring("line", F.lit(1), F.col("start"))).otherwise("")
    after = F.when(F.col("end") < F.col("left"), F.substring(
        "line", F.col("end") + F.col("gone") + 1, F.col("size"))).otherwise("")
    return rows.select("h", "g", "gone", "start", "end", (F.col("window") == F.col("last")).alias("is_last"),
                       F.xxhash64("left", "start", before, F.lit(0), after).alias("around"))


def near_lines(lines: DataFrame) -> DataFrame:
    """``h, g, near`` for the lines that an earlier line is within one edit of.

    ``lines`` has the distinct lines (line, h, g) with their first place
    ``first`` (doc_id, line_no). ``near`` is the place and the hashes of the
    earliest such line; each pair is verified by its edit distance.
    """
    around = _surroundings(lines)
    shared = around.groupBy("around").agg(F.min("h").alias("low"), F.max("h").alias("high")).where("low < high")
    windows = around.join(shared.select("around"), on="around")
    size = F.col("end") - F.col("start") + F.col("gone")
    pieces = lines.join(windows, on=["h", "g"]).select(
        "h", "g", "first", "gone", "around", F.substring("line", F.col("start") + 1, size).alias("piece"),
        F.explode(F.sequence(F.lit(0), F.when((F.col("gone") == 1) & ~F.col("is_last"), size - 2).when(
            F.col("gone") == 1, size - 1).otherwise(size))).alias("at"))
    variant = F.xxhash64("around", "at", F.substring("piece", F.lit(1), F.col("at")), F.lit(0), F.substring(
        "piece", F.col("at") + F.col("gone") + 1, F.lit(WINDOW + 1)))
    own = F.struct("first.doc_id", "first.line_no", "h", "g")
    met = pieces.select("h", "g", own.alias("own"), variant.alias("variant"))
    # Lines that share a variant differ in one character at one place, so a group has no more than the alphabet.
    earliest = F.min("own").over(Window.partitionBy("variant"))
    near = met.withColumn("near", earliest).where(F.col("near") < F.col("own")).groupBy("h", "g").agg(
        F.min("near").alias("near"))
    texts = lines.select("h", "g", "line")
    other = lines.select(F.col("h").alias("near_h"), F.col("g").alias("near_g"), F.col("line").alias("near_line"))
    pairs = near.join(texts, on=["h", "g"]).join(
        other, (F.col("near.h") == F.col("near_h")) & (F.col("near.g") == F.col("near_g")))
    return pairs.where(F.levenshtein("line", "near_line", 1) == 1).select("h", "g", "near")


def repeated_lines(docs: DataFrame, edited_from: int = 20) -> DataFrame:
    """The lines of ``docs`` (doc_id, text) that repeat an earlier line, exactly or within one edit.

    An edit counts only between lines of at least ``edited_from`` characters: in
    short ones, as in "total 10" and "total 11", one character can be all that matters.

    ``doc_id, line_no, edits, kept_doc_id, kept_line_no``: the earliest equal
    line (0 edits) or, for the first of its kind, the earliest line within one
    edit (1), which may itself repeat a still earlier one. Rows that repeat with
    their id are one place, and none repeats another. Earlier means a
    smaller document id, NULL first, then a smaller line number. Blank lines and
    NULL texts have no entry.
    """
    spark = docs.sparkSession
    lines = text_lines(docs)
    firsts = lines.groupBy("h", "g").agg(F.min(F.struct("doc_id", "line_no", "line")).alias("first"), F.count("*").alias("n"))
    # Bucketed by the hashes, the texts stay where they are in the joins below.
    table = f"bedside_lines_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    firsts.select("h", "g", F.struct("first.doc_id", "first.line_no").alias("first"), "first.line", "n").write.bucketBy(
        buckets, "h", "g").saveAsTable(table)
    distinct = spark.table(table)
    near = stored(near_lines(distinct.where(F.char_length("line") >= edited_from).drop("n")), "near")
    # Only lines with something to report go on, as a table whose very common lines Spark can split.
    verdicts = stored(distinct.select("h", "g", "first", "n").join(near, on=["h", "g"], how="left").where(
        (F.col("n") > 1) | F.col("near").isNotNull()).drop("n"), "verdicts")
    spark.sql(f"DROP TABLE {table}")
    places = lines.select("doc_id", "line_no", "h", "g").join(verdicts, on=["h", "g"])
    place = F.struct("doc_id", "line_no")
    again = F.col("first") < place
    found = places.where(again | F.col("near").isNotNull())
    kept = F.when(again, F.col("first")).otherwise(F.struct("near.doc_id", "near.line_no"))
    return found.select("doc_id", "line_no", F.when(again, 0).otherwise(1).alias("edits"),
                        kept["doc_id"].alias("kept_doc_id"), kept["line_no"].alias("kept_line_no"))


def document_line_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line of the documents that repeats an earlier line, exactly or within one edit."""
    return repeated_lines(corpus_table(spark, base_dir, "documents").select("doc_id", "text"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the repeated lines taken out of their texts; document ids must be distinct."""
    gone = repeated_lines(docs.select("doc_id", "text")).groupBy(F.col("doc_id").alias("id")).agg(
        F.collect_set("line_no").alias("gone"))
    whole = docs.select(F.struct(*docs.columns).alias("document"))
    joined = whole.join(gone, F.col("document.doc_id").eqNullSafe(F.col("id")), "left")
    lines = F.filter(F.split("document.text", "\n"), lambda line, at: ~F.array_contains("gone", at))
    text = F.when(F.col("gone").isNull(), F.col("document.text")).otherwise(F.array_join(lines, "\n"))
    return joined.select(*[text.alias(c) if c == "text" else F.col("document")[c].alias(c) for c in docs.columns])
