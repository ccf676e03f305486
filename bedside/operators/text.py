"""Corpus operators: per-note term counts, vocabulary, TF-IDF and UMass coherence.

Notes are identified by a stable row identity taken from the Parquet files,
since note extracts carry no key. The terms of a note are counted where the note
is read, and only the distinct terms of each chunk of notes are looked up in
other tables, so pairs of notes and terms are never shuffled. Corpus-wide
statistics are grouped by term with map-side combining, which keeps a term
that occurs in nearly every note from overloading one reducer.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from bedside.operators.ordering import dense_positions
from bedside.session import work_path
from bedside.sources.sinks import write_table

# Executors may not have this package installed; ship its functions by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROW_KEY = ["_file", "_row"]


def with_row_key(scan: DataFrame) -> DataFrame:
    """Give each row of a Parquet scan a stable identity: (hash of file path, row position in file).

    Rows of an extract without a key (repeated notes, say) still need to be
    told apart when their terms are regrouped. The identity comes from the
    file itself, so recomputing a lost partition reproduces it exactly.
    """
    return scan.select("*", F.xxhash64(F.col("_metadata.file_path")).alias("_file"),
                       F.col("_metadata.row_index").alias("_row"))


def counted_terms(docs: DataFrame, tokens: str, keep: Sequence[str], most: int = 500_000) -> DataFrame:
    """The documents in chunks of about ``most`` tokens: ``chunk, terms, docs``.

    ``terms`` lists the distinct terms of a chunk by code point. Each of its
    ``docs`` has the columns ``keep``, the ``_places`` of its terms in that list
    and their ``_counts``. Chunks are numbered by task, so store the result
    before reading it more than once.
    """
    tokenised = docs.select(*keep, F.col(tokens).alias("_tokens"))
    numbers = ArrayType(IntegerType())
    doc = StructType([*tokenised.schema.fields[:-1], StructField("_places", numbers), StructField("_counts", numbers)])
    schema = StructType([StructField("chunk", LongType()), StructField("terms", ArrayType(StringType())),
                         StructField("docs", ArrayType(doc))])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            sizes = pc.fill_null(pc.list_value_length(batch.column(batch.num_columns - 1)), 0).to_numpy(zero_copy_only=False)
            part = (np.cumsum(sizes, dtype=np.int64) - sizes) // most
            cuts = [*np.flatnonzero(np.diff(part, prepend=-1)), len(sizes)]
            for start, end in zip(cuts[:-1], cuts[1:]):
                *kept, words = batch.slice(start, end - start).columns
                words = pc.list_flatten(words).dictionary_encode()
                order = pc.sort_indices(words.dictionary).to_numpy()
                place = np.empty(len(order), dtype=np.int64)
                place[order] = np.arange(len(order))
                row = np.repeat(np.arange(end - start), sizes[start:end])
                width = max(len(order), 1)
                pairs, counts = np.unique(row * width + place[words.indices.to_numpy()], return_counts=True)
                ends = pa.array(np.searchsorted(pairs, np.arange(end - start + 1) * width), pa.int32())
                kept += [pa.ListArray.from_arrays(ends, pa.array(n, pa.int32())) for n in (pairs % width, counts)]
                rows = pa.StructArray.from_arrays(kept, names=doc.names)
                yield pa.RecordBatch.from_arrays([
                    pa.array([chunk]), pa.ListArray.from_arrays([0, len(order)], words.dictionary.take(pa.array(order))),
                    pa.ListArray.from_arrays([0, len(rows)], rows)], names=schema.names)
                chunk += 1

    return tokenised.mapInArrow(count, schema)


def _each_document(chunks: DataFrame, entry: Column) -> DataFrame:
    """One row per document with its kept columns and ``entries``, found for ``place`` and ``count`` of each term."""
    keep = chunks.schema["docs"].dataType.elementType.names[:-2]
    return chunks.select(F.inline(F.transform("docs", lambda d: F.struct(
        *[d[c].alias(c) for c in keep], F.zip_with(d["_places"], d["_counts"], lambda place, count: F.struct(
            entry[place].alias("known"), count.alias("count"))).alias("entries")))))


def known_terms(counted: DataFrame, known: DataFrame) -> DataFrame:
    """Looks up the terms of stored :func:`counted_terms` in ``known``, a table with one row per ``term``.

    Every document has a row with its kept columns and ``entries``: for each of
    its terms in the table a struct of ``known`` (the row found) and ``count``.
    """
    rows = known.select("term", F.struct(*known.columns).alias("known"))
    places = counted.select("chunk", F.posexplode("terms").alias("place", "term")).join(rows, on="term", how="left")
    found = places.groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("place", "known"))).alias("found"))
    found = found.select("chunk", F.col("found.known").alias("found"))
    every = _each_document(counted.join(found, on="chunk", how="left"), F.col("found"))
    return every.withColumn("entries", F.filter("entries", lambda e: e["known"].isNotNull()))


def term_counts(docs: DataFrame, tokens: str, keep: Sequence[str] = ()) -> DataFrame:
    """One row per (document row, distinct term) with ``count``, the term's occurrences in that row.

    ``docs`` must carry the row key of :func:`with_row_key`; the key stays in
    the output so callers can regroup per document.
    """
    every = _each_document(counted_terms(docs, tokens, [*ROW_KEY, *keep]), F.col("terms"))
    return every.select(*ROW_KEY, *keep, F.inline("entries").alias("term", "count"))


def bag_of_words(docs: DataFrame, tokens: str, keep: Sequence[str]) -> DataFrame:
    """Term counts per document row; rows without tokens yield nothing."""
    return term_counts(docs, tokens, keep).select(*keep, "term", "count")


def vocabulary(docs: DataFrame, tokens: str) -> DataFrame:
    """Distinct terms with document frequency ``df``, corpus frequency ``cf`` and 0-based ``term_id``.

    ``term_id`` is the term's position in code-point order, assigned with
    bucketed running totals rather than one global window.
    """
    return counted_vocabulary(counted_terms(docs, tokens, ROW_KEY))


def counted_vocabulary(counted: DataFrame) -> DataFrame:
    """:func:`vocabulary` of documents whose terms are counted already."""
    entries = _each_document(counted, F.col("terms")).select(F.inline("entries").alias("term", "count"))
    counts = write_table(entries.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("count").alias("cf")),
                         work_path(counted.sparkSession, "term_totals"))
    ids = dense_positions(counts, "term", "term_id")
    return counts.join(ids, on="term", how="inner").select("term", "term_id", "df", "cf")


def counted_term_sets(counted: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``keep, term`` for each distinct term of documents whose terms are counted already."""
    return _each_document(counted, F.col("terms")).select(*keep, F.explode("entries.known").alias("term"))


def fit_idf(train_docs: DataFrame, terms: str) -> DataFrame:
    """Smoothed inverse document frequency over training documents: ``ln((1 + N) / (1 + df)) + 1``.

    N counts every training document, empty ones included.
    """
    n_docs = train_docs.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    dfs = train_docs.select(F.explode(F.array_distinct(terms)).alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("df"))
    return dfs.select("term", "df", (F.log((F.lit(1.0) + n_docs) / (F.lit(1.0) + F.col("df"))) + 1.0).alias("idf"))


def unit_weights(counted: DataFrame, idf: DataFrame) -> DataFrame:
    """Every document of stored :func:`counted_terms` with ``entries``: its known terms as ``known`` and ``weight``.

    ``known`` is the term's row in ``idf``. The raw weight is count times idf; a
    document's weights are scaled to unit length.
    """
    docs = known_terms(counted, idf)
    raw = F.transform("entries", lambda e: F.struct(e["known"].alias("known"), (e["count"] * e["known"]["idf"]).alias("weight")))
    docs = docs.withColumn("entries", raw)
    norm = F.sqrt(F.aggregate("entries", F.lit(0.0), lambda s, e: s + e["weight"] * e["weight"]))
    # A norm named within the function would be worked out again for every term.
    return docs.withColumn("entries", F.zip_with("entries", F.array_repeat(norm, F.size("entries")), lambda e, n: F.struct(
        e["known"].alias("known"), (e["weight"] / n).alias("weight"))))


def tfidf_weights(docs: DataFrame, terms: str, idf: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Unit-length TF-IDF weights per (document row, known term).

    ``docs`` must carry the row key of :func:`with_row_key`, which stays in the
    output. Raw weight is count times idf; unknown terms are ignored; a row with
    no known term yields no rows.
    """
    counted = write_table(counted_terms(docs, terms, [*ROW_KEY, *keep]), work_path(docs.sparkSession, "counted_terms"))
    weighted = unit_weights(counted, idf.select("term", "idf")).select(*ROW_KEY, *keep, F.explode("entries").alias("e"))
    return weighted.select(*ROW_KEY, *keep, F.col("e.known.term").alias("term"), F.col("e.weight").alias("weight"))


def umass_coherence(doc_terms: DataFrame, ranked: DataFrame, n_docs: int, eps: float = 1e-12) -> DataFrame:
    """UMass coherence of ranked term lists over documents, per topic.

    ``doc_terms`` holds distinct (row key..., term) pairs; ``ranked`` holds
    (topic, rank, term) with 0-based ranks, at most a few dozen per topic, and
    is broadcast; a topic can have at most 63. Each document's hits for a topic become a bit mask; counting
    documents per (topic, mask) gives every single and joint document
    frequency without pairing documents or terms. For each pair with
    ``i > j`` the score is ``ln((D(wi, wj) / N + eps) / (D(wj) / N))``; a topic
    scores the mean over its pairs, NULL when some ``D(wj)`` is zero.
    """
    max_rank = max(1, ranked.agg(F.max("rank")).first()[0] or 0)
    if max_rank > 62:
        raise ValueError("coherence takes at most 63 terms per topic")
    hits = doc_terms.join(F.broadcast(ranked), on="term", how="inner")
    keys = [c for c in doc_terms.columns if c != "term"]
    masks = hits.groupBy(*keys, "topic").agg(F.bit_or(F.expr("shiftleft(CAST(1 AS BIGINT), rank)")).alias("mask"))
    mask_counts = masks.groupBy("topic", "mask").agg(F.count(F.lit(1)).alias("n"))
    sizes = ranked.groupBy("topic").agg(F.max("rank").alias("top"))
    pairs = [F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in range(1, max_rank + 1) for j in range(i)]
    bit = lambda k: F.expr(f"shiftright(mask, {k}) & 1")
    exploded = mask_counts.join(sizes, on="topic", how="inner").select(
        "topic", "mask", "n", "top", F.explode(F.array(*pairs)).alias("p")).where(F.col("p.i") <= F.col("top"))
    both = bit("p.i") * bit("p.j")
    joint = exploded.groupBy("topic", F.col("p.i").alias("i"), F.col("p.j").alias("j")).agg(
        F.sum(F.col("n") * both).alias("d_ij"), F.sum(F.col("n") * bit("p.j")).alias("d_j"))
    all_pairs = sizes.select("topic", F.explode(F.array(*pairs)).alias("p"), "top").where(F.col("p.i") <= F.col("top"))
    all_pairs = all_pairs.select("topic", F.col("p.i").alias("i"), F.col("p.j").alias("j"))
    scored = all_pairs.join(joint, on=["topic", "i", "j"], how="left").fillna(0, subset=["d_ij", "d_j"])
    score = F.when(F.col("d_j") > 0, F.log((F.col("d_ij") / float(n_docs) + eps) / (F.col("d_j") / float(n_docs))))
    per_pair = scored.withColumn("score", score)
    return per_pair.groupBy("topic").agg(
        F.when(F.count_if(F.col("score").isNull()) == 0, F.avg("score")).alias("coherence"))
