"""Benchmark decontamination: an FM-index over each shard of training text answers where test phrases occur.

Texts and benchmark items are read as word numbers. A phrase can only occur
where every word belongs to the benchmark, so a shard's index holds just the
runs of such words that are long enough. All phrases are searched backwards at
once through wavelet-matrix ranks; their places come from sampled suffix
positions, and the covered words are merged into spans.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from bedside.llm.corpus import corpus_table, stored

#: Words are runs of ASCII letters and digits and of all characters beyond ASCII; A-Z are lower-cased.
_WORD_BYTES = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 32 for b in range(256))
HITS = ("n_words long, spans array<struct<start:int,end:int>>, items array<string>")


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_WORD_BYTES).split()


@dataclass(frozen=True)
class Phrases:
    """Distinct test phrases as word numbers from 1, by length, and the items that contain each."""

    numbers: dict[bytes, int]
    by_length: dict[int, np.ndarray]
    items: dict[int, list[set[str]]]

    @classmethod
    def from_items(cls, rows: list[Row], window: int) -> Phrases:
        """Phrases of (item, text) rows: every ``window`` consecutive words, or all words of a shorter item."""
        numbers: dict[bytes, int] = {}
        found: dict[int, dict[tuple, set[str]]] = defaultdict(lambda: defaultdict(set))
        for row in rows:
            codes = [numbers.setdefault(w, len(numbers) + 1) for w in words_of(row.text)]
            width = min(window, len(codes))
            for at in range(len(codes) - width + 1) if width else ():
                found[width][tuple(codes[at:at + width])].update([] if row.item is None else [row.item])
        return cls(numbers, {n: np.array(list(p), dtype=np.int64) for n, p in found.items()},
                   {n: list(p.values()) for n, p in found.items()})


class FmIndex:
    """Full-text index of a sequence of small numbers, for finding many patterns together."""

    SAMPLE = 8

    def __init__(self, sequence: np.ndarray) -> None:
        """Index ``sequence`` (numbers from 0), closed by an end mark below all others."""
        codes = np.r_[sequence + 1, 0]
        n = len(codes)
        rank, step = codes, 1
        order = np.argsort(rank, kind="stable")
        while True:
            rank = np.empty(n, dtype=np.int64)
            sorted_codes = codes[order]
            rank[order] = np.cumsum(np.r_[0, sorted_codes[1:] != sorted_codes[:-1]])
            if rank[order[-1]] == n - 1:
                break
            codes = rank * (n + 1)
            codes[:n - step] += rank[step:] + 1
            order = np.argsort(codes, kind="stable")
            step *= 2
        last = np.r_[sequence + 1, 0][order - 1]
        self.last = last
        self.before = np.r_[0, np.cumsum(np.bincount(last))]
        self.levels = []
        for bit in reversed(range(int(last.max()).bit_length())):
            ones = (last >> bit) & 1
            self.levels.append((bit, np.r_[0, np.cumsum(ones)], n - int(ones.sum())))
            last = np.concatenate([last[ones == 0], last[ones == 1]])
        sampled = order % self.SAMPLE == 0
        self.sampled, self.sample_at, self.samples = sampled, np.cumsum(sampled) - 1, order[sampled]
        self.size = n

    def _step(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Rows reached by putting ``symbol`` before the suffixes that start at ``row``."""
        start = np.zeros_like(row)
        for bit, ones, zeros in self.levels:
            up = (symbol >> bit) & 1 == 1
            row = np.where(up, zeros + ones[row], row - ones[row])
            start = np.where(up, zeros + ones[start], start - ones[start])
        return self.before[symbol] + row - start

    def find(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pattern number and position of every occurrence of patterns of one length."""
        which = np.flatnonzero((patterns + 2 < len(self.before)).all(axis=1))
        low, high = np.zeros(len(which), dtype=np.int64), np.full(len(which), self.size)
        for column in reversed(range(patterns.shape[1])):
            symbol = patterns[which, column] + 1
            low, high = self._step(symbol, low), self._step(symbol, high)
            left = low < high
            which, low, high = which[left], low[left], high[left]
        counts = high - low
        row = np.repeat(low - np.r_[0, np.cumsum(counts)[:-1]], counts) + np.arange(counts.sum())
        walked = np.zeros(len(row), dtype=np.int64)
        away = np.flatnonzero(~self.sampled[row])
        while len(away):
            row[away] = self._step(self.last[row[away]], row[away])
            walked[away] += 1
            away = away[~self.sampled[row[away]]]
        return np.repeat(which, counts), self.samples[self.sample_at[row]] + walked


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true flags."""
    edges = np.diff(np.r_[0, flags.astype(np.int8), 0])
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def search_shard(texts: list[bytes | None], phrases: Phrases) -> list[tuple[int, list[tuple[int, int]], list[str]]]:
    """For each text its number of words, the merged word spans that phrases cover, and the items found."""
    codes = [np.fromiter(map(phrases.numbers.get, w, repeat(0)), dtype=np.int64, count=len(w))
             for w in map(words_of, texts)]
    sizes = [len(c) for c in codes]
    spans: list[list[tuple[int, int]]] = [[] for _ in texts]
    items: list[set[str]] = [set() for _ in texts]
    # One word number 0 ends each text, so no phrase runs from one text into the next.
    joined = np.concatenate([x for c in codes for x in (c, [0])]).astype(np.int64) if texts else np.zeros(0, np.int64)
    first = np.r_[0, np.cumsum(np.array(sizes, dtype=np.int64) + 1)]
    starts, ends = _runs(joined > 0)
    long_enough = ends - starts >= min(phrases.by_length, default=1)
    if phrases.by_length and long_enough.any():
        inside = np.zeros(len(joined) + 1, dtype=np.int64)
        np.add.at(inside, starts[long_enough], 1)
        np.add.at(inside, ends[long_enough] + 1, -1)
        place = np.flatnonzero(np.cumsum(inside)[:-1])
        index = FmIndex(joined[place])
        cover = np.zeros(len(joined) + 1, dtype=np.int64)
        for length, patterns in phrases.by_length.items():
            which, at = index.find(patterns)
            at = place[at]
            np.add.at(cover, at, 1)
            np.add.at(cover, at + length, -1)
            text = np.searchsorted(first, at, side="right") - 1
            for t, p in np.unique(np.column_stack([text, which]), axis=0).tolist():
                items[t] |= phrases.items[length][p]
        for start, end in zip(*_runs(np.cumsum(cover)[:-1] > 0)):
            t = int(np.searchsorted(first, start, side="right")) - 1
            spans[t].append((int(start - first[t]), int(end - first[t])))
    return [(n, s, sorted(i)) for n, s, i in zip(sizes, spans, items)]


def _search(text: str, phrases: Phrases, shard: int) -> Column:
    @F.pandas_udf(HITS)
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = texts.tolist()
            hits = [h for at in range(0, len(rows), shard) for h in search_shard(rows[at:at + shard], phrases)]
            yield pd.DataFrame({"n_words": [h[0] for h in hits], "spans": [
                [{"start": a, "end": b} for a, b in h[1]] for h in hits], "items": [h[2] for h in hits]})

    return found(F.col(text).cast("binary"))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, into: str = "hits", window: int = 13, shard: int = 1000,
                   most_bytes: int = 4_000_000) -> DataFrame:
    """Add the struct ``into`` to every row of ``docs``: words, hit words, merged spans and found items.

    Fields: ``n_words``, ``n_hit``, ``spans`` (start and end word, from 0, end
    excluded), ``items`` (distinct item ids as strings, sorted) and
    ``contaminated``, which holds if at least a twentieth of the words are hit.
    Items without an id still hit words but are not listed; NULL texts have no
    words. The phrases go to the tasks at most ``most_bytes`` of benchmark text
    at a time; a larger benchmark is searched part by part, with a written
    table between the parts.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("binary").alias("text"))
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = max(1, -(-total // most_bytes))
    part_of = F.pmod(F.xxhash64("item", "text"), F.lit(parts))
    for part in range(parts):
        phrases = Phrases.from_items(items.where(part_of == part).collect(), window)
        hits = F.array(_search("text", phrases, shard))
        docs = docs.withColumn(into, F.concat(into, hits) if part else hits)
        docs = stored(docs, "searched") if parts > 1 else docs
    every = F.array_sort(F.flatten(F.transform(into, lambda h: h["spans"])))
    merged = F.aggregate(every, F.expr("array_repeat(named_struct('start', 0, 'end', 0), 0)"), lambda done, s: F.when(
        (F.size(done) > 0) & (F.element_at(done, -1)["end"] >= s["start"]),
        F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
            F.element_at(done, -1)["start"].alias("start"),
            F.greatest(F.element_at(done, -1)["end"], s["end"]).alias("end"))))).otherwise(
        F.concat(done, F.array(s)))) if parts > 1 else every
    docs = docs.withColumn(into, F.struct(
        F.col(into)[0]["n_words"].alias("n_words"), merged.alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.transform(into, lambda h: h["items"])))).alias("items")))
    n_hit = F.aggregate(F.col(into)["spans"], F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    docs = docs.withColumn(into, F.col(into).withField("n_hit", n_hit))
    hit, words = F.col(into)["n_hit"], F.col(into)["n_words"]
    return docs.withColumn(into, F.col(into).withField("contaminated", (hit > 0) & (20 * hit >= words)))


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark overlap of every document.

    ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``, with the
    digest of the found item ids, sorted as strings and joined by commas.
    """
    docs = corpus_table(spark, base_dir, "documents").select("doc_id", "text")
    found = benchmark_hits(docs, corpus_table(spark, base_dir, "benchmark")).select("doc_id", "hits.*")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with their columns unchanged."""
    found = benchmark_hits(docs, benchmark, into="_benchmark_hits")
    return found.where(~F.col("_benchmark_hits.contaminated")).select(*docs.columns)
