"""Token counts of a byte-level BPE vocabulary, by merging many pre-tokens at once.

The distinct pre-tokens of a batch are laid end to end in one array of token
ids. In each round every pre-token merges its own lowest-ranked pair, at all
places where that pair occurs, and the array is squeezed; a pre-token whose
pairs have no rank is finished, and its surviving symbols are its tokens. A
merged symbol can only form pairs learned later, so doing equal merges at once
gives the same symbols as doing them one after another.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bedside.llm.corpus import corpus_table

#: How byte-level BPE vocabularies of this family split text before merging.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
UNRANKED = np.iinfo(np.int32).max


def _byte_symbols() -> list[str]:
    """The character that stands for each byte in the vocabulary: itself if it is visible, else one from 256 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b) if b in visible else chr(next(hidden)) for b in range(256)]


@dataclass
class BytePairCounter:
    """Merge table of one vocabulary; ``known`` remembers counts of pre-tokens seen by this process."""

    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    vocabulary: int
    special: list[str]
    known: dict[str, int] = field(default_factory=dict)
    remember: int = 400_000

    @classmethod
    def from_file(cls, path: str) -> BytePairCounter:
        """Read a ``tokenizers`` JSON file holding a byte-level BPE model.

        A file that changes or splits texts by rules of its own is an error: its counts would be wrong.
        """
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        split, model = spec.get("pre_tokenizer") or {}, spec["model"]
        usual = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
        own_rules = [spec.get("normalizer"), *(model.get(rule) for rule in (
            "dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))]
        if model.get("type", "BPE") != "BPE" or not usual or any(own_rules):
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        ids = spec["model"]["vocab"]
        size = len(ids)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        pairs = np.array([ids[a] * size + ids[b] for a, b in merges], dtype=np.int64)
        order = np.argsort(pairs)
        merged = np.array([ids[a + b] for a, b in merges], dtype=np.int64)
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        return cls(np.array([ids[s] for s in _byte_symbols()], dtype=np.int64), pairs[order],
                   order.astype(np.int32), merged, size, special)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left * self.vocabulary + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], UNRANKED)

    def symbols_left(self, words: list[bytes]) -> np.ndarray:
        """Number of symbols that each non-empty word has after all merges."""
        ids = self.byte_ids[np.frombuffer(b"".join(words), dtype=np.uint8)]
        lengths = np.array([len(w) for w in words])
        counts = lengths.copy()
        owner = np.repeat(np.arange(len(words)), lengths)
        rank = np.full(len(ids), UNRANKED, dtype=np.int32)
        inner = np.flatnonzero(owner[:-1] == owner[1:])
        rank[inner] = self._rank(ids[inner], ids[inner + 1])
        while len(ids):
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lowest = np.minimum.reduceat(rank, starts)
            sizes = np.diff(np.r_[starts, len(ids)])
            counts[owner[starts]] = sizes
            active = np.repeat(lowest != UNRANKED, sizes)
            if not active.any():
                break
            best = np.repeat(lowest, sizes)[active]
            ids, owner, rank = ids[active], owner[active], rank[active]
            hit = rank == best
            at = np.arange(len(ids))
            run_start = np.maximum.accumulate(np.where(hit & ~np.r_[False, hit[:-1]], at, 0))
            hit &= (at - run_start) % 2 == 0
            ids[hit] = self.merged[rank[hit]]
            keep = ~np.r_[False, hit[:-1]]
            ids, owner, hit = ids[keep], owner[keep], hit[keep]
            last = np.r_[owner[1:] != owner[:-1], True]
            rank = rank[keep]
            stale = np.flatnonzero((hit | np.r_[hit[1:], False]) & ~last)
            rank[hit & last] = UNRANKED
            rank[stale] = self._rank(ids[stale], ids[stale + 1])
            rank[last] = UNRANKED
        return counts

    def count(self, texts: list[str | None], split: regex.Pattern, cut: regex.Pattern | None) -> list[int]:
        """Tokens of each text; a special token's own string counts as one."""
        found = []
        for text in texts:
            parts = cut.split(text or "") if cut else [text or ""]
            words = [w for part in parts for w in split.findall(part)] if len(parts) > 1 else split.findall(parts[0])
            found.append((len(parts) - 1, words))
        fresh = set().union(*(words for _, words in found)) if found else set()
        if len(self.known) > self.remember:
            self.known.clear()
        new = [w for w in fresh if w not in self.known]
        for at in range(0, len(new), 100_000):
            part = new[at:at + 100_000]
            self.known.update(zip(part, self.symbols_left([w.encode() for w in part]).tolist()))
        return [extra + sum(map(self.known.__getitem__, words)) for extra, words in found]


def token_count(text: str, counter: BytePairCounter, batch: int = 500) -> Column:
    """Number of tokens of a text column; NULL counts as the empty text."""

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        split = regex.compile(PRE_TOKEN)
        cut = regex.compile("|".join(map(regex.escape, counter.special))) if counter.special else None
        for texts in batches:
            rows = texts.tolist()
            yield pd.Series([n for at in range(0, len(rows), batch)
                             for n in counter.count(rows[at:at + batch], split, cut)], dtype="int64")

    return tokens(F.col(text))


def document_tokens(spark: SparkSession, base_dir: str, tokenizer: str | None = None, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document: ``doc_id, n_bytes, n_tokens, over_limit``.

    ``tokenizer`` is a vocabulary file; by default the 50k byte-level one in
    the folder that TOKENIZER_DIR names. It is read once, where the job starts.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counter = BytePairCounter.from_file(path)
    counted = corpus_table(spark, base_dir, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        token_count("text", counter).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
