"""Exact token counts without a tokenizer: BPE merges applied to whole batches of words.

The pre-tokens of a batch lie end to end in one array of symbols. In each step, every pre-token's
pair of lowest rank is merged, in all of them at once; pre-tokens without a known pair drop out. What
counts in the end is the number of symbols left. Each distinct word is merged once and remembered.

A null or empty text has no tokens. Special tokens written out in a text count as one token each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import word_bpe
from reelhouse.llm.packing import default_tokenizer

TOKEN_LIMIT = 2048
_NEVER = np.iinfo(np.int64).max


class Merges:
    """The merge table: pairs of symbols to rank and merged symbol, in sorted arrays."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        self.symbols = vocab
        self.base = len(vocab)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocab[a] * self.base + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left * self.base + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], _NEVER)

    def count(self, pre_tokens: list[str]) -> np.ndarray:
        """Symbols left of each non-empty pre-token when no pair can be merged any more."""
        spelled = [word_bpe.as_letters(p) for p in pre_tokens]
        if not spelled:
            return np.zeros(0, np.int64)
        lengths = np.array([len(s) for s in spelled], np.int64)
        symbols = np.fromiter((self.symbols[c] for s in spelled for c in (*s[:-1], s[-1] + "</w>")), np.int64, lengths.sum())
        owner = np.repeat(np.arange(len(spelled)), lengths)
        counts = lengths.copy()
        while len(symbols) > 1:
            ranks = np.full(len(symbols), _NEVER)
            inside = owner[:-1] == owner[1:]
            ranks[:-1][inside] = self.rank(symbols[:-1][inside], symbols[1:][inside])
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            sizes = np.diff(np.r_[starts, len(owner)])
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
            active = lowest != _NEVER
            if not active.any():
                break
            at = np.flatnonzero(active & (ranks == lowest))
            # In a run such as "aaa" pairs overlap; every second one, from the left, is merged.
            run_start = np.r_[True, at[1:] != at[:-1] + 1]
            place = np.arange(len(at)) - np.maximum.accumulate(np.where(run_start, np.arange(len(at)), 0))
            at = at[place % 2 == 0]
            symbols[at] = self.merged[ranks[at]]
            np.subtract.at(counts, owner[at], 1)
            active[at + 1] = False
            symbols, owner = symbols[active], owner[active]
        return counts


@lru_cache(maxsize=1)
def _memory(spec: str) -> word_bpe.Memory:
    parsed = word_bpe.check_kind(spec)
    merges = Merges(parsed["model"])
    contents = [t["content"] for t in parsed["added_tokens"]]
    special = regex.compile("|".join(map(regex.escape, contents)) or r"(?!)")

    def count(words: list[str]) -> list[int]:
        totals = np.zeros(len(words), np.int64)
        found: dict[str, int] = {}
        owners, places = [], []
        for k, word in enumerate(words):
            parts = [word]
            if "<" in word:
                parts = special.split(word)
                totals[k] = len(parts) - 1
            for part in parts:
                for piece in word_bpe.pieces(part):
                    owners.append(k)
                    places.append(found.setdefault(piece, len(found)))
        counts = merges.count(list(found))
        np.add.at(totals, np.array(owners, np.int64), counts[np.array(places, np.int64)])
        return totals.tolist()

    return word_bpe.Memory(count)


def count_tokens(df: DataFrame, keep: str = "doc_id", text: str = "text", tokenizer_file: str | None = None) -> DataFrame:
    """``keep``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row's whole text."""
    with open(tokenizer_file or default_tokenizer(), encoding="utf-8") as file:
        spec = file.read()
    rows = df.select(keep, F.octet_length(F.coalesce(F.col(text), F.lit(""))).cast("bigint").alias("n_bytes"),
                     F.col(text).alias("_text"))
    counted = rows.drop("_text").schema.add("n_tokens", "long")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = _memory(spec)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                texts = [word_bpe.split_words(t or "") for t in part.column(2).to_pylist()]
                memory.learn(texts)
                tokens = pa.array([sum(map(memory.__getitem__, words)) for words in texts], pa.int64())
                yield pa.record_batch([part.column(0), part.column(1), tokens], names=counted.names)

    return rows.mapInArrow(count, counted)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than one training sequence."""
    counted = count_tokens(spark.read.parquet(f"{folder}/documents.parquet"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
