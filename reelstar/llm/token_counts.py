"""Count the tokens of texts under a byte-level BPE vocabulary with word ends.

Only counts are needed, so no token ids are made: a word costs its symbols minus the merges
that apply to it. Merges are found with a heap of adjacent pairs over a linked list.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
from collections.abc import Callable
from functools import cache
from itertools import pairwise

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VOCABULARY = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
#: Strings whose counts a worker remembers, and the longest of them.
REMEMBERED_STRINGS = 1_000_000
REMEMBERED_LENGTH = 40
#: White space to str.split() but not to the split pattern.
SEPARATORS = re.compile("[\x1c-\x1f]")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


def merged_length(symbols: list[int], ranks: dict[int, int], merged: list[int]) -> int:
    """Symbols left after merging, again and again, the adjacent pair of lowest rank (leftmost first).

    ``ranks`` gives the rank of a pair under the key ``(first << 20) + second``, ``merged`` the
    symbol that the pair of each rank becomes. ``symbols`` is used up.
    """
    end = count = len(symbols)
    rank_of = ranks.get
    after, before = list(range(1, end + 1)), list(range(-1, end - 1))
    rank_at = [rank_of((a << 20) + b, -1) for a, b in pairwise(symbols)]
    heap = [(rank << 32) + left for left, rank in enumerate(rank_at) if rank >= 0]
    heapq.heapify(heap)
    rank_at.append(-1)
    while heap:
        entry = heapq.heappop(heap)
        rank, left = entry >> 32, entry & 0xFFFFFFFF
        if rank_at[left] != rank:
            continue  # one of the two was merged meanwhile
        count -= 1
        right = after[left]
        symbols[left] = symbol = merged[rank]
        rank_at[right] = rank_at[left] = -1
        after[left] = right = after[right]
        if right < end:
            before[right] = left
            if (new := rank_of((symbol << 20) + symbols[right], -1)) >= 0:
                rank_at[left] = new
                heapq.heappush(heap, (new << 32) + left)
        if (first := before[left]) >= 0:
            rank_at[first] = new = rank_of((symbols[first] << 20) + symbol, -1)
            if new >= 0:
                heapq.heappush(heap, (new << 32) + first)
    return count


class Remembered(dict):
    """Counts by string, computed when first asked for; emptied when full, long strings are not kept."""

    def __init__(self, count: Callable[[str], int]):
        super().__init__()
        self.count = count

    def __missing__(self, string: str) -> int:
        count = self.count(string)
        if len(string) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_STRINGS:
                self.clear()
            self[string] = count
        return count


class TokenCounter:
    """Counts tokens by the vocabulary, split pattern and special tokens of a tokenizer's JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        ids = spec["model"]["vocab"]
        self.ranks = {(ids[a] << 20) + ids[b]: rank for rank, (a, b) in enumerate(spec["model"]["merges"])}
        self.merged = [ids[a + b] for a, b in spec["model"]["merges"]]
        self.inner = [ids[symbol] for symbol in byte_symbols()]
        self.last = [ids[symbol + (spec["model"]["end_of_word_suffix"] or "")] for symbol in byte_symbols()]
        self.pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.specials = regex.compile("|".join(regex.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)")
        self.by_piece = Remembered(self._piece)
        self.by_chunk = Remembered(self._chunk)

    def _piece(self, piece: str) -> int:
        data = piece.encode()
        return merged_length([*map(self.inner.__getitem__, data[:-1]), self.last[data[-1]]], self.ranks, self.merged)

    def _chunk(self, chunk: str) -> int:
        return sum(map(self.by_piece.__getitem__, self.pieces.findall(chunk)))

    def count(self, text: str | None) -> int:
        """Tokens of a text; a special token's own string inside it counts as that one token."""
        if not text:
            return 0
        parts = self.specials.split(text) if "<|" in text else [text]
        return len(parts) - 1 + sum(map(self._part, parts))

    def _part(self, text: str) -> int:
        if SEPARATORS.search(text):
            return self._chunk(_normal(text))
        return sum(map(self.by_chunk.__getitem__, _normal(text).split()))  # no piece holds white space


def _normal(text: str) -> str:
    if text.isascii():
        return text.lower()
    # Capital sigma is lower-cased alike everywhere, also at the end of a word.
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


@cache
def counter(path: str) -> TokenCounter:
    """The worker's counter for a vocabulary file."""
    return TokenCounter(path)


def token_count(text: Column, vocabulary: str) -> Column:
    """Token count of a text column; null and empty texts have none.

    ``vocabulary`` is the path of the vocabulary file on every machine. A relative path is
    looked up in the folder that the environment variable TOKENIZER_DIR names there.
    """

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        own = counter(os.path.join(os.environ.get("TOKENIZER_DIR", ""), vocabulary))
        return pd.Series([own.count(t) for t in texts], dtype="int64")

    return count(text)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: bytes, tokens, and whether it exceeds the context length."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return documents.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), VOCABULARY).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
