"""Find credentials in texts.

An Aho-Corasick automaton finds every keyword that can start a credential in one pass; the
regular expression of its kind is then tried at those places only. Token formats that carry a
checksum are validated, so look-alikes are not reported. Long hexadecimal strings have no
keyword and are found by their own expression.
"""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kinds in the order in which spans with the same start are listed.
KINDS = ["assign", "access", "hex", "github", "npm"]

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Random part of 30 characters, then the checksum in 6.
GITHUB = re.compile(r"gh[pousr]_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
NPM = re.compile(r"npm_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")

KEYWORDS = {
    **dict.fromkeys(["password", "passwd", "secret", "token", "apikey", "api_key"], "assign"),
    "akia": "access",
    **dict.fromkeys(["ghp_", "gho_", "ghu_", "ghs_", "ghr_"], "github"),
    "npm_": "npm",
}
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
DIGITS = string.digits + string.ascii_uppercase + string.ascii_lowercase


def token_checksum(body: str) -> str:
    """CRC-32 of a token's random part in base 62, padded to six digits."""
    value, digits = zlib.crc32(body.encode()), ""
    while value:
        value, digit = divmod(value, 62)
        digits = DIGITS[digit] + digits
    return digits.rjust(6, "0")


def _accepts(kind: str, match: re.Match) -> bool:
    if kind == "assign":
        return len(match[2]) >= 6
    if kind == "access":
        return len(match[0]) >= 20
    return token_checksum(match[1]) == match[2]


PATTERNS = {"assign": ASSIGN, "access": ACCESS, "github": GITHUB, "npm": NPM}


@cache
def keyword_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for word, kind in KEYWORDS.items():
        automaton.add_word(word, (len(word), kind))
    automaton.make_automaton()
    return automaton


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """Kind, start and end (in code points, end exclusive) of each credential, by start and kind.

    Matches of one kind do not overlap; the leftmost wins, also when it then fails its length
    or checksum test. Null and empty texts have none.
    """
    if not text:
        return []
    lowered = text.lower()
    if len(lowered) != len(text):  # some letters become two; positions must stay
        lowered = text.translate(LOWER)
    hits = [(last - size + 1, kind) for last, (size, kind) in keyword_automaton().iter(lowered)]
    found, free = [], dict.fromkeys(PATTERNS, 0)
    for start, kind in sorted(hits):
        if start >= free[kind] and (match := PATTERNS[kind].match(text, start)):
            free[kind] = match.end()
            if _accepts(kind, match):
                found.append((kind, *match.span()))
    found += [("hex", *match.span()) for match in HEX.finditer(text)]
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def secret_spans(text: Column) -> Column:
    """The credentials of a text column as an array of kind, start and end."""

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(
                [[{"kind": k, "start": s, "end": e} for k, s, e in find_secrets(t)] for t in texts], dtype=object
            )

    return scan(text)


def redact(documents: DataFrame, mask: str = "[secret]") -> DataFrame:
    """The documents with every credential in ``text`` replaced by the mask; null texts stay null."""

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return pd.Series([_masked(t, mask) for t in texts], dtype=object)

    return documents.withColumn("text", masked("text"))


def _masked(text: str | None, mask: str) -> str | None:
    kept, done = [], 0
    for _, start, end in find_secrets(text):
        if start >= done:
            kept += [text[done:start], mask]
        done = max(done, end)
    return "".join([*kept, text[done:]]) if done else text


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: credentials of each basic kind, a digest of them, and all spans found."""
    scanned = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", secret_spans(F.col("text")).alias("found")
    )
    basic = F.filter("found", lambda s: s["kind"].isin(KINDS[:3]))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    return scanned.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(listed(basic), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )
