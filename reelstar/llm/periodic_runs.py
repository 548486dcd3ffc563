"""Find and collapse word sequences that a text repeats over and over, such as looping output.

A run is a stretch of words in which each word equals the one a period earlier, four periods long
or more, and as long as it can be. Candidate periods are tried at grid places three periods apart,
which every such stretch must cross, so a text of n words takes about n log n / 3 trials. How far a
repetition reaches to both sides comes from a longest-common-extension index: only suffixes at
places of a difference cover are sorted, two places are compared word by word until both lie in the
cover, and the rest is a range minimum over the common prefixes of sorted neighbours.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Every distance modulo STEP lies between two members of COVER.
COVER, STEP = np.array([0, 1, 3, 9]), 13
#: SHIFT[a, b]: words to go from places a and b (modulo STEP) until both are in the cover.
SHIFT = np.array([
    [next(k for k in range(STEP) if (a + k) % STEP in COVER and (b + k) % STEP in COVER) for b in range(STEP)]
    for a in range(STEP)
])
IN_COVER = np.searchsorted(COVER, np.arange(STEP)).clip(max=len(COVER) - 1)

#: A run holds this many periods and this many words at least.
PERIODS, FEWEST_WORDS = 4, 6
#: Texts are indexed together up to this many words; a longer one is indexed alone.
WORDS_TOGETHER = 200_000
TRIALS_TOGETHER = 2_000_000


def _ranks(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Dense ranks of pairs, in the order of the pairs."""
    return np.unique((first + 1) * (second.max() + 2) + second + 1, return_inverse=True)[1]


def _ahead(values: np.ndarray, distance: int) -> np.ndarray:
    """The value that far ahead of each place, or -1 beyond the end."""
    found = np.full(len(values), -1, values.dtype)
    found[: max(len(values) - distance, 0)] = values[distance:]
    return found


class CommonExtensions:
    """How many words two places of a sequence have in common from there on."""

    def __init__(self, words: np.ndarray):
        """``words`` are numbers from 0; equal words have equal numbers."""
        padding = 2 * STEP - len(words) % STEP
        self.words = np.concatenate([words, words.max(initial=0) + 1 + np.arange(padding)])

    @cached_property
    def _sorted(self) -> tuple[np.ndarray, list[np.ndarray]]:
        """Rank of each suffix in the cover, and minima of neighbours' common prefixes over 1, 2, 4... places."""
        block = self.words
        for width in (1, 2, 4):
            block = _ranks(block, _ahead(block, width))
        places = (np.arange(len(self.words) // STEP)[:, None] * STEP + COVER).ravel()
        levels = [_ranks(block[places], _ahead(block, STEP - 8)[places])]
        while levels[-1].max() < len(places) - 1:  # equal so far: go on with the block behind
            levels.append(_ranks(levels[-1], _ahead(levels[-1], len(COVER) << (len(levels) - 1))))
        order = np.argsort(levels[-1])
        left, right = order[:-1].copy(), order[1:].copy()
        common = np.zeros(len(left), np.int64)
        for level in range(len(levels) - 1, -1, -1):
            equal = np.flatnonzero(levels[level][left] == levels[level][right])
            left[equal] += len(COVER) << level
            right[equal] += len(COVER) << level
            common[equal] += STEP << level
        common += self._few(places[left], places[right], np.full(len(left), STEP))
        minima = [common]
        while len(minima[-1]) > 1 << (len(minima) - 1):
            half = 1 << (len(minima) - 1)
            minima.append(np.minimum(minima[-1][:-half], minima[-1][half:]))
        return levels[-1], minima

    def _few(self, left: np.ndarray, right: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """Common words from two places on, counted one by one up to a limit below or equal to STEP."""
        common, open_ = np.zeros(len(left), np.int64), np.arange(len(left))
        for step in range(STEP):
            open_ = open_[limit[open_] > step]
            open_ = open_[self.words[left[open_] + step] == self.words[right[open_] + step]]
            common[open_] += 1
        return common

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Common words from each pair of different places on."""
        shift = SHIFT[left % STEP, right % STEP]
        common = self._few(left, right, shift)
        synced = np.flatnonzero(common == shift)
        if len(synced):
            ranks, minima = self._sorted
            place = lambda at: at // STEP * len(COVER) + IN_COVER[at % STEP]
            a, b = (ranks[place(side[synced] + shift[synced])] for side in (left, right))
            low, high = np.minimum(a, b), np.maximum(a, b)
            level = np.log2(high - low).astype(int)
            for each in np.unique(level):
                here = level == each
                table = minima[each]
                common[synced[here]] += np.minimum(table[low[here]], table[high[here] - (1 << each)])
        return common


def _trials(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods at which a run of the text may be met: equal words a period apart, on the grid."""
    count = len(words)
    periods = np.arange(1, count // PERIODS + 1)
    sizes = (count - 1 - periods) // ((PERIODS - 1) * periods) + 1
    ends = np.cumsum(sizes)
    for block in np.split(periods, np.searchsorted(ends, np.arange(TRIALS_TOGETHER, ends.max(initial=0), TRIALS_TOGETHER))):
        here = sizes[block - 1]
        period = np.repeat(block, here)
        place = (np.arange(len(period)) - np.repeat(np.cumsum(here) - here, here)) * (PERIODS - 1) * period
        equal = words[place] == words[place + period]
        yield place[equal], period[equal]


def find_runs(texts: list[np.ndarray]) -> list[np.ndarray]:
    """Start, length and smallest period of all runs of each text, by start and period.

    Texts are arrays of word numbers, equal for equal words throughout.
    """
    if not texts:
        return []
    starts = np.cumsum([0, *[len(text) + 1 for text in texts]])
    top = max(text.max(initial=0) for text in texts) + 1
    joined = np.concatenate([part for i, text in enumerate(texts) for part in (text, [top + i])])  # texts never match across
    met = [(starts[i] + place, period) for i, text in enumerate(texts) for place, period in _trials(text)]
    place, period = (np.concatenate([pair[side] for pair in met] + [np.zeros(0, int)]) for side in (0, 1))
    last = len(joined) - 1
    after = CommonExtensions(joined)(place, place + period)
    before = CommonExtensions(joined[::-1])(last - place, last - place - period) - 1
    length = before + after + period
    whole = length >= np.maximum(PERIODS * period, FEWEST_WORDS)
    runs = np.stack([(place - before)[whole], length[whole], period[whole]], axis=1)
    runs = runs[np.lexsort(runs.T[[2, 1, 0]])]
    runs = runs[np.r_[True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1)][: len(runs)]]  # the smallest period of a stretch
    runs = runs[np.lexsort(runs.T[[1, 2, 0]])]
    owner = np.searchsorted(starts, runs[:, 0], side="right") - 1
    runs[:, 0] -= starts[owner]
    return np.split(runs, np.searchsorted(owner, np.arange(1, len(texts))))


def collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by one space, with only the first period of each run kept."""
    if not len(runs):
        return b" ".join(words)
    change = np.zeros(len(words) + 1, int)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return b" ".join(words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0))


def _together(texts: pd.Series) -> Iterator[list[list[bytes]]]:
    """The texts' words, grouped so that each group stays below WORDS_TOGETHER or is one text."""
    group, size = [], 0
    for text in texts:
        words = text.encode().split() if text else []  # splits at ASCII white space only
        if group and size + len(words) > WORDS_TOGETHER:
            yield group
            group, size = [], 0
        group.append(words)
        size += len(words)
    if group:
        yield group


def periodic_runs(text: Column) -> Column:
    """``runs`` of a text (start, length and period in words) and its ``collapsed`` text.

    Words are separated by ASCII white space. Null and empty texts have no runs and collapse to an
    empty text.
    """

    @F.pandas_udf("runs array<struct<start:long,length:long,period:long>>, collapsed string")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for group in _together(texts):
                numbers = defaultdict()
                numbers.default_factory = numbers.__len__  # each new word gets the next number
                found = find_runs([np.fromiter(map(numbers.__getitem__, words), int, len(words)) for words in group])
                for words, runs in zip(group, found):
                    listed = [{"start": s, "length": n, "period": p} for s, n, p in runs.tolist()]
                    rows.append((listed, collapsed(words, runs).decode()))
            yield pd.DataFrame(rows, columns=["runs", "collapsed"])

    return scan(text)


def collapse_repetition(documents: DataFrame) -> DataFrame:
    """The documents with every run in ``text`` cut to its first period.

    Texts without a run, null ones included, and all other columns stay as they are.
    """
    found = periodic_runs(F.col("text"))
    text = F.transform(F.array(found), lambda x: F.when(F.size(x["runs"]) > 0, x["collapsed"]).otherwise(F.col("text")))
    return documents.withColumn("text", text[0])


def repetition_report(documents: DataFrame) -> DataFrame:
    """Per document: its runs in number and digest, the most repetitive one, and a digest of the collapsed text.

    The most repetitive run has the most periods; the first wins a tie, then the smaller period.
    Documents without a run have nulls there.
    """
    found = documents.select("doc_id", periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    more = lambda best, run: best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    none = F.lit(None).cast("struct<start:long,length:long,period:long>")
    best = F.aggregate("runs", none, lambda best, run: F.when(more(best, run), run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", *[run[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
