"""Find stretches of a text that repeat the same words over and over, and cut the repeats.

A run is a stretch of words with a smallest period, at least ``REPEATS`` periods and
``SHORTEST`` words long, that cannot be extended on either side. Texts are searched in shards of
many texts. For every period, words one period apart are compared on a grid so wide that every
run of this period covers a grid point; the grids of all periods together grow like n log n. From
a point that agrees, the run reaches as far as the text from there and from one period later agree,
forwards and backwards.

How far two places agree is found without reading on: only suffixes that start at a difference
cover are sorted. Any two places reach the cover together within a few words, which are compared
directly; from there the smallest common prefix between the two in sorted order gives the rest.

Words are separated by white space and compared as they are. Edge cases: NULL and empty texts
have no runs; a text of any length is searched whole; runs never cross texts; an empty table gives
an empty result; other columns stay as they are.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.common import fresh_name

REPEATS = 4  # least periods of a run
SHORTEST = 6  # least words of a run
SPAN = 31
COVER = np.array([1, 5, 11, 24, 25, 27])  # every number is a difference of two of these, modulo SPAN
SHARD_WORDS = 1 << 18
GRID = 1 << 18  # grid points compared at a time
FOUND = "struct<runs:array<struct<start:long,length:long,period:long>>,collapsed:string>"


def _common_steps() -> np.ndarray:
    """For two places modulo SPAN, the least step that brings both to the cover."""
    covered = np.isin(np.arange(2 * SPAN) % SPAN, COVER)
    steps = np.arange(SPAN)
    both = covered[steps[:, None, None] + steps] & covered[steps[None, :, None] + steps]
    return both.argmax(2)


STEPS = _common_steps()


class CommonPrefixes:
    """How many words agree from two places of ``ids`` on. The last id must be unique."""

    def __init__(self, ids: np.ndarray):
        self.ids = np.concatenate([ids, ids.max() + 1 + np.arange(2 * SPAN, dtype=ids.dtype)])
        places = np.arange(len(self.ids) - SPAN)
        self.places = places[np.isin(places % SPAN, COVER)]
        self.index = np.full(len(self.ids) + 1, len(self.places))
        self.index[self.places] = np.arange(len(self.places))
        self._sort()

    def _sort(self) -> None:
        """Ranks of the sampled suffixes by their first SPAN words, twice as many, and so on."""
        words = self.ids[self.places[:, None] + np.arange(SPAN)].astype(">u4").view(f"S{4 * SPAN}").ravel()
        ranks = [np.unique(words, return_inverse=True)[1]]
        size = len(self.places)
        while ranks[-1].max() < size - 1:
            later = np.append(ranks[-1], -1)[self._after(np.arange(size), len(ranks) - 1)]
            ranks.append(np.unique(ranks[-1] * (size + 1) + later + 1, return_inverse=True)[1])
        self.rank = ranks[-1]
        order = np.argsort(self.rank)
        a, b = order[:-1], order[1:]
        common = np.zeros(size - 1, np.int64)
        for level in range(len(ranks) - 1, -1, -1):
            known = np.append(ranks[level], -1)
            same = (known[a] == known[b]) & (a < size)
            common += same * (SPAN << level)
            a, b = (np.where(same, self._after(x, level), x) for x in (a, b))
        # The suffixes differ within the next SPAN words.
        a, b = self.places[order[:-1]] + common, self.places[order[1:]] + common
        window = np.arange(SPAN)
        common += (self.ids[np.minimum(a[:, None] + window, len(self.ids) - 1)] != self.ids[np.minimum(b[:, None] + window, len(self.ids) - 1)]).argmax(1)
        self.least = [np.append(0, common)]
        while (half := 1 << (len(self.least) - 1)) * 2 <= size:
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    def _after(self, sample: np.ndarray, level: int) -> np.ndarray:
        """The sampled suffix that starts SPAN * 2**level words after each; past the end, one more than the last."""
        places = np.append(self.places, len(self.ids))[sample] + (SPAN << level)
        return self.index[np.minimum(places, len(self.ids))]

    def between(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Words that agree from places ``a`` and ``b`` on, for pairs of different places."""
        step = STEPS[a % SPAN, b % SPAN]
        reach = np.zeros(len(a), np.int64)
        going = np.arange(len(a))
        for word in range(SPAN):
            going = going[step[going] > word]
            going = going[self.ids[a[going] + word] == self.ids[b[going] + word]]
            if not len(going):
                break
            reach[going] = word + 1
        met = np.flatnonzero(reach == step)
        ranks = np.sort([self.rank[self.index[x[met] + step[met]]] for x in (a, b)], axis=0)
        level = np.frexp((ranks[1] - ranks[0]).astype(float))[1] - 1
        for n, least in enumerate(self.least):
            own = np.flatnonzero(level == n)
            reach[met[own]] += np.minimum(least[ranks[0][own] + 1], least[ranks[1][own] - (1 << n) + 1])
        return reach


def runs_of(ids: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of all runs in ``ids``, whose texts have at most ``longest`` words
    and end with an id of their own each; ordered by start, then end."""
    n = len(ids)
    none = np.zeros(0, np.int64)
    found = [(none, none, none)]
    ahead = behind = None
    periods = np.arange(1, max(longest // REPEATS, longest >= SHORTEST) + 1)
    width = np.maximum(SHORTEST, REPEATS * periods) - periods
    points = np.maximum(n - periods + width - 1, 0) // width
    total = np.cumsum(points)
    first = 0
    while first < len(periods):
        last = max(first + 1, int(np.searchsorted(total, total[first] - points[first] + GRID, "right")))
        count = points[first:last]
        period = np.repeat(periods[first:last], count)
        place = (np.arange(len(period)) - np.repeat(np.cumsum(count) - count, count)) * np.repeat(width[first:last], count)
        agree = ids[place] == ids[place + period]
        place, period = place[agree], period[agree]
        if len(place):
            if ahead is None:
                ahead, behind = CommonPrefixes(ids), CommonPrefixes(np.append(ids[:-1][::-1], ids[-1]))
            start = place - behind.between(n - 1 - place, n - 1 - place - period)
            end = place + period + ahead.between(place, place + period)
            whole = end - start >= np.maximum(SHORTEST, REPEATS * period)
            found.append((start[whole], end[whole], period[whole]))
        first = last
    start, end, period = (np.concatenate(part) for part in zip(*found))
    # The same stretch also has the multiples of its smallest period.
    order = np.lexsort([period, end, start])
    start, end, period = start[order], end[order], period[order]
    new = np.flatnonzero(np.append(True, (start[1:] != start[:-1]) | (end[1:] != end[:-1]))[:len(start)])
    return start[new], end[new], period[new]


def searched(texts: list[bytes]) -> tuple[pa.Array, list[bytes]]:
    """Runs of every text, and the texts without the repeats."""
    known: dict[bytes, int] = defaultdict()
    known.default_factory = known.__len__
    words = [t.split() for t in texts]
    sizes = np.array([len(w) for w in words])
    ends = np.cumsum(sizes + 1) - 1
    ids = np.zeros(int(ends[-1]) + 1, np.int64)
    inner = np.ones(len(ids), bool)
    inner[ends] = False
    ids[inner] = np.fromiter((known[w] for own in words for w in own), np.int64, int(sizes.sum()))
    ids[ends] = len(known) + np.arange(len(ends))
    start, end, period = runs_of(ids + 1, int(sizes.max()))
    order = np.lexsort([period, start])
    start, end, period = start[order], end[order], period[order]
    depth = np.zeros(len(ids) + 1, np.int64)
    np.add.at(depth, start + period, 1)
    np.add.at(depth, end, -1)
    kept = np.cumsum(depth) == 0
    begins = ends - sizes
    text = np.searchsorted(ends, start)
    collapsed = [b" ".join(w) for w in words]
    for i in np.unique(text).tolist():
        collapsed[i] = b" ".join(words[i][j] for j in np.flatnonzero(kept[begins[i]:ends[i]]).tolist())
    rows = pa.StructArray.from_arrays([pa.array(v, pa.int64()) for v in (start - begins[text], end - start, period)], ["start", "length", "period"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32()), rows), collapsed


def _find(texts: pa.Array) -> pa.Array:
    runs, collapsed = [], []
    shard, size = [], 0
    for i, text in enumerate(texts, 1):
        shard.append(text.as_py() or b"")
        size += len(shard[-1]) // 5  # words, about
        if size > SHARD_WORDS or i == len(texts):
            found, short = searched(shard)
            runs.append(found)
            collapsed += short
            shard, size = [], 0
    return pa.StructArray.from_arrays([pa.concat_arrays(runs), pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"])


def find_runs(text: Column) -> Column:
    """``runs`` (start, length and period in words, by start, then period) and the ``collapsed``
    text: its words joined by single spaces, without those that only repeat a run's first period."""
    return F.arrow_udf(_find, FOUND)(text.cast("string").cast("binary"))


def collapse_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with each text collapsed; texts without runs stay as they are."""
    name = fresh_name(docs, "found")
    short = F.when(F.size(f"{name}.runs") > 0, F.col(f"{name}.collapsed")).otherwise(F.col("text"))
    return docs.withColumn(name, find_runs(F.col("text"))).withColumn("text", short).select(*docs.columns)


def summarise_runs(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the one with most periods (ties: smallest start, then
    period) and digests of all runs and of the collapsed text."""
    found = docs.select("doc_id", find_runs(F.col("text")).alias("found")).select("doc_id", "found.runs", "found.collapsed")
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    best = F.aggregate("runs", F.get("runs", F.lit(0)), lambda top, run: F.when(more(run, top), run).otherwise(top))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
