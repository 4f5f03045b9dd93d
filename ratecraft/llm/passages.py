"""Find long passages that documents share, allowing for small differences.

Every document is reduced to seeds: the smallest five-word shingle hashes of a short sliding
window, so that two versions of a passage keep common seeds even if every seventh word was
changed. Each seed joins its occurrences to the first place that has it, never to each other,
so a passage in a million documents gives a million links. Per document the matches are
chained: a Fenwick tree finds, for every match, the best earlier one that precedes it in both
texts, less a cost for the gap. Chains are then aligned word by word and kept if four words
in five agree over at least ``PASSAGE`` words.

The first place may hold only a part of what later ones share. So the word triples that a
document has in or beside an alignment, and its partner has not, are seeds of the next round
among the documents that met this partner. Each round is linear, and the rounds end when no
two documents have such a triple in common.

Words are compared with A-Z lower-cased and punctuation dropped. Edge cases: NULL, empty and
short texts share nothing; exact copies share their whole text with the first copy; a
passage repeated inside one document is shared with its own first place; words that come
again within ``PASSAGE`` words, as in a list of one word, are one run and no repetition; rows
that repeat an id and its text are one document, further texts of an id are documents of their
own under this id; an empty table gives an empty result; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.common import stage
from ratecraft.llm.decontaminate import words_of
from ratecraft.llm.simhash import with_row_ids

SHINGLE = 5
PASSAGE = 50  # least words of a passage
WINDOW = 8  # shingles of which the smallest is a seed; short, so that some seeds outlive the changes
SIMILARITY = 0.8
GAP_COST = 0.01  # of a seed's worth, per word skipped in either text
REACH = 12  # words that an alignment may skip at a difference
# Skips at a difference, (words of one text) * (REACH + 1) + (words of the other), smallest first.
SKIPS = np.array(sorted(range((REACH + 1) ** 2), key=lambda s: (max(divmod(s, REACH + 1)), sum(divmod(s, REACH + 1)), s)))
MARGIN = 128  # words looked at beyond a chain's ends, where changes may have hidden the seeds
NEAR = 32  # words looked at first beyond a single seed
FEW_CHAINS = 1 << 16  # up to so many chains are aligned at once with the wide margin
BROADCAST_CHAINS = 1 << 20  # up to so many chains, the ids of their documents are broadcast (at most 16 MB)
STEPS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], np.uint64)


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every window of ``width`` values."""
    reach = 1
    while 2 * reach <= width:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return pick(values[:len(values) - rest], values[rest:]) if rest else values


def word_hashes(text: bytes | None) -> np.ndarray:
    """A hash of every word; none for a text that is shorter than a passage."""
    words = words_of(text or b"")
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)) if len(words) >= PASSAGE else np.zeros(0, np.uint64)


def seeds(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Seeds of a text, given its words' hashes, and the word positions they begin at."""
    count = len(hashes) - SHINGLE + 1
    if len(hashes) < PASSAGE:
        return np.zeros(0, np.int64), np.zeros(0, np.int32)
    shingles = sum(hashes[i:i + count] * step for i, step in enumerate(STEPS))
    shingles ^= shingles >> np.uint64(29)
    least = _sliding(shingles, WINDOW, np.minimum)
    # A shingle is the smallest of some window exactly if the largest of its windows' minima is its own.
    edge = np.zeros(WINDOW - 1, np.uint64)
    chosen = np.flatnonzero(_sliding(np.concatenate([edge, least, edge]), WINDOW, np.maximum) == shingles)
    keys = shingles[chosen]
    order = np.lexsort((chosen, keys))
    keys, chosen = keys[order], chosen[order]
    run = (keys[1:] == keys[:-1]) & (np.diff(chosen) < PASSAGE)
    kept = np.concatenate([[True], ~run])
    return keys[kept].view(np.int64), chosen[kept].astype(np.int32)


def chain(here: np.ndarray, there: np.ndarray) -> list[np.ndarray]:
    """Collinear chains among matches at positions ``here`` and ``there``, as index arrays."""
    if len(here) == 1:
        return [np.zeros(1, np.int64)]
    order = np.lexsort((-there, here))
    rank = np.searchsorted(np.unique(there), there) + 1
    size = int(rank.max(initial=0))
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * (size + 1)
    worth, before = {}, {}
    for i in order.tolist():
        place = float(here[i]) + float(there[i])
        best, at = (-np.inf, -1), int(rank[i]) - 1
        while at > 0:
            best, at = max(best, tree[at]), at & (at - 1)
        gained = best[0] - GAP_COST * place
        worth[i], before[i] = (1 + gained, best[1]) if gained > 0 else (1.0, -1)
        entry, at = (worth[i] + GAP_COST * place, i), int(rank[i])
        while at <= size:
            tree[at], at = max(tree[at], entry), at + (at & -at)
    chains, used = [], set()
    for i in sorted(worth, key=lambda m: (-worth[m], m)):
        own = []
        while i >= 0 and i not in used:
            used.add(i)
            own.append(i)
            i = before[i]
        if own:
            chains.append(np.array(own[::-1]))
    return chains


def extend(a: np.ndarray, b: np.ndarray) -> tuple[int, int, int]:
    """Greedy alignment from the start of both: words used of ``a`` and ``b``, and agreeing ones.

    At a difference the smallest skip after which three words agree is taken; the alignment
    ends where no skip of up to ``REACH`` words in either text helps.
    """
    i = j = same = 0
    while True:
        size = min(len(a) - i, len(b) - j)
        done, width = 0, 64
        while done < size:
            unlike = a[i + done:i + min(size, done + width)] != b[j + done:j + min(size, done + width)]
            first = int(unlike.argmax())
            if unlike[first]:
                done += first
                break
            done, width = min(size, done + width), 2 * width
        i, j, same = i + done, j + done, same + done
        alike = a[i:i + REACH + 3][:, None] == b[j:j + REACH + 3]
        if min(alike.shape) < 3:
            return i, j, same
        helps = np.zeros((REACH + 1, REACH + 1), bool)
        np.logical_and(alike[:-2, :-2] & alike[1:-1, 1:-1], alike[2:, 2:], out=helps[:alike.shape[0] - 2, :alike.shape[1] - 2])
        ordered = helps.ravel()[SKIPS]
        best = int(ordered.argmax())
        if not ordered[best]:
            return i, j, same
        di, dj = divmod(int(SKIPS[best]), REACH + 1)
        # Single words between two changes agree too, counted from the better end of the skip.
        both = min(di, dj)
        if both:
            same += int(max(np.count_nonzero(a[i:i + both] == b[j:j + both]), np.count_nonzero(a[i + di - both:i + di] == b[j + dj - both:j + dj])))
        i, j = i + di, j + dj


def agreeing(a: np.ndarray, b: np.ndarray, matches: list[tuple[int, int]]) -> Iterator[tuple[int, int, int, int, float]]:
    """Aligned stretches of two word sequences around their chained matches, one after the other."""
    end = partner_end = 0
    for i, j in matches:
        if i < end or j < partner_end:
            continue  # inside the passage just found
        ahead, partner_ahead, same = extend(a[i:], b[j:])
        back, partner_back, same_back = extend(a[end:i][::-1], b[partner_end:j][::-1])
        end, partner_end = i + ahead, j + partner_ahead
        size, partner_size = ahead + back, partner_ahead + partner_back
        yield i - back, end, j - partner_back, partner_end, (same + same_back) / max(size, partner_size, 1)


def unmatched(a: np.ndarray, b: np.ndarray, stretch: tuple[int, int, int, int], inside: bool) -> tuple[np.ndarray, np.ndarray]:
    """Word triples, and their places, that ``a`` has beside an aligned stretch and ``b`` has not.

    ``inside`` adds those within the stretch. Two texts that agree further than both agree
    with ``b`` have such a triple in common, as an alignment goes on only over one.
    """
    start, end, partner_start, partner_end = stretch
    triples = lambda words: words[:-2] | words[1:-1] << np.uint64(16) | words[2:] << np.uint64(32)
    low = max(0, start - REACH - 3)
    own = triples(a[low:end + REACH + 3].astype(np.uint64))
    known = set(triples(b[max(0, partner_start - REACH - 3):partner_end + REACH + 3].astype(np.uint64)).tolist())
    new = np.array([t not in known for t in own.tolist()], bool)
    if not inside:
        new[max(0, start - low):max(0, end - low - 2)] = False
    return own[new], np.flatnonzero(new) + low


def shared_passages(docs: DataFrame) -> DataFrame:
    """One row per passage that a document shares with an earlier one.

    ``doc_id``, ``start``, ``end`` (words, end excluded), ``partner_id``, ``partner_start``,
    ``partner_end`` and ``similarity``. The partner is the first document with a seed of the
    passage, or the first of those that share more with each other than with that one.
    """

    def seeds_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [seeds(word_hashes(t.as_py())) for t in batch.column(1)]
            if found:
                ids = np.repeat(batch.column(0).to_numpy(), [len(keys) for keys, _ in found])
                yield pa.record_batch([ids, *map(np.concatenate, zip(*found))], ["doc_id", "key", "at"])

    def codes_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [(word_hashes(t.as_py()) >> np.uint64(48)).astype(np.uint16).tobytes() for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(codes, pa.binary())], ["owner", "codes"])

    texts, names = _documents(docs)
    # Seeds are needed once and take more room than the words, so they are never stored.
    chains = stage(_chains(texts.mapInArrow(seeds_of, "doc_id long, key long, at int")), "passage-chains", tidy=True)
    owned = stage(texts.mapInArrow(codes_of, "owner long, codes binary").where("codes <> x''"), "passage-words")
    found = []
    while not found or not chains.isEmpty():
        aligned = _aligned(chains, owned)
        found.append(aligned.where("similarity is not null").select(*FOUND))
        left = aligned.select("doc_id", F.explode(F.arrays_zip("keys", "places")).alias("s"))
        left = left.select("doc_id", F.col("s.keys").alias("key"), F.col("s.places").alias("at")).where("key is not null")
        chains = stage(_chains(left), "passage-chains", tidy=True)
    passages = reduce(DataFrame.unionByName, found).distinct()
    for column in ("doc_id", "partner_id") if names else ():
        given = names.select(F.col("row_id").alias(column), F.col("doc_id").alias("given"))
        passages = passages.join(given, column, "left").withColumn(column, F.coalesce("given", column)).select(*FOUND)
    return passages


def _documents(docs: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """``doc_id`` and ``text`` (binary) of every document, and the given ids of those that had to be
    renamed because another text has the same, if there are any."""
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    repeated = texts.groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return texts.withColumn("text", F.col("text").cast("binary")), None
    rows = with_row_ids(texts.join(repeated, "doc_id", "left_anti").union(texts.join(repeated, "doc_id", "left_semi").distinct()), "row_id")
    rows = stage(rows, "passage-texts")
    return rows.select(F.col("row_id").alias("doc_id"), F.col("text").cast("binary").alias("text")), rows.where("row_id <> doc_id").select("row_id", "doc_id")


def _chains(seeded: DataFrame) -> DataFrame:
    """Chained matches of every document with the first places of its seeds (``key``, ``at``)."""
    each = seeded.repartition("key")  # shuffled once, for the first places and for the join with them
    first = each.groupBy("key").agg(F.min(F.struct("doc_id", "at")).alias("p"), F.max(F.struct("doc_id", "at")).alias("last"), F.count("*").alias("n"))
    first = first.where("p < last").select("key", F.col("p.doc_id").alias("partner_id"), F.col("p.at").alias("partner_at"), (F.col("n") > 2).alias("more"))
    met = each.join(first, "key").where(f"doc_id > partner_id or at >= partner_at + {PASSAGE}")
    grouped = met.groupBy("doc_id").agg(*(F.collect_list(c).alias(c) for c in ("partner_id", "at", "partner_at", "more")))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for doc, *lists in zip(*batch.columns):
                partners, here, there, more = (x.values.to_numpy(zero_copy_only=False).astype(np.int64) for x in lists)
                order = np.lexsort((-more, there, here, partners))
                matches = np.stack([partners, here, there])[:, order]
                order = order[np.concatenate([[True], (np.diff(matches) != 0).any(0)])]  # one match may have several seeds
                for own in np.split(order, np.flatnonzero(np.diff(partners[order])) + 1):
                    for c in chain(here[own], there[own]):
                        m = own[c]
                        ends = (int(x) for x in (here[m[0]], here[m[-1]], there[m[0]], there[m[-1]]))
                        rows.append((doc.as_py(), int(partners[m[0]]), *ends, int(more[m].max()), here[m].tolist(), there[m].tolist()))
            columns = list(zip(*rows)) or [[]] * 9
            kinds = [pa.int64()] * 7 + [pa.list_(pa.int64())] * 2
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], [*CHAIN, "here", "there"])

    schema = ", ".join(f"{c} long" for c in CHAIN) + ", here array<long>, there array<long>"
    return grouped.mapInArrow(link, schema)


def _aligned(chains: DataFrame, owned: DataFrame) -> DataFrame:
    """Passages found along the chains, and the seeds that are left for the next round.

    Most chains of many are single seeds that two documents have by chance, and their alignments
    end after a few words. So these are first given ``NEAR`` words on either side, and only those
    that come near an edge are aligned again with ``MARGIN`` words.
    """
    if chains.count() <= FEW_CHAINS:
        return stage(_stretches(chains, owned, MARGIN), "passage-alignments", tidy=True)
    near = stage(_stretches(chains.where("first = last"), owned, NEAR), "passage-alignments", tidy=True)
    wide = chains.where("first < last").unionByName(near.where("here is not null").select(*chains.columns))
    wide = stage(_stretches(wide, owned, MARGIN), "passage-alignments", tidy=True)
    return near.where("here is null").unionByName(wide)


def _stretches(chains: DataFrame, owned: DataFrame, margin: int) -> DataFrame:
    """Stretches aligned along the chains, with ``margin`` words beyond their ends.

    With less than ``MARGIN`` words, a chain whose alignment might depend on further ones is
    returned as it is; ``here`` is NULL in all other rows.
    """
    ids = chains.select(F.explode(F.array("doc_id", "partner_id")).alias("owner")).distinct()
    if chains.count() <= BROADCAST_CHAINS:  # later rounds concern few documents; the others' words stay where they are
        owned = owned.join(F.broadcast(ids), "owner", "left_semi")

    def with_words(rows: DataFrame, owner: str, first: str, last: str, side: str) -> DataFrame:
        low = F.greatest(F.lit(0), F.col(first) - margin)
        cut = F.substring(F.col("codes"), (2 * low + 1).cast("int"), (2 * (F.col(last) + margin - low)).cast("int"))
        return rows.join(owned, F.col(owner) == F.col("owner")).select(*rows.columns, low.alias(f"{side}_low"), cut.alias(f"{side}_words"))

    # Both joins read one shuffle of the words; a partner shared by very many is split as skew.
    pairs = with_words(with_words(chains, "doc_id", "first", "last", "own"), "partner_id", "partner_first", "partner_last", "partner")
    pairs = pairs.select(*CHAIN, "own_low", "own_words", "here", "partner_low", "partner_words", "there")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, partner, *ends, more, lo, words, here, partner_lo, partner_words, there in zip(*(c.to_pylist() for c in batch.columns)):
                a, b = np.frombuffer(words, np.uint16), np.frombuffer(partner_words, np.uint16)
                stretches = list(agreeing(a, b, [(i - lo, j - partner_lo) for i, j in zip(here, there)]))
                if margin < MARGIN and not all(_inside(a, *s[:2]) and _inside(b, *s[2:4]) for s in stretches):
                    rows.append((doc, None, None, partner, None, None, None, None, None, *ends, more, here, there))
                    continue
                for *stretch, share in stretches:
                    start, end, partner_start, partner_end = stretch
                    passed = min(end - start, partner_end - partner_start) >= PASSAGE and share >= SIMILARITY
                    keys, places = unmatched(a, b, stretch, not passed) if more else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
                    keys = (keys ^ np.array([partner]).view(np.uint64) * STEPS[1]) * STEPS[0]
                    if passed or len(keys):
                        found = (doc, start + lo, end + lo, partner, partner_start + partner_lo, partner_end + partner_lo, share if passed else None)
                        rows.append((*found, keys.view(np.int64), places + lo, *[None] * 7))
            columns = list(zip(*rows)) or [[]] * 16
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    lists = pa.list_(pa.int64())
    kinds = [pa.int64()] * 6 + [pa.float64()] + [lists] * 2 + [pa.int64()] * 5 + [lists] * 2
    names = [*FOUND, "keys", "places", *CHAIN[2:], "here", "there"]
    types = {"similarity": "double"} | dict.fromkeys(("keys", "places", "here", "there"), "array<long>")
    return pairs.mapInArrow(align, ", ".join(f"{c} {types.get(c, 'long')}" for c in names))


def _inside(words: np.ndarray, start: int, end: int) -> bool:
    """Whether an alignment from ``start`` to ``end`` would be the same if ``words`` went on at either end."""
    return start >= REACH + 3 and end + REACH + 3 <= len(words)


CHAIN = ["doc_id", "partner_id", "first", "last", "partner_first", "partner_last", "more"]
FOUND = ["doc_id", "start", "end", "partner_id", "partner_start", "partner_end", "similarity"]
