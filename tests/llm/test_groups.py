"""Near-duplicates, shared passages, components and vector search against brute force."""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import xxhash

from ratecraft.llm import neighbours, passages, simhash
from ratecraft.llm.common import SHUFFLE_CLEANUP, stage
from ratecraft.llm.components import connected_components
from ratecraft.session import shared_folder

import corpus_pipeline


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(spark):
    random.seed(1)
    words = [f"w{i}" for i in range(500)]
    base = [" ".join(random.choices(words, k=400)) for _ in range(12)]
    texts = [None, "", " \t", "one", "ONE", "one two"] + base + [b + f" tail{i}" for b in base for i in range(6)] + base[:3] * 20
    docs = spark.createDataFrame([(i * 7 + 3, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, component_id string")
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = np.array([plain_fingerprint(t) for t in texts], np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 2
    group = np.arange(len(texts))
    while not np.array_equal(group, new := np.where(near, group[None, :], len(texts)).min(1)):
        group = new
    for i in range(len(texts)):
        row = got[i * 7 + 3]
        assert row.fingerprint & (2**64 - 1) == int(prints[i]) and row.component_id == int(group[i]) * 7 + 3
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {int(g) * 7 + 3 for g in group}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_one_document_of_each_group_stays(spark):
    random.seed(8)
    texts = [" ".join(random.choices("abcdefghijklmnop", k=60)) for _ in range(4)]
    rows = [(5, texts[0]), (5, texts[0]), (9, texts[0]), (2, texts[1]), (7, texts[1]), (8, texts[2]), (None, texts[3]), (None, texts[0]), (3, None), (4, "")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, copy_id string")
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    found = sorted((r.doc_id or 0, r.text or "") for r in kept.collect())
    assert found == sorted([(5, texts[0]), (2, texts[1]), (8, texts[2]), (0, texts[3]), (0, texts[0]), (3, "")])
    assert simhash.keep_one_per_group(docs.limit(0)).count() == 0


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(5, 5), (None, 3), (260, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 141)} | {i: 7 for i in [7, *range(200, 261)]}


def test_shared_passages(spark):
    random.seed(3)
    words = [f"w{i}" for i in range(3000)]
    some = lambda n: random.choices(words, k=n)
    exact, fuzzy = some(55), some(160)
    changed = [w if i % 20 else "changed" for i, w in enumerate(fuzzy)]
    texts = {
        1: some(200) + exact + some(100), 2: some(20) + exact + some(300), 3: exact, 4: some(400), 5: some(30) + fuzzy, 6: some(60) + changed + some(50),
        7: some(60) + exact[:30] + some(60), 8: [], 9: some(9) + exact + some(60) + fuzzy,
    }
    rows = [(i, " ".join(t), 0) for i, t in texts.items()] + [(i, " ".join(texts[4]), 0) for i in range(20, 60)] + [(70, None, 0), (71, "a " * 500, 0)]
    found = passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string, start int"))
    got = {}
    for r in found.collect():
        got.setdefault((r.doc_id, r.partner_id), []).append((r.start, r.end, r.partner_start, r.partner_end))
    assert got.pop((2, 1)) == [(20, 75, 200, 255)] and got.pop((3, 1)) == [(0, 55, 200, 255)]
    assert got.pop((9, 1)) == [(9, 64, 200, 255)] and got.pop((9, 5)) == [(124, 284, 30, 190)]
    assert min(s for s, *_ in got[6, 5]) <= 62 and max(e for _, e, *_ in got.pop((6, 5))) >= 218
    assert got == {(i, 4): [(0, 400, 0, 400)] for i in range(20, 60)}


def test_different_texts_under_one_id_all_stay(spark):
    random.seed(9)
    texts = [" ".join(random.choices("abcdefghijklmnop", k=60)) for _ in range(4)]
    rows = [(5, texts[0]), (5, texts[1]), (5, texts[1]), (5, texts[2]), (7, texts[3]), (7, texts[0])]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r.text for r in kept.collect()) == sorted(texts)


def passages_of(spark, texts):
    rows = [(i, " ".join(t)) for i, t in texts.items()]
    return passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()


def test_short_passages_with_many_changes_are_found(spark):
    random.seed(5)
    some = lambda n: [f"w{random.randrange(100000)}" for _ in range(n)]
    texts = {}
    for i in range(100):
        passage = some(60)
        changed = list(passage)
        for at in random.sample(range(2, 58), 6 + i % 4):
            changed[at] = "changed"
        texts |= {2 * i: some(70) + passage + some(70), 2 * i + 1: some(40) + changed + some(90)}
    found = {(r.doc_id, r.partner_id) for r in passages_of(spark, texts)}
    assert found <= {(2 * i + 1, 2 * i) for i in range(100)} and len(found) >= 95


def test_every_place_of_a_passage_is_found(spark):
    random.seed(6)
    some = lambda n: [f"w{random.randrange(100000)}" for _ in range(n)]
    shared, own = some(60), some(70)
    texts = {1: some(30) + shared, 2: some(10) + shared + some(80) + shared + some(5), 3: own + some(60) + own + some(20)}
    found = {(r.doc_id, r.start, r.end, r.partner_id, r.partner_start, r.partner_end) for r in passages_of(spark, texts)}
    expected = {(2, 10, 70, 1, 30, 90), (2, 150, 210, 1, 30, 90), (3, 130, 200, 3, 0, 70)}
    # The later place in text 2 may also be traced to the earlier one there.
    assert expected <= found <= expected | {(2, 150, 210, 2, 10, 70)}


def test_earlier_fragments_do_not_hide_a_passage(spark):
    random.seed(7)
    some = lambda n: [f"w{random.randrange(100000)}" for _ in range(n)]
    texts, expected = {}, set()
    for i in range(0, 200, 10):
        passage = some(52)
        texts |= {i: some(40) + passage[:49] + some(40), i + 1: some(40) + passage[3:] + some(40), i + 2: some(40) + passage[1:50] + some(40)}
        texts |= {i + 5: some(60) + passage + some(20), i + 6: some(20) + passage + some(60)}
        expected.add((i + 6, 20, 72, i + 5, 60, 112))
    assert {(r.doc_id, r.start, r.end, r.partner_id, r.partner_start, r.partner_end) for r in passages_of(spark, texts)} == expected


def test_chance_matches_are_aligned_alike_with_few_and_many_words(spark, monkeypatch):
    random.seed(14)
    some = lambda n: [f"w{random.randrange(100000)}" for _ in range(n)]
    phrases, shared = [some(5 + i) for i in range(40)], [some(70) for _ in range(10)]
    texts = {}
    for i in range(80):
        parts = [*random.sample(phrases, 4), random.choice(shared)[i % 7:], *random.sample(phrases, 2)]
        texts[i] = [w for part in parts for w in [*some(random.randrange(40)), *part]]
    at_once = {tuple(r) for r in passages_of(spark, texts)}
    monkeypatch.setattr(passages, "FEW_CHAINS", 0)
    assert {tuple(r) for r in passages_of(spark, texts)} == at_once and len(at_once) >= 70


def test_little_more_than_the_words_is_stored(spark):
    random.seed(15)
    texts = {i: [f"w{random.randrange(100000)}" for _ in range(500)] for i in range(200)}
    sizes = lambda: {p: p.stat().st_size for p in Path(shared_folder(spark).removeprefix("file:")).rglob("passage-*/*.parquet")}
    before = sizes()
    assert passages_of(spark, texts) == []
    # Two bytes a word and what an empty table takes; seeds would add two bytes a word and more.
    assert sum(size for p, size in sizes().items() if p not in before) < 3 * 200 * 500


def test_tidy_tables_leave_no_shuffle_files(spark):
    def shuffled():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
        return {f for f in files.split("\n") if "/shuffle_" in f}

    before, setting = shuffled(), spark.conf.get(SHUFFLE_CLEANUP)
    table = stage(spark.range(10000).repartition(4, "id"), "tidy", tidy=True)
    assert shuffled() <= before and spark.conf.get(SHUFFLE_CLEANUP) == setting and table.count() == 10000


def test_repeated_rows_and_ids(spark):
    random.seed(12)
    some = lambda n: [f"w{random.randrange(100000)}" for _ in range(n)]
    shared, other = some(80), some(90)
    rows = [(1, some(30) + shared), (2, some(50) + shared + some(10)), (2, other), (4, some(5) + other)]
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in rows * 2], "doc_id long, text string")
    got = {(r.doc_id, r.partner_id): {(r.start, r.end), (r.partner_start, r.partner_end)} for r in passages.shared_passages(frame).collect()}
    # Whichever text of id 2 is renamed, the pair's two places stay the same.
    assert {tuple(sorted(k)): v for k, v in got.items()} == {(1, 2): {(30, 110), (50, 130)}, (2, 4): {(0, 90), (5, 95)}}
    assert passages.shared_passages(frame.limit(0)).collect() == []


def test_neighbours_recall_ties_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD", 1500)
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(10, 24))
    points = centres[rng.integers(0, 10, 4000)] + rng.normal(size=(4000, 24)) * 0.7
    points[1000:1400] = points[1000]  # a common vector
    rows = [(i, p.tolist(), 1.0) for i, p in enumerate(points)]
    odd = [(9000, None, 0.0), (9001, [0.0] * 24, 0.0), (9002, [float("nan")] * 24, 0.0), (9003, [None] * 24, 0.0), (9004, [], 0.0), (9005, [1.0, 2.0], 0.0)]
    vectors = spark.createDataFrame(rows + odd, "id long, vector array<double>, score double")
    index = neighbours.build_index(vectors, "id", "vector", 10)
    got = {}
    for r in neighbours.nearest(index, vectors.where("id % 20 = 0 or id > 8999"), "id", "vector", 10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    scores = points @ points.T
    hit = 0
    for query in range(0, 4000, 20):
        scores[query, query] = -np.inf
        best = np.lexsort((np.arange(4000), -scores[query].round(9)))[:10]
        hit += len({v for v, _ in got[query]} & set(best.tolist()))
        assert all(abs(s - scores[query, v]) < 1e-9 for v, s in got[query])
    assert hit >= 0.9 * 200 * 10 and set(got) == set(range(0, 4000, 20))
    assert [v for v, _ in got[1020]] == list(range(1000, 1010)) or scores[1020].max() > scores[1020, 1000] + 1e-9


def recall(spark, points, k=10):
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "id long, vector array<double>")
    found = neighbours.nearest(neighbours.build_index(vectors, "id", "vector", k), vectors.where("id % 20 = 0"), "id", "vector", k)
    got = {}
    for r in found.collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    scores = points @ points.T
    np.fill_diagonal(scores, -np.inf)
    return np.mean([len(got[q] & set(np.argsort(-scores[q])[:k].tolist())) / k for q in range(0, len(points), 20)])


def test_recall_for_vectors_of_any_length(spark):
    rng = np.random.default_rng(3)
    normal = rng.normal(size=(4000, 64))
    extreme = rng.normal(size=(2000, 32))
    extreme[7] *= 1e6
    assert recall(spark, normal) >= 0.9
    assert recall(spark, normal[:, :32] * rng.lognormal(0, 2, 4000)[:, None]) >= 0.9
    assert recall(spark, extreme) >= 0.9


def test_alignments_take_the_smallest_skip_that_helps():
    rng = np.random.default_rng(2)
    for size in range(3, 120):
        a, b = rng.integers(0, 5, size).astype(np.uint16), rng.integers(0, 5, 60).astype(np.uint16)
        i = j = same = 0
        while True:
            while i < len(a) and j < len(b) and a[i] == b[j]:
                i, j, same = i + 1, j + 1, same + 1
            steps = range(passages.REACH + 1)
            helps = [(max(x, y), x + y, x, y) for x in steps for y in steps if i + x + 3 <= len(a) and j + y + 3 <= len(b) and (a[i + x:i + x + 3] == b[j + y:j + y + 3]).all()]
            if not helps:
                break
            *_, x, y = min(helps)
            both = min(x, y)
            same += max((a[i:i + both] == b[j:j + both]).sum(), (a[i + x - both:i + x] == b[j + y - both:j + y]).sum())
            i, j = i + x, j + y
        assert passages.extend(a, b) == (i, j, same)


def test_more_vectors_make_larger_graphs_not_more(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(20000, 4))
    points /= np.linalg.norm(points, axis=1)[:, None]  # lengths of 1, some of them a rounding error less
    rows = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "id long, vector array<double>")
    shards = lambda some: some.select(neighbours._shard(some).alias("shard")).distinct().count()
    assert shards(rows.where("id < 2000")) == shards(rows) == neighbours.LEAST_SHARDS


def test_a_large_graph_finds_the_nearest():
    rng = np.random.default_rng(5)
    points = rng.normal(size=(6000, 64))
    points /= np.linalg.norm(points, axis=1)[:, None]
    graph, asked = neighbours.ProximityGraph(points), rng.normal(size=(200, 64))
    asked /= np.linalg.norm(asked, axis=1)[:, None]
    found, _ = graph.search(np.column_stack([asked, np.zeros(200)]).astype(np.float32), graph.width)
    best = np.argsort(-(asked @ points.T), axis=1)[:, :20]
    assert np.mean([len(set(f) & set(b)) / 20 for f, b in zip(found.tolist(), best.tolist())]) >= 0.9


def test_pipeline_keeps_columns_and_clean_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for name, function in corpus_pipeline.STAGES[:-1]:
        out = corpus_pipeline.common.stage(function(spark, docs, sf0001), name)
        assert out.columns == docs.columns and 0.5 * docs.count() < out.count() <= docs.count()
        docs = out
    last = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert last.count() == docs.count() and last.where("n_tokens <> size(ids)").count() == 0
