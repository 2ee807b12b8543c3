"""Drawing documents like a target, fill-in-the-middle forms and nearest vectors, against plain versions."""

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest

from hearthbook.llm import fill_middle, importance, neighbours
from tests.llm.corpus import frame, made_up_texts, rows

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain_runs(text):
    words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
    return len(words), [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def plain_bucket(run):
    return zlib.crc32(run.encode()) % 10_000


ODD_TEXTS = ["Élan ÉLAN élan", "a-b_c9 \x00 x y", "日本語のとても長い文" * 90 + " end " + "z" * 5000 + " z", "İstanbul ẞ", "tab\tand\x1funit"]


def test_feature_buckets_equal_checksums_of_joined_words():
    texts = [*made_up_texts(3, 10)[:-1], *ODD_TEXTS]
    counts, runs, places = importance.feature_buckets([t if t is None else t.encode() for t in texts])
    want = [plain_runs(t) for t in texts]
    assert counts.tolist() == [n for n, _ in want]
    ends = np.cumsum(counts)
    got = [[] for _ in texts]
    for buckets, at in zip(runs, places):
        for bucket, doc in zip(buckets.tolist(), np.searchsorted(ends, at, side="right")):
            got[doc].append(bucket)
    assert got == [[plain_bucket(r) for r in found] for _, found in want]


def plain_resample(docs, target, percent, min_words):
    corpus, wanted = np.zeros(10_000, int), np.zeros(10_000, int)
    for texts, counts in ((docs.values(), corpus), (target, wanted)):
        for text in texts:
            for run in plain_runs(text)[1]:
                counts[plain_bucket(run)] += 1
    s_all, t_all = int(corpus.sum()) + 10_000, int(wanted.sum()) + 10_000
    out = {}
    for doc_id, text in docs.items():
        n, runs = plain_runs(text)
        weight = sum(math.floor(1000 * math.log((int(wanted[b]) + 1) * s_all / ((int(corpus[b]) + 1) * t_all)))
                     for b in map(plain_bucket, runs))
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        out[doc_id] = [n, len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    order = sorted((d for d in out if out[d][0] >= min_words), key=lambda d: (-out[d][3], d))
    for rank, doc_id in enumerate(order[:len(order) * percent // 100], 1):
        out[doc_id][4] = rank
    return out


@pytest.mark.parametrize("percent, min_words", [(5, 20), (60, 1), (100, 0), (0, 0)])
def test_resampling_equals_plain_version(spark, percent, min_words):
    docs = frame(spark, [*made_up_texts(), *ODD_TEXTS])
    target = ["abc changed one two", None, "x y", *made_up_texts(7, 3)[:3]]
    got = importance.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent, min_words)
    texts = {r["doc_id"]: r["text"] for r in rows(docs)}
    assert {r["doc_id"]: [r["n_words"], r["n_features"], r["weight"], r["score"], r["rank"]] for r in rows(got)} == \
        plain_resample(texts, target, percent, min_words)


def test_repeated_rows_are_drawn_one_by_one(spark):
    text = "made up words for rows that repeat " * 4
    docs = frame(spark, [], extra=[(5, text, "", "", 0, 0, "", "")] * 9 + [(None, text, "", "", 0, 0, "", "")])
    ranks = [r["rank"] for r in rows(importance.resample(docs, docs, percent=40))]
    assert sorted(r for r in ranks if r) == [1, 2, 3, 4] and ranks.count(None) == 6


@pytest.mark.parametrize("few", [1, 5])
def test_selection_by_medians(spark, few):
    rnd = random.Random(few)
    keys = [(rnd.randint(-5, 5) if i % 3 else 7, rnd.randint(0, 40)) for i in range(400)] + [(7, 9)] * 150
    table = spark.createDataFrame(keys, "low long, id long").repartition(7).cache()
    for n in (1, 2, 137, 400, 549, 550):
        assert importance.nth_key(table, n, few) == sorted(keys)[n - 1]


def test_units_and_places_in_a_text():
    rnd = random.Random(1)
    texts = [*made_up_texts(5, 8), *("".join(rnd.choices("ab \t\n 😀", k=k)) for k in range(200))]
    for text in filter(None, texts):
        units = UNIT.findall(text)
        widths = fill_middle.unit_widths(text)
        assert widths.tolist() == list(map(len, units))
        places = fill_middle.SkipList(widths)
        for rank in {0, len(units), len(units) // 2, *rnd.sample(range(len(units) + 1), min(9, len(units) + 1))}:
            assert places.code_points(rank) == len("".join(units[:rank]))


def plain_form(doc_id, text):
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_fill_in_middle_equals_plain_version_and_comes_back(spark):
    docs = frame(spark, [*made_up_texts(), "has a <M> mark", "< S><P <S", *(f"a<{c} b <{c}\n" * 3 for c in "PSMPSMPSM")])
    texts = {r["doc_id"]: r["text"] or "" for r in rows(docs)}
    made = rows(fill_middle.fill_in_middle(docs))
    assert {r["doc_id"]: (r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) for r in made} == \
        {doc_id: plain_form(doc_id, text) for doc_id, text in texts.items()}
    assert {r["form"] for r in made} == {"plain", "psm", "spm"}
    for r in rows(fill_middle.fill_in_middle_report(docs)):
        assert r["restored_sha256"] == hashlib.sha256(texts[r["doc_id"]].encode()).hexdigest()


def vector_table(spark, vectors, kind="float"):
    return spark.createDataFrame([(i, v, "x") for i, v in vectors], f"vec_id long, embedding array<{kind}>, list string")


def plain_nearest(vectors, asked, k):
    out = {}
    for q, a in asked:
        scores = {i: sum(x * y for x, y in zip(a, v)) for i, v in vectors if i != q}
        out[q] = sorted(((-s, i) for i, s in scores.items()))[:k]
    return out


def test_nearest_vectors_with_ties_copies_and_unusable_rows(spark):
    """Whole numbers give exact ties; the lengths of the vectors differ widely."""
    rnd = random.Random(5)
    good = [(i, [float(rnd.randint(-3, 3)) for _ in range(4)] + [1.0]) for i in range(0, 300)]
    good += [(i, [2.0, 0.0, 1.0, 0.0, 1.0]) for i in range(300, 420)] + [(500, [90.0, 1.0]), (520, [0.0, 0.0, 0.5])]
    bad = [(600, None), (620, []), (640, [0.0] * 5), (660, [1.0, None]), (680, [1.0, float("nan")]), (700, [float("-inf")]), (None, [1.0])]
    table = vector_table(spark, [*good, good[0], *bad])
    got = {}
    for r in rows(neighbours.neighbour_report(table)):
        got.setdefault(r["query_id"], []).append((r["rank"], -r["score"], r["vec_id"]))
    want = plain_nearest(good, [(i, v) for i, v in good if i % 20 == 0], 20)
    assert {q: [x[1:] for x in sorted(found)] for q, found in got.items()} == want


def test_search_over_many_lists_finds_nearly_all(spark):
    rnd = np.random.default_rng(4)
    middles = rnd.normal(size=(12, 24))
    vectors = [(i, [float(x) for x in (middles[i % 12] + rnd.normal(size=24) * (0.02 if i % 3 else 0.7)) * (1 + i % 5)])
               for i in range(3000)]
    index = neighbours.build_index(vector_table(spark, vectors, "double"), most=10, list_vectors=40)
    assert len(index.finder.graph.centres) == 75
    asked = [v for v in vectors if v[0] % 20 == 0]
    found = rows(neighbours.nearest(index, vector_table(spark, asked, "double"), 10))
    every = np.array([v for _, v in vectors])
    hits = 0
    for q, a in asked:
        scores = every @ np.array(a)
        scores[q] = -np.inf
        hits += len({r["vec_id"] for r in found if r["query_id"] == q} & set(np.argsort(-scores)[:10].tolist()))
    assert len(found) == 10 * len(asked) and hits >= 0.95 * len(found)
    probes = index.finder.searched_in(np.array([a for _, a in asked]))[0]
    assert len(probes) < 0.6 * 75 * len(asked)  # lists that can't matter are left out


def test_few_vectors_and_empty_tables(spark):
    docs = frame(spark, []).where("false")
    assert importance.resampling_report(docs, docs).count() == fill_middle.fill_in_middle_report(docs).count() == 0
    assert neighbours.neighbour_report(vector_table(spark, [])).count() == 0
    assert neighbours.neighbour_report(vector_table(spark, [(20, [1.0])])).count() == 0
    two = rows(neighbours.neighbour_report(vector_table(spark, [(20, [1.0]), (7, [-3.0])])))
    assert two == [{"query_id": 20, "rank": 1, "vec_id": 7, "score": -3.0}]
