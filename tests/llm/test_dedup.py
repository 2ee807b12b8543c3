"""Deduplication operators against plain Python on small made-up texts."""

import hashlib
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from hearthbook.llm import exact_dedup, fingerprints, line_dedup, ngram_join
from hearthbook.llm.components import components
from tests.llm.corpus import frame, made_up_texts, rows

UPPER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def lower(text):
    return (text or "").translate(UPPER)


@pytest.fixture(scope="module")
def docs(spark):
    return frame(spark, made_up_texts()).repartition(5).cache()


def texts_of(docs):
    return {r["doc_id"]: r["text"] for r in rows(docs)}


@pytest.mark.parametrize("digest_bytes", [1, 16])
def test_exact_groups(docs, digest_bytes):
    """A one-byte digest makes different chunks clash, so identifiers must be lengthened until none do."""
    groups = defaultdict(list)
    for doc_id, text in texts_of(docs).items():
        groups[lower(text)].append(doc_id)
    want = {d: (max(g), len(g), d == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for d in g}
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"])
           for r in rows(exact_dedup.duplicate_groups(docs, digest_bytes))}
    assert got == want


def test_exact_filter_keeps_one_row_of_each_text(spark):
    docs = frame(spark, ["a", "A", "b"], extra=[(None, "a", None, None, 1, 1, "", ""), (99, "b", None, None, 1, 1, "", "")] * 2)
    out = exact_dedup.drop_duplicates(docs)
    assert out.columns == docs.columns
    assert sorted((r["doc_id"], r["text"]) for r in rows(out)) == [(10, "A"), (99, "b")]


def test_filters_tell_texts_with_the_same_id_apart(spark):
    """Made-up rows that share a doc_id: dropping one as a copy must not drop the others."""
    copy, own, nameless = (" ".join(f"{w}{i}" for i in range(9)) for w in ("copied", "own", "nameless"))
    near = copy + " and a few"
    def docs(*texts):
        return frame(spark, [], extra=[(i, t, None, None, 0, 0, "", "") for i, t in texts])
    exact = exact_dedup.drop_duplicates(docs((5, copy), (5, own), (9, copy), (None, nameless), (None, nameless.upper()), (None, own)))
    assert Counter((r["doc_id"], lower(r["text"])) for r in rows(exact)) == {(5, own): 1, (9, copy): 1, (None, nameless): 1}
    similar = ngram_join.drop_similar(docs((5, near), (5, own), (2, copy), (None, nameless), (None, nameless), (7, ""), (7, "")), percent=60)
    assert Counter((r["doc_id"], r["text"]) for r in rows(similar)) == {
        (5, own): 1, (2, copy): 1, (None, nameless): 1, (7, ""): 2}


def test_chunks_cover_long_texts_and_survive_a_shift():
    data = hashlib.shake_256(b"made up").digest(400_000)
    parts = exact_dedup.chunks(data)
    assert b"".join(parts) == data and len(parts) > 10
    assert max(map(len, parts)) <= exact_dedup.MAX_CHUNK
    assert len(set(parts) & set(exact_dedup.chunks(b"moved" + data))) >= len(parts) - 2
    assert exact_dedup.chunks(b"") == [b""]


def test_shared_lines(spark):
    long_line = "This licence line is long enough to be counted."
    texts = [f"start {i}\n  {long_line.upper() if i % 2 else long_line}\t\nend" for i in range(6)]
    texts += [f"{long_line}\n{long_line}", None, "", "short\n" * 9, "y" * 39 + "\n" + "é" * 39] + ["é" * 40] * 4 + ["ß" * 40] * 5
    docs = frame(spark, texts).repartition(3)
    held = defaultdict(set)
    split = {d: (t or "").split("\n") for d, t in texts_of(docs).items()}
    key = lambda line: lower(re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "", line))
    for doc_id, lines in split.items():
        for line in lines:
            held[key(line)].add(doc_id)
    want = {}
    for doc_id, lines in split.items():
        kept = [x for x in lines if len(key(x)) < 40 or len(held[key(x)]) < 5 or doc_id == max(held[key(x)])]
        want[doc_id] = (len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
    assert sum(w[1] for w in want.values()) == 10
    assert {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["kept_sha256"]) for r in rows(line_dedup.line_report(docs))} == want


def test_shared_lines_of_texts_with_the_same_id(spark):
    """A position dropped in one made-up text must not drop the line there in another with the same doc_id."""
    shared = "This menu line is long enough to be counted here."
    docs = frame(spark, [shared] * 5, extra=[(1, f"{shared}\nrest", None, None, 0, 0, "", ""), (1, "clean\nrest", None, None, 0, 0, "", "")])
    out = Counter((r["doc_id"], r["text"], r["n_lines"], r["n_dropped"]) for r in rows(line_dedup.drop_shared_lines(docs)))
    assert out == {**{(3 + 7 * i, "", 1, 1): 1 for i in range(4)}, (31, shared, 1, 0): 1, (1, "rest", 2, 1): 1, (1, "clean\nrest", 2, 0): 1}


def test_long_text_with_many_shared_lines(spark):
    lines = [f"made up line {i} that stands in every one of these texts" for i in range(60_000)]
    docs = frame(spark, ["\n".join(lines)] * 5)
    out = {r["doc_id"]: (r["n_lines"], r["n_dropped"]) for r in rows(line_dedup.line_report(docs))}
    assert out == {**{3 + 7 * i: (60_000, 60_000) for i in range(4)}, 31: (60_000, 0)}


def brute_groups(texts, size, percent):
    sets = {}
    for doc_id, text in texts.items():
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", lower(text)) if w]
        n = min(size, len(words))
        sets[doc_id] = {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if n else set()
    parent, links = {d: d for d in sets}, Counter()

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {d: (len(s), root(d), links[d]) for d, s in sets.items()}


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80), (1, 50)])
def test_similar_groups(docs, size, percent):
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["n_links"])
           for r in rows(ngram_join.similar_documents(docs, size, percent))}
    assert got == brute_groups(texts_of(docs), size, percent)


def test_similar_groups_in_blocks(spark, monkeypatch):
    """Many near copies of one made-up text, compared in several blocks."""
    base = [f"w{i}" for i in range(60)]
    texts = [" ".join(base[:i] + [f"new{i}"] + base[i + 1:]) for i in range(60)] + [" ".join(base)] * 3
    docs = frame(spark, texts).repartition(4)
    monkeypatch.setattr(ngram_join, "BLOCK_DOCUMENTS", 20)
    for size, percent in ((3, 90), (3, 95)):
        got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["n_links"])
               for r in rows(ngram_join.similar_documents(docs, size, percent))}
        assert got == brute_groups(texts_of(docs), size, percent)


def test_common_phrase_does_not_join_different_texts(spark):
    # Made-up texts: 60 different ones around the same phrase, and near copies of some, which differ in one word.
    texts = [" ".join([*(f"w{i}x{j}" for j in range(30 + 7 * (i % 12))), "one phrase that all of them have"]) for i in range(60)]
    texts += [t + " more" for t in texts[:20]]
    nodes = ngram_join.shingle_table(frame(spark, texts), 3, 80)
    names = {r["row"]: r["doc_id"] for r in nodes.collect()}
    # Every document has the phrase's shingles in its prefix.
    common = ngram_join.shingle_set(b"one phrase that all of them have", 3, ngram_join.WordHashes()).view("int64").tolist()
    whole = nodes.withColumn("prefix", F.array_union("prefix", F.array(*map(F.lit, common)))).withColumn("matches", F.lit(1))
    edges = {frozenset((names[r["u"]], names[r["v"]])) for r in ngram_join.candidate_edges(whole, 80).collect()}
    assert edges == {frozenset((3 + 7 * i, 3 + 7 * (i + 60))) for i in range(20)}


def test_phrase_of_a_few_does_not_join_different_texts(spark):
    # Made-up texts: 12 different ones around the same phrase, and longer near copies of some, so that sketches differ in length.
    texts = [" ".join([*(f"w{i}x{j}" for j in range(240 + 3 * i)), "one phrase that all of them have"]) for i in range(12)]
    copied = (0, 3, 7)
    texts += [" ".join([texts[i], *(f"more{i}x{j}" for j in range(8))]) for i in copied]
    nodes = ngram_join.shingle_table(frame(spark, texts), 3, 80)
    names = {r["row"]: r["doc_id"] for r in nodes.collect()}
    common = ngram_join.shingle_set(b"one phrase that all of them have", 3, ngram_join.WordHashes()).view("int64").tolist()
    whole = nodes.withColumn("prefix", F.array_union("prefix", F.array(*map(F.lit, common)))).withColumn("matches", F.lit(1))
    edges = {frozenset((names[r["u"]], names[r["v"]])) for r in ngram_join.candidate_edges(whole, 80).collect()}
    assert edges == {frozenset((3 + 7 * i, 3 + 7 * (12 + k))) for k, i in enumerate(copied)}


def test_candidate_edges_are_grouped_with_one_python_worker_per_task(spark):
    """Grouping runs in Python too, so edges still to be computed in Python would take a second worker in each task."""
    nodes = ngram_join.shingle_table(frame(spark, made_up_texts(count=20)), 3, 80)
    edges = ngram_join.candidate_edges(nodes, 80)
    assert edges.count() > 0
    assert "MapInArrow" not in edges._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("percent", [30, 80, 90])
def test_sketches_leave_out_no_similar_sets(percent):
    rng = np.random.default_rng(percent)
    base = rng.integers(0, 1 << 63, 1200).astype(np.uint64)
    sets = [np.unique(np.append(base[:n], rng.integers(0, 1 << 63, n // 20).astype(np.uint64))) for n in range(200, 1200, 25)]
    edges = ngram_join.alike(np.array([len(s) for s in sets]), [ngram_join.sketch(s) for s in sets], percent)
    group = list(range(len(sets)))
    for u, v in ((int(a), int(b)) for us, vs in edges for a, b in zip(us, vs)):
        group = [group[u] if g == group[v] else g for g in group]
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(np.intersect1d(a, b)) >= percent * len(np.union1d(a, b)):
                assert group[i] == group[j]


def test_large_groups_are_compared_in_little_memory():
    lengths = np.arange(1, 2049)
    common = np.minimum(lengths[:, None], lengths).astype(np.float32)
    tracemalloc.start()
    similar = ngram_join.similar_sets(common, lengths, 90)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (similar == (100 * np.minimum(lengths[:, None], lengths) >= 90 * np.maximum(lengths[:, None], lengths))).all()
    assert peak < 8 * common.size


def test_repeated_rows_and_missing_ids(spark):
    text = "the same made up words in every row of this test"
    docs = frame(spark, ["another text altogether"], extra=[(5, text, "", "", 0, 0, "", "")] * 3 + [(None, text, "", "", 0, 0, "", "")] * 2)
    got = Counter((r["doc_id"], r["component_id"], r["n_links"]) for r in rows(ngram_join.similar_documents(docs)))
    assert got == {(3, 3, 0): 1, (5, 5, 4): 3, (None, 5, 4): 2}
    assert Counter(r["doc_id"] for r in rows(ngram_join.drop_similar(docs))) == {3: 1, 5: 1}


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(0, 300)] + [(900, 500), (700, 900), (4, 4)]
    got = {r["node"]: r["component"] for r in rows(components(spark.createDataFrame(edges, "u long, v long").repartition(7)))}
    assert got == {**{i: 0 for i in range(301)}, 500: 500, 700: 500, 900: 500}


def test_fingerprints(docs):
    report = rows(fingerprints.fingerprint_report(docs))
    texts = texts_of(docs)
    order = sorted(texts)
    by_id = {r["doc_id"]: r for r in report}
    assert len(report) == len(texts)
    near = lambda a, b: 1 - (int(a, 16) ^ int(b, 16)).bit_count() / 64
    for i, doc_id in enumerate(order):
        text, after = texts[doc_id] or "", texts[order[(i + 1) % len(order)]] or ""
        cut = len(text) // 4
        edited = text[:len(text) - cut] + after[:cut]
        row = by_id[doc_id]
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert row["near_edited"] == near(row["fingerprint"], row["edited_fingerprint"])
        assert row["near_next"] == near(row["fingerprint"], by_id[order[(i + 1) % len(order)]]["fingerprint"])
        others = [r for r in report if r["doc_id"] != doc_id and near(r["fingerprint"], row["fingerprint"]) >= 1 - 3 / 64]
        assert row["near_documents"] == len(others)
    for a in order:
        for b in order:
            if texts[a] == texts[b]:
                assert by_id[a]["fingerprint"] == by_id[b]["fingerprint"]


@pytest.mark.parametrize("radius, blocks", [(3, 5), (2, 3), (6, 8)])
def test_near_fingerprints_find_all(spark, radius, blocks):
    import random
    rnd = random.Random(radius)
    base = [rnd.getrandbits(64) for _ in range(20)]
    values = [b ^ sum(1 << k for k in rnd.sample(range(64), rnd.randint(0, 8))) for b in base for _ in range(15)] + base[:5] * 2
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    got = {r["fingerprint"]: (r["n_equal"], r["n_near"]) for r in rows(fingerprints.near_fingerprints(
        spark.createDataFrame([(s,) for s in signed] + [(None,)], "fingerprint long"), radius, blocks))}
    want = {s: (values.count(v), sum(0 < (v ^ w).bit_count() <= radius for w in values)) for s, v in zip(signed, values)}
    assert got == want


def test_empty_tables(spark):
    docs = frame(spark, []).where("false")
    for operator in (fingerprints.fingerprint_report, line_dedup.line_report, exact_dedup.duplicate_groups,
                     exact_dedup.drop_duplicates, ngram_join.ngram_report, ngram_join.drop_similar):
        assert operator(docs).count() == 0
