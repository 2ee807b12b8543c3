"""Archives, token files, packing, mixing, sharding and language identification."""

import base64
import hashlib
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hearthbook.llm import language, mixing, packing, sharding, token_files, warc
from hearthbook.llm.slices import slices_of
from hearthbook.llm.storage import ROW_GROUP_BYTES, bound_batches, materialize
from hearthbook.llm.tokens import WordEncoder, tokenizer_path
from tests.llm.corpus import frame, made_up_texts, rows

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


@pytest.fixture(scope="module")
def docs(spark):
    return frame(spark, made_up_texts()).repartition(5).cache()


@pytest.fixture(scope="module")
def encoders():
    return {name: WordEncoder(tokenizer_path(name)) for name in FILES}


@pytest.fixture(scope="module")
def tokenizers():
    return {name: Tokenizer.from_file(tokenizer_path(name)) for name in FILES}


@pytest.mark.parametrize("name", FILES)
@settings(max_examples=400, deadline=None)
@given(text=st.one_of(st.text(), st.text("aAÉ'sé \n\t1.,<|> \x1c​", max_size=40)))
def test_encoding_by_parts_equals_whole(encoders, tokenizers, name, text):
    encoder = encoders[name]
    assert encoder.ids(text).tolist() == encoder.whole(text).tolist()


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_files(spark, docs, encoders, tmp_path):
    docs = docs.unionByName(docs.where("doc_id = 3")).unionByName(docs.where("doc_id < 20").withColumn("doc_id", F.lit(None).cast("long")))
    ordered = sorted(rows(docs), key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, r["text"] or ""))
    want, start = [], 0
    for row in ordered:
        ids = [*encoders[FILES[1]].whole(row["text"] or "").tolist(), 0]
        want.append((row["doc_id"], start, len(ids), crc(ids)))
        start += len(ids)
    got = [tuple(r.values()) for r in rows(token_files.token_file_report(docs))]
    assert sorted(got, key=lambda r: r[1]) == want
    slices = slices_of(docs, "doc_id")
    files = token_files.write_token_files(docs, str(tmp_path), slices)
    unknown = spark.createDataFrame([(4,), (-9,)], "doc_id long").withColumn("slice", slices.of(F.col("doc_id")))
    assert token_files.read_token_files(unknown, files, str(tmp_path)).count() == 0


@pytest.mark.parametrize("count", [0, 1, 2, 5000])
def test_perfect_hash_is_minimal(count):
    keys = np.arange(count, dtype=np.int64) * 12_345_678_901
    assert sorted(token_files.PerfectHash.build(keys)(keys)) == list(range(count))


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 150), max_size=60))
def test_packing_places_every_token_once(lengths):
    pieces, window = packing.pack(lengths, 64), 64
    seen, filled = defaultdict(list), defaultdict(list)
    for doc, start, length, sequence, offset in pieces:
        assert length > 0
        seen[doc].append((start, length))
        filled[sequence].append((offset, length))
    for doc, length in enumerate(lengths):
        at = 0
        for start, part in sorted(seen[doc]):
            assert start == at
            at += part
        assert at == length
    for parts in filled.values():
        at = 0
        for offset, part in sorted(parts):
            assert offset == at
            at += part
        assert at == window or at & (at - 1) == 0


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 150), max_size=60))
@example([40] * 8)
def test_packing_leaves_room_in_one_window_at_most(lengths):
    used = Counter()
    for _, _, length, sequence, _ in packing.pack(lengths, 64):
        used[sequence] += length
    short = [n for n in used.values() if n < 64]
    assert sum(short) < 64 and len(short) == len(set(short))


def test_room_tree_finds_the_tightest_window():
    tree = packing.RoomTree(64)
    for index, room in enumerate([10, 40, 7, 64, 10]):
        tree.add(room, index)
    assert [tree.take(n) for n in (8, 8, 8, 1, 41, 1)] == [(10, 4), (10, 0), (40, 1), (7, 2), (64, 3), None]


def test_packed_documents(docs, encoders):
    got = rows(packing.pack_documents(docs, group_tokens=20_000))
    joined = defaultdict(dict)
    for r in got:
        joined[r["doc_id"]][r["start"]] = np.frombuffer(r["ids"], "<u4").tolist()
        assert r["length"] == len(r["ids"]) // 4
    used = Counter()
    for r in got:
        used[r["sequence_id"]] += r["length"]
    assert max(used.values()) <= 4096
    padding = sum(4096 - n for n in used.values() if n & (n - 1))
    assert padding <= 0.004 * sum(used.values())
    for r in rows(docs):
        parts = joined[r["doc_id"]]
        assert [i for s in sorted(parts) for i in parts[s]] == [*encoders[FILES[0]].whole(r["text"] or "").tolist(), 2]


@pytest.mark.parametrize("least", [0, 100])
def test_archives(spark, tmp_path, least):
    """Made-up pages, some with line ends like those between records."""
    pages = [(i, f"http://h/{i}\n x", h) for i, h in enumerate(
        ["<p>é</p>", None, "", "a\r\n\r\nWARC/1.1\r\n\r\nb", "<p>é</p>", "x" * 300_000, "x" * 300_000, "<p>é</p>", "solo"])]
    df = spark.createDataFrame([*pages, (None, None, "no id"), (8, None, "solo")], "page_id long, url string, html string")
    index = warc.write_archives(df.repartition(3), str(tmp_path), least, frame_bytes=1000, bundle_bytes=1500)
    got = rows(warc.read_frames(warc.archive_frames(index, str(tmp_path)), str(tmp_path)))
    same = defaultdict(list)
    for page_id, _, html in pages:
        same[html or ""].append(page_id)
    want = Counter({(None, 5, False, None): 1, (8, 4, False, None): 1})
    for html, ids in same.items():
        size = len(html.encode())
        for i in ids:
            revisit = size >= least and i != max(ids)
            want[(i, size, revisit, max(ids) if revisit else None)] += 1
    assert Counter((r["page_id"], r["payload_bytes"], r["record_type"] == "revisit", r["refers_to"]) for r in got) == want
    html = {i: (h or "").encode() for i, _, h in pages}
    for r in got:
        if r["page_id"] is not None:
            assert r["payload_digest"] == base64.b32encode(hashlib.sha1(html[r["page_id"]]).digest()).decode()
            assert r["payload"] is None or bytes(r["payload"]) == html[r["page_id"]]
    wanted = spark.createDataFrame([(5,), (77,)], "page_id long")
    assert [r["page_id"] for r in rows(warc.fetch_records(index, str(tmp_path), wanted))] == [5]
    places = {(r["page_id"], r["offset"]) for r in rows(index)}
    assert places == {(r["page_id"], r["offset"]) for r in got}
    import zstandard
    unpacked = b"".join(zstandard.ZstdDecompressor().stream_reader(f.read_bytes(), read_across_frames=True).read()
                        for f in tmp_path.glob("*.zst"))
    assert unpacked.count(b"WARC-Record-ID") == len(got)


def test_mixing(spark):
    texts = ["word " * (1 + i % 9) for i in range(900)] + [None, ""]
    docs = frame(spark, texts).withColumn("source", F.when(F.col("doc_id") % 3 == 0, "hot").otherwise(F.col("source")))
    got = rows(mixing.mix_report(docs))
    sizes, taken, target = Counter(), Counter(), {}
    for r in got:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
        assert r["taken"] in (0, r["size"], 2 * r["size"])
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weights, left, want = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, 1.5 * sum(sizes.values()), {}
    while True:
        open_ = [s for s in order if s not in want]
        share = {s: (left - sum(want.values())) * weights[s] / sum(weights[o] for o in open_) for s in open_}
        over = [s for s in open_ if share[s] > 2 * sizes[s]]
        if not over:
            want |= share
            break
        want |= {s: 2 * sizes[s] for s in over}
    for s in order:
        assert target[s] == pytest.approx(want[s]) and abs(taken[s] - want[s]) <= 9
    assert sorted(map(str, got)) == sorted(map(str, rows(mixing.mix_report(docs.repartition(7)))))
    times = Counter(r["doc_id"] for r in rows(mixing.mix_documents(docs)))
    assert all(times[r["doc_id"]] * r["size"] == r["taken"] for r in got)


def test_sharding(docs):
    docs = docs.unionByName(docs.where("doc_id < 100")).unionByName(docs.where("doc_id < 60").withColumn("doc_id", F.lit(None).cast("long")))
    got = rows(sharding.shard_report(docs))
    slots, shard = defaultdict(list), {}
    for r in got:
        slots[r["shard"]].append(r["slot"])
        assert r["grown_shard"] in (r["shard"], 16)
        assert shard.setdefault(r["doc_id"], r["shard"]) == r["shard"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(16))
    text = {r["doc_id"]: r["text"] or "" for r in rows(docs)}
    assert all((r["size"], r["text_crc32"]) == (len(text[r["doc_id"]].encode()) + 1, zlib.crc32(text[r["doc_id"]].encode()))
               for r in got if r["doc_id"] is not None)


def test_jump_hash_moves_only_into_the_new_shard():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 20_000)
    before, after = sharding.jump_hash(keys, 10), sharding.jump_hash(keys, 11)
    moved = before != after
    assert set(after[moved]) == {10} and abs(moved.mean() - 1 / 11) < 0.01
    assert np.bincount(before).min() > 1800


def test_language_on_held_out_documents(spark, data_root):
    """Profiles fitted on one half of the stored documents name the languages of the other half without being told."""
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    profiles = language.fit_profiles(docs.where("doc_id % 2 = 0").select("doc_id", "text", F.col("lang").alias("language")))
    rest = docs.where("doc_id % 2 = 1").select("doc_id", "text", "lang", F.lit(None).cast("string").alias("declared"),
                                              F.lit(None).cast("string").alias("host"))
    got = rows(language.identify(rest, profiles))
    assert sum(r["language"] == r["lang"] for r in got) >= 0.98 * len(got)


def test_language_evidence(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    profiles = language.fit_profiles(docs.select("doc_id", "text", F.col("lang").alias("language")))
    odd = [("а это совсем другой язык " * 5, None, None), (None, "en", "h.fr"), ("1 2 3 %%%", None, None), ("", None, None)]
    french = [(t, "fr-FR", f"h{i}.example.fr") for i, t in enumerate(
        r["text"] for r in docs.where("lang = 'fr'").limit(40).collect())]
    unclear = [("la", None, "new.example.fr")]
    df = spark.createDataFrame([*odd, *french, *unclear], "text string, declared string, host string")
    got = {(r["text"], r["host"]): r["language"] for r in rows(language.identify(df, profiles))}
    assert [got[(t, h)] for t, _, h in odd] == ["und"] * 4
    assert got[("la", "new.example.fr")] == "fr"


def test_every_labelled_language_has_a_profile(spark):
    """Made-up texts: one Russian document among thousands, far more than are sampled."""
    common = [(i, f"the house by the river number {i} was sold again", "en") for i in range(3000)]
    rare = (3000, "а это совсем другой язык, и дом у реки снова продан", "ru")
    unnamed = [(3001, "11 22 33", "zxx"), (3002, "qwx zzk vvq", "und"), (3003, "qwx zzk vvq", " ")]
    docs = spark.createDataFrame([*common, rare, *unnamed], "doc_id long, text string, language string")
    profiles = language.fit_profiles(docs, sample_texts=20)
    assert profiles.languages == ["en", "ru"]
    found = profiles.score("это другой дом")
    assert found.index(max(found)) == 1


def test_profiles_are_counted_where_the_texts_are(spark, monkeypatch):
    """The scan keeps its tasks, and the shares equal those counted from all texts at once."""
    texts = [f"house number {'abcdefghij'[i % 10] * 3} by the river" for i in range(120)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, language string")
    merged = []
    monkeypatch.setattr(type(docs), "coalesce", lambda self, count: merged.append(count) or self)
    profiles = language.fit_profiles(docs.repartition(12))
    counts = np.bincount(np.concatenate([language.trigrams(t.encode()) for t in texts]), minlength=language.BUCKETS)
    assert merged == []
    want = np.log((counts + 0.05) / (counts.sum() + 0.05 * language.BUCKETS))
    assert np.allclose(profiles.table[:, 0], want, atol=1e-5)


def test_empty_tables(spark):
    docs = frame(spark, []).where("false")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    for result in (token_files.token_file_report(docs), packing.packing_report(docs), mixing.mix_report(docs),
                   mixing.mix_documents(docs), sharding.shard_report(docs), warc.archive_report(pages),
                   language.language_report(docs, pages), language.known_language(docs)):
        assert result.count() == 0


def test_long_texts_are_stored_in_small_row_groups(spark):
    """A task keeps a row group in memory until it is full, so 40 MB of made-up text in one task must give several."""
    bound_batches(spark)
    texts = spark.range(0, 20_000, 1, 1).select(F.concat(*[F.sha2(F.concat("id", F.lit(f" {i}")), 512) for i in range(16)]).alias("text"))
    stored = materialize(texts, "long-texts")
    [path] = stored.inputFiles()
    groups = pq.read_metadata(path.removeprefix("file://"))
    assert max(groups.row_group(i).total_byte_size for i in range(groups.num_row_groups)) <= 1.5 * ROW_GROUP_BYTES
    assert stored.count() == 20_000
