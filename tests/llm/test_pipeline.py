"""The whole chain on a small corpus with a known result, and language evidence against a plain version."""

import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from hearthbook.llm import language
from hearthbook.llm.tokens import WordEncoder, tokenizer_path
from tests.llm.corpus import rows

ENGLISH = "the house near river was sold again when winter came and nobody would pay for this old roof with its broken windows".split()
FRENCH = "la maison près de rivière était vendue encore quand hiver est venu et personne ne voulait payer pour ce vieux toit".split()


def made_up(words, seed, count=60):
    return " ".join(random.Random(seed).choices(words, k=count))


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up texts: 20 in each language, copies of some, and two that are in none."""
    docs = [(i, made_up(ENGLISH, i), "en-GB" if i % 2 else "en") for i in range(20)]
    docs += [(100 + i, made_up(FRENCH, i), "fr") for i in range(20)]
    docs += [(200, docs[3][1], "en"), (201, docs[3][1].upper(), "en")]
    docs += [(300 + i, docs[5][1] + f" end{i}", "en") for i in range(3)]
    docs += [(400, "11 22 33 --- 44", "en"), (401, None, "en")]
    extra = [(i, text, lang, "one source", len(text or ""), "own host", "own words", [i], 1.5, None) for i, text, lang in docs]
    return spark.createDataFrame(extra, "doc_id long, text string, lang string, source string, n_chars long, host string, "
                                        "declared string, language array<long>, confidence double, text_score string")


def test_language_stage_leaves_columns_alone(spark, corpus):
    kept = language.known_language(corpus)
    assert kept.dtypes == corpus.dtypes
    want = [r for r in rows(corpus) if r["doc_id"] not in (400, 401)]
    assert sorted(rows(kept), key=lambda r: r["doc_id"]) == want


def test_pipeline_result(spark, corpus, tmp_path):
    corpus.write.parquet(str(tmp_path / "documents.parquet"))
    pieces = rows(corpus_pipeline.run(spark, str(tmp_path)))
    texts = {r["doc_id"]: r["text"] for r in rows(corpus)}
    taken = {r["doc_id"] for r in pieces}
    exact, near = {3, 200, 201}, {5, 300, 301, 302}
    assert taken - exact - near == {*range(20), *range(100, 120)} - exact - near
    assert len(taken & exact) == len(taken & near) == 1
    encoder = WordEncoder(tokenizer_path("word_bpe_49k.json"))
    ids = {i: [*encoder.ids(texts[i]).tolist(), 2] for i in taken}
    found = Counter()
    for r in pieces:
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids[r["doc_id"]][r["start"]:r["start"] + r["length"]]
        assert r["doc_tokens"] == len(ids[r["doc_id"]])
        found[r["doc_id"]] += r["length"]
    # With one source each document is taken once or twice.
    assert {found[i] / len(ids[i]) for i in taken} <= {1, 2}


def plain_identify(texts, profiles):
    """Languages by the same evidence, one step after the other: (text, declared, host) -> language."""
    n, pull = len(profiles.languages) + 1, language.SMOOTHING
    scores = [profiles.score(t) for t, _, _ in texts]
    chance = [None if s is None else np.exp(np.array(s) - max(s)) / np.exp(np.array(s) - max(s)).sum() for s in scores]
    tag = lambda d: "".join(c for c in (d or "").lower().split("-")[0])
    held = [(p, tag(d), h.lower()) for p, (_, d, h) in zip(chance, texts) if p is not None]
    base = (sum(p for p, _, _ in held) + 1) / (len(held) + n)

    def share(mine, wider):
        found = [p for p, d, h in held if mine(d, h)]
        return (sum(found) + pull * wider) / (len(found) + pull)

    out = []
    for s, (_, declared, host) in zip(scores, texts):
        if s is None:
            out.append("und")
            continue
        suffix, domain = host.split(".")[-1], ".".join(host.split(".")[-2:])
        wide = share(lambda d, h: h.split(".")[-1] == suffix, base)
        wide = share(lambda d, h: ".".join(h.split(".")[-2:]) == domain, wide)
        logs = np.array(s) + np.log(share(lambda d, h: h == host, wide))
        if tag(declared):
            logs += np.log(share(lambda d, h: d == tag(declared), base) / base)
        logs += np.log([1 - language.UNKNOWN_PRIOR] * (n - 1) + [language.UNKNOWN_PRIOR])
        out.append([*profiles.languages, "und"][int(np.argmax(logs))])
    return out


def test_identification_equals_plain_version(spark, corpus):
    profiles = language.fit_profiles(corpus.where("doc_id < 400").select("doc_id", "text", language.main_language("lang").alias("language")))
    rnd = random.Random(3)
    texts = [(made_up(rnd.choice([ENGLISH, FRENCH, ENGLISH + FRENCH]), i, rnd.choice([1, 2, 3, 40])),
              rnd.choice([None, "fr", "en-US", "fr-FR"]), rnd.choice(["a.x.fr", "b.x.fr", "c.com", "d.e.com"])) for i in range(150)]
    texts += [("11 22", "fr", "a.x.fr"), (None, None, "c.com")]
    data = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "n long, text string, declared string, host string")
    got = {r["n"]: r["language"] for r in rows(language.identify(data, profiles))}
    assert [got[i] for i in range(len(texts))] == plain_identify(texts, profiles)
