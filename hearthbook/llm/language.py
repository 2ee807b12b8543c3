"""Language identification by Bayesian fusion of several kinds of evidence.

For each text, the likelihood of its letter trigrams under every language is
combined with the language its markup declares, weighted by how often such
declarations agree with texts, and with the languages common on its host.
A host's shares are smoothed towards those of its domain, these towards those
of the address suffix, and these towards all texts, so a host with few pages
relies on the wider groups. All shares come from grouped sums over all texts.

One more class, ``und``, gives every trigram the same chance. It wins for
texts in no known language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.shipping import ship_by_value
from hearthbook.llm.storage import bound_batches, materialize

ship_by_value(__name__)

UNKNOWN = "und"
BUCKETS = 1 << 16
# Labelled texts of each language that its profile is fitted on; a language with fewer uses all of them.
SAMPLE_TEXTS = 4000
# Neighbouring trigrams overlap, so each counts as a third of a witness.
TRIGRAM_WEIGHT = 1 / 3
UNKNOWN_PRIOR = 1e-4
# Texts as many as these pull a group's shares towards those of the wider group.
SMOOTHING = 20.0


def trigrams(text: bytes) -> np.ndarray:
    """Buckets of the byte trigrams of a lower-cased text that hold no digits, marks or control characters."""
    raw = np.frombuffer(b" " + text + b" ", np.uint8)
    letter = (raw >= 128) | ((raw >= 97) & (raw <= 122))
    kept = raw[letter | np.r_[True, letter[:-1]]].copy()
    kept[(kept < 97) | ((kept > 122) & (kept < 128))] = 32
    codes = kept.astype(np.uint32)
    if not letter.any():
        return codes[:0]
    codes = (codes[:-2] << 16) | (codes[1:-1] << 8) | codes[2:]
    return (codes * np.uint32(0x9E3779B1)) >> np.uint32(16)


@dataclass
class Profiles:
    """Log chance of each trigram bucket in each language; the last column is ``und``."""

    languages: list[str]
    table: np.ndarray

    def score(self, text: str | None) -> list[float] | None:
        """Log likelihood of the text under each class, relative to ``und``; null without letters."""
        found = trigrams((text or "").lower().encode("utf-8", "surrogatepass"))
        if not len(found):
            return None
        total = np.zeros(self.table.shape[1])
        for i in range(0, len(found), 1 << 16):
            total += self.table[found[i:i + (1 << 16)]].sum(axis=0, dtype=np.float64)
        return ((total - total[-1]) * TRIGRAM_WEIGHT).tolist()


def fit_profiles(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> Profiles:
    """Learn trigram shares from about ``sample_texts`` rows of each language in ``labelled`` (doc_id, text, language).

    Each language is sampled on its own, so a rare one has a profile however
    many other texts there are. Rows that name no language (null, blank or
    ``und``) are left out, and so are languages whose texts have no letters.
    Every scan task counts its own texts and Spark adds the counts up, so only
    one number for each trigram of a language comes back to the driver.
    """
    bound_batches(labelled.sparkSession)
    rows = labelled.where("text is not null and trim(language) <> ''").where(F.lower("language") != UNKNOWN)
    sizes = rows.groupBy("language").agg(F.count(F.lit(1)).alias("texts"))
    place = F.pmod(F.xxhash64("doc_id", "text", F.lit("profile")), F.col("texts"))
    chosen = rows.join(F.broadcast(sizes), "language").where(place < sample_texts)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, language in zip(batch.column("text").to_pylist(), batch.column("language").to_pylist()):
                own = totals.setdefault(language, np.zeros(BUCKETS, np.int64))
                np.add.at(own, trigrams(text.lower().encode("utf-8", "surrogatepass")), 1)
        for language, own in totals.items():
            found = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(found), pa.string()), pa.array(found, pa.int32()), pa.array(own[found])],
                names=["language", "bucket", "found"])

    counts = (chosen.select("text", "language").mapInArrow(count, "language string, bucket int, found long")
              .groupBy("language", "bucket").agg(F.sum("found").alias("found")).toArrow())
    languages = sorted(counts.column("language").unique().to_pylist())
    table = np.full((BUCKETS, len(languages) + 1), -np.log(BUCKETS), np.float32)
    for i, language in enumerate(languages):
        own = counts.filter(pc.equal(counts.column("language"), language))
        total = np.zeros(BUCKETS)
        total[own.column("bucket").to_numpy()] = own.column("found").to_numpy()
        table[:, i] = np.log((total + 0.05) / (total.sum() + 0.05 * BUCKETS))
    return Profiles(languages, table)


def text_scores(rows: DataFrame, profiles: Profiles) -> DataFrame:
    """``rows`` (with a column text) plus text_score, the log likelihoods of the whole text."""
    bound_batches(rows.sparkSession)
    shared = rows.sparkSession.sparkContext.broadcast((profiles.languages, profiles.table))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Profiles(*shared.value)
        for batch in batches:
            scores = [own.score(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.list_(pa.float64()))],
                                             names=[*batch.schema.names, "text_score"])

    empty = F.lit(None).cast("array<double>")
    return rows.mapInArrow(run, rows.select("*", empty.alias("text_score")).schema)


def _normalised(logs: Column) -> Column:
    top = F.array_max(logs)
    raw = F.transform(logs, lambda x: F.exp(x - top))
    return F.transform(raw, lambda x: x / F.aggregate(raw, F.lit(0.0), lambda a, b: a + b))


def evidence(scored: DataFrame) -> DataFrame:
    """declared, host, domain, suffix and ``posterior`` from the text alone, for texts with letters."""
    host = F.lower("host")
    labels = F.split(host, r"\.")
    return (scored.where("text_score is not null")
            .withColumn("declared", F.lower(F.regexp_extract(F.coalesce("declared", F.lit("")), "^([A-Za-z]*)", 1)))
            .withColumn("host", host).withColumn("suffix", F.element_at(labels, -1))
            .withColumn("domain", F.array_join(F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), 2), "."))
            .withColumn("posterior", _normalised(F.col("text_score"))))


def group_shares(texts: DataFrame, classes: int) -> tuple[DataFrame, DataFrame]:
    """Shares of the classes for each host and for each declared language.

    Returns (host, host_share) and (declared, declared_ratio): how much more
    frequent each class is among texts with that declaration than among all.
    """
    sums = [F.sum(F.col("posterior")[i]).alias(f"c{i}") for i in range(classes)]
    listed = F.array(*[f"c{i}" for i in range(classes)])
    hosts = materialize(texts.groupBy("host", "domain", "suffix").agg(*sums), "language-hosts")
    regroup = [F.sum(f"c{i}").alias(f"c{i}") for i in range(classes)]
    total = hosts.agg(*regroup).first()
    amount = sum(x or 0.0 for x in total) or 1.0
    overall = [((x or 0.0) + 1) / (amount + classes) for x in total]

    def smooth(counts: Column, wider: Column) -> Column:
        size = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
        return F.zip_with(counts, wider, lambda c, w: (c + SMOOTHING * w) / (size + SMOOTHING))

    base = F.array(*map(F.lit, overall))
    suffixes = hosts.groupBy("suffix").agg(*regroup).select("suffix", smooth(listed, base).alias("suffix_share"))
    domains = (hosts.groupBy("domain", "suffix").agg(*regroup).join(suffixes, "suffix")
               .select("domain", smooth(listed, F.col("suffix_share")).alias("domain_share")))
    shares = (hosts.join(domains, "domain").select("host", smooth(listed, F.col("domain_share")).alias("host_share")))
    declared = (texts.where("declared <> ''").groupBy("declared").agg(*sums)
                .select("declared", F.zip_with(smooth(listed, base), base, lambda s, b: s / b).alias("declared_ratio")))
    return shares, declared


def identify(rows: DataFrame, profiles: Profiles) -> DataFrame:
    """``rows`` plus language and confidence.

    ``rows`` needs text, declared (language named by the markup, or null) and
    host (null if unknown). Missing evidence changes nothing. A text without
    letters has language ``und`` and confidence 1. The input is read twice:
    for the shares of hosts and declarations, and for the result.
    """
    names = [*profiles.languages, UNKNOWN]
    rows = rows.drop("language", "confidence")
    small = materialize(evidence(text_scores(rows.select("text", "declared", "host"), profiles))
                        .drop("text", "text_score"), "language-evidence")
    shares, declared = group_shares(small, len(names))
    shares, declared = materialize(shares, "host-shares"), materialize(declared, "declared-ratios")
    keyed = (text_scores(rows, profiles)
             .withColumn("_declared", F.lower(F.regexp_extract(F.coalesce("declared", F.lit("")), "^([A-Za-z]*)", 1)))
             .withColumn("_host", F.lower("host")))
    joined = (keyed.join(shares.withColumnRenamed("host", "_h"), F.col("_host") == F.col("_h"), "left")
              .join(declared.withColumnRenamed("declared", "_d"), F.col("_declared") == F.col("_d"), "left"))
    flat = F.array_repeat(F.lit(1.0), len(names))
    unknown = F.array(*[F.lit(float(np.log((1 - UNKNOWN_PRIOR) if n != UNKNOWN else UNKNOWN_PRIOR))) for n in names])
    logs = F.col("text_score")
    for part in (F.coalesce("host_share", flat), F.coalesce("declared_ratio", flat)):
        logs = F.zip_with(logs, part, lambda a, b: a + F.log(F.greatest(b, F.lit(1e-6))))
    logs = F.zip_with(logs, unknown, lambda a, b: a + b)
    best = F.array_max("_posterior")
    return (joined.withColumn("_posterior", _normalised(logs))
            .withColumn("language", F.when(F.col("text_score").isNull(), UNKNOWN)
                        .otherwise(F.element_at(F.array(*map(F.lit, names)), F.array_position("_posterior", best).cast("int"))))
            .withColumn("confidence", F.coalesce(best, F.lit(1.0)))
            .select(*rows.columns, "language", "confidence"))


def page_evidence(pages: DataFrame) -> DataFrame:
    """page_id, text, declared and host of raw pages: text between tags, the lang attribute and the address."""
    html = F.coalesce("html", F.lit(""))
    hidden = r"(?is)<script\b.*?</script>|<style\b.*?</style>|<!--.*?-->|<[^>]*>|&#?\w+;"
    return pages.select(
        "page_id", F.regexp_replace(html, hidden, " ").alias("text"),
        F.regexp_extract(html, r"(?i)<html[^>]*\blang\s*=\s*[\"']?([A-Za-z-]+)", 1).alias("declared"),
        F.try_parse_url("url", F.lit("HOST")).alias("host"))


def main_language(tag: str) -> Column:
    """The language of a tag such as ``en-GB``, in lower case; null stays null."""
    return F.lower(F.regexp_extract(tag, "^([A-Za-z]*)", 1))


def known_language(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, lang, source) whose text is in a known language.

    If no row states a language, none is known, and all rows stay. Columns
    pass through unchanged, whatever their names.
    """
    profiles = fit_profiles(docs.select("doc_id", "text", main_language("lang").alias("language")))
    if not profiles.languages:
        return docs
    others = F.struct(*[docs[f"`{c}`"].alias(c) for c in docs.columns if c != "text"])
    packed = docs.select("text", F.col("lang").alias("declared"), F.col("source").alias("host"), others.alias("row"))
    kept = identify(packed, profiles).where(F.col("language") != UNKNOWN)
    return kept.select(*[F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])


def language_report(docs: DataFrame, pages: DataFrame) -> DataFrame:
    """Language of every document (by doc_id) and every page (by page_id), and whether it is a known one.

    Profiles are fitted on documents with a stated language. Documents and
    pages share the evidence on hosts and declarations.
    """
    profiles = fit_profiles(docs.select("doc_id", "text", main_language("lang").alias("language")))
    number = F.lit(None).cast("long")
    rows = (docs.select("doc_id", number.alias("page_id"), "text", F.col("lang").alias("declared"), F.col("source").alias("host"))
            .unionByName(page_evidence(pages).withColumn("doc_id", number)))
    return (identify(rows, profiles)
            .select("doc_id", "page_id", "language", "confidence", (F.col("language") != UNKNOWN).alias("kept")))
