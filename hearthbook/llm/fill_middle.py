"""Rearrange documents so that a model learns to fill in a missing middle part.

A document is cut at two places between its words into prefix, middle and
suffix, and the middle is moved to the end. The cut places are drawn in words
and needed in code points. An indexable skip list translates them: links of
its express lanes carry the number of words and of code points that they pass,
so a search adds up widths on the way down and reaches the place exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.shipping import ship_by_value
from hearthbook.llm.storage import bound_batches

ship_by_value(__name__)

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Links of one lane that a link of the next higher lane passes.
EXPRESS = 16


def unit_widths(text: str) -> np.ndarray:
    """Code points of each unit: a word with the white space before it, or white space at the end.

    White space is the space and ``\\t\\n\\v\\f\\r``.
    """
    if not text:
        return np.zeros(0, np.int64)
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    white = (codes == 32) | ((codes >= 9) & (codes <= 13))
    ends = np.flatnonzero(~white[:-1] & white[1:]) + 1
    return np.diff(ends, prepend=0, append=len(text))


class SkipList:
    """Finds the code points before any unit of a text."""

    def __init__(self, widths: np.ndarray):
        self.lanes = [(np.ones(len(widths), np.int64), widths)]
        while len(self.lanes[-1][0]) > EXPRESS:
            heads = np.arange(0, len(self.lanes[-1][0]), EXPRESS)
            self.lanes.append(tuple(np.add.reduceat(lane, heads) for lane in self.lanes[-1]))

    def code_points(self, rank: int) -> int:
        """Code points of the first ``rank`` units."""
        link = passed = points = 0
        for units, widths in reversed(self.lanes):
            link *= EXPRESS
            while link < len(units) and passed + units[link] <= rank:
                passed, points, link = passed + int(units[link]), points + int(widths[link]), link + 1
        return points


def rearrange(text: str, key: str, fim_percent: int, spm_percent: int) -> tuple[int, str, int | None, int | None, str]:
    """Units, form, code points of prefix and middle, and the new text; all choices depend on ``key`` only."""
    digest = hashlib.sha256(key.encode()).hexdigest()
    first, second, chosen, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    widths = unit_widths(text)
    n = len(widths)
    if not text or chosen % 100 >= fim_percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    places = SkipList(widths)
    a, b = (places.code_points(rank) for rank in sorted((first % (n + 1), second % (n + 1))))
    if order % 100 < spm_percent:
        return n, "spm", a, b - a, SUFFIX + text[b:] + PREFIX + text[:a] + MIDDLE + text[a:b]
    return n, "psm", a, b - a, PREFIX + text[:a] + SUFFIX + text[b:] + MIDDLE + text[a:b]


def fill_in_middle(docs: DataFrame, fim_percent: int = 50, spm_percent: int = 80, seed: int = 42) -> DataFrame:
    """Every document in its training form.

    ``fim_percent`` of the documents are rearranged, ``spm_percent`` of these
    with the suffix first (form "spm"), the others with the prefix first
    ("psm"). The rest stay as they are ("plain"), as do empty texts and texts
    that hold one of the three marks. A null text counts as empty. Choices
    follow from ``seed`` and doc_id, so rows that repeat a doc_id and a text
    come out alike; rows without a doc_id share one choice.

    Returns doc_id, n (units of the text), form, prefix_chars, middle_chars
    (null if plain) and output.
    """
    bound_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            made = [rearrange(text or "", f"{seed}:{'' if i is None else i}", fim_percent, spm_percent)
                    for i, text in zip(ids.to_pylist(), batch.column("text").to_pylist())]
            n, form, prefix, middle, output = zip(*made) if made else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(n, pa.int64()), pa.array(form, pa.string()), pa.array(prefix, pa.int64()),
                 pa.array(middle, pa.int64()), pa.array(output, pa.string())],
                names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The original text of a rearranged one."""
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", 4)
    return (F.when(form == "psm", F.concat(part[1], part[3], part[2]))
            .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output))


def fill_in_middle_report(docs: DataFrame) -> DataFrame:
    """Cuts of every document with digests of its new text and of the text rebuilt from that."""
    return fill_in_middle(docs).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
