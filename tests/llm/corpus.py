"""Small made-up corpora for the tests of text operators."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard int, size string, _hash string"


def made_up_texts(seed: int = 7, count: int = 60) -> list[str | None]:
    """Texts of made-up words with exact copies, near copies, short, empty, null and long ones."""
    rnd = random.Random(seed)
    words = ["".join(rnd.choices("abcdefgéß", k=rnd.randint(2, 8))) for _ in range(400)]
    texts: list[str | None] = []
    for _ in range(count):
        lines = [" ".join(rnd.choices(words, k=rnd.randint(3, 30))) for _ in range(rnd.randint(1, 6))]
        texts.append("\n".join(lines))
    for text in texts[:12]:
        parts = text.split(" ")
        parts[len(parts) // 2] = "changed"
        texts += [text, text.upper(), " ".join(parts)]
    texts += [None, None, "", " ", "\n\n", "one", "one two", "One Two", "a b", " ", "x  y \t z ", "😀 emoji 😀"]
    texts.append(" ".join(rnd.choices(words, k=40_000)))
    return texts


def frame(spark, texts, first_id: int = 3, extra: list[tuple] = ()):
    """Documents with gaps in doc_id, a null source among them, and columns whose names operators use inside."""
    rows = [(first_id + 7 * i, t, ["en", "fr", None][i % 3], [None, "a.example.com", "b"][i % 3], len(t or ""), i, "x", "y")
            for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, *extra], SCHEMA)


def rows(df) -> list[dict]:
    return [r.asDict() for r in df.collect()]
