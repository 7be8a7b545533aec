"""Documents made up for the tests, odd ones included."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "river stone light market garden window paper silver cloud bridge engine forest letter winter music".split()


def prose(seed: int, words: int) -> str:
    """Invented text of random words in lines of about a dozen."""
    rng = random.Random(seed)
    out = [rng.choice(WORDS) + str(rng.randrange(400)) for _ in range(words)]
    return "\n".join(" ".join(out[i : i + 12]) for i in range(0, words, 12))


def documents(spark, texts, extra=None):
    """A documents table of the given texts, with ids from 1; ``extra`` names a constant column to add."""
    rows = [(i, t, "en", "made-up", len(t) if t is not None else None) for i, t in enumerate(texts, 1)]
    df = spark.createDataFrame(rows, SCHEMA)
    return df.selectExpr("*", f"'other' AS {extra}") if extra else df


ODD_TEXTS = [None, "", " \n\t", "one", "tab\tand  spaces ", "naïve café — 東京 ", prose(1, 5000), prose(2, 60), prose(2, 60)]
