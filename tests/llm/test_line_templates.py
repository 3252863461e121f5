"""Which recurring lines are boilerplate, in small and in large corpora."""

import random

from revlens.llm import line_templates


def corpus(size: int):
    """Rows with ordinary short lines in 0.4 % of the documents, a short footer in all of a small source and a long one here and there."""
    rng = random.Random(size)
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(6))
    prose = lambda: " ".join(word() for _ in range(14))
    for i in range(size):
        lines = [prose(), prose()]
        if i % 250 == 0:
            lines += ["    return None", "}"]
        if i % 50 == 1:
            lines += ["Back to top"]
        if i % 200 == 3:
            lines += ["Reprints of this article need the written consent of the editors"]
        yield i, "\n".join(lines), "small" if i % 50 == 1 else "large"


def test_short_lines_stay_at_every_corpus_size(spark):
    for size in (3000, 12000):
        docs = spark.createDataFrame(list(corpus(size)), "doc_id long, text string, source string").repartition(4)
        rows = {r.doc_id: r for r in line_templates.drop_boilerplate(docs).collect()}
        assert len(rows) == size
        for i, text, _ in corpus(size):
            gone = "Back to top" if i % 50 == 1 else "Reprints" if i % 200 == 3 else "\0"
            want = [line for line in text.split("\n") if not line.startswith(gone)]
            assert rows[i].kept_text == "\n".join(want)
