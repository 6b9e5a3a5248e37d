"""Periodic stretches of words against a direct search, and texts without their repetitions."""

import random

import pyarrow as pa

from marketlens.llm.repetition import find_runs, run_digest, text_runs
from marketlens.llm.text import SPACED, words


def direct_runs(text: str, repeats: int = 4, shortest: int = 6) -> list[tuple[int, int, int]]:
    """(start, length, period) found by walking through the words once for each period."""
    found, held = {}, text.split()
    for period in range(1, len(held) // repeats + 1):
        start = 0
        while start + period < len(held):
            end = start
            while end + period < len(held) and held[end] == held[end + period]:
                end += 1
            if end > start and end + period - start >= max(shortest, repeats * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_of_random_texts_are_those_of_a_direct_search():
    draw = random.Random(5)
    for repeats in (2, 3, 4):
        texts = []
        for _ in range(60):
            held = []
            while len(held) < draw.randint(0, 150):
                unit = [draw.choice("abc") for _ in range(draw.randint(1, 50))]
                held += (unit * draw.randint(1, 9))[:draw.randint(1, 300)]
            texts.append(" ".join(held))
        found = text_runs(words(pa.array(texts, pa.string()), SPACED, lower=False), repeats)
        assert [tuple(row) for row in found.tolist()] == [(i, *run) for i, text in enumerate(texts) for run in direct_runs(text, repeats)]


def test_repetitions_are_dropped_and_odd_rows_get_a_result(spark):
    texts = {1: "say  no no\tno no no no no more", 2: "a b A b a b", 3: "x " + "one two " * 4 + "end", 4: None, 5: " \n", 6: "lone"}
    docs = spark.createDataFrame([(i, text, "old") for i, text in texts.items()] + [(6, "lone", None)], "doc_id long, text string, `a.b` string")
    rows = find_runs(docs.withColumn("runs", docs["`a.b`"])).collect()
    assert rows[0].asDict().keys() == {"doc_id", "text", "a.b", "runs", "collapsed"}
    found = {row.doc_id: ([tuple(run) for run in row.runs], row.collapsed) for row in rows}
    assert len(rows) == 7
    assert found == {1: ([(1, 7, 1)], "say no more"), 2: ([], "a b A b a b"), 3: ([(1, 8, 2)], "x one two end"),
                     4: ([], ""), 5: ([], ""), 6: ([], "lone")}
    assert find_runs(docs.limit(0)).count() == 0


def test_digest_names_the_run_with_most_periods(spark):
    text = "x x x x x x y " + "a b " * 6 + "z " + "c " * 6
    row = run_digest(find_runs(spark.createDataFrame([(1, text), (2, "")], "doc_id long, text string"))).orderBy("doc_id").collect()
    assert tuple(row[0])[1:6] == (3, 0, 6, 1, 6000)
    assert tuple(row[1])[1:6] == (0, None, None, None, None)
