"""Passages that stand earlier in the corpus, against a set of all windows seen so far."""

import random

from marketlens.llm.repeats import remove_repeats
from marketlens.llm.suffix_automaton import SuffixAutomaton


def kept_directly(texts: list[str | None], size: int) -> list[str]:
    seen, result = set(), []
    for text in texts:
        held, gone = (text or "").split(), set()
        for i in range(len(held) - size + 1):
            window = tuple(held[i:i + size])
            if window in seen:
                gone |= set(range(i, i + size))
            seen.add(window)
        result.append(" ".join(word for i, word in enumerate(held) if i not in gone))
    return result


def drawn_texts(draw: random.Random, n: int) -> list[str | None]:
    passages = [[f"w{draw.randint(0, 5)}" for _ in range(draw.randint(1, 60))] for _ in range(8)]
    texts = []
    for _ in range(n):
        held = []
        for _ in range(draw.randint(0, 6)):
            held += draw.choice(passages) if draw.random() < 0.6 else [f"v{draw.randint(0, 400)}" for _ in range(draw.randint(1, 30))]
        texts.append(" ".join(held))
    return [*texts, None, "", " \t", "x " * 70, "x " * 70, "p q r " * 30]


def test_automaton_tells_how_long_a_stretch_has_occurred():
    draw = random.Random(3)
    for _ in range(200):
        automaton, before = SuffixAutomaton(), []
        for _ in range(4):
            sequence = [draw.choice("ab") for _ in range(draw.randint(1, 12))]
            seen = automaton.add(sequence)
            for end in range(1, len(sequence) + 1):
                earlier = [*before, "".join(sequence[:end - 1])]
                longest = max(size for size in range(end + 1) if any("".join(sequence[end - size:end]) in text for text in earlier))
                assert seen[end - 1] == longest
            before.append("".join(sequence))


def test_removed_passages_are_those_seen_before(spark):
    texts = drawn_texts(random.Random(8), 150)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(7)
    expected = kept_directly(texts, 12)
    for crowd in (10_000, 2):  # the second cuts nearly all anchors into single windows
        rows = remove_repeats(docs, size=12, crowd=crowd).orderBy("doc_id").collect()
        assert [row.kept for row in rows] == expected
        assert [row.n_words - row.n_removed for row in rows] == [len(text.split()) for text in expected]


def test_odd_rows(spark):
    passage = " ".join(f"w{i}" for i in range(25))
    rows = [(None, passage, 1), (4, passage, 2), (4, passage, 3), (5, f"new {passage}", 4), (5, "other text", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `a.b` int").selectExpr("*", "'own' as kept", "7 as mark")
    found = {row["a.b"]: row.kept for row in remove_repeats(docs).collect()}
    assert found == {1: passage, 2: "", 3: "", 4: "new", 5: "other text"}
    assert remove_repeats(docs.limit(0)).count() == 0
