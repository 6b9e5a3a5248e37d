"""How sources differ, against exact sums over all terms."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from marketlens.llm.divergence import audit_sources, skyband


def audited_directly(docs: list[tuple], least_docs: int, top: int) -> set[tuple]:
    counts, used = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), term) for term in re.findall(r"[A-Za-z\x80-\U0010ffff]+", text or "")]
        counts[lang or "", source or ""].update(found)
        used[lang or ""].update(set(found))
    terms = {lang: [term for term, n in found.items() if n >= least_docs] for lang, found in used.items()}

    def shares(count: Counter, lang: str) -> dict:
        size = sum(count[term] for term in terms[lang]) + len(terms[lang])
        return {term: 1 + 10**9 * (count[term] + 1) // size for term in terms[lang]}

    result = set()
    for lang, source in counts:
        own = shares(counts[lang, source], lang)
        others = {other: shares(counts[lang, other], lang) for tongue, other in counts if tongue == lang and other != source}
        whole = shares(sum((count for (tongue, _), count in counts.items() if tongue == lang), Counter()), lang)
        pairs = {other: sum((own[t] - q[t])**2 // q[t] for t in q) for other, q in others.items()}
        single = {t: (own[t] - whole[t])**2 // whole[t] for t in own if counts[lang, source][t] and own[t] > whole[t]}
        for part, values, limit in (("pair", pairs, None), ("term", single, top)):
            ranked = sorted(values.items(), key=lambda item: (-item[1], item[0].encode()))[:limit]
            result |= {(lang, source, part, item, value, i + 1) for i, (item, value) in enumerate(ranked)}
    return result


def test_skyband_keeps_what_few_others_beat():
    draw = np.random.default_rng(2)
    for size in (0, 1, 700, 1500):
        n, total, place = draw.integers(1, 40, size), draw.integers(1, 60, size), draw.permutation(size)
        beaten = ((n[:, None] >= n) & (total[:, None] <= total) & (place[:, None] < place)).sum(axis=0)
        for k in (1, 20):
            assert (skyband(n, total, place, k) == (beaten < k)).all()


def test_audit_equals_exact_sums(spark):
    draw = random.Random(4)
    terms = [f"{draw.choice('abcdefgh')}{draw.choice('éñxyz')}{draw.choice('klmn')}" for _ in range(120)]
    docs = [(" ".join(draw.choice(terms[i % 5 * 10:]) for _ in range(draw.randint(0, 40))), draw.choice(["en", "de"]), f"s{i % 6}") for i in range(300)]
    docs += [(None, "en", "s1"), ("A a 7 a", None, None), ("a", "", ""), ("a-a", None, "s9"), ("", "fr", "s1"), ("rare", "fr", None), docs[0]]
    table = spark.createDataFrame([(*doc, i) for i, doc in enumerate(docs)], "text string, lang string, source string, `a.b` int").repartition(5)
    assert {tuple(row) for row in audit_sources(table, least_docs=3, top=15).collect()} == audited_directly(docs, 3, 15)
    assert audit_sources(table.limit(0)).count() == 0
