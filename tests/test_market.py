"""Category models, market segments and similar texts, against direct solutions."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from marketlens.operators import similarity
from marketlens.operators.similarity import similar_documents


def test_similar_documents_are_the_true_nearest(spark):
    draw = random.Random(12)
    docs = [Counter(f"{theme}{draw.randint(0, 40)}" for _ in range(draw.randint(3, 40))) for theme in "abc" for _ in range(60)]
    docs += [docs[0], docs[0], Counter({"alone": 2})]
    used = Counter(term for doc in docs for term in doc)
    bow = [(i, term, n, used[term]) for i, doc in enumerate(docs) for term, n in doc.items()]
    vectors = [{term: n * math.log(len(docs) / used[term]) for term, n in doc.items()} for doc in docs]
    lengths = [math.sqrt(sum(x * x for x in v.values())) for v in vectors]

    def cosine(i, j):
        return sum(x * vectors[j].get(term, 0) for term, x in vectors[i].items()) / lengths[i] / lengths[j]

    true = sum(sum(sorted((cosine(i, j) for j in range(len(docs)) if j != i), reverse=True)[:10]) for i in range(len(docs)))
    table = spark.createDataFrame(bow, "_row_id long, term string, count long, df long")
    found = similar_documents(table, len(docs)).orderBy("_row_id", "rank").collect()
    assert sum(row.similarity for row in found) >= 0.95 * true
    by_doc = {i: [row for row in found if row._row_id == i] for i in range(len(docs))}
    assert not by_doc[len(docs) - 1]
    assert [row.similar_row_id for row in by_doc[0][:2]] == [180, 181] and by_doc[0][0].similarity == pytest.approx(1)
    for i, rows in by_doc.items():
        assert [row.rank for row in rows] == list(range(1, len(rows) + 1)) and len({row.similar_row_id for row in rows} - {i}) == len(rows) <= 10
        for row in rows:
            assert row.similarity == pytest.approx(cosine(i, row.similar_row_id)) and row.similarity > 0


def test_no_pair_of_followers_is_left_out(spark):
    draw = random.Random(5)
    docs = [Counter(f"word{int(draw.triangular(0, 30, 4))}" for _ in range(draw.randint(4, 20))) for _ in range(500)]
    docs += [docs[7]] * 30
    used = Counter(term for doc in docs for term in doc)
    bow = spark.createDataFrame([(i, term, n, used[term]) for i, doc in enumerate(docs) for term, n in doc.items()], "_row_id long, term string, count long, df long")
    terms = sorted(used)
    vectors = np.array([[doc[term] * math.log(len(docs) / used[term]) for term in terms] for doc in docs])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    likeness = (vectors @ vectors.T).round(9)
    np.fill_diagonal(likeness, -1)
    # With one leader for all, their followers fill many parts.
    found = similar_documents(bow, len(docs), one_in=10**9, part_size=60).orderBy("_row_id", "rank").collect()
    assert len(found) == 10 * len(docs)
    for i in range(len(docs)):
        own = found[10 * i:10 * i + 10]
        assert [row.similarity for row in own] == pytest.approx(sorted(likeness[i], reverse=True)[:10])
    assert [row.similar_row_id for row in found if row._row_id == 529] == [7, *range(500, 509)]
    assert [row.similar_row_id for row in found if row._row_id == 7] == [*range(500, 510)]
    few = similar_documents(bow, len(docs), one_in=20, part_size=60).agg({"similarity": "sum"}).first()[0]
    assert few >= 0.95 * np.sort(likeness, axis=1)[:, -10:].sum()


def test_groups_of_followers_get_numbers_for_terms_and_weights(spark, monkeypatch):
    # Terms and weights as such would be sent to every group of a text.
    sent, follow = [], similarity._follow
    monkeypatch.setattr(similarity, "_follow", lambda *args: sent.append(follow(*args)) or sent[-1])
    bow = [(i, f"word{(i + j) % 7}", 1 + j % 2, 9) for i in range(20) for j in range(1 + i % 4)]
    similar_documents(spark.createDataFrame(bow, "_row_id long, term string, count long, df long"), 20).collect()
    assert dict(sent[0].dtypes) == {"_row_id": "bigint", "entries": "array<int>", "leaders": "array<int>"}
    assert len({entry for row in sent[0].collect() for entry in row.entries}) == len({entry[1:3] for entry in bow})
