"""Sentiment jobs against a plain-Python statement of the same rules."""

import math
import os

import pandas as pd
import pytest
import regex

from marketlens.plans import reviews as RV

WS = r"[\p{White_Space}]+"


def tokens(text):
    if text is None:
        return []
    out = []
    for piece in regex.split(WS, text):
        t = regex.sub(r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "", piece)
        if t:
            out.append(t)
    return out


def clean(text):
    x = (text or "").lower()
    x = regex.sub(r"(?:http|www)\S+", "", x)
    x = regex.sub(r"\S+@\S+", "", x)
    x = regex.sub(WS, " ", x)
    x = regex.sub(r"^ | $", "", x)
    return regex.sub(r"[^\p{L}\p{N}_ .,!?\-]", "", x)


def valence(text, lex):
    toks = tokens(text)
    if not toks:
        return 0.0, 0.0, 1.0, 0.0
    has_lower = regex.search(r"\p{Ll}", text) is not None
    lows = [t.lower() for t in toks]
    kinds = [lex.get(t, (None, None))[0] for t in lows]
    but = lows.index("but") if "but" in lows else None
    vs = []
    for i, t in enumerate(toks):
        kind, val = lex.get(lows[i], (None, None))
        v = val if kind == "word" and val == val and val is not None else 0.0
        mag = abs(v)
        if t == t.upper() and t != t.lower() and has_lower:
            mag += 0.733
        prev = kinds[max(0, i - 3):i]
        mag += 0.293 * prev.count("booster") - 0.293 * prev.count("dampener")
        v = math.copysign(1, v) * mag if v != 0 else 0.0
        v *= (-0.74) ** prev.count("negator")
        if but is not None:
            if i < but:
                v *= 0.5
            elif i > but:
                v *= 1.5
        vs.append(v)
    s = sum(vs)
    if abs(s) < 1e-9:
        s = 0.0
    if s != 0:
        s += math.copysign(1, s) * 0.292 * min(text.count("!"), 4)
    p = sum(v for v in vs if v > 0)
    n = sum(-v for v in vs if v < 0)
    u = sum(1 for v in vs if v == 0)
    tot = p + n + u
    return s / math.sqrt(s * s + 15), p / tot, u / tot, n / tot


def polarity(text, lex):
    toks = [t.lower() for t in tokens(text)]
    contrib, subj = [], []
    for i, t in enumerate(toks):
        kind, _ = lex.get(t, (None, None))
        if kind == "word":
            f = -0.5 if i > 0 and lex.get(toks[i - 1], (None,))[0] == "negator" else 1.0
            if lex_pol[t] == lex_pol[t]:
                contrib.append(lex_pol[t] * f)
            if lex_subj[t] == lex_subj[t]:
                subj.append(lex_subj[t])
    # A word without a polarity or subjectivity value is left out of that mean.
    p = sum(contrib) / len(contrib) if contrib else 0.0
    s = sum(subj) / len(subj) if subj else 0.0
    return p, s


lex_pol, lex_subj = {}, {}


def language(text, words):
    if len(regex.sub(r"^[\p{White_Space}]+|[\p{White_Space}]+$", "", text)) < 3:
        return "unknown"
    score = {}
    for t in tokens(text):
        for lang, w in words.get(t, []):
            score[lang] = score.get(lang, 0.0) + w
    if not score:
        return "unknown"
    return sorted(score.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request):
    d = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    lexdf = pd.read_parquet(os.path.join(d, "sentiment_lexicon.parquet"))
    lex = {r.term: (r.kind, r.valence) for r in lexdf.itertuples()}
    for r in lexdf.itertuples():
        lex_pol[r.term] = r.polarity
        lex_subj[r.term] = r.subjectivity
    lw = pd.read_parquet(os.path.join(d, "language_words.parquet")).drop_duplicates(["lang", "word"])
    words = {}
    for r in lw.itertuples():
        words.setdefault(r.word, []).append((r.lang, r.weight))
    reviews = pd.read_parquet(os.path.join(d, "app_reviews.parquet")).drop_duplicates("review_id")
    return d, lex, words, reviews.set_index("review_id")


def _close(a, b):
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_clean_text(spark, data):
    d, _, _, reviews = data
    for r in RV.clean_review_text(spark, d).collect():
        assert r.clean_text == clean(reviews.loc[r.review_id, "review_text"]), r


def test_valence(spark, data):
    d, lex, _, reviews = data
    rows = RV.valence_sentiment(spark, d).collect()
    assert len(rows) == len(reviews)
    for r in rows:
        exp = valence(reviews.loc[r.review_id, "review_text"], lex)
        got = (r.compound, r.positive, r.neutral, r.negative)
        assert all(_close(a, b) for a, b in zip(got, exp)), (r, exp)


def test_polarity(spark, data):
    d, lex, _, reviews = data
    for r in RV.polarity_sentiment(spark, d).collect():
        p, s = polarity(reviews.loc[r.review_id, "review_text"], lex)
        assert _close(r.compound, p) and _close(r.subjectivity, s), (r, p, s)
        assert _close(r.neutral, 1 - abs(p))


def test_language_and_analysis(spark, data):
    d, lex, words, reviews = data
    for r in RV.analyze_text(spark, d).collect():
        c = clean(reviews.loc[r.review_id, "review_text"])
        if c == "":
            assert r.language == "unknown" and r.neutral == 1.0 and r.subjectivity is None
            continue
        lang = language(c, words)
        assert r.language == lang, (r, c)
        if lang == "en":
            exp = valence(c, lex)[0]
            assert r.subjectivity is None
        else:
            exp = polarity(c, lex)[0]
        assert _close(r.compound, exp), (r, c)
        label = "positive" if exp >= 0.05 else "negative" if exp <= -0.05 else "neutral"
        assert r.sentiment_label == label


def test_scoring_reads_texts_once_and_never_shuffles_them(spark, small_dir):
    for job in (RV.flat_review_scores, RV.analyze_text, RV.polarity_sentiment, RV.valence_sentiment, RV.detect_language):
        plan = job(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
        assert "Window" not in plan and "Generate" not in plan and "first(review_text" not in plan, job.__name__
