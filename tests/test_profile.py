"""Profile tables against direct pandas computations on the same rows."""

import math
import os

import numpy as np
import pandas as pd
import pytest
from marketlens.plans import profiling as PF
from marketlens.plans.catalog import processed_catalog


def brute_spearman(frame: pd.DataFrame, a: str, b: str):
    both = frame[[a, b]].astype("float64").dropna()
    n = len(both)
    if n < 2:
        return n, None
    ra = both[a].rank(method="average")
    rb = both[b].rank(method="average")
    if ra.nunique() < 2 or rb.nunique() < 2:
        return n, None
    return n, float(np.corrcoef(ra, rb)[0, 1])


def brute_cramers_v(x: pd.Series, y: pd.Series):
    keep = x.notna() & y.notna()
    table = pd.crosstab(x[keep].astype(str), y[keep].astype(str))
    n = int(table.values.sum())
    r, c = table.shape
    k = min(r, c) - 1
    if n == 0 or k <= 0:
        return n, None
    expected = np.outer(table.sum(axis=1), table.sum(axis=0)) / n
    chi2 = float(((table.values - expected) ** 2 / expected).sum())
    return n, math.sqrt(chi2 / (n * k))


def _close(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= tol * max(1.0, abs(b))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rank_correlations_match_pandas(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    frame = processed_catalog(spark, data_dir).select(*PF.PROFILE_NUMERIC).toPandas()
    got = {(r.column_a, r.column_b): (r.n, r.rho) for r in PF.rank_correlations(spark, data_dir).collect()}
    cols = sorted(PF.PROFILE_NUMERIC)
    assert len(got) == len(cols) * (len(cols) - 1) // 2
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            n, rho = brute_spearman(frame, a, b)
            assert got[(a, b)][0] == n, (a, b)
            assert _close(got[(a, b)][1], rho), (a, b, got[(a, b)], rho)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_categorical_associations_match_pandas(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    frame = processed_catalog(spark, data_dir).select(*PF.PROFILE_CATEGORICAL).toPandas()
    got = {(r.column_a, r.column_b): (r.n, r.v) for r in PF.categorical_associations(spark, data_dir).collect()}
    cols = sorted(PF.PROFILE_CATEGORICAL)
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            n, v = brute_cramers_v(frame[a], frame[b])
            assert got[(a, b)][0] == n, (a, b)
            assert _close(got[(a, b)][1], v, 1e-7), (a, b, got[(a, b)], v)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_column_profile_counts_match_pandas(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    df = processed_catalog(spark, data_dir)
    scalar = [f.name for f in df.schema.fields if f.dataType.simpleString() in ("string", "bigint", "double", "boolean")]
    frame = df.select(*scalar).toPandas()
    got = {r.column_name: r for r in PF.column_profile(spark, data_dir).collect()}
    assert "_row_id" not in got
    for c in [c for c in scalar if c != "_row_id"]:
        col = frame[c]
        r = got[c]
        assert r.missing == int(col.isna().sum()), c
        assert r.distinct == int(col.dropna().nunique()), c
        counts = col.dropna().astype(str).value_counts()
        if len(counts):
            assert r.most_frequent_count == int(counts.iloc[0]), c
        else:
            assert r.most_frequent_count is None, c
        if r.data_type in ("bigint", "double"):
            x = col.astype("float64")
            assert r.zeros == int((x == 0).sum()), c
            assert r.negatives == int((x < 0).sum()), c
        assert ("constant" in r.alerts) == (r.distinct == 1), c
