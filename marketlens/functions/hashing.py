"""Digests of text columns and the seeded hash used for splits, samples and folds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.functions.columns import as_column

SUPPORTED_DIGESTS = ("md5", "sha1", "sha256")


def digest(c, algorithm: str = "md5") -> Column:
    """Lower-case hex digest of the UTF-8 text; NULL stays NULL."""
    x = as_column(c)
    if algorithm == "md5":
        return F.md5(x)
    if algorithm == "sha1":
        return F.sha1(x)
    if algorithm == "sha256":
        return F.sha2(x, 256)
    raise ValueError(f"unsupported hash algorithm: {algorithm!r}; use one of {SUPPORTED_DIGESTS}")


def digest_columns(c, algorithms) -> list[Column]:
    return [digest(c, a).alias(a) for a in algorithms]


def seeded_text(c, seed: int, null_text: str = "nan") -> Column:
    """The text '<value>_<seed>', a missing value written as ``null_text``."""
    return F.concat(F.coalesce(as_column(c).cast("string"), F.lit(null_text)), F.lit(f"_{seed}"))


def seeded_md5(c, seed: int) -> Column:
    """MD5 hex of '<value>_<seed>': a repeatable, partition-independent sort key."""
    return F.md5(seeded_text(c, seed))


def unit_hash(c, seed: int) -> Column:
    """The first 8 hex digits of the seeded MD5 as a fraction in [0, 1)."""
    head = F.substring(seeded_md5(c, seed), 1, 8)
    return F.conv(head, 16, 10).cast("double") / F.lit(float(2 ** 32))
