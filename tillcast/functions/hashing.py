"""Deterministic hash buckets for train/test splits.

A bucket is the first 8 hexadecimal digits of ``md5(seed ':' key)``, read as
an unsigned integer, modulo 100. It depends only on the key text, never on
row order or partitioning, so every run and every engine agrees.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_bucket(seed: int, *keys: str | Column) -> Column:
    parts: list[Column] = [F.lit(f"{seed}:")]
    for i, key in enumerate(keys):
        if i:
            parts.append(F.lit(":"))
        parts.append(F.col(key) if isinstance(key, str) else key)
    digest = F.md5(F.concat(*parts))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(100)).cast("int")


def split_side(seed: int, train_share: int, *keys: str | Column) -> Column:
    """``'train'`` when the bucket is below ``train_share``, else ``'test'``."""
    return F.when(split_bucket(seed, *keys) < F.lit(train_share), F.lit("train")).otherwise(F.lit("test"))
