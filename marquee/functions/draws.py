"""Reproducible uniform draws keyed by a column.

``rand(seed)`` depends on how rows fall into partitions, so a rerun on a different
cluster can draw differently. A keyed draw depends only on the seed and the key: the
first 13 hex digits (52 bits) of ``md5('<seed>:<key>')`` divided by 2^52. Equal keys get
equal draws; adding rows never moves an existing key's draw.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BITS = 52


def keyed_uniform(key: Column | str, seed: int | str, salt: str = "") -> Column:
    """A double in [0, 1) from the seed, an optional salt and the key's text."""
    k = (F.col(key) if isinstance(key, str) else key).cast("string")
    prefix = f"{seed}:{salt}" if salt else f"{seed}:"
    digest = F.md5(F.concat(F.lit(prefix), k))
    return F.conv(F.substring(digest, 1, _BITS // 4), 16, 10).cast("double") / float(
        2**_BITS
    )
