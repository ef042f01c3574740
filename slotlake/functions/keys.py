"""Deterministic surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from slotlake.config import NULL_TOKEN


def surrogate_key(*cols: Column | str, null_token: str = NULL_TOKEN) -> Column:
    """Lower-case hex MD5 of the values as text joined by '-'.

    Dates render as yyyy-MM-dd and integers as decimal text; NULL becomes
    ``null_token`` so that keys with NULLs in different places differ.
    """
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(null_token))
             for c in cols]
    return F.md5(F.concat_ws("-", *parts))
