"""Surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(*cols: Column) -> Column:
    """Lower-case hex MD5 of the UTF-8 text of the key.

    One column hashes its own text; several are joined with '-' and a NULL part reads
    as an empty-key sentinel, so the key is never NULL for a partly known tuple.
    """
    if len(cols) == 1:
        return F.md5(cols[0].cast("string"))
    parts = [F.coalesce(c.cast("string"), F.lit("_null_key_")) for c in cols]
    return F.md5(F.concat_ws("-", *parts))
