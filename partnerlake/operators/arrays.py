"""Flattening arrays of objects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flatten_array(df: DataFrame, array_col: str, carry: list[str],
                  element: str = "element", position: str = "position") -> DataFrame:
    """One row per array element, carrying the parent's columns and the element position.

    NULL or empty arrays give no row (the inner form of a lateral flatten). Each array is
    flattened on its own; flattening two arrays of one row together would multiply them.
    """
    return df.select(*carry, F.posexplode(F.col(array_col)).alias(position, element))
