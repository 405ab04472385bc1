"""Explode JSON arrays into rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import posexplode, posexplode_outer

from loadloom.functions.variants import as_array


def flatten(
    df: DataFrame, array: Column, name: str, keep_empty: bool = False
) -> DataFrame:
    """Explode a variant array into element column ``name`` and position column ``<name>_index``.

    Positions are zero-based and JSON nulls count as elements. A row whose value is empty, missing
    or not an array is dropped; with ``keep_empty`` it is kept once, with nulls in both new columns.
    """
    explode = posexplode_outer if keep_empty else posexplode
    return df.select("*", explode(as_array(array)).alias(f"{name}_index", name))
