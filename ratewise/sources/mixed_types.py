"""Tables of one meaning whose stores use different types.

Stores differ in how they hold days and instants.  Each column is converted by
the type it arrives in, so a reader needs no settings per store.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratewise.functions.coerce import coerce_date, coerce_timestamp


def converted(column: Column, found: T.DataType, wanted: T.DataType) -> Column:
    """A column in the wanted type; NULL stays NULL."""
    if isinstance(wanted, T.DateType):
        return coerce_date(column, found)
    if isinstance(wanted, T.TimestampType) and isinstance(found, T.StringType):
        return coerce_timestamp(column)
    return column.cast(wanted)


def conform_types(df: DataFrame, schema: T.StructType) -> DataFrame:
    """The columns of ``schema``, converted from whatever types ``df`` has."""
    return df.select(*[converted(F.col(f.name), df.schema[f.name].dataType, f.dataType).alias(f.name) for f in schema])


def union_stores(stores: Sequence[DataFrame], schema: T.StructType) -> DataFrame:
    """All rows of the stores in the types of ``schema``."""
    return reduce(DataFrame.unionByName, [conform_types(s, schema) for s in stores])
