"""Display formats."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def _two_decimals(values: pd.Series) -> pd.Series:
    def fmt(v):
        if v is None or pd.isna(v):
            return None
        # Decimal(float) is the exact binary value, so halves round as written.
        return str(Decimal(v).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
    return values.map(fmt)


def two_decimals(value: Column) -> Column:
    """A double written with two decimals, its exact binary value rounded half up.

    Negative values and negative zero keep their minus sign (``-0.00``).  Java
    and C formatters round the shortest decimal form instead, which differs on
    values such as 1.005, so this small helper runs vectorised in Python.
    """
    return _two_decimals(value)
