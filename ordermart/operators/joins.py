"""Left equi-joins to a dimension that stay balanced when keys are missing or hot.

A shuffle join sends every row of one key to one task. Rows without a key match
nothing, yet would all meet in one task; they are dealt over ``NULL_SLICES`` slices
instead. Hot keys (one account may place a tenth of all orders) are left to adaptive
execution, which splits their partition by its measured size at run time. Planning a
join therefore reads no data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NULL_SLICES = 1024


def dimension_join(big: DataFrame, small: DataFrame, key: str, spread_by: str) -> DataFrame:
    """``big.join(small, key, "left")``, rows with a NULL key dealt out by ``spread_by``."""
    # Dimension rows all lie in slice 0, which no NULL key is dealt to.
    spread = F.when(F.col(key).isNull(), 1 + F.pmod(F.xxhash64(spread_by), F.lit(NULL_SLICES))).otherwise(F.lit(0))
    left = big.withColumns({"_key": F.coalesce(F.col(key), F.lit("")), "_slice": spread})
    right = small.where(F.col(key).isNotNull()).withColumnRenamed(key, "_key").withColumn("_slice", F.lit(0).cast("bigint"))
    return left.join(right, ["_key", "_slice"], "left").drop("_key", "_slice")
