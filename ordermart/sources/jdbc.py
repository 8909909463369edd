"""Raw orders to and from an external SQL database over JDBC.

Reads are split into parallel slices on a numeric bound column so no single
connection carries the table; writes use batched inserts from every task.
The JDBC driver of the target database must be on the Spark classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart import schemas

# Column types for the database table, so strings keep their spaces and
# money stays exact.
ORDERS_DDL_TYPES = ("order_id VARCHAR(50), customer_id VARCHAR(50), order_date TIMESTAMP, "
                    "status VARCHAR(30), amount DECIMAL(10,2), product_id VARCHAR(50), "
                    "quantity INTEGER, country VARCHAR(50), loaded_at TIMESTAMP")


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
               mode: str = "overwrite", batch_size: int = 10_000) -> None:
    """Load ``df`` into ``table``; every task inserts its own rows in batches."""
    (df.write.format("jdbc").mode(mode)
     .option("url", url).option("dbtable", table)
     .option("batchsize", batch_size)
     .option("createTableColumnTypes", ORDERS_DDL_TYPES)
     .options(**(properties or {})).save())


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str,
              lower: int, upper: int, slices: int, properties: dict | None = None) -> DataFrame:
    """Read ``table`` in ``slices`` parallel range queries on ``partition_column``."""
    return (spark.read.format("jdbc")
            .option("url", url).option("dbtable", table)
            .option("partitionColumn", partition_column)
            .option("lowerBound", lower).option("upperBound", upper)
            .option("numPartitions", slices)
            .option("customSchema", ", ".join(f"{f.name} {f.dataType.simpleString()}"
                                              for f in schemas.RAW_ORDERS.fields
                                              if f.name != partition_column))
            .options(**(properties or {})).load())


def orders_with_slice_key(orders: DataFrame) -> DataFrame:
    """Raw orders plus a dense numeric key the database can slice reads on."""
    return orders.withColumn("load_seq", F.monotonically_increasing_id())
