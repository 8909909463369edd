"""The rules of the models and checks as SQL functions, for queries written by hand.

Their bodies are SQL too, so the optimiser sees through a call as if the rule were spelled out.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

#: Parameters, result type and body of each function.
FUNCTIONS = {
    "row_count_status": ("row_count BIGINT, threshold DECIMAL(38,6)", "STRING", "IF(row_count > threshold, 'pass', 'fail')"),
    "out_of_range": ("value DECIMAL(38,6), low DECIMAL(38,6), high DECIMAL(38,6)", "BOOLEAN", "COALESCE(value < low OR value > high, FALSE)"),
    "order_revenue": ("status STRING, amount DECIMAL(10,2)", "DECIMAL(10,2)", "IF(status = 'completed', amount, 0.00)"),
    "customer_segment": ("lifetime_value DECIMAL(20,2)", "STRING", "CASE WHEN lifetime_value >= 1000 THEN 'high' WHEN lifetime_value >= 300 THEN 'medium' ELSE 'low' END"),
}


def register_functions(spark: SparkSession) -> None:
    """Make the functions callable in the session's SQL: ``SELECT row_count_status(COUNT(*), 0) FROM fct_orders``."""
    for name, (parameters, result, body) in FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({parameters}) RETURNS {result} RETURN {body}")
