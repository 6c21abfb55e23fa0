"""Ad hoc SQL across the stage store and the warehouse.

The two stores are registered as views of one session and queried with a
single ``spark.sql`` statement, so Catalyst plans the join across them and
pushes column selections into both scans.  With JDBC-backed stores the
same statement runs over a ``JDBCTableCatalog`` per store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ratewise.schemas import MART, STAGE, nullable
from ratewise.sources.tables import partitioned_schema

# Each stage rate next to the mart's rounded rate and change for the same day.
STAGE_MART_SQL = """
SELECT s.rate_date,
       s.char_code,
       s.value            AS stage_value,
       m.rate_value       AS mart_rate_value,
       m.rate_change_pct  AS rate_change_pct
FROM {stage} AS s
JOIN {mart} AS m
  ON m.full_date = s.rate_date AND m.char_code = s.char_code
"""


def register_store_table(spark: SparkSession, path: str, schema, partitioned: bool = False) -> str:
    """Register a stored table as a uniquely named temporary view."""
    if partitioned:
        schema = partitioned_schema(schema)
    view = f"store_{uuid.uuid4().hex[:10]}"
    spark.read.schema(schema).parquet(path).createOrReplaceTempView(view)
    return view


def stage_mart_comparison(spark: SparkSession, stage_path: str, mart_path: str) -> DataFrame:
    stage_view = register_store_table(spark, stage_path, nullable(STAGE), partitioned=True)
    mart_view = register_store_table(spark, mart_path, nullable(MART), partitioned=True)
    return spark.sql(STAGE_MART_SQL.format(stage=stage_view, mart=mart_view))
