"""Reading warehouse tables.

Tables live as Parquet under a root folder, one ``<name>.parquet`` file or folder each.
Every scan declares its schema, so Catalyst prunes columns and pushes filters straight
into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from transitflow import schemas


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan table ``name`` under ``root`` with its declared schema."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


def jdbc_options(source: str, jdbc: dict) -> dict[str, str]:
    """Options of a JDBC read of table ``source``: ``jdbc`` as text, 1,000 rows a fetch unless it says otherwise.

    A split read needs all of ``partitionColumn``, ``lowerBound``, ``upperBound`` and ``numPartitions``.
    """
    split = {"partitionColumn", "lowerBound", "upperBound", "numPartitions"}
    if "partitionColumn" in jdbc and not split <= jdbc.keys():
        raise ValueError(f"a split read also needs {', '.join(sorted(split - jdbc.keys()))}")
    return {"fetchsize": "1000", **{k: str(v) for k, v in jdbc.items()}, "dbtable": source}


def scan_table(
    spark: SparkSession,
    source: str,
    query: str | None = None,
    args: dict | None = None,
    views: dict[str, DataFrame] | None = None,
    jdbc: dict | None = None,
) -> DataFrame:
    """Read a whole table, or the result of a parameterised SELECT.

    * ``source`` is a Parquet path when ``jdbc`` is None. With ``jdbc`` (``url`` plus
      options) it names a database table; reads are split by ``partitionColumn`` /
      ``lowerBound`` / ``upperBound`` / ``numPartitions`` when given and fetched
      ``fetchsize`` rows at a time.
    * With ``query`` the source is registered as view ``t`` (and ``views`` add more) and
      the query runs with bound named parameters (``:name``), never pasted values. Spark
      pushes its filters and columns down to the files or the database.
    """
    if jdbc is not None:
        df = spark.read.format("jdbc").options(**jdbc_options(source, jdbc)).load()
    else:
        df = spark.read.parquet(source)
    if query is None:
        return df
    df.createOrReplaceTempView("t")
    for name, view in (views or {}).items():
        view.createOrReplaceTempView(name)
    return spark.sql(query, args=args or {})
