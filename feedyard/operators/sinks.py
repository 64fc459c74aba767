"""Sinks: catalog tables and appends to them by column name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def create_table(spark: SparkSession, name: str, ddl: str, location: str, fmt: str = "parquet", partitioned_by: list[str] | None = None, options: dict | None = None) -> str:
    """Create an empty catalog table with the given schema at ``location``; returns its name."""
    part = f" PARTITIONED BY ({', '.join(partitioned_by)})" if partitioned_by else ""
    more = f" OPTIONS ({', '.join(f'{k} {v!r}' for k, v in options.items())})" if options else ""
    spark.sql(f"CREATE TABLE {name} ({ddl}) USING {fmt}{more}{part} LOCATION '{location}'")
    return name


def append_by_name(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Append rows to an existing table, binding columns by name.

    Omitted columns take NULL; an unknown column or a missing table raises
    before anything is written. Duplicate rows are kept.
    """
    target_cols = set(spark.table(table).columns)
    unknown = [c for c in df.columns if c not in target_cols]
    if unknown:
        raise ValueError(f"columns not in {table}: {unknown}")
    spark.sql(f"INSERT INTO {table} BY NAME SELECT * FROM {{df}}", df=df)
