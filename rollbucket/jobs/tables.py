"""Reading the input tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """The table ``name`` of the folder ``tables``."""
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def table_stream(spark: SparkSession, tables: str, name: str, schema) -> DataFrame:
    """The table ``name`` as a stream, whether it is one file or a folder of part files."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(tables, name))
    reader = spark.readStream.schema(schema)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.getFileStatus(path).isDirectory():
        return reader.parquet(path.toString())
    return reader.option("pathGlobFilter", path.getName()).parquet(tables)


def table_path(tables: str, name: str) -> str:
    return f"{tables.rstrip('/')}/{name}.parquet"
