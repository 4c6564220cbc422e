"""Read a folder of ``NAME.parquet`` tables, each a file or a directory, using their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from maisonry.schemas import Table


def table_path(folder: str, table: Table) -> str:
    """Return the path of a table within a folder."""
    return f"{str(folder).rstrip('/')}/{table.name}.parquet"


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read one table. If the folder is a store's root, the table is read as of its latest commit."""
    return (
        spark.read.schema(table.ddl)
        .parquet(table_path(folder, table))
        .selectExpr(*table.columns)
    )


def read_tables(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    """Read several tables, in the order given."""
    return [read_table(spark, folder, table) for table in tables]


def stream_table(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int = 1000
) -> DataFrame:
    """Stream a table's files as they land. A backlog is read in micro-batches, so an interruption loses little work."""
    reader = spark.readStream.schema(table.ddl).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file stream source accepts a single file only if its path is a glob pattern, hence the braces.
    return reader.parquet(f"{str(folder).rstrip('/')}/{{{table.name}.parquet}}")
