"""Import a warehouse from, or export it to, a relational database over JDBC.

The database's JDBC driver must be on Spark's classpath. Credentials are read from the session
config keys ``spark.tocsin.jdbc.user`` and ``spark.tocsin.jdbc.password`` to keep them out of
URLs and command lines.
"""

from pyspark.sql import DataFrame, SparkSession

from tocsin.schemas import STAR_TABLES, Table
from tocsin.sources.warehouse import Warehouse, open_star


def _get_credentials(spark: SparkSession) -> dict[str, str]:
    credentials = {
        name: spark.conf.get(f"spark.tocsin.jdbc.{name}", None)
        for name in ("user", "password")
    }
    return {name: value for name, value in credentials.items() if value is not None}


def read_database_table(
    spark: SparkSession, url: str, table: Table, connections: int
) -> DataFrame:
    """Read a table in parallel by key range. Ids are upcast and missing columns become null."""
    credentials = _get_credentials(spark)
    bounds_query = f"(SELECT min({table.key}) AS low, max({table.key}) AS high FROM {table.name}) bounds"
    lower_bound, upper_bound = spark.read.jdbc(
        url, bounds_query, properties=credentials
    ).first()
    df = spark.read.jdbc(
        url,
        table.name,
        table.key,
        lower_bound or 0,
        upper_bound or 0,
        connections,
        properties=credentials,
    )
    return df.to(table.schema)


def import_database(
    spark: SparkSession, url: str, warehouse_dir: str, connections: int = 8
) -> dict[str, int]:
    """Create a warehouse from a database's six star schema tables. ``connections`` is per table."""
    warehouse = Warehouse(spark, warehouse_dir)
    if warehouse.deliveries.count:
        raise ValueError(
            f"{warehouse_dir} already holds a warehouse; name a new folder."
        )
    tables = {
        table: read_database_table(spark, url, table, connections)
        for table in STAR_TABLES
    }
    return warehouse.append("database", tables)


def export_database(
    spark: SparkSession, data_dir: str, url: str, connections: int = 8
) -> None:
    """Append the six star schema tables to a database, dimensions first.

    Each partition commits independently, so a task retry may write duplicate rows. Export into
    empty tables and check their row counts against ``table_row_counts`` before using them.
    """
    for table, df in open_star(spark, data_dir).tables().items():
        writer = df.write.option("numPartitions", connections)
        writer.jdbc(url, table.name, mode="append", properties=_get_credentials(spark))
