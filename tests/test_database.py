"""Tests for the JDBC import and export jobs, with Spark's JDBC reader and writer mocked."""

from pyspark.sql import DataFrameReader, DataFrameWriter

from tests.comparison import assert_same_rows
from tests.small_case import ROWS_PER_TABLE
from tocsin.schemas import STAR_TABLES
from tocsin.sources.database import export_database, import_database
from tocsin.sources.warehouse import open_star

# This URL and the username below are dummy test values.
URL = "jdbc:example:incidents"


def test_import_partitions_by_key_range_and_widens_schemas(
    spark, small_warehouse, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.tocsin.jdbc.user", "someone")
    source = open_star(session, small_warehouse)
    for table, df in source.tables().items():
        narrow_df = df.drop("description").withColumn(
            table.key, df[table.key].cast("int")
        )
        narrow_df.createTempView(table.name)
    partitioning_by_table = {}

    def mock_read_jdbc(reader, url, table, *partitioning, properties):
        assert (url, properties) == (URL, {"user": "someone"})
        partitioning_by_table[table] = partitioning
        return session.sql(f"SELECT * FROM {table}")

    monkeypatch.setattr(DataFrameReader, "jdbc", mock_read_jdbc)
    assert import_database(session, URL, str(tmp_path), connections=3) == ROWS_PER_TABLE
    assert partitioning_by_table["fact_events"] == ("event_id", 1, 7, 3)
    for table, df in open_star(session, str(tmp_path)).tables().items():
        assert_same_rows(df, source[table])


def test_export_appends_dimensions_before_facts(spark, small_warehouse, monkeypatch):
    write_calls = []

    def mock_write_jdbc(writer, url, table, mode, properties):
        write_calls.append((table, mode))

    monkeypatch.setattr(DataFrameWriter, "jdbc", mock_write_jdbc)
    export_database(spark, small_warehouse, URL)
    assert write_calls == [(table.name, "append") for table in STAR_TABLES]
    assert write_calls[-1][0] == "fact_events"
