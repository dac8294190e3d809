"""CSV I/O for the two feeds and the staging area between the transform and load jobs.

Quotes, backslashes, line breaks and leading or trailing whitespace in fields are preserved.
Quoted line breaks make a file unsplittable. If a feed has none, set ``one_line_records`` to
split each file across multiple tasks. An unclosed quote raises an error.
"""

import logging
import re
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.functions.cells import parse_id, fill_missing
from tocsin.functions.literals import create_empty_df
from tocsin.operators.numbering import add_row_number_in_scan_order
from tocsin.schemas import INCIDENTS_RAW, SECONDARY_RAW, STRING, Table
from tocsin.sources import files
from tocsin.sources.csv_quotes import require_closed_quotes
from tocsin.sources.sinks import save_table, write_and_count
from tocsin.sources.tables import file_stream_reader, read_table, table_path
from tocsin.workspace import run_concurrently, generate_unique_path

log = logging.getLogger(__name__)

FEED_ENCODING = "ISO-8859-1"

# Maps the secondary feed's column names to their CSV headers.
SECONDARY_HEADERS = {
    "event_date": "Date",
    "city": "City",
    "country": "Country",
    "perpetrator": "Perpetrator",
    "weapon": "Weapon",
    "injuries": "Injuries",
    "fatalities": "Fatalities",
    "description": "Description",
}
OPTIONAL_SECONDARY_COLUMNS = ("perpetrator", "weapon", "description")

# With enforceSchema disabled, a file with a mismatched header fails instead of being
# read by position.
_READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "enforceSchema": False,
}
_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(df: DataFrame, required_columns: Iterable[str]) -> None:
    """Raise ``MissingColumnsError`` listing any required columns missing from ``df``."""
    missing_columns = [name for name in required_columns if name not in df.columns]
    if missing_columns:
        raise MissingColumnsError(
            f"The input lacks the columns {', '.join(missing_columns)}."
        )


def write_csv(df: DataFrame, path: str, encoding: str = "UTF-8") -> int:
    """Write CSV files with headers, overwriting existing output, and return the record count."""
    return write_and_count(
        df,
        lambda counted_df: counted_df.write.options(**_WRITE_OPTIONS).csv(
            path, mode="overwrite", encoding=encoding
        ),
    )


def publish_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV and read it back with the same schema. Empty strings become null."""
    write_csv(df, path)
    reader = df.sparkSession.read.options(**_READ_OPTIONS)
    return reader.csv(path, df.schema, mode="FAILFAST", lineSep="\n")


def _detect_line_separator(spark: SparkSession, file: str) -> str:
    first_match = re.search(rb"\r\n|\r|\n", files.read_head(spark, file))
    return first_match[0].decode() if first_match else "\n"


def _read_cells(
    spark: SparkSession,
    source: str | list[str],
    one_line_records: bool,
    schema: str | None = None,
) -> DataFrame:
    """Read raw CSV rows from a path or file list, adding the source file and split offset."""
    data_files = (
        source if isinstance(source, list) else files.list_data_files(spark, source)
    )
    if not data_files:
        raise FileNotFoundError(f"There is no CSV file at {source}.")
    # Without an explicit lineSep, Spark normalizes line endings inside fields.
    files_by_line_sep = defaultdict(list)
    with ThreadPoolExecutor() as pool:
        for file, line_sep in zip(
            data_files, pool.map(partial(_detect_line_separator, spark), data_files)
        ):
            files_by_line_sep[line_sep].append(files.literal(file))

    def read_file_group(line_sep: str) -> DataFrame:
        line_options = (
            {"multiLine": False} if one_line_records else {"lineSep": line_sep}
        )
        reader = spark.read.options(**_READ_OPTIONS | line_options)
        raw_df = reader.csv(files_by_line_sep[line_sep], schema, encoding=FEED_ENCODING)
        return raw_df.selectExpr(
            "*", "_metadata.file_path AS _file", "_metadata.file_block_start AS _split"
        )

    paths = list(map(files.literal, data_files))
    validate_quotes = partial(require_closed_quotes, spark, paths, one_line_records)
    _, *raw_dfs = run_concurrently(
        spark,
        validate_quotes,
        *(partial(read_file_group, line_sep) for line_sep in files_by_line_sep),
    )
    return reduce(DataFrame.unionByName, raw_dfs)


def read_incident_csv(
    spark: SparkSession, path: str, one_line_records: bool = False
) -> DataFrame:
    """Read the main feed's required columns by header name. Missing values become null."""
    raw_df = _read_cells(spark, path, one_line_records)
    return _nullify_missing_markers(
        _cells_to_records(raw_df, INCIDENTS_RAW, {}, optional=())
    )


def extract_incidents(
    spark: SparkSession,
    csv_path: str,
    data_dir: str | None = None,
    one_line_records: bool = False,
) -> DataFrame:
    """Ingest the main incident CSV into the raw table in ``data_dir`` and log its record count."""
    data_dir = data_dir or generate_unique_path(spark, "extract")
    incidents_df = read_incident_csv(spark, csv_path, one_line_records)
    num_records = save_table(incidents_df, table_path(data_dir, INCIDENTS_RAW))
    log.info("Extracted %d records from %s", num_records, csv_path)
    return read_table(spark, data_dir, INCIDENTS_RAW)


def read_secondary_csv(
    spark: SparkSession, path: str | list[str], one_line_records: bool = False
) -> DataFrame:
    """Read the secondary feed by header name, keeping null markers to report rejects as received."""
    return _secondary_records(_read_cells(spark, path, one_line_records))


def stream_landed_files(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the ``path`` of each file that arrives under ``folder``, oldest first."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    files_df = file_stream_reader(spark, files_per_batch).load(
        str(folder), "binaryFile", schema
    )
    return files_df.select("path")


def read_secondary_batch(batch_df: DataFrame, headers: Iterable[str]) -> DataFrame:
    """Read the secondary feed files in a ``stream_landed_files`` micro-batch using ``headers``."""
    spark = batch_df.sparkSession
    paths = [row.path for row in batch_df.collect()]
    if not paths:
        return create_empty_df(spark, SECONDARY_RAW.schema)
    schema = ", ".join(f"`{header}` string" for header in headers)
    return _secondary_records(_read_cells(spark, paths, False, schema))


def _secondary_records(raw_df: DataFrame) -> DataFrame:
    """Map raw CSV columns to the secondary feed schema. Missing optional columns become null."""
    return _cells_to_records(
        raw_df, SECONDARY_RAW, SECONDARY_HEADERS, OPTIONAL_SECONDARY_COLUMNS
    )


def read_staged(spark: SparkSession, staging_dir: str, table: Table) -> DataFrame:
    """Read a staged table with its schema. Missing strings become null; malformed numbers fail."""
    path = files.join(staging_dir, table.name)
    staged_df = spark.read.options(**_READ_OPTIONS).csv(
        path, schema=table.schema, mode="FAILFAST"
    )
    return _nullify_missing_markers(staged_df)


def _nullify_missing_markers(df: DataFrame) -> DataFrame:
    string_columns = [field.name for field in df.schema if field.dataType == STRING]
    return df.withColumns({name: fill_missing(name) for name in string_columns})


def _cells_to_records(
    raw_df: DataFrame,
    table: Table,
    headers: Mapping[str, str],
    optional: Collection[str],
) -> DataFrame:
    require_columns(
        raw_df,
        [headers.get(name, name) for name in table.values if name not in optional],
    )
    selected_columns = []
    for field in table.schema:
        header = headers.get(field.name, field.name)
        if header in raw_df.columns:
            value = F.col(header) if field.dataType == STRING else parse_id(header)
            selected_columns.append(value.alias(field.name))
    if "src_order" in raw_df.columns:
        return raw_df.select(selected_columns).to(table.schema)
    projected_df = raw_df.select(*selected_columns, "_file", "_split")
    return add_row_number_in_scan_order(
        projected_df, ["_file", "_split"], "src_order"
    ).to(table.schema)
