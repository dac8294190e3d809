"""Read landed news API responses and parse their articles."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.schemas import NEWS_PAGES
from tocsin.sources.tables import file_stream_reader, stream_parquet

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
_TEXT_FIELDS = ("title", "body")


def parse_pages(pages: DataFrame, with_text: bool = False) -> DataFrame:
    """Add an ``articles`` array column, which is null if the page cannot be parsed.

    Titles and bodies make up most of the payload, so they are parsed only if ``with_text`` is set.
    """
    text_fields_ddl = "".join(f"{name}: string, " for name in _TEXT_FIELDS if with_text)
    article_ddl = f"struct<uri: string, date: string, {text_fields_ddl}source: struct<title: string>>"
    # The permissive parser tolerates both malformed JSON and entries of the wrong type. On either
    # error, validate only the page's syntax and then parse each entry separately.
    entries = _parse_payload(_page_field_ddl("string"))["page"]["articles"]["results"]
    articles = F.when(
        F.expr("_parsed.whole AND _parsed.error IS NULL"),
        F.col("_parsed.page.articles.results"),
    ).when(
        _parse_payload()["whole"],
        F.transform(entries, lambda entry: F.from_json(entry, article_ddl)),
    )
    parsed_df = pages.withColumn(
        "_parsed", _parse_payload(_page_field_ddl(article_ddl), "error string")
    )
    return parsed_df.withColumn("articles", articles).drop("_parsed")


def _page_field_ddl(entry_type: str) -> str:
    return f"page struct<articles: struct<results: array<{entry_type}>>>"


def _parse_payload(*fields: str) -> Column:
    """Parse the payload as the ``page`` field of a JSON envelope.

    The JSON parser stops after the first value. The envelope exposes trailing content, which
    prevents the parser from reaching the final sentinel field, ``whole``.
    """
    envelope = F.concat(F.lit('{"page":'), "payload", F.lit(',"whole":true}'))
    return F.from_json(envelope, ", ".join([*fields, "whole boolean"]), _JSON_OPTIONS)


def explode_articles(
    pages: DataFrame, with_text: bool = False, keep_empty_pages: bool = False
) -> DataFrame:
    """Return one unvalidated row per article, with page columns and a zero-based ``article_pos``.

    With ``keep_empty_pages``, a page without articles produces one row with a null position.
    """
    # An outer explode keeps the optimizer from parsing each page again to test for emptiness.
    exploded_df = parse_pages(pages, with_text).select(
        *(name for name in pages.columns if name != "payload"),
        F.posexplode_outer("articles").alias("article_pos", "_article"),
    )
    if not keep_empty_pages:
        exploded_df = exploded_df.where("article_pos IS NOT NULL")
    return exploded_df.selectExpr(
        "* EXCEPT (_article)",
        "_article.uri",
        "_article.date AS article_date",
        *(f"_article.{name}" for name in _TEXT_FIELDS if with_text),
        "_article.source.title AS outlet",
    )


def unreadable_pages(pages: DataFrame) -> DataFrame:
    """Return the pages that are not valid JSON or have no articles array."""
    return parse_pages(pages).where("articles IS NULL").select(pages.columns)


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read raw API responses, one per file, as pages. See ``stream_pages`` for file naming."""
    raw_df = spark.read.text(str(folder), wholetext=True, recursiveFileLookup=True)
    return _files_to_pages(raw_df).drop("file")


def stream_pages(
    spark: SparkSession, path: str, page_format: str = "parquet"
) -> DataFrame:
    """Stream the pages that land at ``path``, including each page's source ``file``.

    With the "parquet" format, files contain rows of the page table. With "json", each file is one
    raw response, and the last number in its name, as in ``page-000017.json``, is its ``fetch_id``.
    """
    if page_format == "parquet":
        return stream_parquet(spark, path, NEWS_PAGES)
    if page_format != "json":
        raise ValueError(f"Pages land as 'parquet' or 'json', not as {page_format!r}.")
    return _files_to_pages(
        file_stream_reader(spark, None).text(str(path), wholetext=True)
    )


def _files_to_pages(raw_df: DataFrame) -> DataFrame:
    fetch_id = F.regexp_extract(
        "_metadata.file_name", r"([0-9]+)[^0-9]*\z", 1
    ).try_cast("bigint")
    error_message = F.concat(
        F.lit("No fetch number in the name of "), "_metadata.file_path"
    )
    return raw_df.select(
        F.coalesce(fetch_id, F.raise_error(error_message)).alias("fetch_id"),
        F.get_json_object("value", "$.articles.page").try_cast("int").alias("page_no"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.col("value").alias("payload"),
        F.col("_metadata.file_path").alias("file"),
    )
