"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last preserve their input columns, including extra ones. Any value may be null, and empty
input produces empty output. Texts are never truncated. Duplicate rows are processed identically,
except that near-deduplication keeps only one; see each operator's docstring for tie-breaking.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.llm.circulant_minhash import SimilarityConfig
from tocsin.llm.language import keep_known_languages, fit_language_filters
from tocsin.llm.line_dedup import LineIndex
from tocsin.llm.mixing import mix, compute_source_rates
from tocsin.llm.near_dedup import drop_near_duplicates
from tocsin.llm.queries import (
    NUM_LINE_BATCHES,
    DEFAULT_MIX_CONFIG,
    load_sentencepiece_model,
    read_corpus_table,
)
from tocsin.llm.rows import pack_rows, unpack_rows
from tocsin.llm.tokenization import encode
from tocsin.sources import files
from tocsin.workspace import generate_unique_path, intermediate_scope


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in ``lang``."""
    return keep_known_languages(docs, fit_language_filters(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines across documents and update ``n_chars``. Rows left empty are kept."""
    # Pack rows into a struct so the operator's counts don't overwrite same-named input columns.
    packed_df = pack_rows(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    packed_df = packed_df.withColumn("row", F.col("row").withField("text", F.lit("")))
    deduped_df = LineIndex(spark, generate_unique_path(spark, "lines")).deduplicate(
        packed_df, NUM_LINE_BATCHES
    )
    n_chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    return unpack_rows(deduped_df.withColumn("n_chars", n_chars), "text", "n_chars")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group. A text with no words forms its own group."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the word count."""
    return mix(docs, compute_source_rates(docs, **DEFAULT_MIX_CONFIG))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with token ``ids``, adding ``n_tokens`` and a ``round_trips`` flag."""
    encoded_df = encode(docs, load_sentencepiece_model(), verify=True)
    return encoded_df.withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each as Parquet.

    Stage outputs go to new subdirectories of ``output_dir``, or to the shared directory by default.
    """
    output_root = output_dir or generate_unique_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with intermediate_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(files.join(output_root, name))
        docs = spark.read.parquet(files.join(output_root, name))
    return docs
