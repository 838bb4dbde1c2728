"""Schemas and reader for the corpus tables."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a single file or a directory.

    A single-file `documents` table is repartitioned across all cores, because text processing costs
    far more than the shuffle.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    if name == "documents" and len(df.inputFiles()) == 1:
        return df.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return df
