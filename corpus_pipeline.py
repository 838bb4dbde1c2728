"""Five-stage pipeline from raw documents to training batches, materializing each stage's output.

Every stage processes texts of any length without truncation and returns no rows for empty input.
All stages except the last preserve their input columns, including any extra ones.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forewatch.llm.jaccard import drop_near_duplicates
from forewatch.llm.jobs import SOURCE_WEIGHTS
from forewatch.llm.language import fit_languages, identify_language
from forewatch.llm.mixing import mix_sources, repeat_documents
from forewatch.llm.packing import pack_texts
from forewatch.llm.secret_scan import fit_secret_forest, scan_secrets, starter_findings
from forewatch.llm.support.batches import restores_batch_size
from forewatch.llm.tables import read_corpus_table
from forewatch.sources.scratch import keeps_only_result, materialize

MIN_LANGUAGE_SCORE = 0.65


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents with no dominant language, such as null texts or texts without letters.

    The language model is fitted on rows with a non-null `lang`, and each row is scored on its text
    only. If there is no training data, every text that contains a letter is kept.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return docs.filter(identify_language("text", model).score >= MIN_LANGUAGE_SCORE)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% Jaccard similarity of their five-word shingles.

    Each group keeps the document with the smallest id, nulls last. Duplicate rows are kept once,
    and texts without words are never grouped.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in each text and recompute `n_chars` for the texts that changed.

    All rows are preserved, including duplicates. Null and empty texts are unchanged.
    """
    forest = fit_secret_forest(starter_findings(spark))
    rows = docs.select(F.struct("*").alias("row"), "text", "source")
    scanned = scan_secrets(rows, forest, path_column="source")
    redacted = scanned.select("row", "secrets.redacted")
    text = F.col("redacted")
    original_row = F.col("row")
    n_chars = F.when(text != original_row.text, F.length(text)).otherwise(
        original_row.n_chars
    )
    updated_row = original_row.withField("text", text).withField("n_chars", n_chars)
    return redacted.select(updated_row.alias("row")).select("row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents (at most 3x) to match the target source weights.

    Sampling is keyed on a hash of id, text and source, so null or duplicate ids do not skew the
    mix. A null source is treated as its own source, and texts without words are dropped.
    """
    digest = F.xxhash64("doc_id", "text", "source").alias("digest")
    rows = docs.select(F.struct("*").alias("row"), digest, "text", "source")
    mix = mix_sources(rows, SOURCE_WEIGHTS, id_column="digest")
    return repeat_documents(rows.select("row", "digest"), mix, "digest").select("row.*")


def pack_into_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the batch position and `tokens` of every sequence of every document copy.

    The tokens encode the cleaned text, so training needs no other table. A null or empty text
    becomes a single end-of-text token, and a long text is split into several sequences.
    """
    return pack_texts(docs)


STAGES = [
    ("language_id", keep_identified),
    ("jaccard_join", keep_one_of_each_group),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_to_weights),
    ("packing", pack_into_batches),
]


@restores_batch_size
@keeps_only_result
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the `documents` table, materializing the output between stages."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
