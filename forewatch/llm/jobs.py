"""Jobs that run each corpus operator on the standard tables with its production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forewatch.llm.class_lm import fit_class_model, score_texts
from forewatch.llm.clustering import cluster_vectors
from forewatch.llm.jaccard import jaccard_components
from forewatch.llm.language import fit_languages, identify_language
from forewatch.llm.licenses import PHRASES, build_license_index, scan_licenses
from forewatch.llm.lines import drop_common_lines
from forewatch.llm.mixing import cyclic_weights, mix_sources
from forewatch.llm.packing import count_tokens, pack_batches
from forewatch.llm.quality import fit_quality_rules, judge_quality
from forewatch.llm.search import top_inner_products
from forewatch.llm.secret_scan import fit_secret_forest, scan_secrets, starter_findings
from forewatch.llm.support.batches import restores_batch_size
from forewatch.llm.tables import read_corpus_table
from forewatch.llm.toxicity import detect_toxicity, fit_toxicity
from forewatch.sources.scratch import keeps_only_result

SOURCE_WEIGHTS = cyclic_weights(1, 2, 3)


@restores_batch_size
@keeps_only_result
def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language spans, training on 75% of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_in_fold(2, of=4)
    prediction = identify_language("text", fit_languages(docs.filter(~held_out)))
    return docs.select("doc_id", held_out, prediction.alias("found")).select(
        "doc_id",
        "held_out",
        F.col("found.lang").alias("lang_pred"),
        "found.score",
        "found.spans",
    )


@restores_batch_size
@keeps_only_result
def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity and toxic spans, training on 80% of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_in_fold(0, of=5)
    model = fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = docs.select(
        "doc_id", held_out, detect_toxicity("text", model).alias("found")
    )
    predicted = (F.col("found.score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", "held_out", "found.score", predicted, "found.spans")


@restores_batch_size
def training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every sequence of every document to a training batch and slot."""
    return pack_batches(
        read_corpus_table(spark, data_dir, "documents"), count_tokens("text")
    )


@restores_batch_size
@keeps_only_result
def document_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a class-based language model trained on 80% of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_in_fold(1, of=5)
    model = fit_class_model(docs.filter(~held_out))
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


@restores_batch_size
def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and one link (3-word shingle Jaccard >= 0.9)."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return jaccard_components(docs, shingle_words=3, threshold=0.9)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect and redact credentials in each document, using its `source` as the file path."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scanned = scan_secrets(
        docs, fit_secret_forest(starter_findings(spark)), path_column="source"
    )
    flattened = scanned.select("doc_id", "secrets.*")
    n_secrets = F.size("findings").alias("n_secrets")
    return flattened.select("doc_id", "n_candidates", n_secrets, "findings", "redacted")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document against the fixed thresholds and the rules learned from the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    rules = fit_quality_rules(docs, read_corpus_table(spark, data_dir, "labels"))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return judge_quality(docs, rules).select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels, with a baseline from the three exact phrases only."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scanned = scan_licenses(docs, build_license_index(docs))

    def format_labels(findings_column: str) -> Column:
        return F.array_join(
            F.sort_array(F.array_distinct(F.col(findings_column).label)), ","
        )

    def is_baseline(finding: Column) -> Column:
        return finding.label.isin([phrase.label for phrase in PHRASES])

    return scanned.withColumn("base", F.filter("findings", is_baseline)).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("findings").alias("labels"),
        F.coalesce(F.array_max("findings.score"), F.lit(0.0)).alias("score"),
        "findings",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document for a corpus-sized mix with source weights 1, 2, 3."""
    mix = mix_sources(read_corpus_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    by_source = mix.select("doc_id", "size", F.inline("uses"))
    n_sampled = (F.col("size") * F.col("copies")).alias("taken")
    return by_source.select(
        "doc_id", "size", "source_size", "target", n_sampled, "source", "copies"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 inner-product matches of every 50th embedding, quantised to 1/256 steps."""
    vectors = _read_quantised_embeddings(spark, data_dir)
    return top_inner_products(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


@keeps_only_result
def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each embedding to one of 40 clusters, with distance, inertias and centroid digest."""
    vectors = _read_quantised_embeddings(spark, data_dir)
    clustering = cluster_vectors(
        vectors, dimensions=64, n_clusters=40, rounds=5, seed=2
    )
    members = clustering.members
    centroid_csv = F.concat_ws(",", F.col("centroid").cast("array<string>"))
    clusters = clustering.clusters().select(
        "cluster",
        "cluster_inertia",
        members.agg(F.try_sum("distance")).scalar().alias("inertia"),
        F.sha2(centroid_csv, 256).alias("centroid_sha256"),
    )
    enriched = members.join(F.broadcast(clusters), "cluster")
    return enriched.select(*members.columns, *clusters.columns[1:])


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop common lines; return each document's total and dropped line counts and text digest."""
    cleaned = drop_common_lines(read_corpus_table(spark, data_dir, "documents"))
    digest = F.sha2("deduplicated.text", 256).alias("kept_sha256")
    return cleaned.select(
        "doc_id", "deduplicated.n_lines", "deduplicated.n_dropped", digest
    )


def _read_quantised_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    def quantise(component: Column) -> Column:
        value = component.cast("double")
        return F.when(F.abs(value) < float("inf"), F.floor(256 * value))

    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return embeddings.select(
        "vec_id", F.transform("embedding", quantise).alias("embedding")
    )


def _is_in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of == fold).alias("held_out")
