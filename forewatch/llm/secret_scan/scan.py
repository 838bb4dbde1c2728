"""Extract candidates, score them and redact secrets using only row-level expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forewatch.llm.secret_scan.candidates import CANDIDATE_PATTERN, VALUE_PREFIX_PATTERN
from forewatch.llm.secret_scan.features import (
    CHARACTERS_AFTER,
    CHARACTERS_BEFORE,
    candidate_features,
)
from forewatch.llm.secret_scan.forest import SecretForest
from forewatch.llm.support.expressions import matches, or_empty, exclusive_prefix_sums


def review_candidates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    path_column: str | None = None,
) -> DataFrame:
    """Return one row per candidate with the document id, `value`, `before`, `after` and `path`.

    Label some of the rows with `is_secret` to train a custom model. Null texts yield no candidates.
    """
    candidates_df = _with_candidates(docs, F.col(id_column), text_column, path_column)
    return candidates_df.select(
        F.col("kept").alias(id_column), F.inline("candidates"), "path"
    )


def scan_secrets(
    docs: DataFrame,
    forest: SecretForest,
    threshold: float = 0.5,
    replacement: str = "<SECRET>",
    text_column: str = "text",
    path_column: str | None = None,
    output_column: str = "secrets",
) -> DataFrame:
    """Add a struct column with `n_candidates`, `findings` and `redacted` text, without a shuffle.

    A finding is a candidate whose `score`, the fraction of trees that predict a secret, is at least
    `threshold`. Its `start` (inclusive) and `end` (exclusive) are code point offsets. Redaction
    substitutes `replacement` for each finding and leaves all other text unchanged. A null text has
    no candidates and stays null, and a null path is treated as empty. All rows and columns are
    preserved, except that an existing `output_column` is overwritten. Texts are never truncated.
    """
    candidates_df = _with_candidates(docs, F.struct("*"), text_column, path_column)

    def extract_features(candidate: Column) -> Column:
        inputs = candidate.value, candidate.before, candidate.after, F.col("path")
        return F.array(*candidate_features(*inputs).values())

    def segment_length(value: Column, i: Column) -> Column:
        return F.length(F.col("gaps")[i]) + F.length(value)

    scored_df = candidates_df.withColumn(
        "described", F.transform("candidates", extract_features)
    ).withColumns(
        {
            "scores": F.expr(f"transform(described, features -> {forest.score_sql()})"),
            "origins": exclusive_prefix_sums(F.transform("values", segment_length)),
        }
    )
    segments_df = scored_df.withColumn(
        "parts", F.arrays_zip("gaps", "values", "scores", "origins")
    )

    def to_finding(segment: Column) -> Column:
        start = segment.origins + F.length(segment.gaps)
        end = start + F.length(segment["values"])
        return F.struct(
            start.alias("start"), end.alias("end"), segment.scores.alias("score")
        )

    def redact_segment(segment: Column) -> Column:
        output_value = F.when(segment.scores >= threshold, replacement).otherwise(
            or_empty(segment["values"])
        )
        return F.concat(segment.gaps, output_value)

    secrets = F.filter("parts", lambda segment: segment.scores >= threshold)
    redacted_text = F.when(
        F.col("has_text"), F.concat_ws("", F.transform("parts", redact_segment))
    )
    result = F.struct(
        F.size("values").alias("n_candidates"),
        F.transform(secrets, to_finding).alias("findings"),
        redacted_text.alias("redacted"),
    )
    passthrough_columns = (
        F.col("kept")[name].alias(name)
        for name in docs.columns
        if name != output_column
    )
    return segments_df.select(*passthrough_columns, result.alias(output_column))


def _with_candidates(
    docs: DataFrame, passthrough: Column, text_column: str, path_column: str | None
) -> DataFrame:
    """Split each text into candidate `values` and surrounding `gaps`, and add `candidates` structs."""
    text = or_empty(text_column)
    matches_df = docs.select(
        passthrough.alias("kept"),
        text.alias("text"),
        F.col(text_column).isNotNull().alias("has_text"),
        (or_empty(path_column) if path_column else F.lit("")).alias("path"),
        matches(text, CANDIDATE_PATTERN).alias("matched"),
    )
    raw_gaps = F.when(
        F.size("matched") > 0, F.split("text", CANDIDATE_PATTERN)
    ).otherwise(F.array("text"))

    def append_value_prefix(gap: Column, match: Column) -> Column:
        return F.concat(
            gap, F.regexp_extract(or_empty(match), f"^{VALUE_PREFIX_PATTERN}", 0)
        )

    def build_candidate(value: Column, i: Column) -> Column:
        gaps = F.col("between")
        # Collapse whitespace so it cannot push the variable name out of the context window.
        prefix = F.right(append_value_prefix(F.lit(""), F.col("matched")[i]), F.lit(2))
        prefix = F.regexp_replace(prefix, r"[ \t]+", " ")
        preceding_text = F.concat(or_empty(F.get("values", i - 1)), gaps[i], prefix)
        before = F.right(preceding_text, F.lit(CHARACTERS_BEFORE)).alias("before")
        after = F.left(F.col("gaps")[i + 1], F.lit(CHARACTERS_AFTER)).alias("after")
        return F.struct(value.alias("value"), before, after)

    matches_df = matches_df.withColumn("between", raw_gaps).withColumns(
        {
            "values": F.transform(
                "matched", lambda m: F.regexp_replace(m, f"^{VALUE_PREFIX_PATTERN}", "")
            ),
            "gaps": F.zip_with("between", "matched", append_value_prefix),
        }
    )
    return matches_df.withColumn("candidates", F.transform("values", build_candidate))
