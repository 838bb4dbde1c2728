"""A linear model stored as a table of terms, with scoring and alert explanations."""

from collections.abc import Sequence
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forewatch.functions.numeric import sigmoid
from forewatch.functions.sql_text import sql_double, sql_sum
from forewatch.ml.base import ParamsBackedModel, with_score
from forewatch.ml.scaling import SCALE_SCHEMA, FeatureScale
from forewatch.sources.literal import create_local_df

INTERCEPT = "intercept"
TERM_SCHEMA = f"{SCALE_SCHEMA}, weight double"


class Term(NamedTuple):
    """A feature's scaling parameters and standardised coefficient, or the intercept."""

    feature: str
    fill_value: float
    centre: float
    spread: float
    weight: float

    def contribution_sql(self) -> str:
        """Return the SQL expression for this term's contribution to the log odds."""
        if self.feature == INTERCEPT:
            return sql_double(self.weight)
        return (
            f"{sql_double(self.weight)} * {FeatureScale(*self[:-1]).standardised_sql()}"
        )


class LinearModel(ParamsBackedModel):
    """Scores raw features with a native column expression, avoiding a Python UDF."""

    @classmethod
    def from_table(cls, terms_df: DataFrame, features: Sequence[str]) -> Self:
        """Load only the intercept and the terms for `features`. Missing terms have zero weight."""
        names = [INTERCEPT, *features]
        rows = (
            terms_df.filter(F.col("feature").isin(names))
            .select(*Term._fields)
            .take(len(names) + 1)
        )
        if len({row.feature for row in rows}) < len(rows):
            raise ValueError("the model table lists a feature more than once")
        return cls(sorted(Term(*row) for row in rows))

    @property
    def terms(self) -> list[Term]:
        """All terms, including the intercept."""
        return [Term(*entry) for entry in self._entries()]

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the terms as a DataFrame with the schema that `from_table` expects."""
        return create_local_df(spark, self.terms, TERM_SCHEMA)

    def log_odds(self) -> Column:
        """Return the log odds as the sum of all term contributions."""
        return F.expr(sql_sum([term.contribution_sql() for term in self.terms]))

    def probability(self) -> Column:
        """Return the predicted probability of an incident."""
        return sigmoid(self.log_odds())

    def explain_alerts(
        self, windows_df: DataFrame, passthrough_cols: Sequence[str], count: int = 3
    ) -> DataFrame:
        """Return the top `count` features by contribution for windows with probability >= 0.5."""
        contributions = (
            F.struct(
                -F.expr(term.contribution_sql()),
                F.lit(term.feature),
                F.isnull(term.feature),
            )
            for term in self.terms
            if term.feature != INTERCEPT
        )
        schema = (
            "array<struct<opposite: double, feature: string, was_missing: boolean>>"
        )
        top_features = F.slice(
            F.sort_array(F.array(*contributions).cast(schema)), 1, count
        )
        alerts_df = windows_df.filter(self.log_odds() >= 0)
        return alerts_df.select(
            *passthrough_cols, F.posexplode(top_features).alias("_index", "_reason")
        ).select(
            *passthrough_cols,
            (F.col("_index") + 1).alias("rank"),
            "_reason.feature",
            (-F.col("_reason.opposite")).alias("contribution"),
            "_reason.was_missing",
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_score(dataset, self.probability())
