"""Estimate the expected score per department and gender label, for baselines and imputation.

The model is ``log(popularity) = department effect + label effect``, fitted by least squares.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callsheet.rules import DEPARTMENT, GENDER_LABELS, UNKNOWN
from callsheet.sources.parquet import replace_table
from callsheet.sources.tables import inline_table, read_cleaned
from callsheet.workspace import checkpoint, output_folder

LABELS = (*GENDER_LABELS.values(), UNKNOWN)
# Singular values below this fraction of the largest are treated as zero (lstsq's rcond).
SINGULAR_RATIO = 1e-13


def aggregate_cells(cleaned: DataFrame) -> DataFrame:
    """Compute sufficient statistics per department and label: row counts and the sum of log scores."""
    score = F.col("popularity")
    cells = cleaned.groupBy(DEPARTMENT, "gender_label").agg(
        F.count_if(score > 0).alias("training_rows"),
        F.count_if(score.isNull()).alias("missing_rows"),
        F.sum(F.when(score > 0, F.log(score))).alias("log_sum"),
    )
    return cells.filter(F.col("training_rows") > 0)


def fit_effects(cells: DataFrame) -> DataFrame:
    """Compute the exact least-squares ``effect`` for each ``level`` of each ``factor``.

    A department's effect is its mean after subtracting the label effects. Substituting that into
    the normal equations leaves one equation per label, regardless of the number of departments.
    """
    label_effects = _solve_label_effects(cells)
    row_count = F.col("training_rows")
    log_sum = F.col("log_sum")
    department_effects = (
        cells.join(F.broadcast(label_effects), "gender_label")
        .groupBy(DEPARTMENT)
        .agg(
            (F.sum(log_sum - row_count * F.col("effect")) / F.sum(row_count)).alias(
                "effect"
            )
        )
    )
    effects = department_effects.select(F.lit(DEPARTMENT), "*").union(
        label_effects.select(F.lit("gender_label"), "*")
    )
    return effects.toDF("factor", "level", "effect")


def with_expected_popularity(df: DataFrame, effects: DataFrame) -> DataFrame:
    """Add ``expected_popularity``; it is null for a department or label not seen in training."""
    scored = df
    for factor in (DEPARTMENT, "gender_label"):
        levels = effects.filter(F.col("factor") == factor).select("level", "effect")
        scored = scored.join(levels.toDF(factor, f"{factor}_effect"), factor, "left")
    expected = F.exp(F.col(f"{DEPARTMENT}_effect") + F.col("gender_label_effect"))
    return scored.select(*df.columns, expected.alias("expected_popularity"))


def expected_popularity_model(spark: SparkSession, tables: str) -> DataFrame:
    """Fit and save the model, and return its prediction for each department and label seen in training."""
    cells = checkpoint(aggregate_cells(read_cleaned(spark, tables)))
    model = replace_table(fit_effects(cells), output_folder(spark, "usual-score-model"))
    return with_expected_popularity(cells.drop("log_sum"), model.read())


def _solve_label_effects(cells: DataFrame) -> DataFrame:
    """Solve the reduced normal equations for the ``effect`` of each of the four labels.

    A label's *excess* is the sum of its log-score residuals from the department means. It must equal the
    sum of its effect's differences from the other labels', weighted by their *overlap* in departments.
    """
    label = F.col("gender_label")
    row_count = F.col("training_rows")
    log_sum = F.col("log_sum")
    department_window = Window.partitionBy(DEPARTMENT)
    share = row_count / F.sum(row_count).over(department_window)
    terms = {"excess": log_sum - share * F.sum(log_sum).over(department_window)}
    for other in LABELS:
        terms[other] = share * F.sum(
            F.when(label == other, row_count).otherwise(0)
        ).over(department_window)

    sums = np.zeros((len(LABELS), len(terms)))
    for name, *values in cells.withColumns(terms).groupBy(label).sum(*terms).collect():
        sums[LABELS.index(name)] = values
    excess, overlap = sums[:, 0], sums[:, 1:]
    np.fill_diagonal(overlap, 0.0)
    effects = np.linalg.lstsq(
        np.diag(overlap.sum(axis=1)) - overlap, excess, SINGULAR_RATIO
    )[0]
    return inline_table(
        cells.sparkSession,
        zip(LABELS, effects, strict=True),
        "gender_label string, effect double",
    )
