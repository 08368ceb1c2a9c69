"""Suggest a department for named rows that cleaning would drop for lacking one.

The prior is the department distribution of rows with the same *profile* (gender label and log2 score
bucket). It is updated with counts from the row's *namesakes*: complete rows with the same name,
original name and gender. The prior's weight is tuned by leave-one-out cross-validation, which for
a count-based model only requires a subtraction. One person in five is held out from fitting the
profiles and that weight, and is used to evaluate the model.

When one department dominates, it is nearly always the top prediction. Use the confidence, the
runner-up and ``prior_only`` to decide which suggestions need review.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from callsheet.operators.aggregates import count_by
from callsheet.operators.lookup import broadcast_if_small
from callsheet.plans.quality.cleaning import match_spellings, get_rejected_rows
from callsheet.rules import DEPARTMENT, gender_label, is_complete
from callsheet.sources.parquet import replace_table
from callsheet.sources.tables import (
    SCHEMAS,
    inline_table,
    collect_reference_table,
    read_table,
)
from callsheet.workspace import checkpoint, output_folder

# Smoothing pseudo-counts: candidates for the profile prior (in namesakes), then the list-wide prior (in rows).
PROFILE_WEIGHTS = (0.25, 0.5, 1.0, 2.0, 4.0, 8.0, 16.0, 32.0, 64.0)
LIST_WEIGHT = 50.0
HOLDOUT_MODULUS = 5


class Evaluation(NamedTuple):
    """Holdout metrics for the model and for a baseline that uses only department frequencies."""

    log_loss: float
    baseline_log_loss: float
    accuracy: float
    baseline_accuracy: float
    recall: dict[str, float]


@dataclass(frozen=True)
class DepartmentModel:
    """Count-based department classifier, with counts stored as arrays in ``departments`` order.

    ``evaluation`` is ``None`` if the holdout set was empty.
    """

    departments: Sequence[str]
    list_shares: Sequence[float]
    by_profile: DataFrame
    by_person: DataFrame
    profile_weight: float = 1.0
    evaluation: Evaluation | None = None

    def suggest(self, df: DataFrame) -> DataFrame:
        """Add ``suggested_department``, its ``confidence``, the ``runner_up`` and the ``namesake_rows``.

        ``prior_only`` flags a suggestion that is just the majority class, with no supporting namesakes.
        """
        majority_class = max(
            zip(self.list_shares, self.departments, strict=True), default=(0, None)
        )[1]
        zeros = F.lit([0] * len(self.departments))
        profile_counts = F.coalesce("profile_counts", zeros)
        person_counts = F.coalesce("person_counts", zeros)
        candidates = F.arrays_zip(
            _department_probabilities(
                self.list_shares, profile_counts, person_counts, self.profile_weight
            ).alias("share"),
            F.lit(list(self.departments)).cast("array<string>").alias("department"),
        )
        best = F.get("options", 0)
        runner_up = F.get("options", 1)
        return (
            df.withColumns({"profile": _profile_features(), "person": _person_hash()})
            .join(self.by_profile, "profile", "left")
            .join(self.by_person, "person", "left")
            .withColumn("options", F.sort_array(candidates, asc=False))
            .select(
                *df.columns,
                best["department"].alias("suggested_department"),
                best["share"].alias("confidence"),
                runner_up["department"].alias("runner_up"),
                _array_sum(person_counts).cast("bigint").alias("namesake_rows"),
                (
                    F.col("person_counts").isNull()
                    & (best["department"] == majority_class)
                ).alias("prior_only"),
            )
        )

    def save(self, path: str) -> None:
        """Save the model to ``path``, overwriting any existing model."""
        settings = [
            (list(self.departments), list(self.list_shares), self.profile_weight)
        ]
        schema = "departments array<string>, list_shares array<double>, profile_weight double"
        replace_table(
            inline_table(self.by_person.sparkSession, settings, schema),
            f"{path}/settings",
        )
        replace_table(self.by_profile, f"{path}/by_profile")
        replace_table(self.by_person, f"{path}/by_person")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model."""
        table_names = "by_profile", "by_person"
        counts = {
            name: broadcast_if_small(spark.read.parquet(f"{path}/{name}"))
            for name in table_names
        }
        return cls(**spark.read.parquet(f"{path}/settings").first().asDict(), **counts)


def fit_department_model(
    people: DataFrame, departments: Sequence[str]
) -> DepartmentModel:
    """Fit on the distinct complete rows with an accepted department, allowing for spelling variants."""
    examples = checkpoint(_build_training_examples(people, departments))
    counts = F.array(
        *(F.count_if(F.col("place") == index) for index in range(len(departments)))
    )
    counts = counts.cast("array<bigint>")
    by_person = broadcast_if_small(
        examples.groupBy("person").agg(counts.alias("person_counts"))
    )
    training = examples.filter(~F.col("held_out"))
    by_profile = broadcast_if_small(
        training.groupBy("profile").agg(counts.alias("profile_counts"))
    )
    (class_counts,) = training.agg(counts).first()
    class_priors = [
        (count + 1) / (sum(class_counts) + len(class_counts)) for count in class_counts
    ]
    model = DepartmentModel(departments, class_priors, by_profile, by_person)
    if sum(class_counts) == 0:
        return model

    group_cols = "held_out", "profile", "place", "person_counts"
    example_counts = count_by(
        examples.join(by_person, "person"), *group_cols, name="rows"
    )
    # Safe to collect: only a few metrics per department and weight.
    cv_results = _cross_validate_weights(
        example_counts.join(by_profile, "profile", "left"), class_priors
    ).collect()
    losses = dict.fromkeys(PROFILE_WEIGHTS, 0.0)
    for row in cv_results:
        losses[row["weight"]] += 0.0 if row["held_out"] else row["loss"]
    best_weight = min(losses, key=losses.get)
    held_out = [
        row for row in cv_results if row["held_out"] and row["weight"] == best_weight
    ]
    return replace(
        model,
        profile_weight=best_weight,
        evaluation=_evaluate(held_out, model) if held_out else None,
    )


def missing_department_model(spark: SparkSession, tables: str) -> DataFrame:
    """Suggest a department, with a confidence score, for every named row that lacks one."""
    people = read_table(spark, tables, "people")
    model = fit_department_model(
        people,
        [name for (name,) in collect_reference_table(spark, tables, "departments")],
    )
    model.save(output_folder(spark, "department-model"))
    print(f"Held-out quality: {model.evaluation}")
    return model.suggest(
        get_rejected_rows(people).filter(F.col("name").isNotNull()).drop("reason")
    )


def _build_training_examples(
    people: DataFrame, departments: Sequence[str]
) -> DataFrame:
    """Build deduplicated examples labeled with ``place``, their department's index in ``departments``."""
    complete = people.filter(is_complete())
    accepted = inline_table(
        people.sparkSession, [(name,) for name in departments], SCHEMAS["departments"]
    )
    class_index = (
        F.array_position(
            F.lit(list(departments)).cast("array<string>"), F.col("department")
        )
        - 1
    )
    matched = match_spellings(complete, accepted).filter(
        F.col("department").isNotNull()
    )
    return (
        complete.join(
            broadcast_if_small(
                matched.select(DEPARTMENT, class_index.cast("int").alias("place"))
            ),
            DEPARTMENT,
        )
        .select(_person_hash().alias("person"), "gender", "popularity", "place")
        .distinct()
        .select("person", _profile_features().alias("profile"), "place")
        .withColumn("held_out", F.pmod("person", F.lit(HOLDOUT_MODULUS)) == 0)
    )


def _cross_validate_weights(
    example_counts: DataFrame, class_priors: Sequence[float]
) -> DataFrame:
    """Compute the leave-one-out ``loss`` and ``hits`` for each profile ``weight`` and department."""
    true_class = F.col("place")
    row_count = F.col("rows")
    probabilities = F.col("shares")

    def leave_one_out(counts: Column, is_counted: Column) -> Column:
        return F.transform(
            counts,
            lambda count, index: count
            - (is_counted & (index == true_class)).cast("int"),
        )

    profile_counts = leave_one_out(
        F.coalesce("profile_counts", F.lit([0] * len(class_priors))), ~F.col("held_out")
    )
    person_counts = leave_one_out(F.col("person_counts"), F.lit(True))
    is_correct = (
        F.array_position(probabilities, F.array_max(probabilities)) - 1 == true_class
    )
    return (
        example_counts.withColumn("weight", F.explode(F.lit(list(PROFILE_WEIGHTS))))
        .withColumn(
            "shares",
            _department_probabilities(
                class_priors, profile_counts, person_counts, F.col("weight")
            ),
        )
        .groupBy("held_out", "weight", "place")
        .agg(
            F.sum(row_count).alias("rows"),
            (-F.sum(row_count * F.log(F.get(probabilities, true_class)))).alias("loss"),
            F.sum(row_count * is_correct.cast("int")).alias("hits"),
        )
    )


def _evaluate(results: Sequence[Row], model: DepartmentModel) -> Evaluation:
    row_count, loss, hits = (
        sum(row[metric] for row in results) for metric in ("rows", "loss", "hits")
    )
    priors = model.list_shares
    baseline_loss = -sum(
        row["rows"] * math.log(priors[row["place"]]) for row in results
    )
    baseline_hits = sum(
        row["rows"] for row in results if row["place"] == priors.index(max(priors))
    )
    recall = {
        model.departments[row["place"]]: row["hits"] / row["rows"]
        for row in sorted(results)
    }
    return Evaluation(
        loss / row_count,
        baseline_loss / row_count,
        hits / row_count,
        baseline_hits / row_count,
        recall,
    )


def _profile_features() -> Column:
    return F.struct(
        gender_label().alias("label"), F.floor(F.log2("popularity")).alias("size")
    )


def _person_hash() -> Column:
    return F.xxhash64("name", "original_name", "gender")


def _department_probabilities(
    class_priors: Sequence[float],
    profile_counts: Column,
    person_counts: Column,
    weight: Column | float,
) -> Column:
    return _smooth_counts(
        person_counts,
        _smooth_counts(profile_counts, F.lit(list(class_priors)), LIST_WEIGHT),
        weight,
    )


def _smooth_counts(counts: Column, prior: Column, weight: Column | float) -> Column:
    """Normalize ``counts`` to probabilities after adding ``weight`` pseudo-counts distributed as ``prior``."""
    total = _array_sum(counts) + weight
    return F.zip_with(
        counts, prior, lambda count, prior_prob: (count + weight * prior_prob) / total
    )


def _array_sum(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0.0), lambda total, count: total + count)
