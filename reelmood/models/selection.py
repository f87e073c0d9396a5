"""Cross-validation and hyperparameter search for word models. Models are trained concurrently."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmood.functions.sentiment import NEGATIVE_LABEL, POSITIVE_LABEL
from reelmood.models.evaluation import metrics
from reelmood.models.examples import fold
from reelmood.models.vocabulary import word_counts
from reelmood.models.word_model import WordModel
from reelmood.models.word_training import WordSettings, fit_word_model
from reelmood.operators.frames import materialize_locally, union_all
from reelmood.runtime import run_concurrently, materialized


def cross_validate(
    examples: DataFrame, num_folds: int = 5, settings: WordSettings = WordSettings()
) -> DataFrame:
    """Return out-of-fold predictions, fitting both vocabulary and weights on the other folds."""
    spark = examples.sparkSession
    examples = examples.withColumn("fold", fold(num_folds))
    with materialized(word_counts(examples, "fold")) as counts:

        def predict_fold(fold_index: int) -> DataFrame:
            in_fold = F.col("fold") == fold_index
            model = fit_word_model(
                examples.filter(~in_fold), settings, counts.filter(~in_fold)
            )
            return model.predict(examples.filter(in_fold))

        predictions = run_concurrently(
            spark, (partial(predict_fold, i) for i in range(num_folds))
        )
    label = F.when(F.col("p_negative") > 0.5, NEGATIVE_LABEL).otherwise(POSITIVE_LABEL)
    return union_all(predictions).select(
        "row_id", "fold", "sentiment", "p_negative", label.alias("predicted_label")
    )


def search_settings(
    train_df: DataFrame, validation_df: DataFrame, candidates: Sequence[WordSettings]
) -> tuple[WordModel, DataFrame]:
    """Fit each candidate on `train_df` and return the best model and per-candidate metrics.

    Models are ranked by accuracy on `validation_df`. Ties are broken in favour of the cheaper
    model: smaller `max_length`, then smaller `vocab_size`.
    """
    spark = train_df.sparkSession
    train_count = train_df.count()
    with materialized(word_counts(train_df)) as counts:
        fit_tasks = (
            partial(fit_word_model, train_df, settings, counts)
            for settings in candidates
        )
        models = run_concurrently(spark, fit_tasks)

    metrics_df = union_all(
        model.predict(validation_df).agg(
            F.lit(index).alias("candidate"),
            F.lit(settings.max_length).alias("max_length"),
            F.lit(settings.vocab_size).alias("vocab_size"),
            F.lit(train_count).cast("bigint").alias("train_rows"),
            *metrics(),
        )
        for index, (settings, model) in enumerate(zip(candidates, models, strict=True))
    )
    window = Window.orderBy(F.desc("accuracy"), "max_length", "vocab_size", "candidate")
    results = materialize_locally(
        metrics_df.withColumn("best", F.row_number().over(window) == 1)
    )
    best_model = models[results.filter("best").first()["candidate"]]
    return best_model, results.withColumnRenamed("examples", "valid_rows").drop(
        "candidate", "correct"
    )
