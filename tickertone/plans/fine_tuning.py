"""Fine-tune a stored forecaster on a newer panel, and replace it only if the validation error improves."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickertone.models.forecaster import Forecaster
from tickertone.models.network import save_network
from tickertone.models.training import Training
from tickertone.operators.splits import VALIDATION
from tickertone.plans.training import (
    errors_by_split,
    load_forecaster,
    prepare_dataset,
    train_forecaster,
)
from tickertone.sources.tables import Source, write_table
from tickertone.workspace import materialized

log = logging.getLogger(__name__)

STORED, TUNED = "stored", "tuned"
# Adam's first steps are as large as its learning rate, so the from-scratch rate would undo the pretrained weights.
DEFAULT_FINE_TUNING = Training(epochs=10, learning_rate=1e-5)


def fine_tune(
    spark: SparkSession,
    panel: Source,
    stored_model: Forecaster,
    folder: str,
    settings: Training = DEFAULT_FINE_TUNING,
) -> DataFrame:
    """Fine-tune ``stored_model`` on a chronological split, and write each ``model``'s errors per split in price units.

    The stored scaler, window size and layer sizes are reused, since the weights depend on them. The model with the
    lower validation error is flagged ``is_kept`` and saved to ``folder``; the stored model is kept on a tie or if the
    panel has no validation samples. The tuned model is always saved to ``folder/candidate``, from which an interrupted
    run resumes. Validation and test errors are unbiased only if the stored model wasn't trained on those dates.
    """
    settings = replace(
        settings, window=stored_model.window, hidden=stored_model.network.sizes[1:-1]
    )
    dataset = prepare_dataset(spark, panel, settings, by_time=True)._replace(
        scaler=stored_model.scaler
    )
    train_forecaster(
        dataset, f"{folder}/candidate", settings, start=stored_model.network
    )
    networks = {
        STORED: stored_model.network,
        TUNED: load_forecaster(spark, f"{folder}/candidate").network,
    }
    errors = errors_by_split(
        stored_model.score_each(dataset.rows, networks), by=["model"]
    )
    with materialized(errors, "model-errors") as metrics_df:
        validation_rmse = dict(
            metrics_df.filter(col("split") == VALIDATION)
            .select("model", "rmse")
            .collect()
        )
        best_model = (
            TUNED
            if TUNED in validation_rmse
            and validation_rmse[TUNED] < validation_rmse[STORED]
            else STORED
        )
        log.info(
            "Keeping the %s model; validation errors: %s", best_model, validation_rmse
        )
        stored_model.scaler.save(spark, f"{folder}/scaler")
        save_network(spark, networks[best_model], f"{folder}/weights")
        return write_table(
            metrics_df.withColumn("is_kept", col("model") == best_model),
            f"{folder}/metrics",
        )
