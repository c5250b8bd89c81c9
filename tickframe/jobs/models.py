"""Jobs that train models, persist them and generate predictions from the saved models."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tickframe.forecasting.linear import LinearModel
from tickframe.forecasting.pooled import PooledTask
from tickframe.forecasting.selection import backtest_candidates, choose_models
from tickframe.forecasting.two_lag import Estimator, fit_correction, fit_frames
from tickframe.forecasting.windows import WindowConfig, window_frames
from tickframe.jobs.screening import write_report
from tickframe.operators.series import latest_day
from tickframe.runtime import checkpoint
from tickframe.sources.filesystem import require_absent
from tickframe.sources.writers import write_table

_WINDOW_MODEL_COLUMNS = (
    "n_train",
    "sya",
    "syb",
    "sab",
    "saa",
    "sbb",
    "phi1",
    "phi2",
    "alpha",
    "beta",
)


def store_window_models(
    series: DataFrame,
    output_root: str,
    size: int = 50,
    slide: int = 25,
    estimator: Estimator = "formula",
) -> DataFrame:
    """Write and return each training window's two-lag model and its sufficient statistics."""
    models = fit_correction(
        fit_frames(window_frames(series, WindowConfig(size, slide)), estimator)
    )
    return write_table(
        models.select("symbol", "window_id", *_WINDOW_MODEL_COLUMNS), output_root
    )


def store_best_models(series: DataFrame, output_root: str) -> DataFrame:
    """Write all backtested ARIMA ``candidates`` and the selected ``models``; return the latter."""
    require_absent(series.sparkSession, output_root)
    candidates = write_table(backtest_candidates(series), f"{output_root}/candidates")
    return write_table(choose_models(candidates), f"{output_root}/models")


def train_and_test(task: PooledTask, df: DataFrame, output_root: str) -> DataFrame:
    """Train on all but the latest day of ``df``, and return the predictions for that day.

    The model is saved as ``model.json`` and reloaded for prediction. The ``scores`` report compares
    its holdout error with a baseline.
    """
    spark = df.sparkSession
    model_path = f"{output_root}/model.json"
    require_absent(spark, output_root)
    is_holdout = col("ts") >= lit(latest_day(df))
    examples = checkpoint(task.examples(df))
    task.fit(examples.filter(~is_holdout)).save(spark, model_path)
    model = LinearModel.load(spark, model_path)
    predictions = task.predict(examples.filter(is_holdout), model)
    write_report(task.score(predictions, model), output_root, "scores")
    return predictions
