"""Replace a saved model by a newly trained one, but only if that is better on the same test rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from playrank.operators import scaling, splits
from playrank.operators.factors import FactorModel
from playrank.operators.metrics import rmse_report
from playrank.plans.training import AlsSettings, fit_model, scorable

SCHEMA = "n_scored long, saved_rmse double, new_rmse double, zero_rmse double, promoted boolean"


def promote_if_better(interactions: DataFrame, model_path: str, s: AlsSettings | None = None) -> DataFrame:
    """Train on ``interactions``, compare with the model at ``model_path``, and save the new model there if it wins.

    Both are judged on the holdout's test rows whose player and app both have vectors in the saved model and occur among the scaled
    training rows. The new model wins with a smaller RMSE; a tie or a test without rows leaves the saved model as it is.
    One row: ``n_scored, saved_rmse, new_rmse, zero_rmse, promoted``.
    """
    spark = interactions.sparkSession
    split = splits.holdout_split(interactions).checkpoint()
    stats = scaling.stored_stats(scaling.item_stats(split.where("is_train")))
    scaled = scaling.apply_zscore(split, stats).checkpoint()
    train = scaled.where("is_train")
    saved = FactorModel.load(spark, model_path)
    test = scorable(scaled.where("not is_train").select("player_idx", "app_id", "rating"), train)
    test = saved.score(test).withColumnRenamed("prediction", "saved_prediction").checkpoint()
    if test.isEmpty():
        return spark.createDataFrame([(0, None, None, None, False)], SCHEMA)
    new = fit_model(train, stats, s)
    old_report = rmse_report(test, prediction="saved_prediction").first()
    new_report = rmse_report(new.score(test)).first()
    promoted = new_report.rmse < old_report.rmse
    if promoted:
        new.save(model_path)
    return spark.createDataFrame([(old_report.n, old_report.rmse, new_report.rmse, old_report.zero_rmse, promoted)], SCHEMA)
