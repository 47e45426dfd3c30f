"""Model error metrics over prediction columns.

RMSE and MAE come from one aggregate, so one scoring pass gives both.
ROC AUC uses MLlib's ``BinaryClassificationEvaluator`` with ``numBins=0``:
it counts positives and negatives per distinct score on the executors,
sorts only the distinct scores, and integrates the ROC curve with the
trapezoid rule, which counts tied positive/negative pairs as one half.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def regression_errors(pred: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """One row: ``n``, ``rmse`` and ``mae``; NULL metrics when there is no row."""
    err = F.col(prediction) - F.col(label)
    return pred.agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
    )


def class_counts(pred: DataFrame, label: str) -> tuple[int, int]:
    """(positives, negatives) of a 0/1 label column."""
    row = pred.agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    ).first()
    return int(row["pos"]), int(row["neg"])


def roc_auc(pred: DataFrame, label: str, score: str) -> float | None:
    """Exact area under the ROC curve of ``score`` for the 0/1 ``label``.

    Ties count one half. None when the rows hold only one class.
    """
    pos, neg = class_counts(pred, label)
    if pos == 0 or neg == 0:
        return None
    scored = pred.select(F.col(score).cast("double").alias("score"), F.col(label).cast("double").alias("label"))
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="label", metricName="areaUnderROC", numBins=0
    )
    return float(evaluator.evaluate(scored))
