"""Groups of loans alike in amount, term and number of lenders."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from loanlab.plans import preset
from loanlab.plans.jobs import LoanRun

VALUES = ["loan_amount", "lender_term", "num_lenders_total"]
FIGURES = ["amount_figure", "term_figure", "lenders_figure"]
SEGMENT_SCHEMA = "segment int, loans bigint, " + ", ".join(f"{c} double" for c in (*VALUES, *FIGURES))


def figures() -> list[Column]:
    """Amounts and counts on a logarithmic scale, terms as they are."""
    return [
        F.log1p(F.greatest("loan_amount", F.lit(0.0))).alias(FIGURES[0]),
        F.col("lender_term").alias(FIGURES[1]),
        F.log1p(F.greatest(F.col("num_lenders_total").cast("double"), F.lit(0.0))).alias(FIGURES[2]),
    ]


def with_segment(loans: DataFrame, segments: list[Row], scale: Row) -> DataFrame:
    """Add ``segment``, that with the nearest mean, to loans old or new.

    ``segments`` and ``scale`` are rows of the stored tables ``loan_segments`` and
    ``loan_segment_scale``. Of equally near segments the first is taken.
    """
    def distance(segment: Row) -> Column:
        parts = [F.pow((x - segment[f]) / (scale[f] or 1.0), 2) for x, f in zip(figures(), FIGURES)]
        return reduce(lambda a, b: a + b, parts)

    nearest = F.array_min(F.array(*[F.struct(distance(s), F.lit(s["segment"]).alias("segment")) for s in segments]))
    return loans.withColumn("segment", nearest["segment"])


def loan_segments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort loans with their segment, numbered by mean amount.

    Two to eight segments are tried and the number with the highest mean silhouette
    wins; ``loan_segment_scores`` has them all. ``loan_segments`` keeps the segments' means
    and ``loan_segment_scale`` the spread of each figure, with which ``with_segment`` assigns
    new loans.
    """
    run = LoanRun.open(spark, tables_dir)
    cohort = run.cohort().select(preset.LOAN_KEY, *VALUES)
    # Loans alike in all three are one point with a weight. The stored order makes runs repeatable.
    grouped = cohort.select(*VALUES, *figures()).groupBy(*VALUES, *FIGURES).agg(F.count(F.lit(1)).cast("double").alias("loans"))
    points = run.store.materialize("loan_segment_points", lambda: grouped.orderBy(*VALUES), run.tag)
    spread = [F.coalesce(F.stddev_pop(x), F.lit(0.0)).alias(f) for x, f in zip(figures(), FIGURES)]
    scale = run.store.materialize("loan_segment_scale", lambda: cohort.agg(*spread), run.tag).first()
    segments = run.store.materialize("loan_segments", lambda: fitted_segments(run, points, scale), run.tag)
    found = segments.orderBy("segment").collect()
    return with_segment(cohort, found, scale) if found else cohort.withColumn("segment", F.lit(1))


def fitted_segments(run: LoanRun, points: DataFrame, scale: Row) -> DataFrame:
    """Means of the best grouping of weighted ``points``, one row a segment."""
    # A figure that never varies says nothing about likeness.
    scaled = points.withColumns({f"x_{f}": F.col(f) / scale[f] if scale[f] > 1e-9 else F.lit(0.0) for f in FIGURES})
    rows = VectorAssembler(inputCols=[f"x_{f}" for f in FIGURES], outputCol="features").transform(scaled).persist()
    try:
        different = rows.select("features").distinct().count()
        quality = ClusteringEvaluator(metricName="silhouette", distanceMeasure="squaredEuclidean", weightCol="loans")
        tried = []
        for k in [k for k in preset.SEGMENT_COUNTS if k <= different]:
            model = KMeans(k=k, seed=preset.MODEL_SEED, maxIter=100, tol=1e-6, weightCol="loans").fit(rows)
            tried.append((quality.evaluate(model.transform(rows)), -k, model))
        scores = run.spark.createDataFrame([(-k, float(s)) for s, k, _ in tried], "segments int, silhouette double")
        run.store.materialize("loan_segment_scores", lambda: scores, run.tag)
        best = max(tried, key=lambda t: t[:2])[2].transform(rows) if tried else rows.withColumn("prediction", F.lit(0))
        weight = F.sum("loans")
        means = [(F.sum(F.col(c) * F.col("loans")) / weight).alias(c) for c in (*VALUES, *FIGURES)]
        found = best.groupBy("prediction").agg(weight.cast("long").alias("loans"), *means).orderBy("loan_amount", "prediction").collect()
    finally:
        rows.unpersist()
    return run.spark.createDataFrame([(n, *r[1:]) for n, r in enumerate(found, 1)], SEGMENT_SCHEMA)
