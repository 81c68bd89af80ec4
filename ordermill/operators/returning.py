"""Which customers will order again within 30 days, learned from dated snapshots.

A snapshot describes every customer by the orders before one day and by whether they ordered in the 30 days from
it. Snapshots lie 30 days apart, so that the outcomes of one are over when the next begins: a model for
one day learns from the earlier snapshots only, and so knows nothing that came later.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.joins import with_scalars
from ordermill.operators.models import fit_persisted

SPAN = 30
#: Snapshots: 0 begins after the last day, 1 is the back-test, the others are earlier still.
SNAPSHOTS = 8


def order_days(items: DataFrame) -> DataFrame:
    """The days on which each customer ordered. A customer has at most one row a day, however many orders."""
    return items.select("customer_id", F.to_date("order_time").alias("day")).distinct()


def snapshots(days: DataFrame) -> DataFrame:
    """A row for each snapshot and customer with an earlier order.

    ``label`` tells whether the customer ordered in the 30 days from ``as_of``; it is missing for snapshot 0.
    """
    last = days.agg(F.max("day").alias("last"))
    dated = (days.transform(with_scalars, last).select("*", F.explode(F.sequence(F.lit(0), F.lit(SNAPSHOTS))).alias("snapshot"))
             .withColumn("as_of", F.date_add("last", 1 - F.col("snapshot") * SPAN))
             .withColumn("ago", F.datediff("as_of", "day")).where(F.col("ago") > -SPAN))
    before = F.col("ago") > 0
    within = lambda span: F.count_if(before & (F.col("ago") <= span))
    return (dated.groupBy("customer_id", "snapshot", "as_of").agg(
        F.min(F.when(before, F.col("ago"))).alias("since_last"), F.max(F.when(before, F.col("ago"))).alias("since_first"),
        within(30).alias("days_30"), within(90).alias("days_90"), within(365).alias("days_365"), F.count_if(before).alias("days_all"),
        F.when(F.col("snapshot") > 0, F.count_if(~before).cast("boolean").cast("double")).alias("label"))
        .where("since_last IS NOT NULL"))


def fit_returning(examples: DataFrame) -> PipelineModel:
    """A model of the chance to return for rows of ``snapshots``; all its features are computed inside."""
    counts = ["since_last", "since_first", "days_30", "days_90", "days_365", "days_all"]
    logs = ", ".join(f"ln(1.0D + {name}) AS log_{name}" for name in counts)
    return fit_persisted(Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, {logs}, days_all / CAST(since_first AS DOUBLE) AS pace, "
                                 "since_last * days_all / CAST(since_first AS DOUBLE) AS gaps_missed FROM __THIS__"),
        VectorAssembler(inputCols=[*(f"log_{name}" for name in counts), "pace", "gaps_missed"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.001, maxIter=50),
    ]), examples)


def return_chances(model: PipelineModel | None, rows: DataFrame) -> DataFrame:
    """``rows`` with ``return_probability``; even chances without a model."""
    if model is None:
        return rows.withColumn("return_probability", F.lit(0.5))
    return model.transform(rows).select(*rows.columns, vector_to_array("probability")[1].alias("return_probability"))


def ranking_quality(scored: DataFrame) -> float | None:
    """Share of pairs of a customer who returned and one who didn't that are ranked right; None without such pairs."""
    if scored.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="return_probability", labelCol="label", numBins=0).evaluate(scored)
