"""A pipeline stage that turns a key with very many values into a number: the mean label of its training rows."""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasLabelCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.joins import join_on_values


class _ModelWriter(MLWriter):
    def __init__(self, model: GroupMeansModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        self.model.means.write.parquet(f"{path}/means")


class _ModelReader(MLReader):
    def load(self, path: str) -> GroupMeansModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model = GroupMeansModel(self.sparkSession.read.parquet(f"{path}/means"))
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model


class GroupMeansModel(Model, HasInputCol, HasOutputCol, MLWritable, MLReadable):
    """Adds each row's group mean by a join; groups without training rows get the overall mean.

    The means are a table, so their number isn't bounded by what a plan or the driver holds.
    """

    overallMean = Param(Params._dummy(), "overallMean", "mean label of all training rows", TypeConverters.toFloat)

    def __init__(self, means: DataFrame):
        super().__init__()
        self.means = means

    def _transform(self, dataset: DataFrame) -> DataFrame:
        mean = F.coalesce("_mean", F.lit(self.getOrDefault(self.overallMean)))
        return (join_on_values(dataset, self.means, [self.getInputCol()], "left")
                .withColumn(self.getOutputCol(), mean).drop("_mean"))

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()


class GroupMeans(Estimator, HasInputCol, HasOutputCol, HasLabelCol):
    """Mean label per value of ``inputCol``, drawn toward the overall mean as by ``smoothing`` more rows of it."""

    def __init__(self, inputCol: str, outputCol: str, smoothing: float, labelCol: str = "label"):
        super().__init__()
        self.smoothing = smoothing
        self._set(inputCol=inputCol, outputCol=outputCol, labelCol=labelCol)

    def _fit(self, dataset: DataFrame) -> GroupMeansModel:
        label = F.col(self.getLabelCol())
        rows = dataset.where(label.isNotNull())
        overall = rows.agg(F.avg(label)).first()[0]
        mean = (F.sum(label) + self.smoothing * F.lit(overall)) / (F.count(label) + self.smoothing)
        model = GroupMeansModel(rows.groupBy(self.getInputCol()).agg(mean.alias("_mean")))
        return model._set(inputCol=self.getInputCol(), outputCol=self.getOutputCol(), overallMean=overall)
