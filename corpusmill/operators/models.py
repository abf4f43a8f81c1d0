"""Models trained on Spark: an exclusive text classifier, per-label scores, a phrase dictionary.

Text features are hashed binary term indicators, computed by MLlib on the
executors; the classifiers are elastic-net logistic regressions, whose sparse
weights pick out the few category words in otherwise generic product text; the fitted models are small (one weight vector per
label) and are saved and loaded with MLlib's own persistence.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.functions.text import collapse_white_space

WORD_TOKENS = r"(?U)[\p{L}\p{N}_]+"
MODEL_TEXT = "_model_text"


def sized_for_iterations(df: DataFrame, rows_per_partition: int = 100_000) -> DataFrame:
    """Persist training rows in as many partitions as their size needs.

    Iterative fitting launches one job per iteration over every partition, so
    tiny partitions cost more in scheduling than in work.  Large training sets
    keep one partition per ``rows_per_partition`` rows and stay parallel.
    """
    cached = df.persist()
    n = cached.count()
    wanted = max(1, -(-n // rows_per_partition))
    if wanted < cached.rdd.getNumPartitions():
        narrowed = cached.coalesce(wanted).persist()
        narrowed.count()
        cached.unpersist()
        return narrowed
    return cached


def _feature_stages(num_features: int) -> list:
    return [
        RegexTokenizer(inputCol=MODEL_TEXT, outputCol="_tokens", pattern=WORD_TOKENS, gaps=False, toLowercase=True,
                       minTokenLength=1),
        HashingTF(inputCol="_tokens", outputCol="_features", numFeatures=num_features, binary=True),
    ]


class MulticlassModel:
    """One label per text: multinomial logistic regression over binary term features."""

    def __init__(self, model: PipelineModel):
        self.model = model
        self.labels = list(model.stages[2].labels)

    @classmethod
    def fit(cls, train: DataFrame, text_col: str = "text", label_col: str = "label", num_features: int = 1 << 16,
            reg_param: float = 0.02, elastic_net: float = 0.5, max_iter: int = 30) -> MulticlassModel:
        stages = _feature_stages(num_features) + [
            StringIndexer(inputCol=label_col, outputCol="_label_idx", stringOrderType="alphabetAsc"),
            LogisticRegression(featuresCol="_features", labelCol="_label_idx", family="multinomial",
                               regParam=reg_param, elasticNetParam=elastic_net, maxIter=max_iter, probabilityCol="_prob",
                               rawPredictionCol="_raw", predictionCol="_pred"),
        ]
        staged = sized_for_iterations(train.withColumn(MODEL_TEXT, F.col(text_col)))
        model = Pipeline(stages=stages).fit(staged)
        staged.unpersist()
        return cls(model)

    def save(self, path: str) -> None:
        self.model.write().overwrite().save(path)

    @classmethod
    def load(cls, path: str) -> MulticlassModel:
        return cls(PipelineModel.load(path))

    def _probabilities(self, df: DataFrame, text_col: str) -> DataFrame:
        scorer = PipelineModel(stages=self.model.stages[:2] + self.model.stages[3:])
        feats = scorer.transform(df.withColumn(MODEL_TEXT, F.col(text_col)))
        return feats.withColumn("_probs", vector_to_array("_prob")).drop(MODEL_TEXT, "_tokens", "_features", "_raw", "_prob")

    def predict(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``predicted`` (a vocabulary label) and ``score`` (its probability)."""
        labels = F.array(*[F.lit(v) for v in self.labels])
        out = self._probabilities(df, text_col)
        return out.withColumn("predicted", F.get(labels, F.col("_pred").cast("int"))) \
            .withColumn("score", F.array_max("_probs")).drop("_pred", "_probs")

    def score(self, df: DataFrame, text_col: str = "text", out_col: str = "cats") -> DataFrame:
        """Add ``out_col``: a map from every label to its probability."""
        labels = F.array(*[F.lit(v) for v in self.labels])
        return self._probabilities(df, text_col).withColumn(out_col, F.map_from_arrays(labels, "_probs")).drop("_pred", "_probs")


class MultilabelModel:
    """An independent yes/no score per label: one binary logistic regression each,
    sharing one feature pipeline."""

    def __init__(self, features: PipelineModel, labels: list[str], models: list[LogisticRegressionModel],
                 name: str = "category-multilabel", version: str = "1"):
        self.features = features
        self.labels = labels
        self.models = models
        self.name = name
        self.version = version

    @classmethod
    def fit(cls, train: DataFrame, labels: list[str], text_col: str = "text", labels_col: str = "labels",
            num_features: int = 1 << 16, reg_param: float = 0.02, elastic_net: float = 0.5, max_iter: int = 30,
            parallelism: int = 8) -> MultilabelModel:
        staged = train.withColumn(MODEL_TEXT, F.col(text_col))
        features = Pipeline(stages=_feature_stages(num_features)).fit(staged)
        feats = sized_for_iterations(features.transform(staged).select("_features", labels_col))

        def fit_one(label: str) -> LogisticRegressionModel:
            target = feats.withColumn("_y", F.array_contains(labels_col, label).cast("double"))
            lr = LogisticRegression(featuresCol="_features", labelCol="_y", family="binomial", regParam=reg_param,
                                    elasticNetParam=elastic_net, maxIter=max_iter)
            return lr.fit(target)

        # The per-label fits are independent; submitting them from several driver
        # threads lets Spark run their jobs side by side on the cluster.
        with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(labels)))) as pool:
            models = list(pool.map(fit_one, labels))
        feats.unpersist()
        return cls(features, labels, models)

    def save(self, path: str) -> None:
        spark = SparkSession.getActiveSession()
        self.features.write().overwrite().save(f"{path}/features")
        for i, m in enumerate(self.models):
            m.write().overwrite().save(f"{path}/label_{i}")
        meta = {"labels": self.labels, "name": self.name, "version": self.version}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").text(f"{path}/meta")

    @classmethod
    def load(cls, path: str) -> MultilabelModel:
        spark = SparkSession.getActiveSession()
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
        features = PipelineModel.load(f"{path}/features")
        models = [LogisticRegressionModel.load(f"{path}/label_{i}") for i in range(len(meta["labels"]))]
        return cls(features, meta["labels"], models, meta["name"], meta["version"])

    def score(self, df: DataFrame, text_col: str = "text", out_col: str = "cats") -> DataFrame:
        """Add ``out_col``: a map from every label to its score in [0, 1]."""
        out = self.features.transform(df.withColumn(MODEL_TEXT, F.col(text_col)))
        probs = []
        for i, m in enumerate(self.models):
            m = m.copy()
            m.setProbabilityCol(f"_p{i}").setRawPredictionCol(f"_r{i}").setPredictionCol(f"_y{i}")
            out = m.transform(out)
            probs.append(F.get(vector_to_array(F.col(f"_p{i}")), 1))
        labels = F.array(*[F.lit(v) for v in self.labels])
        out = out.withColumn(out_col, F.map_from_arrays(labels, F.array(*probs)))
        drop = [MODEL_TEXT, "_tokens", "_features"] + [f"{p}{i}" for i in range(len(self.models)) for p in ("_p", "_r", "_y")]
        return out.drop(*drop)


def learn_phrase_dictionary(annotations: DataFrame, min_support: int = 2) -> DataFrame:
    """Phrase dictionary from accepted span annotations.

    Each valid span gives ``phrase`` (lower-cased, trimmed, white space collapsed)
    and an upper-cased label.  Per phrase the label with the most support wins
    (ties: label ascending); precision is its share of the phrase's spans.
    """
    rows = annotations.filter((F.col("answer") == "accept") & F.col("text").isNotNull())
    spans = rows.select("text", F.explode("spans").alias("s"))
    valid = (F.col("s.start") >= 0) & (F.col("s.start") < F.col("s.end")) & (F.col("s.end") <= F.length("text"))
    phrases = spans.filter(valid).select(
        F.lower(collapse_white_space(F.substring("text", F.col("s.start") + 1, F.col("s.end") - F.col("s.start"))))
        .alias("phrase"), F.upper("s.label").alias("label")).filter(F.length("phrase") > 0)
    support = phrases.groupBy("phrase", "label").agg(F.count(F.lit(1)).alias("support"))
    per_phrase = support.groupBy("phrase").agg(F.max("support").alias("best"), F.sum("support").alias("total"))
    top = (support.join(per_phrase, "phrase")
           .filter(F.col("support") == F.col("best"))
           .groupBy("phrase", "best", "total").agg(F.min("label").alias("label")))
    return (top.select("phrase", "label", F.col("best").cast("long").alias("support"),
                       (F.col("best") / F.col("total")).alias("precision"))
            .filter(F.col("support") >= min_support))
