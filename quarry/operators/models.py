"""Model workflows on ``pyspark.ml``: regression, a classification tree, a
random forest on principal components, naive Bayes on TF-IDF and k-means.

Every split is fixed by a hash of the row key (``quarry.functions.hashing``),
so it survives repartitioning and reruns. Every randomised learner gets an
explicit seed. Training inputs are persisted around the fit, because the
learners scan them many times, and released afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA, HashingTF, IDF, IndexToString, Tokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.hashing import DEFAULT_NUM_BUCKETS, is_train
from quarry.operators.evaluation import accuracy, confusion_matrix

MODEL_SEED = 42


def _fit(estimator, train: DataFrame):
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return estimator.fit(train)
    finally:
        train.unpersist()


def non_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows whose ``columns`` are all non-null."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def assemble(df: DataFrame, features: Sequence[str], output: str = "features") -> DataFrame:
    """Pack ``features``, in order, into one vector column."""
    return VectorAssembler(inputCols=list(features), outputCol=output,
                           handleInvalid="error").transform(df)


def with_split(df: DataFrame, key: str, seed: int = 42, train_percent: int = 70) -> DataFrame:
    """Add ``is_train`` from the hash of ``key``."""
    return df.withColumn("is_train", is_train(key, seed, train_percent))


# --- least squares -------------------------------------------------------------------------


@dataclass
class RegressionResult:
    predictions: DataFrame        # key, label, prediction over test rows
    coefficients: DataFrame       # term, coefficient
    model: object


def linear_regression(df: DataFrame, key: str, label: str, features: Sequence[str],
                      seed: int = 42, train_percent: int = 90) -> RegressionResult:
    """Ordinary least squares with an intercept, no regularisation.

    Rows need the label and every feature. The normal-equation solver sums
    a features-squared Gramian in one distributed pass, so the fit costs one
    scan however many rows there are.
    """
    rows = with_split(non_null_rows(df, [label, *features]), key, seed, train_percent)
    data = assemble(rows.select(key, label, *features, "is_train"), features)
    lr = LinearRegression(featuresCol="features", labelCol=label, predictionCol="prediction",
                          regParam=0.0, elasticNetParam=0.0, fitIntercept=True,
                          solver="normal")
    model = _fit(lr, data.where("is_train"))
    preds = (model.transform(data.where(~F.col("is_train")))
             .select(key, F.col(label).alias("label"), "prediction"))
    spark = df.sparkSession
    terms = [(name, float(w)) for name, w in zip(features, model.coefficients.toArray())]
    terms.append(("intercept", float(model.intercept)))
    coefficients = spark.createDataFrame(terms, "term string, coefficient double")
    return RegressionResult(preds, coefficients, model)


# --- classification ------------------------------------------------------------------------


@dataclass
class ClassifierResult:
    predictions: DataFrame        # key, true label text, predicted label text (test rows)
    confusion: DataFrame          # label, prediction, n
    accuracy: DataFrame           # accuracy, percent
    model: object


def _finish(preds: DataFrame, key: str, truth: str, predicted: str, model) -> ClassifierResult:
    out = preds.select(key, truth, predicted)
    return ClassifierResult(out, confusion_matrix(out, truth, predicted),
                            accuracy(out, truth, predicted), model)


def decision_tree(df: DataFrame, key: str, label_text: str, label_index,
                  features: Sequence[str], predicted: str, seed: int = 42,
                  train_percent: int = 70, max_depth: int = 5,
                  max_bins: int = 32) -> ClassifierResult:
    """A multiclass Gini tree on ``features``.

    ``label_index`` is a fitted frequency index of ``label_text``; its
    labels decode predictions back to names.
    """
    rows = with_split(non_null_rows(df, features), key, seed, train_percent)
    data = assemble(label_index.transform(rows), features)
    tree = DecisionTreeClassifier(labelCol=label_index.getOutputCol(), featuresCol="features",
                                  impurity="gini", maxDepth=max_depth, maxBins=max_bins,
                                  seed=MODEL_SEED)
    model = _fit(tree, data.where("is_train"))
    decode = IndexToString(inputCol="prediction", outputCol=predicted,
                           labels=label_index.labels)
    preds = decode.transform(model.transform(data.where(~F.col("is_train"))))
    return _finish(preds, key, label_text, predicted, model)


def pca_projection(df: DataFrame, features: Sequence[str], k: int = 3,
                   prefix: str = "pc", fit_on: DataFrame | None = None) -> DataFrame:
    """Project raw (uncentred) features on the top ``k`` eigenvectors of their
    sample covariance; adds ``pc1 .. pck``.

    The covariance is a features-by-features matrix summed in one pass, so
    its size depends on the number of features only.
    """
    data = assemble(df, features, "_features")
    model = _fit(PCA(k=k, inputCol="_features", outputCol="_pca"),
                 data if fit_on is None else assemble(fit_on, features, "_features"))
    out = model.transform(data).withColumn("_pca", vector_to_array("_pca"))
    return out.select(*df.columns, *[F.col("_pca")[i].alias(f"{prefix}{i + 1}")
                                     for i in range(k)])


def forest_on_components(df: DataFrame, key: str, label_index, features: Sequence[str],
                         decode: dict[str, str], truth: str, predicted: str,
                         pca_scope: str = "train", k: int = 3, seed: int = 42,
                         train_percent: int = 70, num_trees: int = 20,
                         max_depth: int = 5) -> ClassifierResult:
    """A random forest on the top ``k`` principal components of ``features``.

    ``pca_scope="all"`` fits the components on every row before the split;
    ``"train"`` fits them with the forest, on training rows only, as one
    pipeline applied to the test rows. ``decode`` maps indexed label text
    (such as ``"1.0"``) to the reported value.
    """
    rows = with_split(non_null_rows(df, features), key, seed, train_percent)
    rows = label_index.transform(rows)
    forest = RandomForestClassifier(labelCol=label_index.getOutputCol(), featuresCol="pcs",
                                    numTrees=num_trees, maxDepth=max_depth,
                                    featureSubsetStrategy="auto", impurity="gini",
                                    seed=MODEL_SEED)
    assembler = VectorAssembler(inputCols=list(features), outputCol="_features")
    pca = PCA(k=k, inputCol="_features", outputCol="pcs")
    if pca_scope == "all":
        data = assembler.transform(rows)
        pca_model = _fit(pca, data)
        data = pca_model.transform(data)
        model = _fit(forest, data.where("is_train"))
        scored = model.transform(data.where(~F.col("is_train")))
    elif pca_scope == "train":
        model = _fit(Pipeline(stages=[assembler, pca, forest]), rows.where("is_train"))
        scored = model.transform(rows.where(~F.col("is_train")))
    else:
        raise ValueError("pca_scope must be 'all' or 'train'")
    to_text = IndexToString(inputCol="prediction", outputCol="_predicted_index",
                            labels=label_index.labels)
    mapping = F.create_map(*[F.lit(x) for kv in decode.items() for x in kv])
    preds = (to_text.transform(scored)
             .withColumn(predicted, mapping[F.col("_predicted_index")]))
    return _finish(preds, key, truth, predicted, model)


def fit_naive_bayes_text(train: DataFrame, label: str, text: str,
                         num_features: int = DEFAULT_NUM_BUCKETS) -> PipelineModel:
    """Fit word splitting, hashing, IDF and multinomial naive Bayes on ``train`` as one pipeline."""
    return _fit(Pipeline(stages=[
        Tokenizer(inputCol=text, outputCol="_words"),
        HashingTF(inputCol="_words", outputCol="_tf", numFeatures=num_features),
        IDF(inputCol="_tf", outputCol="_tfidf", minDocFreq=0),
        NaiveBayes(featuresCol="_tfidf", labelCol=label, smoothing=1.0,
                   modelType="multinomial"),
    ]), train)


def naive_bayes_text(df: DataFrame, key: str, label: str, text: str, seed: int = 42,
                     train_percent: int = 70,
                     num_features: int = DEFAULT_NUM_BUCKETS) -> ClassifierResult:
    """Multinomial naive Bayes on TF-IDF of hashed words.

    Tokenizer, term hashing, IDF and the model form one pipeline fitted on
    training rows only, then applied to the test rows.
    """
    rows = with_split(df.where(F.col(label).isNotNull()), key, seed, train_percent)
    model = fit_naive_bayes_text(rows.where("is_train"), label, text, num_features)
    preds = model.transform(rows.where(~F.col("is_train")))
    return _finish(preds, key, label, "prediction", model)


# --- clustering ----------------------------------------------------------------------------


def kmeans_segments(df: DataFrame, key: str, features: Sequence[str], k: int = 4,
                    seed: int = 1, max_iter: int = 20) -> DataFrame:
    """Fit Euclidean k-means on rows with every feature and assign the same
    rows: ``key, cluster``."""
    data = assemble(non_null_rows(df.select(key, *features), features), features)
    model = _fit(KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features",
                        predictionCol="cluster", distanceMeasure="euclidean"), data)
    return model.transform(data).select(key, F.col("cluster").cast("int").alias("cluster"))


def cluster_sizes(assignments: DataFrame, cluster: str = "cluster") -> DataFrame:
    """Rows per cluster: ``cluster, n``."""
    return assignments.groupBy(cluster).agg(F.count(F.lit(1)).alias("n"))
