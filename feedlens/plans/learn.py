"""Learned jobs: a feed-category model from entry text, and clusters of unmatched entries.

Both use Spark ML, so fitting is distributed: the model's statistics are
aggregated across partitions and only its parameters (bounded by the hashed
feature width and the category count) reach the driver.
"""

from __future__ import annotations


from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, IndexToString, Normalizer, RegexTokenizer, StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.operators.encoders import Encoder, HashedBagOfWords, embedding

FEATURES = 1 << 18


def labelled_entries(cleaned: DataFrame, feed_sources: DataFrame) -> DataFrame:
    """Cleaned entries with their feed's editorial category (null when it has none)."""
    cats = feed_sources.select("feed_id", "category")
    return cleaned.join(cats, "feed_id", "left").select(
        "entry_id", "feed_id", "category",
        F.concat_ws(" ", F.col("title_text"), F.col("content_text")).alias("text"),
    )


def category_pipeline() -> Pipeline:
    """Tokens of letters and digits, hashed term counts, IDF weights, naive Bayes."""
    return Pipeline(stages=[
        StringIndexer(inputCol="category", outputCol="label", handleInvalid="skip"),
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[\p{L}\p{N}]+", gaps=False),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=FEATURES),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=0.1),
    ])


def held_out(df: DataFrame, folds: int = 5) -> DataFrame:
    return df.filter(F.col("entry_id") % folds == 0)


def training(df: DataFrame, folds: int = 5) -> DataFrame:
    return df.filter(F.col("entry_id") % folds != 0)


def train_category_model(labelled: DataFrame, model_path: str | None = None) -> tuple[PipelineModel, DataFrame]:
    """Fit on labelled entries outside the held-out fold; predict the held-out fold.

    Returns the model and ``(entry_id, category, predicted)`` for held-out
    entries. The model is saved to ``model_path`` when given.
    """
    known = labelled.filter(F.col("category").isNotNull())
    model = category_pipeline().fit(training(known))
    if model_path:
        model.write().save(model_path)
    return model, predict(model, held_out(known)).select("entry_id", "category", "predicted")


def predict(model: PipelineModel, entries: DataFrame) -> DataFrame:
    """Add ``predicted``: the category the model gives each entry's text."""
    labels = model.stages[0].labels
    # The indexer stage needs a category column; entries to predict may lack one.
    rows = entries if "category" in entries.columns else entries.withColumn("category", F.lit(None).cast("string"))
    stages = model.stages[1:]
    scored = PipelineModel(stages).transform(rows)
    back = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    return back.transform(scored)


def predict_uncategorised(model: PipelineModel, labelled: DataFrame) -> DataFrame:
    """Predicted category of every entry whose feed has no editorial category."""
    todo = labelled.filter(F.col("category").isNull())
    out = predict(model, todo)
    return out.select(
        "entry_id", "feed_id", "predicted",
        F.array_max(vector_to_array("probability")).alias("probability"),
    )


def cluster_vectors(
    texts: DataFrame, text_col: str = "text", encoder: Encoder = HashedBagOfWords(), k: int = 20,
    seed: int = 7, max_iterations: int = 50,
) -> DataFrame:
    """K-means clusters of unit-length text vectors (cosine geometry).

    There are ``k`` clusters, or as many as texts if these are fewer; k-means moves
    the centres up to ``max_iterations`` times.
    Texts whose vector is all zeros form their own cluster, -1.
    """
    vec = texts.withColumn("vec", embedding(text_col, encoder))
    nonzero = vec.filter(F.exists("vec", lambda x: x != 0))
    n = nonzero.count()
    empty = vec.filter(~F.exists("vec", lambda x: x != 0)).select(
        *texts.columns, F.lit(-1).alias("cluster")
    )
    if n == 0:
        clustered = empty
    else:
        k = min(k, n)
        unit = Normalizer(inputCol="raw", outputCol="features", p=2.0).transform(
            nonzero.withColumn("raw", array_to_vector("vec"))
        )
        model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", maxIter=max_iterations).fit(unit)
        clustered = model.transform(unit).select(*texts.columns, F.col("cluster").cast("int").alias("cluster"))
        clustered = clustered.unionByName(empty)
    sizes = clustered.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    return clustered.join(sizes, "cluster")
