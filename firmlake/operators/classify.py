"""Job-title classification: tokens, hashed TF-IDF features and naive Bayes.

Titles are tokenised with built-in expressions (no Python UDF): lower-cased
Latin words and digits, plus single Han characters and Han character bigrams,
which carry most of the meaning of short Chinese titles without a dictionary.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_FEATURES = 1 << 18


def title_tokens(title: Column) -> Column:
    """Latin words, Han characters and Han bigrams of a title."""
    latin = F.regexp_extract_all(F.lower(title), F.lit("[a-z0-9+#]+"), 0)
    han = F.regexp_replace(title, "[^\\p{IsHan}]", "")
    n = F.length(han)
    chars = F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), lambda i: F.substring(han, i, 1))
    bigrams = F.transform(F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))), lambda i: F.substring(han, i, 2))
    both = F.concat(latin, chars, F.when(n >= 2, bigrams).otherwise(F.array().cast("array<string>")))
    return F.filter(F.coalesce(both, F.array().cast("array<string>")), lambda t: t != "")


def with_tokens(df: DataFrame, title_col: str = "title") -> DataFrame:
    return df.withColumn("tokens", title_tokens(F.col(title_col)))


def feature_stages(num_features: int = NUM_FEATURES):
    return [
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features"),
    ]


def fit_features(df: DataFrame, num_features: int = NUM_FEATURES) -> PipelineModel:
    """Fit hashed term frequencies and the inverse document frequency over titles."""
    return Pipeline(stages=feature_stages(num_features)).fit(with_tokens(df))


def fit_classifier(labelled: DataFrame, label_col: str = "label", smoothing: float = 1.0,
                   num_features: int = NUM_FEATURES) -> PipelineModel:
    """Fit TF-IDF plus multinomial naive Bayes on titles with a class label.

    Labels are indexed explicitly (the class set is small) and predictions are
    mapped back to the original label, so any class numbering works.
    """
    indexer = StringIndexer(inputCol="_label_text", outputCol="_label_index", stringOrderType="alphabetAsc",
                            handleInvalid="keep")
    nb = NaiveBayes(featuresCol="features", labelCol="_label_index", predictionCol="_prediction_index",
                    smoothing=smoothing, modelType="multinomial")
    data = with_tokens(labelled).withColumn("_label_text", F.col(label_col).cast("string"))
    fitted_indexer = indexer.fit(data)
    back = IndexToString(inputCol="_prediction_index", outputCol="prediction", labels=fitted_indexer.labels)
    return Pipeline(stages=[fitted_indexer, *feature_stages(num_features), nb, back]).fit(data)


def predict(model: PipelineModel, df: DataFrame, out_col: str = "predicted") -> DataFrame:
    """Add the predicted class (as int); drops the intermediate feature columns."""
    src = with_tokens(df)
    if "_label_text" not in src.columns:
        src = src.withColumn("_label_text", F.lit(None).cast("string"))
    scored = model.transform(src)
    return scored.select(*df.columns, F.col("prediction").cast("int").alias(out_col))
