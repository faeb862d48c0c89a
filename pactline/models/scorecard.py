"""Logistic regression on categorical features that bounds model size without dropping values."""

from collections.abc import Mapping

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pactline.functions.columns import ColumnOrName, as_column, alias_columns
from pactline.functions.text import label_blank

Features = Mapping[str, ColumnOrName]

_TEXT_HASH_BUCKETS = 1 << 14
# L2 penalty, expressed as the precision of a normal prior. Regularization is strong because a
# record observed over several weeks yields multiple training examples but only one outcome.
_PRIOR_PRECISION = 16.0


def build_feature_columns(
    fixed_features: Features, text_features: Features
) -> list[Column]:
    """Encode features as two arrays of categories such as ``geo=EMEA``. Blank is its own category.

    ``fixed_features`` have a small, fixed set of values, each with its own coefficient.
    ``text_features`` hold arbitrary CRM values, so they are hashed into a fixed number of buckets.
    """
    return alias_columns(
        bands=_encode_categories(fixed_features),
        texts=_encode_categories(text_features),
    )


def with_probability(df: DataFrame, train_df: DataFrame, label_col: str) -> DataFrame:
    """Train on all of ``train_df`` and add the predicted probability to ``df`` as ``chance``.

    Falls back to a Laplace-smoothed base rate unless the training data contains both classes.
    """
    num_examples, num_positives = train_df.agg(
        F.count("*"), F.count_if(label_col)
    ).first()
    if num_positives in (0, num_examples):
        return df.withColumn("chance", F.lit((num_positives + 1) / (num_examples + 2)))

    # Collapse duplicates into weighted examples so solver passes don't scale with the row count.
    weighted_examples = train_df.groupBy(
        "bands", "texts", F.col(label_col).cast("int").alias("label")
    ).count()
    stages = [
        CountVectorizer(inputCol="bands", outputCol="band_flags"),
        HashingTF(
            inputCol="texts", outputCol="text_flags", numFeatures=_TEXT_HASH_BUCKETS
        ),
        VectorAssembler(inputCols=["band_flags", "text_flags"], outputCol="features"),
        LogisticRegression(
            weightCol="count",
            regParam=_PRIOR_PRECISION / num_examples,
            standardization=False,
            tol=1e-4,
        ),
    ]
    scored = Pipeline(stages=stages).fit(weighted_examples).transform(df)
    return scored.select(*df.columns, vector_to_array("probability")[1].alias("chance"))


def _encode_categories(features: Features) -> Column:
    values = {
        name: label_blank(as_column(col).cast("string"))
        for name, col in features.items()
    }
    return F.array(
        [F.concat(F.lit(f"{name}="), value) for name, value in values.items()]
    )
