"""Predict the star rating of a critical review from its text."""

from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.functions.text import words
from starledger.operators.reviews import filter_one_to_three_stars
from starledger.schemas import REVIEW_POSITION_KEY


def predict_ratings(
    reviews: DataFrame, training_cutoff: date, num_features: int = 1 << 16
) -> DataFrame:
    """Train on critical reviews dated before ``training_cutoff`` and predict ratings for the remaining ones.

    The model is multinomial naive Bayes over the hashed words of the body and title. It is fitted in
    a single aggregation, and its size depends only on ``num_features``.
    """
    critical_reviews = (
        filter_one_to_three_stars(reviews)
        .select(*REVIEW_POSITION_KEY, "review_date", "comment", "overall")
        .distinct()
    )
    is_training = F.col("review_date") < training_cutoff
    training_set = critical_reviews.filter(is_training)
    scoring_set = critical_reviews.filter(F.col("review_date").isNull() | ~is_training)

    training_ratings = (
        filter_one_to_three_stars(reviews)
        .filter(is_training)
        .select("rating")
        .distinct()
    )
    ratings = sorted(rating for (rating,) in training_ratings.collect())
    if len(ratings) < 2:
        return scoring_set.select(
            *REVIEW_POSITION_KEY,
            F.lit(min(ratings, default=1)).alias("predicted_rating")
        )

    def extract_features(df: DataFrame) -> DataFrame:
        terms = F.concat(
            F.array_distinct(words(F.col("comment"))),
            F.array_distinct(words(F.col("overall"))),
        )
        hashing_tf = HashingTF(
            inputCol="terms", outputCol="features", numFeatures=num_features
        )
        return hashing_tf.transform(
            df.select(*REVIEW_POSITION_KEY, terms.alias("terms"))
        )

    label = (F.array_position(F.lit(ratings), F.col("rating")) - 1).cast("double")
    model = NaiveBayes(probabilityCol="", rawPredictionCol="").fit(
        extract_features(training_set).withColumn("label", label)
    )
    predicted_rating = F.get(F.lit(ratings), F.col("prediction").cast("int"))
    return model.transform(extract_features(scoring_set)).select(
        *REVIEW_POSITION_KEY, predicted_rating.alias("predicted_rating")
    )
