"""Topic modelling for critical reviews."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.analytics.complaints import count_word_mentions
from starledger.operators.reviews import deduplicate_reviews
from starledger.operators.skew import skew_aware_join, with_prefix_sum, top_n_per_group
from starledger.sources.scratch import materialize

_LABEL_WORDS = 8
# Exponent applied to word loadings in the topic mix, so that many weak words do not outweigh a few strong ones.
_SHARPNESS = 4
_ROWS_PER_BLOCK = 1_000_000


def compute_topic_mix(
    reviews: DataFrame, topics: int = 8, min_excess: float = 2.0, max_iter: int = 15
) -> DataFrame:
    """Return each topic's top words and ``share`` of the topic mix, for every product with at least one word.

    A topic is a set of words overrepresented in the same products by at least ``min_excess`` standard
    deviations. Generic phrases are equally frequent everywhere, so they form no topic. Non-negative ALS
    factorises the product-word matrix of excess mentions. A product's shares sum to 1 and default to the global
    shares if none of its words belongs to a topic. If no word is overrepresented, all words form a single topic.
    """
    mentions = materialize(count_word_mentions(deduplicate_reviews(reviews)))
    excess_mentions = materialize(_compute_excess_mentions(mentions, min_excess))
    if excess_mentions.isEmpty():
        loadings = mentions.groupBy("word").agg(
            F.lit(0).alias("topic"), F.count("*").cast("double").alias("loading")
        )
    else:
        loadings = _factorize(excess_mentions, topics, max_iter)
    loadings = materialize(loadings)

    sort_order = [F.desc("loading"), "word"]
    top_words = (
        top_n_per_group(loadings, ["topic"], sort_order, _LABEL_WORDS)
        .orderBy(*sort_order)
        .collect()
    )
    max_loadings = {row.topic: row.loading for row in top_words if row.place == 1} or {
        0: 1.0
    }
    labels = [
        ", ".join(
            row.word
            for row in top_words
            if row.topic == t and row.loading > max_loadings[t] / 2
        )
        for t in max_loadings
    ]

    word_weights = (
        F.when(F.col("topic") == t, F.pow(F.col("loading") / max_loading, _SHARPNESS))
        for t, max_loading in max_loadings.items()
    )
    weighted_sums = F.array(
        *(F.sum(weight.otherwise(0.0) * F.col("mentions")) for weight in word_weights)
    ).alias("evidence")
    topic_scores = materialize(
        skew_aware_join(mentions, loadings, ["word"], "left")
        .groupBy("merchandise")
        .agg(weighted_sums)
    )
    global_scores = topic_scores.agg(
        *(
            F.coalesce(F.sum(F.col("evidence")[t]), F.lit(1.0))
            for t in range(len(max_loadings))
        )
    ).first()

    prior = F.lit([score / sum(global_scores) for score in global_scores])
    topic = F.col("topic")
    smoothed_total = F.aggregate("evidence", F.lit(1.0), lambda acc, x: acc + x)
    return topic_scores.select(
        "merchandise",
        smoothed_total.alias("whole"),
        F.posexplode("evidence").alias("topic", "part"),
    ).select(
        "merchandise",
        "topic",
        F.lit(labels)[topic].alias("topic_words"),
        ((F.col("part") + prior[topic]) / F.col("whole")).alias("share"),
    )


def _compute_excess_mentions(mentions: DataFrame, min_excess: float) -> DataFrame:
    """Return product-word pairs mentioned more than their marginal totals predict, scored on the Anscombe scale."""
    word = F.col("word")
    total_mentions = F.sum("mentions")
    content_words = mentions.filter(
        (F.length(word) > 1)
        & ~word.isin(StopWordsRemover.loadDefaultStopWords("english"))
    )
    with_totals = skew_aware_join(
        content_words,
        content_words.groupBy("merchandise").agg(total_mentions.alias("of_product")),
        ["merchandise"],
    )
    with_totals = skew_aware_join(
        with_totals,
        content_words.groupBy("word").agg(total_mentions.alias("of_word")),
        ["word"],
    )
    expected = (
        F.col("of_word")
        / content_words.agg(total_mentions).scalar()
        * F.col("of_product")
    )
    excess = 2 * (F.sqrt(F.col("mentions") + 3 / 8) - F.sqrt(expected + 3 / 8))
    return with_totals.select("merchandise", "word", excess.alias("excess")).filter(
        F.col("excess") >= min_excess
    )


def _factorize(excess_mentions: DataFrame, topics: int, max_iter: int) -> DataFrame:
    """Fit ALS and assign each overrepresented word to the ``topic`` with its highest ``loading``."""

    def build_index(column: str) -> DataFrame:
        distinct_values = (
            excess_mentions.select(column).distinct().withColumn("count", F.lit(1))
        )
        indexed = with_prefix_sum(
            distinct_values, [], F.pmod(F.xxhash64(column), F.lit(1 << 14)), [column]
        )
        return materialize(
            indexed.select(
                column, F.col("rows_before").cast("int").alias(f"{column}_no")
            )
        )

    word_index = build_index("word")
    matrix_entries = skew_aware_join(
        skew_aware_join(excess_mentions, word_index, ["word"]),
        build_index("merchandise"),
        ["merchandise"],
    )
    num_blocks = excess_mentions.count() // _ROWS_PER_BLOCK + 1
    model = ALS(
        rank=topics,
        maxIter=max_iter,
        implicitPrefs=True,
        nonnegative=True,
        regParam=0.01,
        seed=0,
        userCol="merchandise_no",
        itemCol="word_no",
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
    ).fit(matrix_entries.withColumn("rating", F.log1p("excess")))
    loading = F.array_max("features")
    factors = model.itemFactors.join(
        word_index, F.col("id") == F.col("word_no")
    ).filter(loading > 0)
    topic = F.array_position("features", loading)
    return factors.select(
        "word", topic.alias("topic"), loading.cast("double").alias("loading")
    )
