"""Text analytics and search over critical reviews."""

from collections.abc import Sequence
from functools import reduce
from itertools import groupby
from math import log
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.functions.text import words
from starledger.operators.reviews import deduplicate_reviews
from starledger.operators.skew import skew_aware_join, top_n_per_group
from starledger.schemas import REVIEW_CONTENT_COLUMNS, REVIEW_POSITION_KEY
from starledger.sources.scratch import materialize

# Keywords that may indicate a safety hazard.
WATCH_WORDS = ("fire", "smoke", "sparks", "burn", "shock", "melted")

# Standard BM25 parameters: term-frequency saturation and length normalization.
_BM25_K1, _BM25_B = 1.2, 0.75


def count_word_mentions(reviews: DataFrame) -> DataFrame:
    """Count the rows whose comment contains each word, per product, as ``mentions``."""
    product_words = reviews.select(
        "merchandise",
        F.explode(F.array_distinct(words(F.col("comment")))).alias("word"),
    )
    return product_words.groupBy("merchandise", "word").agg(
        F.count("*").alias("mentions")
    )


def compute_tfidf(reviews: DataFrame) -> DataFrame:
    """Return ``count_word_mentions`` with each word's document frequency (``products``) and TF-IDF ``score``.

    Each product is treated as one document. Words found in every product have zero IDF and are excluded.
    """
    mentions = materialize(count_word_mentions(reviews))
    total_products = mentions.select("merchandise").distinct().count()
    doc_frequencies = (
        mentions.groupBy("word")
        .agg(F.count("*").alias("products"))
        .filter(F.col("products") < total_products)
    )
    score = F.col("mentions") * F.log(total_products / F.col("products"))
    return skew_aware_join(mentions, doc_frequencies, ["word"]).withColumn(
        "score", score
    )


def find_distinctive_terms(
    reviews: DataFrame, top_n: int = 10, min_mentions: int = 2
) -> DataFrame:
    """Return the ``top_n`` words in each product's reviews, ranked by TF-IDF."""
    tfidf = compute_tfidf(deduplicate_reviews(reviews)).filter(
        F.col("mentions") >= min_mentions
    )
    top_terms = top_n_per_group(
        tfidf, ["merchandise"], [F.round("score", 6).desc(), "word"], top_n
    )
    return top_terms.select("merchandise", "place", "word", "mentions", "score")


def find_trending_words(
    reviews: DataFrame,
    recent_days: int = 28,
    baseline_days: int = 84,
    min_count: int = 5,
    min_lift: int = 2,
) -> DataFrame:
    """Find words whose share of recent reviews is at least ``min_lift`` times their share in the preceding period."""
    max_review_date = reviews.select(F.max("review_date")).scalar()
    reviews_in_range = deduplicate_reviews(
        reviews.filter(
            F.col("review_date")
            > F.date_sub(max_review_date, recent_days + baseline_days)
        )
    )
    # Add an empty-string sentinel to every review so that its row holds the totals for both periods.
    mentions = reviews_in_range.select(
        (F.datediff(max_review_date, "review_date") < recent_days).alias("is_recent"),
        F.explode(F.array_union(words(F.col("comment")), F.lit([""]))).alias("word"),
    )
    counts = materialize(
        mentions.groupBy("word").agg(
            F.count_if("is_recent").alias("recent_count"),
            F.count_if(~F.col("is_recent")).alias("earlier_count"),
        )
    )
    _, recent_total, baseline_total = counts.filter(F.col("word") == "").first() or (
        "",
        0,
        0,
    )
    observed = (F.col("recent_count") + 1).cast("decimal(18,0)") * (baseline_total + 1)
    expected = (F.col("earlier_count") + 1).cast("decimal(18,0)") * (recent_total + 1)
    is_trending = (
        (F.col("word") != "")
        & (F.col("recent_count") >= min_count)
        & (observed >= expected * min_lift)
    )
    return counts.filter(is_trending).withColumn(
        "lift", observed.cast("double") / expected.cast("double")
    )


def search(reviews: DataFrame, queries: Sequence[str], top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` stored reviews for each query, ranked by BM25.

    All queries share one scan that reduces each review to its length and query term frequencies,
    so review text is never shuffled.
    """
    terms_by_query = {query: _extract_search_terms(query) for query in queries}
    column_by_term = {
        term: f"term_{i}"
        for i, term in enumerate(sorted(set().union(*terms_by_query.values())))
    }

    tokens = reviews.select(
        *REVIEW_POSITION_KEY, words(F.col("comment")).alias("words")
    )
    term_frequencies = [
        (F.size("words") - F.size(F.array_remove("words", term))).alias(name)
        for term, name in column_by_term.items()
    ]
    documents = materialize(
        tokens.select(
            *REVIEW_POSITION_KEY, F.size("words").alias("length"), *term_frequencies
        ).distinct()
    )
    corpus_stats = (
        documents.filter(F.col("length") > 0)
        .agg(
            F.count("*").alias("documents"),
            F.avg("length").alias("mean_length"),
            *(
                F.count_if(F.col(name) > 0).alias(name)
                for name in column_by_term.values()
            ),
        )
        .first()
    )

    def score_term(col_name: str) -> Column:
        idf = log(
            1
            + (corpus_stats["documents"] - corpus_stats[col_name] + 0.5)
            / (corpus_stats[col_name] + 0.5)
        )
        length_norm = _BM25_K1 * (
            1 - _BM25_B + _BM25_B * F.col("length") / (corpus_stats["mean_length"] or 1)
        )
        return idf * (_BM25_K1 + 1) * F.col(col_name) / (F.col(col_name) + length_norm)

    scores = [
        reduce(add, (score_term(column_by_term[term]) for term in terms), F.lit(0.0))
        for terms in terms_by_query.values()
    ]
    score_by_query = F.map_from_arrays(F.lit(list(terms_by_query)), F.array(*scores))
    hits = documents.select(
        *REVIEW_POSITION_KEY, F.explode(score_by_query).alias("search_text", "score")
    ).filter(F.col("score") > 0)
    top_hits = top_n_per_group(
        hits, ["search_text"], [F.round("score", 6).desc(), *REVIEW_POSITION_KEY], top_n
    )
    return top_hits.select("search_text", "place", *REVIEW_POSITION_KEY, "score")


def _extract_search_terms(query: str) -> list[str]:
    tokens = (
        "".join(chars).lower()
        for is_letter, chars in groupby(query, str.isalpha)
        if is_letter
    )
    return list(dict.fromkeys(tokens))


def find_watch_word_mentions(
    reviews: DataFrame, watch_words: Sequence[str] = WATCH_WORDS
) -> DataFrame:
    """Count reviews with a whole-word match in the body or title, per product and watch word."""
    keywords = [word.lower() for word in watch_words]
    text = F.concat_ws(" ", "comment", "overall")
    # Prefilter by substring to skip expensive tokenization for most reviews. Strip trailing Greek sigmas,
    # which have two lowercase forms.
    is_candidate = reduce(
        or_, (F.lower(text).contains(word.rstrip("σς")) for word in keywords)
    )
    return (
        reviews.filter(is_candidate)
        .select(
            *REVIEW_CONTENT_COLUMNS,
            F.explode(F.array_intersect(words(text), F.lit(keywords))).alias("word"),
        )
        .distinct()
        .groupBy("merchandise", "word")
        .agg(
            F.count("*").alias("review_count"),
            F.min("review_date").alias("first_date"),
            F.max("review_date").alias("last_date"),
        )
    )


def find_frequent_trigrams(
    reviews: DataFrame, inverse_support: int = 1000
) -> DataFrame:
    """Find word trigrams with a relative frequency of about ``1 / inverse_support`` or more, per star rating.

    Each task keeps a fixed-size frequent-items sketch per rating, so trigram rows are never shuffled.
    With ``11 * inverse_support`` counters the count error is below a quarter of the threshold: every
    trigram that meets the threshold is reported, and none below half of it.
    """
    tokens = deduplicate_reviews(reviews).select(
        "rating", words(F.col("comment")).alias("words")
    )
    start = F.explode(
        F.when(F.size("words") >= 3, F.sequence(F.lit(1), F.size("words") - 2))
    )
    trigrams = tokens.withColumn("start", start).select(
        "rating", F.array_join(F.slice("words", "start", 3), " ").alias("phrase")
    )
    top_k_agg = F.call_function(
        "approx_top_k",
        F.col("phrase"),
        F.lit(2 * inverse_support),
        F.lit(11 * inverse_support),
    )
    sketches = trigrams.groupBy("rating").agg(
        top_k_agg.alias("frequent"), F.count("*").alias("phrase_total")
    )
    trigram_counts = sketches.select(
        "rating", F.inline("frequent").alias("phrase", "occurrences"), "phrase_total"
    )
    return trigram_counts.filter(
        F.col("occurrences") >= 0.75 * F.col("phrase_total") / inverse_support
    )
