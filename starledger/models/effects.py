"""Product ratings adjusted for reviewer bias."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starledger.operators.reviews import filter_named_reviewers, deduplicate_reviews
from starledger.operators.skew import skew_aware_join
from starledger.sources.scratch import materialize


def compute_adjusted_ratings(
    reviews: DataFrame, penalty: float = 5.0, tolerance: float = 1e-9
) -> DataFrame:
    """Return each product's mean rating and its rating adjusted for reviewer bias.

    Fits ``rating = overall mean + product effect + reviewer effect`` by least squares with a ridge
    ``penalty`` on all effects. Given the product effects, each reviewer effect has a closed form.
    Substituting it leaves one linear system over the products, which is solved iteratively on Spark
    until no product's residual exceeds ``tolerance`` stars.
    """
    cells = materialize(
        deduplicate_reviews(filter_named_reviewers(reviews))
        .groupBy("merchandise", "customer")
        .agg(F.count("*").alias("n"), F.sum("rating").alias("stars"))
    )
    n, stars = F.col("n"), F.col("stars")
    global_mean = cells.select(F.sum(stars) / F.sum(n)).first()[0] or 0.0

    reviewers = cells.groupBy("customer").agg(
        (F.sum(n) + penalty).alias("person_weight"),
        (F.sum(stars) - global_mean * F.sum(n)).alias("person_excess"),
        (F.count("*") > 1).alias("links_products"),
    )
    cells = skew_aware_join(cells, reviewers, ["customer"])
    weight_fraction = n / F.col("person_weight")
    # Single-product reviewers add no off-diagonal terms, so they are absorbed into that product's diagonal entry.
    diagonal = (
        F.sum(n - F.when(F.col("links_products"), 0).otherwise(n * weight_fraction))
        + penalty
    )
    products = materialize(
        cells.groupBy("merchandise").agg(
            F.sum(n).alias("review_count"),
            (F.sum(stars) / F.sum(n)).alias("mean_rating"),
            F.sqrt(diagonal).alias("scale"),
            F.sum(
                stars - global_mean * n - weight_fraction * F.col("person_excess")
            ).alias("excess"),
        )
    )
    scale = F.col("scale")
    edges = materialize(
        skew_aware_join(
            cells.filter("links_products"), products, ["merchandise"]
        ).select(
            "merchandise",
            "customer",
            (n / (scale * F.sqrt("person_weight"))).alias("weight"),
        )
    )

    initial_state = products.withColumns(
        {"solution": F.lit(0.0), "residual": F.col("excess") / scale}
    ).drop("excess")
    solved = _solve_conjugate_gradient(initial_state, edges, tolerance)
    adjusted = (global_mean + F.col("solution") / scale).alias("adjusted_rating")
    return solved.select("merchandise", "review_count", "mean_rating", adjusted)


def _solve_conjugate_gradient(
    initial_state: DataFrame, edges: DataFrame, tolerance: float, max_steps: int = 1000
) -> DataFrame:
    """Solve ``(I - W W') solution = residual``, where ``edges`` holds the entries of W.

    Each iteration materializes one table with a row per product. The inner products needed for the next
    iteration are observed during that write, so only a few scalars are collected to the driver.
    """
    residual = F.col("residual")
    direction = F.col("direction")
    matvec = F.col("image")
    state = initial_state.withColumn("direction", residual)
    for _ in range(max_steps):
        observation = Observation()
        state = materialize(
            _apply_linear_operator(state, edges).observe(
                observation,
                F.max(F.abs(residual) / F.col("scale")).alias("worst"),
                F.sum(residual * residual).alias("rr"),
                F.sum(direction * matvec).alias("di"),
                F.sum(residual * matvec).alias("ri"),
                F.sum(matvec * matvec).alias("ii"),
            )
        )
        metrics = observation.get
        if not metrics.get("worst") or metrics["worst"] <= tolerance:
            return state
        alpha = metrics["rr"] / metrics["di"]
        beta = max(
            1
            - (2 * alpha * metrics["ri"] - alpha * alpha * metrics["ii"])
            / metrics["rr"],
            0.0,
        )
        state = state.withColumns(
            {
                "solution": F.col("solution") + alpha * direction,
                "residual": residual - alpha * matvec,
            }
        ).withColumn("direction", residual + beta * direction)
    raise ArithmeticError(
        f"the product effects did not settle within {max_steps} steps"
    )


def _apply_linear_operator(state: DataFrame, edges: DataFrame) -> DataFrame:
    """Set ``image`` to ``(I - W W') direction`` by aggregating per reviewer and then per product."""
    weight = F.col("weight")
    with_direction = skew_aware_join(
        edges, state.select("merchandise", "direction"), ["merchandise"]
    )
    reviewer_sums = with_direction.groupBy("customer").agg(
        F.sum(weight * F.col("direction")).alias("load")
    )
    with_reviewer_sums = skew_aware_join(edges, reviewer_sums, ["customer"])
    product_sums = with_reviewer_sums.groupBy("merchandise").agg(
        F.sum(weight * F.col("load")).alias("echo")
    )
    matvec = F.col("direction") - F.coalesce("echo", F.lit(0.0))
    return (
        state.join(product_sums, "merchandise", "left")
        .withColumn("image", matvec)
        .drop("echo")
    )
