"""Product recommendations from association rules between products that users review close together.

A rule requires enough users who reviewed both products within a few reviews of each other (support), and that they
make up a large enough share of the antecedent product's users (confidence). A candidate's score for a user is the
summed confidence of all rules from that user's products to the candidate. Popular products also score their share of
all reviews, which backfills every list. The cost is linear in the number of reviews: no step generates all pairs of a
user's products or scores the whole catalogue per user.

Spark sizes tasks by their input, but each user or review explodes into many candidates. Steps with high fan-out
therefore derive their partition count from the expected output rows, which keeps task size bounded as the data grows.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmill.concurrency import run_concurrently
from starmill.functions.measures import total
from starmill.operators.frames import union_all
from starmill.operators.joins import HOT_KEY_ROWS, join_null_safe, join_skewed_lookup
from starmill.operators.ranking import top_per_group, with_position
from starmill.sources.scratch import checkpoint_to_parquet

RULE_STEPS = 4
MIN_SUPPORT, MIN_CONFIDENCE = 2, 0.05
# Shrink the confidence of rules backed by few users, since small counts are mostly noise.
_DISCOUNT, _DAMPING = 0.75, 5
_PAGE_SIZE = 4
ROWS_PER_TASK = 500_000


def recommend(reviews: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` products that each user has not reviewed, or all of them if there are fewer than `k`."""
    spark = reviews.sparkSession
    history = checkpoint_to_parquet(
        reviews.groupBy("user_id", "product_id").agg(
            F.min("timestamp").alias("timestamp")
        )
    )
    popularity = history.groupBy("product_id").agg(F.count("*").alias("users"))
    pairs, ranked, users, history_rows = run_concurrently(
        spark,
        lambda: checkpoint_to_parquet(
            count_cooccurrences(history).filter(F.col("support") >= MIN_SUPPORT)
        ),
        lambda: with_position(popularity, [F.desc("users"), "product_id"]),
        lambda: checkpoint_to_parquet(
            history.groupBy("user_id").agg(F.count("*").alias("products"))
        ),
        history.count,
    )
    rules = checkpoint_to_parquet(_rules_per_product(pairs, ranked.drop("position")))
    rule_rows = rules.agg(total(F.col("users") * F.size("rules"))).first()[0]
    popular_rows = history_rows + users.count() * (k + _PAGE_SIZE - 1)
    popularity_scores = ranked.withColumn(
        "score", F.col("users") / max(history_rows, 1)
    )
    candidates = [
        _rule_candidates(history, rules, _task_count(spark, history_rows + rule_rows)),
        _popularity_candidates(
            users, popularity_scores, k, _task_count(spark, popular_rows)
        ),
    ]
    top_k = _top_k_per_user(
        union_all(candidates),
        users,
        k,
        _task_count(spark, rule_rows + popular_rows + history_rows),
    )
    return top_k.select("user_id", "rank", "product_id", "score")


def count_cooccurrences(
    history: DataFrame, block_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Count the users (`support`) who reviewed each product pair (`low`, `high`) at most `RULE_STEPS` reviews apart.

    Rows are sorted by user and time, then split into blocks that each overlap the start of the next. This spreads a
    long history across tasks, and the result does not depend on `block_rows`.
    """
    indexed = with_position(history, ["user_id", "timestamp", "product_id"])
    own_block, first_block = (
        F.expr(f"greatest(position - {offset}, 0) div {block_rows}")
        for offset in (0, RULE_STEPS)
    )
    blocks = indexed.withColumn("block", F.explode(F.sequence(first_block, own_block)))
    blocks = blocks.repartition(
        _task_count(history.sparkSession, history.count() * RULE_STEPS), "block"
    )
    window = Window.partitionBy("block").orderBy("position")
    following = (
        F.lead(F.struct("user_id", "product_id"), step).over(window)
        for step in range(1, RULE_STEPS + 1)
    )
    pairs = blocks.withColumn("following", F.array(*following)).filter(
        F.col("block") == own_block
    )
    pairs = pairs.withColumn("next", F.explode("following")).filter(
        "next.user_id = user_id"
    )
    low, high = (
        func("product_id", "next.product_id") for func in (F.least, F.greatest)
    )
    return pairs.groupBy(low.alias("low"), high.alias("high")).agg(
        F.count("*").alias("support")
    )


def _rules_per_product(pairs: DataFrame, popularity: DataFrame) -> DataFrame:
    """Return each product with its `users` count and the `rules` that have it as their antecedent."""
    directed = pairs.selectExpr(
        "stack(2, low, high, high, low) AS (product_id, leads_to)", "support"
    )
    joined = join_skewed_lookup(
        directed,
        popularity,
        ["product_id"],
        weight=F.col("users"),
        spread_by=["leads_to"],
    )
    confidence = (F.col("support") - _DISCOUNT) / (F.col("users") + _DAMPING)
    rule = F.struct(F.col("leads_to").alias("product_id"), confidence.alias("score"))
    rules = joined.filter(confidence >= MIN_CONFIDENCE).select(
        "product_id", rule.alias("rule")
    )
    # A user supports at most 2 * RULE_STEPS pairs per product, bounding the list at 2 * RULE_STEPS / MIN_CONFIDENCE.
    aggregates = [F.max("users").alias("users"), F.collect_list("rule").alias("rules")]
    return union_all([popularity, rules]).groupBy("product_id").agg(*aggregates)


def _rule_candidates(history: DataFrame, rules: DataFrame, tasks: int) -> DataFrame:
    """Generate one candidate per rule of each reviewed product, plus a -inf score that excludes the product itself."""
    joined = join_skewed_lookup(
        history,
        rules,
        ["product_id"],
        weight=F.col("users"),
        spread_by=["user_id"],
        tasks=tasks,
    )
    exclusion = F.struct("product_id", F.lit(-math.inf).alias("score"))
    return joined.select("user_id", F.inline(F.array_append("rules", exclusion)))


def _popularity_candidates(
    users: DataFrame, ranked: DataFrame, k: int, tasks: int
) -> DataFrame:
    """Generate candidates from the pages covering the top n + k products, so a user who reviewed n gets `k` new ones."""
    pages = ranked.groupBy(F.floor(F.col("position") / _PAGE_SIZE).alias("page")).agg(
        F.collect_list(F.struct("product_id", "score")).alias("entries")
    )
    salted = users.withColumn(
        "strand", F.explode(F.sequence(F.lit(0), _salt_bucket_count() - 1))
    )
    page_ids = F.sequence(
        "strand",
        F.floor((F.col("products") + k - 1) / _PAGE_SIZE),
        _salt_bucket_count(),
    )
    user_pages = salted.repartition(tasks, "user_id", "strand").select(
        "user_id", F.explode(page_ids).alias("page")
    )
    # Earlier pages match more users, so they are the hottest join keys.
    weight = 1 / (F.col("page") + 1)
    joined = join_skewed_lookup(
        user_pages,
        pages,
        ["page"],
        weight=weight,
        spread_by=["user_id"],
        hot_from=0,
        tasks=tasks,
    )
    return joined.select("user_id", F.inline("entries"))


def _top_k_per_user(
    candidates: DataFrame, users: DataFrame, k: int, tasks: int
) -> DataFrame:
    """Return each user's top `k` products by total score, ranking within each salt bucket and then across buckets."""
    # Small enough to broadcast: at most one row per `HOT_KEY_ROWS` reviews.
    hot_users = F.broadcast(users.filter(_salt_bucket_count() > 1))
    salt = F.coalesce(
        F.pmod(F.hash("product_id"), _salt_bucket_count()), F.lit(0)
    ).alias("strand")
    salted = join_null_safe(candidates, hot_users, ["user_id"], "left").select(
        *candidates.columns, salt
    )
    # Round so that floating-point summation order does not affect ties.
    score = (F.rint(F.sum("score") * 1e12) / 1e12).alias("score")
    scored = (
        salted.repartition(tasks, "user_id", "strand")
        .groupBy("user_id", "strand", "product_id")
        .agg(score)
    )
    order = [F.desc("score"), "product_id"]
    bucket_top_k = top_per_group(
        scored.filter("score >= 0"), ["user_id", "strand"], order, k
    )
    return top_per_group(
        bucket_top_k.select(*candidates.columns).repartition(tasks, "user_id"),
        ["user_id"],
        order,
        k,
    )


def _task_count(spark: SparkSession, rows: int) -> int:
    """Return a task count that uses every core and limits each task to about `ROWS_PER_TASK` rows."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_TASK))


def _salt_bucket_count() -> Column:
    """Return the number of salt buckets needed to spread a hot user's pages and candidates across tasks."""
    return F.ceil(F.col("products") / HOT_KEY_ROWS)
