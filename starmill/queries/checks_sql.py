"""DuckDB SQL for the 55 data quality checks, one query each, over the tables defined by `layers_sql.warehouse`."""

_RATINGS = "1, 2, 3, 4, 5"
_SENTIMENTS = "'positive', 'neutral', 'negative'"
_CATEGORIES = "'Electronics', 'Home_and_Kitchen'"

_NOT_NULL_COLUMNS = {
    "reviews_enriched": """event_id user_id product_id event_type rating sentiment category verified_purchase
        helpful_vote event_datetime review_year review_month review_day day_of_week data_source ingestion_ts
        avg_product_rating total_reviews_product""",
    "dim_date": "date_key date year month quarter",
    "dim_product": "product_id category avg_rating reviews",
    "dim_user": "user_id reviews avg_rating",
    "dim_category": "category reviews",
    "fact_reviews": "review_key user_id product_id date_key rating sentiment category",
}
_UNIQUE_COLUMNS = {
    "reviews_enriched": "event_id",
    "dim_date": "date_key",
    "dim_user": "user_id",
    "dim_category": "category",
    "fact_reviews": "review_key",
}
_ACCEPTED_VALUES = (
    ("reviews_enriched", "rating", _RATINGS),
    ("reviews_enriched", "sentiment", _SENTIMENTS),
    ("reviews_enriched", "category", _CATEGORIES),
    ("reviews_enriched", "event_type", "'review', 'purchase', 'view'"),
    ("reviews_enriched", "day_of_week", "1, 2, 3, 4, 5, 6, 7"),
    ("dim_product", "category", _CATEGORIES),
    ("dim_category", "category", _CATEGORIES),
    ("fact_reviews", "rating", _RATINGS),
    ("fact_reviews", "sentiment", _SENTIMENTS),
    ("fact_reviews", "category", _CATEGORIES),
)

# (table, column, check name, violation condition), where `v` is a column value and `n` is its row count.
_CHECKS = (
    *(
        (table, column, "not_null", "v IS NULL")
        for table, columns in _NOT_NULL_COLUMNS.items()
        for column in columns.split()
    ),
    *(
        (table, column, "unique", "v IS NOT NULL AND n > 1")
        for table, column in _UNIQUE_COLUMNS.items()
    ),
    *(
        (table, column, "accepted_values", f"v NOT IN ({values})")
        for table, column, values in _ACCEPTED_VALUES
    ),
    (
        "reviews_enriched",
        "event_id",
        "relationships",
        "NOT EXISTS (FROM reviews_raw WHERE event_id = v)",
    ),
)


def _build_violations_sql(table: str, column: str, condition: str) -> str:
    return f'(SELECT "{column}" AS v, count(*) AS n FROM {table} GROUP BY ALL) WHERE {condition}'


def _build_failing_values_sql(
    table: str, column: str, check_name: str, condition: str
) -> str:
    return f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, '{check_name}' AS check_name,
               v::VARCHAR AS failing_value, n AS row_count
        FROM {_build_violations_sql(table, column, condition)}
    """


def _build_check_result_sql(
    table: str, column: str, check_name: str, condition: str
) -> str:
    layer = "silver" if table == "reviews_enriched" else "gold"
    severity, failure_status = (
        ("warn", "warn") if check_name == "relationships" else ("error", "fail")
    )
    failures_sql = (
        "count(*)"
        if check_name in ("unique", "accepted_values")
        else "coalesce(sum(n), 0)::BIGINT"
    )
    return f"""
        SELECT '{layer}' AS layer, '{table}' AS table_name, '{column}' AS column_name, '{check_name}' AS check_name,
               '{severity}' AS severity, {failures_sql} AS failures, if(count(*) = 0, 'pass', '{failure_status}') AS status
        FROM {_build_violations_sql(table, column, condition)}
    """


FAILING_VALUES_SQL = (
    f"({' UNION ALL '.join(_build_failing_values_sql(*check) for check in _CHECKS)})"
)
CHECK_RESULTS_SQL = (
    f"({' UNION ALL '.join(_build_check_result_sql(*check) for check in _CHECKS)})"
)
