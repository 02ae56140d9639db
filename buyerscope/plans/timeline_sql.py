"""DuckDB reference queries for the jobs that track customers and segments over time."""

from buyerscope.plans.retailer_sql import (
    ANALYSIS_TIME,
    MID_YEAR_SEGMENTS,
    MID_YEAR_TIME,
    TILL_ORDERS,
    WEB_ORDERS,
    exact_sum,
    features,
    scored,
    build_segmentation_ctes,
)


def _build_feature_snapshots_cte(
    orders_table: str, start_date: str, step_months: int, since: str = "order_ts"
) -> str:
    """Build ``features`` snapshots every ``step_months`` from ``start_date`` to the analysis date."""
    return f"""dates AS (
        SELECT day::DATE AS as_of FROM generate_series(
            TIMESTAMP '{start_date}', {ANALYSIS_TIME}, INTERVAL {step_months} MONTH) AS days(day)),
    features AS (
        SELECT as_of, customer_id, {features("as_of")}
        FROM dates JOIN {orders_table} ON order_ts < as_of AND order_ts >= {since}
        GROUP BY as_of, customer_id)"""


RFM_MONTHLY_SNAPSHOTS = f"""WITH {TILL_ORDERS}, {_build_feature_snapshots_cte("till_orders", "2024-02-01", 1)},
    {scored("features", by="as_of")}
    SELECT * FROM scored"""

INCREMENTAL_RFM_MERGE = f"""WITH {TILL_ORDERS}
    SELECT customer_id, min(order_ts) AS first_order_ts, max(order_ts) AS last_order_ts,
        {features()}, count(DISTINCT date_trunc('quarter', received_at)) AS deliveries
    FROM till_orders GROUP BY customer_id"""

SEGMENT_TABLE_UPSERT = f"""WITH {WEB_ORDERS},
    {_build_feature_snapshots_cte("web_orders", "2025-12-01", 1, since="as_of - 365")},
    {build_segmentation_ctes("features", by="as_of")},
    states AS (
        SELECT customer_id, max(segment) FILTER (as_of < {ANALYSIS_TIME}) AS old_segment,
            max(segment) FILTER (as_of = {ANALYSIS_TIME}) AS new_segment
        FROM labelled GROUP BY customer_id)
    SELECT customer_id, CASE WHEN old_segment IS NULL THEN 'insert'
        WHEN new_segment IS NULL THEN 'delete' ELSE 'update' END AS change_type,
        old_segment, new_segment
    FROM states WHERE old_segment IS DISTINCT FROM new_segment"""

SEGMENT_MIGRATION = f"""WITH {WEB_ORDERS}, {_build_feature_snapshots_cte("web_orders", "2025-07-01", 6)},
    {build_segmentation_ctes("features", by="as_of")},
    moves AS (
        SELECT segment AS to_segment, monetary,
            lag(segment, 1, 'New') OVER (PARTITION BY customer_id ORDER BY as_of) AS from_segment
        FROM labelled QUALIFY as_of = {ANALYSIS_TIME})
    SELECT from_segment, to_segment, count(*) AS customers, {exact_sum("monetary")} AS monetary,
        count(*) / sum(count(*)) OVER (PARTITION BY from_segment) AS share
    FROM moves GROUP BY from_segment, to_segment"""

SEGMENT_HISTORY = f"""WITH {WEB_ORDERS}, {_build_feature_snapshots_cte("web_orders", "2024-04-01", 3)},
    {build_segmentation_ctes("features", by="as_of")},
    stays AS (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY as_of)
            - row_number() OVER (PARTITION BY customer_id, segment ORDER BY as_of) AS stay
        FROM labelled)
    SELECT customer_id, min(as_of) AS valid_from,
        lead(min(as_of)) OVER (PARTITION BY customer_id ORDER BY min(as_of)) AS valid_to,
        segment, count(*) AS quarters
    FROM stays GROUP BY customer_id, segment, stay"""

FEATURE_DRIFT = f"""WITH {TILL_ORDERS},
    {_build_feature_snapshots_cte("till_orders", "2025-01-01", 12, since="as_of - INTERVAL 1 YEAR")},
    stacked AS (
        SELECT as_of < {ANALYSIS_TIME} AS is_baseline,
            unnest(['recency', 'frequency', 'monetary']) AS feature,
            unnest([recency, frequency, monetary]) AS value
        FROM features),
    deciles AS (
        SELECT feature, [ordered[ceil(j * len(ordered) / 10)::INT] FOR j IN range(1, 10)] AS cuts
        FROM (SELECT feature, list(value ORDER BY value) AS ordered FROM stacked
            WHERE is_baseline GROUP BY feature)),
    binned AS (
        SELECT feature, is_baseline, 1 + len([cut FOR cut IN cuts IF cut < value]) AS bin
        FROM stacked JOIN deciles USING (feature)),
    counts AS (
        SELECT feature, bin, count(*) FILTER (is_baseline) AS baseline_customers,
            count(*) FILTER (NOT is_baseline) AS current_customers
        FROM (SELECT feature, unnest(range(1, 11)) AS bin FROM deciles)
            LEFT JOIN binned USING (feature, bin)
        GROUP BY feature, bin),
    shares AS (
        SELECT *, (baseline_customers + 0.5) / (sum(baseline_customers) OVER bins + 5) AS b,
            (current_customers + 0.5) / (sum(current_customers) OVER bins + 5) AS c
        FROM counts WINDOW bins AS (PARTITION BY feature))
    SELECT * EXCLUDE (b, c), (c - b) * ln(c / b) AS psi_term FROM shares"""

COHORT_RETENTION = f"""WITH {TILL_ORDERS},
    cohorts AS (
        SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
        FROM (SELECT customer_id, date_trunc('month', min(order_ts))::DATE AS cohort_month
            FROM till_orders GROUP BY customer_id))
    SELECT cohort_month, date_diff('month', cohort_month, order_ts) AS months_since, cohort_size,
        count(DISTINCT customer_id) AS active_customers,
        count(DISTINCT customer_id) / cohort_size AS retention, {exact_sum("amount")} AS revenue
    FROM till_orders JOIN cohorts USING (customer_id) GROUP BY 1, 2, 3"""

SEGMENT_RETENTION = f"""WITH {MID_YEAR_SEGMENTS},
    members AS (SELECT segment, customer_id, unnest([30, 90, 180]) AS horizon FROM labelled),
    outcomes AS (
        SELECT segment, horizon, count(DISTINCT members.customer_id) AS customers,
            count(DISTINCT later.customer_id) AS returned, {exact_sum("amount")} AS revenue
        FROM members LEFT JOIN web_orders AS later ON later.customer_id = members.customer_id
            AND order_ts >= {MID_YEAR_TIME} AND order_ts < {MID_YEAR_TIME} + to_days(horizon)
        GROUP BY segment, horizon)
    SELECT segment, horizon::BIGINT AS horizon_days, customers, returned,
        returned / customers AS return_rate, revenue, revenue / customers AS revenue_per_customer
    FROM outcomes"""

PURCHASE_GAPS = f"""WITH {TILL_ORDERS},
    gaps AS (
        SELECT customer_id, order_ts, epoch_us(order_ts)
            - lag(epoch_us(order_ts)) OVER (PARTITION BY customer_id ORDER BY order_ts) AS gap
        FROM till_orders)
    SELECT customer_id, count(gap) AS gaps, avg(gap) / 86400e6 AS mean_gap_days,
        median(gap) / 86400e6 AS median_gap_days, max(gap) / 86400e6 AS max_gap_days,
        epoch_us({ANALYSIS_TIME}) - epoch_us(max(order_ts)) > 2 * median(gap) AS overdue
    FROM gaps GROUP BY customer_id HAVING count(gap) > 0"""
