"""DuckDB reference queries for the streaming jobs' output after all input has been processed."""

from buyerscope.plans.intake_sql import CLEAN_TRANSACTIONS
from buyerscope.plans.marketing_sql import VALID_CONTACTS
from buyerscope.plans.retailer_sql import (
    ANALYSIS_TIME,
    MID_YEAR_SEGMENTS,
    SQUARED_DISTANCE,
    TILL_ORDERS,
    WEB_ORDERS,
    WEB_SEGMENTS,
    exact_sum,
    features,
)

STREAM_CLEAN_TRANSACTIONS = CLEAN_TRANSACTIONS

STREAM_RFM_FEATURES = f"""WITH {TILL_ORDERS}
    SELECT customer_id, max(order_ts) AS last_order_ts, {features()}
    FROM till_orders GROUP BY customer_id"""

_FROZEN_Z_SCORES = ", ".join(
    f"""({feature} - (SELECT avg({feature}) FROM features))
        / (SELECT coalesce(nullif(stddev_pop({feature}), 0), 1) FROM features) AS {feature}_scaled"""
    for feature in ("recency", "frequency", "monetary")
)

STREAM_SEGMENT_SCORING = f"""WITH {MID_YEAR_SEGMENTS},
    today AS (
        SELECT *, {_FROZEN_Z_SCORES}
        FROM (SELECT customer_id, {features()} FROM web_orders GROUP BY customer_id)),
    assigned AS (
        SELECT *, (SELECT cluster_no FROM persona_centres
            ORDER BY {SQUARED_DISTANCE}, cluster_no LIMIT 1) AS cluster
        FROM today)
    SELECT customer_id, recency, frequency, monetary, cluster, segment
    FROM assigned LEFT JOIN (SELECT DISTINCT cluster, segment FROM labelled) USING (cluster)"""

STREAM_DAILY_REVENUE = f"""WITH {WEB_ORDERS},
    once AS (SELECT DISTINCT *, received_at > order_ts + INTERVAL 168 HOUR AS late FROM web_orders)
    SELECT order_ts::DATE AS order_date, coalesce(sales_channel, 'unknown') AS sales_channel,
        count(*) FILTER (NOT late) AS order_count, {exact_sum("if(late, 0, amount)")} AS revenue,
        count(*) FILTER (late) AS late_orders, {exact_sum("if(late, amount, 0)")} AS late_revenue
    FROM once GROUP BY 1, 2"""

STREAM_SEGMENT_ACTIVITY = f"""WITH {TILL_ORDERS}, {WEB_SEGMENTS}
    SELECT order_ts::DATE - days_back::INT AS window_start,
        coalesce(segment, 'Unsegmented') AS segment, count(*) AS order_count,
        {exact_sum("amount")} AS revenue, max(amount) AS max_amount
    FROM (SELECT *, unnest(range(7)) AS days_back FROM till_orders)
        LEFT JOIN labelled USING (customer_id)
    GROUP BY 1, 2"""

STREAM_LAPSE_ALERTS = f"""WITH {TILL_ORDERS}
    SELECT customer_id, order_ts AS last_order_ts, order_ts + INTERVAL 90 DAY AS lapsed_at,
        lead(order_ts) OVER (PARTITION BY customer_id ORDER BY order_ts) AS returned_at
    FROM (SELECT DISTINCT customer_id, order_ts FROM till_orders)
    QUALIFY lapsed_at < {ANALYSIS_TIME} AND coalesce(returned_at > lapsed_at, true)"""

STREAM_CAMPAIGN_CONVERSIONS = f"""WITH {WEB_ORDERS}, {VALID_CONTACTS}
    SELECT contact_id, purchase_id, campaign_id, customer_id, holdout, sent_at, order_ts, amount
    FROM contacts JOIN (SELECT DISTINCT * FROM web_orders) USING (customer_id)
    WHERE order_ts >= sent_at AND order_ts < sent_at + INTERVAL 14 DAY"""
