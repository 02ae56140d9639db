"""DuckDB reference queries for the exact RFM feature and scoring jobs."""

from buyerscope.plans.retailer_sql import (
    IS_VALID,
    RUN_ORDERS,
    TILL_FEATURES,
    TILL_ORDERS,
    TILL_SCORES,
    UPLOADS,
    WEB_ORDERS,
    exact_sum,
    features,
    scored,
)

RFM_FEATURES = f"WITH {TILL_FEATURES} SELECT * FROM features"

RFM_FEATURES_ALL_SOURCES = f"""WITH {TILL_ORDERS}, {WEB_ORDERS}, {UPLOADS}
    SELECT customer_id, {features()}, count(DISTINCT source) AS sources FROM (
        SELECT customer_id, order_ts, amount, 'tills' AS source FROM till_orders
        UNION ALL SELECT customer_id, order_ts, amount, 'web' FROM web_orders
        UNION ALL SELECT customer_id, order_ts, amount, 'files' FROM uploaded_orders)
    GROUP BY customer_id"""

RFM_RANKS = f"""WITH {TILL_FEATURES}
    SELECT *, row_number() OVER (ORDER BY recency, customer_id) AS recency_rank,
        row_number() OVER (ORDER BY frequency, customer_id) AS frequency_rank,
        row_number() OVER (ORDER BY monetary, customer_id) AS monetary_rank
    FROM features"""

RFM_SCORES = f"WITH {TILL_SCORES} SELECT * FROM scored"

RFM_SCORES_ORDERS = f"""WITH
    renamed AS (
        SELECT o_custkey AS customer_id, o_orderdate AS order_ts, o_totalprice AS amount
        FROM orders),
    features AS (
        SELECT customer_id, {features("DATE '2001-08-02'")} FROM renamed
        WHERE {IS_VALID} GROUP BY customer_id),
    {scored("features")}
    SELECT * FROM scored"""

RFM_SCORES_EVENTS = f"""WITH
    renamed AS (
        SELECT user_id AS customer_id, ts AS order_ts, value AS amount FROM events
        WHERE event_type = 'purchase'),
    features AS (
        SELECT customer_id, {features("DATE '2024-01-31'")} FROM renamed
        WHERE {IS_VALID} GROUP BY customer_id),
    {scored("features")}
    SELECT * FROM scored"""

RFM_SCORES_BY_MARKET = f"""WITH {TILL_SCORES},
    located AS (
        SELECT customer_id, recency, frequency, monetary, rfm_score AS overall_rfm_score,
            coalesce(market, 'unknown') AS market
        FROM scored LEFT JOIN shoppers USING (customer_id)),
    {scored("located", "in_market", by="market")}
    SELECT customer_id, market, r_score, f_score, m_score, rfm_score, overall_rfm_score
    FROM in_market"""

RFM_SCORES_PER_RUN = f"""WITH {TILL_ORDERS}, {RUN_ORDERS},
    features AS (
        SELECT run_name, customer_id, {features("analysis_date")} FROM run_orders
        WHERE analysis_date > end_date GROUP BY run_name, analysis_date, customer_id),
    {scored("features", by="run_name")}
    SELECT * FROM scored WHERE rfm_score IS NOT NULL"""

RFM_SCORE_GRID = f"""WITH {TILL_SCORES},
    grid AS (
        SELECT cell // 16 + 1 AS r_score, cell // 4 % 4 + 1 AS f_score, cell % 4 + 1 AS m_score
        FROM range(64) AS cells(cell))
    SELECT r_score, f_score, m_score, count(customer_id) AS customers,
        coalesce(sum(frequency), 0)::BIGINT AS order_count, {exact_sum("monetary")} AS monetary,
        count(customer_id) / (SELECT count(*) FROM scored) AS customer_share
    FROM grid LEFT JOIN scored USING (r_score, f_score, m_score) GROUP BY 1, 2, 3"""

SCORE_BOUNDARIES = f"""WITH {TILL_SCORES},
    stacked AS (
        SELECT 'recency' AS feature, r_score AS score, recency::DOUBLE AS value FROM scored
        UNION ALL SELECT 'frequency', f_score, frequency FROM scored
        UNION ALL SELECT 'monetary', m_score, monetary FROM scored)
    SELECT feature, score, count(*) AS customers, min(value) AS min_value, max(value) AS max_value,
        count(*) FILTER (scores > 1) AS split_customers
    FROM (SELECT *, count(DISTINCT score) OVER (PARTITION BY feature, value) AS scores FROM stacked)
    GROUP BY feature, score"""

SPEND_CONCENTRATION = f"""WITH {TILL_FEATURES},
    percents AS (
        SELECT top_percent, count(*) AS customers, {exact_sum("monetary")} AS monetary,
            min(monetary) AS min_monetary
        FROM (SELECT *, ceil(100 * row_number() OVER (ORDER BY monetary DESC, customer_id)
            / count(*) OVER ())::BIGINT AS top_percent FROM features)
        GROUP BY top_percent)
    SELECT *, sum(monetary) OVER (ORDER BY top_percent) / nullif(sum(monetary) OVER (), 0)
        AS cumulative_share
    FROM percents"""
