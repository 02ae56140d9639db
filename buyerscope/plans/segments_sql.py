"""DuckDB reference queries for the segment labelling and reporting jobs."""

from buyerscope.plans.retailer_sql import (
    IS_VALID,
    TILL_SCORES,
    WEB_SEGMENTS,
    exact_sum,
    features,
    round_to_hundredths,
    labelled,
    build_segmentation_ctes,
)

_SCORED_COLUMNS = (
    "customer_id, recency, frequency, monetary, r_score, f_score, m_score, rfm_score"
)

SEGMENTS_FROM_CENTRES = f"""WITH {WEB_SEGMENTS}
    SELECT {_SCORED_COLUMNS}, cluster, recency_scaled, frequency_scaled, monetary_scaled, segment,
        cluster_quality_score
    FROM labelled"""

SEGMENTS_PREVIEW = f"{SEGMENTS_FROM_CENTRES} ORDER BY customer_id LIMIT 10"

SEGMENT_SUMMARY = f"""WITH {WEB_SEGMENTS}
    SELECT segment, count(*) AS customer_count, {round_to_hundredths("avg(recency)")} AS avg_recency,
        {round_to_hundredths("avg(frequency)")} AS avg_frequency,
        {round_to_hundredths(exact_sum("monetary") + " / count(*)")} AS avg_monetary,
        {round_to_hundredths("avg(rfm_score)")} AS avg_rfm_score
    FROM labelled GROUP BY segment"""

EXPORT_SUMMARY = SEGMENT_SUMMARY

STRATEGY_REPORT = f"""WITH {WEB_SEGMENTS}
    SELECT segment, sort_order, count(customer_id) AS customer_count, strategy
    FROM segment_strategies LEFT JOIN labelled USING (segment) GROUP BY ALL"""

EXPORT_CUSTOMERS = f"""WITH {WEB_SEGMENTS}
    SELECT {_SCORED_COLUMNS}, cluster, segment, cluster_quality_score,
        row_number() OVER (ORDER BY segment, monetary DESC, customer_id) AS row_no
    FROM labelled"""

TOP_CUSTOMERS_PER_SEGMENT = f"""WITH {WEB_SEGMENTS}
    SELECT segment,
        row_number() OVER (PARTITION BY segment ORDER BY monetary DESC, customer_id) AS place,
        customer_id, recency, frequency, monetary, rfm_score
    FROM labelled QUALIFY place <= 100"""

SEGMENT_DASHBOARD_CUBE = f"""WITH {WEB_SEGMENTS},
    described AS (
        SELECT labelled.*, opt_in, coalesce(market, 'unknown') AS area,
            coalesce(signup_channel, 'unknown') AS channel
        FROM labelled LEFT JOIN shoppers USING (customer_id))
    SELECT grouping(segment, area, channel)::BIGINT AS rollup_level,
        coalesce(segment, 'all') AS segment, coalesce(area, 'all') AS market,
        coalesce(channel, 'all') AS signup_channel, count(*) AS customers,
        count(*) FILTER (opt_in) AS opted_in, {exact_sum("monetary")} AS total_monetary,
        avg(recency) AS avg_recency, avg(frequency) AS avg_frequency,
        avg(rfm_score) AS avg_rfm_score, median(monetary) AS median_monetary
    FROM described GROUP BY CUBE (segment, area, channel)"""

SEGMENT_MONTHLY_REVENUE = f"""WITH {WEB_SEGMENTS},
    months AS (
        SELECT date_trunc('month', order_ts)::DATE AS order_month, segment, count(*) AS order_count,
            count(DISTINCT customer_id) AS buyers, {exact_sum("amount")} AS revenue
        FROM web_orders JOIN labelled USING (customer_id) GROUP BY 1, 2)
    SELECT this.*,
        this.revenue / sum(this.revenue) OVER (PARTITION BY this.order_month) AS revenue_share,
        coalesce(prior.revenue, 0) AS previous_revenue
    FROM months AS this LEFT JOIN months AS prior ON prior.segment = this.segment
        AND prior.order_month + INTERVAL 1 MONTH = this.order_month"""

_STAFF_GROUPS = f"""{TILL_SCORES},
    grouped AS (
        SELECT scored.*, crm_group AS cluster FROM scored LEFT JOIN shoppers USING (customer_id))"""

ASSIGN_SEGMENTS = f"""WITH {_STAFF_GROUPS}, {labelled("grouped")}
    SELECT * FROM labelled UNION ALL BY NAME SELECT * FROM grouped WHERE cluster IS NULL"""

CLUSTER_LABELS = f"""WITH {_STAFF_GROUPS}, {labelled("grouped")}
    SELECT cluster, count(*) AS customers, avg(recency) AS avg_recency,
        avg(frequency) AS avg_frequency, {exact_sum("monetary")} / count(*) AS avg_monetary,
        avg(r_score) AS avg_r_score, avg(f_score) AS avg_f_score, avg(m_score) AS avg_m_score,
        avg(rfm_score) AS avg_rfm_score, cluster_quality_score AS quality_score, segment
    FROM labelled GROUP BY ALL"""

CLUSTER_PROFILE = f"SELECT * EXCLUDE (quality_score, segment) FROM ({CLUSTER_LABELS})"

CLUSTER_RANKING = f"""
    SELECT cluster, row_number() OVER (ORDER BY quality_score DESC, avg_rfm_score DESC,
        avg_monetary DESC, avg_frequency DESC, cluster) AS place, quality_score, segment
    FROM ({CLUSTER_LABELS})"""

LABEL_WEIGHT_SENSITIVITY = f"""WITH {_STAFF_GROUPS},
    triples AS (
        SELECT n // 11 AS r_tenths, n % 11 AS f_tenths, 10 - r_tenths - f_tenths AS m_tenths
        FROM range(121) AS pairs(n) WHERE m_tenths >= 0),
    weighed AS (SELECT *, unnest((SELECT list(triples) FROM triples), max_depth := 2) FROM grouped),
    {labelled("weighed", "r_tenths, f_tenths", tuple(f"{x}_tenths / 10" for x in "rfm"))},
    usual AS (
        SELECT customer_id, segment AS usual_segment FROM labelled
        WHERE r_tenths = 4 AND f_tenths = 3)
    SELECT r_tenths, f_tenths, m_tenths,
        max(cluster) FILTER (segment = 'Champions') AS champion_cluster,
        max(cluster) FILTER (segment = 'Lost Customers') AS lost_cluster,
        count(*) FILTER (segment = 'At-Risk') AS at_risk_customers,
        count(*) FILTER (segment <> usual_segment) AS moved_customers
    FROM triples LEFT JOIN labelled USING (r_tenths, f_tenths, m_tenths)
        LEFT JOIN usual USING (customer_id)
    GROUP BY ALL"""

SEGMENT_RECOMMENDATIONS = f"""WITH
    renamed AS (
        SELECT o_orderkey, o_custkey AS customer_id, o_orderdate AS order_ts, o_totalprice AS amount
        FROM orders),
    valid AS (SELECT * FROM renamed WHERE {IS_VALID}),
    features AS (SELECT customer_id, {features("DATE '2001-08-02'")} FROM valid GROUP BY ALL),
    {build_segmentation_ctes("features")},
    bought AS (
        SELECT DISTINCT customer_id, l_partkey AS product_id
        FROM valid JOIN lineitem ON o_orderkey = l_orderkey WHERE l_partkey IS NOT NULL),
    popular AS (
        SELECT segment, product_id, count(*) AS buyers
        FROM bought JOIN labelled USING (customer_id) GROUP BY ALL)
    SELECT customer_id,
        row_number() OVER (PARTITION BY customer_id ORDER BY buyers DESC, product_id) AS place,
        segment, product_id, buyers
    FROM labelled JOIN popular USING (segment) ANTI JOIN bought USING (customer_id, product_id)
    QUALIFY place <= 5"""
