"""DuckDB reference queries for the non-iterative clustering jobs."""

from buyerscope.plans.retailer_sql import SQUARED_DISTANCE, WEB_SEGMENTS

SCALED_FEATURES = f"""WITH {WEB_SEGMENTS}
    SELECT * EXCLUDE (r_score, f_score, m_score, rfm_score) FROM scaled"""

KMEANS_ASSIGNMENTS = f"""WITH {WEB_SEGMENTS}
    SELECT customer_id, near[1].number AS cluster, near[1].distance AS distance,
        near[2].number AS next_cluster, near[2].distance AS next_distance
    FROM (SELECT customer_id, (
            SELECT list_sort(list({{'distance': sqrt({SQUARED_DISTANCE}), 'number': cluster_no}}))
            FROM persona_centres) AS near
        FROM scaled)"""

CLUSTER_OUTLIERS = f"""WITH {WEB_SEGMENTS},
    means AS (
        SELECT cluster, avg(recency_scaled) AS recency_z, avg(frequency_scaled) AS frequency_z,
            avg(monetary_scaled) AS monetary_z
        FROM clustered GROUP BY cluster),
    measured AS (
        SELECT customer_id, recency, frequency, monetary, cluster,
            sqrt({SQUARED_DISTANCE}) AS distance
        FROM clustered JOIN means USING (cluster))
    SELECT *, avg(distance) OVER members + 3 * stddev_pop(distance) OVER members AS threshold
    FROM measured WINDOW members AS (PARTITION BY cluster) QUALIFY distance > threshold + 1e-9"""
