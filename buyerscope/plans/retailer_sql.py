"""Common table expressions (CTEs) shared by the DuckDB reference queries.

These deliberately use naive SQL (global windows, decimal sums and range joins) to verify the Spark
operators independently rather than mirror their implementation.
"""

ANALYSIS_TIME = "TIMESTAMP '2026-01-01'"
MID_YEAR_TIME = "TIMESTAMP '2025-07-01'"


def exact_sum(amount: str) -> str:
    return f"coalesce(sum(({amount})::VARCHAR::DECIMAL(38, 15)), 0)::VARCHAR::DOUBLE"


def round_to_hundredths(value: str) -> str:
    return f"round_even(({value}) * 100, 0) / 100"


def whole_days_between(start: str, end: str) -> str:
    return f"floor((epoch_us({end}::TIMESTAMP) - epoch_us({start})) / 86400e6)::BIGINT"


def features(analysis_time: str = ANALYSIS_TIME) -> str:
    """Build the SELECT list of RFM features for a query grouped by customer."""
    return f"""{whole_days_between("max(order_ts)", analysis_time)} AS recency,
        count(order_ts) AS frequency, {round_to_hundredths(exact_sum("amount"))} AS monetary"""


def scored(source: str, cte_name: str = "scored", by: str = "1") -> str:
    """Build a CTE that adds RFM quartile scores to ``source``, partitioned by ``by``."""

    def build_quartile_expr(feature: str) -> str:
        return f"""CASE WHEN count(*) OVER peers > 1 THEN greatest(1, ceil(
            4 * (row_number() OVER (peers ORDER BY {feature}, customer_id) - 1)
            / (count(*) OVER peers - 1)))::BIGINT END"""

    return f"""{cte_name} AS (
        SELECT *, r_score + f_score + m_score AS rfm_score FROM (
            SELECT *, 5 - {build_quartile_expr("recency")} AS r_score, {build_quartile_expr("frequency")} AS f_score,
                {build_quartile_expr("monetary")} AS m_score
            FROM {source} WINDOW peers AS (PARTITION BY {by})))"""


def labelled(
    source: str, by: str = "1", weights: tuple[str, ...] = ("0.4", "0.3", "0.3")
) -> str:
    """Build the ``labelled`` CTE: clustered ``source`` rows with a quality score and segment."""
    terms = (
        f"({weight})::DOUBLE * mean_{x}"
        for weight, x in zip(weights, "rfm", strict=True)
    )
    return f"""rated AS (
        SELECT *, {round_to_hundredths(" + ".join(terms))} AS cluster_quality_score FROM (
            SELECT *, avg(r_score) OVER members AS mean_r, avg(f_score) OVER members AS mean_f,
                avg(m_score) OVER members AS mean_m, avg(rfm_score) OVER members AS mean_total
            FROM {source} WHERE cluster IS NOT NULL
            WINDOW members AS (PARTITION BY {by}, cluster))),
    labelled AS (
        SELECT * EXCLUDE (mean_r, mean_f, mean_m, mean_total, cluster_quality_score), CASE
            WHEN cluster = first_value(cluster) OVER (
                PARTITION BY {by} ORDER BY cluster_quality_score, cluster) THEN 'Lost Customers'
            WHEN cluster = first_value(cluster) OVER (
                PARTITION BY {by} ORDER BY cluster_quality_score DESC, cluster) THEN 'Champions'
            WHEN mean_r <= 2.75 AND (mean_f >= 2.5 OR mean_m >= 2.5 OR mean_total >= 7)
                THEN 'At-Risk'
            ELSE 'Loyal Customers' END AS segment, cluster_quality_score
        FROM rated)"""


SQUARED_DISTANCE = """(recency_scaled - recency_z) ** 2 + (frequency_scaled - frequency_z) ** 2
    + (monetary_scaled - monetary_z) ** 2"""


def build_segmentation_ctes(source: str, by: str = "1") -> str:
    """Build CTEs that score, scale and cluster rows by nearest persona, ending in ``labelled``."""
    z_scores = ", ".join(
        f"""coalesce(({name} - avg({name}) OVER peers)
            / nullif(stddev_pop({name}) OVER peers, 0), 0) AS {name}_scaled"""
        for name in ("recency", "frequency", "monetary")
    )
    return f"""{scored(source, by=by)},
    scaled AS (SELECT *, {z_scores} FROM scored WINDOW peers AS (PARTITION BY {by})),
    clustered AS (
        SELECT *, (SELECT cluster_no FROM persona_centres
            ORDER BY {SQUARED_DISTANCE}, cluster_no LIMIT 1) AS cluster
        FROM scaled WHERE rfm_score IS NOT NULL),
    {labelled("clustered", by)}"""


def typed(source: str, cte_name: str) -> str:
    """Build a CTE that parses ``source``, adding ``typed_time``, ``typed_amount`` and ``valid``."""
    return rf"""{cte_name} AS (
        SELECT *, coalesce(
            customer_id IS NOT NULL AND typed_time IS NOT NULL AND typed_amount > 0, false) AS valid
        FROM (SELECT *,
            CASE WHEN regexp_full_match(order_ts, ' *\d{{4}}-\d\d-\d\d'
                    || '([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?(Z|[+-]\d\d:\d\d)?)? *')
                THEN try_cast(regexp_replace(trim(order_ts), '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
            END AS typed_time,
            CASE WHEN regexp_full_match(amount, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(try_cast(amount AS DOUBLE)) THEN try_cast(amount AS DOUBLE)
            END AS typed_amount
            FROM {source}))"""


TYPED_TILLS = typed("raw_transactions", "typed")

TILL_ORDERS = f"""{TYPED_TILLS},
    till_orders AS (
        SELECT customer_id, typed_time AS order_ts, typed_amount AS amount, sales_channel, note,
            received_at
        FROM typed WHERE valid)"""

TILL_FEATURES = f"""{TILL_ORDERS},
    features AS (SELECT customer_id, {features()} FROM till_orders GROUP BY customer_id)"""

TILL_SCORES = f"{TILL_FEATURES}, {scored('features')}"

IS_VALID = "customer_id IS NOT NULL AND order_ts IS NOT NULL AND isfinite(amount) AND amount > 0"

WEB_ORDERS = f"web_orders AS (SELECT * FROM purchases WHERE {IS_VALID})"

WEB_SEGMENTS = f"""{WEB_ORDERS},
    features AS (SELECT customer_id, {features()} FROM web_orders GROUP BY customer_id),
    {build_segmentation_ctes("features")}"""

MID_YEAR_SEGMENTS = f"""{WEB_ORDERS},
    features AS (
        SELECT customer_id, {features(MID_YEAR_TIME)} FROM web_orders
        WHERE order_ts < {MID_YEAR_TIME} GROUP BY customer_id),
    {build_segmentation_ctes("features")}"""

RUN_ORDERS = """run_orders AS (
    SELECT * FROM run_settings
    JOIN till_orders ON order_ts::DATE BETWEEN start_date AND end_date)"""

UPLOADS = rf"""file_lines AS (
        SELECT file_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
        FROM (SELECT file_id,
            string_split_regex(regexp_replace(csv_text, '^\x{{FEFF}}', ''), '\r?\n') AS lines
            FROM transaction_files)),
    split_lines AS (
        SELECT file_id, line_no, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
            CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
                nullif(replace(regexp_replace(field, '^"(.*)"$', '\1'), '""', '"'), '')
                FOR field IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^",]*),', 1)
            ] END AS fields
        FROM file_lines WHERE line <> ''),
    headers AS (SELECT file_id, fields AS names FROM split_lines WHERE is_header),
    uploaded_text AS (
        SELECT file_id, line_no, fields[list_position(names, 'CustomerID')] AS customer_id,
            fields[list_position(names, 'OrderDate')] AS order_ts,
            fields[list_position(names, 'TransactionAmount')] AS amount
        FROM split_lines JOIN headers USING (file_id)
        WHERE NOT is_header AND len(fields) = len(names)),
    {typed("uploaded_text", "uploaded_typed")},
    uploaded_orders AS (
        SELECT file_id, line_no, customer_id, typed_time AS order_ts, typed_amount AS amount
        FROM uploaded_typed WHERE valid)"""
