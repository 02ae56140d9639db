"""DuckDB reference queries for the ingestion jobs."""

from buyerscope.plans.retailer_sql import TILL_ORDERS, TYPED_TILLS, UPLOADS, WEB_ORDERS

TRANSACTIONS_SCAN = """
    SELECT o_custkey AS customer_id, o_orderdate AS order_ts, o_totalprice AS amount FROM orders"""

COERCE_TIMESTAMPS = f"""WITH {TYPED_TILLS}
    SELECT customer_id, order_ts AS written, typed_time AS order_ts FROM typed"""

COERCE_AMOUNTS = f"""WITH {TYPED_TILLS}
    SELECT customer_id, amount AS written, typed_amount AS amount FROM typed"""

CLEAN_TRANSACTIONS = f"WITH {TILL_ORDERS} SELECT * FROM till_orders"

_QUALITY_FLAGS_CTE = f"""{TYPED_TILLS},
    counted AS (
        SELECT *, (customer_id IS NULL)::INT + (typed_time IS NULL)::INT
            + (typed_amount IS NULL)::INT AS missing
        FROM typed)"""

_QUALITY_AGGREGATES = """count(*) FILTER (missing > 0) AS incomplete_rows,
    count(*) FILTER (missing = 0 AND NOT valid) AS non_positive_rows,
    count(*) FILTER (valid) AS kept_rows"""

CLEANING_REPORT = f"""WITH {_QUALITY_FLAGS_CTE}
    SELECT count(*) AS input_rows, coalesce(sum(missing), 0)::BIGINT AS missing_cells, {_QUALITY_AGGREGATES}
    FROM counted"""

REJECTED_TRANSACTIONS = f"""WITH {TYPED_TILLS}
    SELECT * EXCLUDE (typed_time, typed_amount, valid), concat_ws(',',
        CASE WHEN customer_id IS NULL THEN 'missing_id' END,
        CASE WHEN typed_time IS NULL THEN 'bad_time' END,
        CASE WHEN typed_amount IS NULL THEN 'bad_amount' END,
        CASE WHEN typed_amount <= 0 THEN 'not_positive' END) AS reasons
    FROM typed WHERE NOT valid"""

COERCE_LOCAL_FORMATS = rf"""WITH {TYPED_TILLS},
    lenient AS (
        SELECT customer_id, received_at, valid,
            coalesce(typed_time, CASE WHEN regexp_full_match(order_ts, ' *\d\d/\d\d/\d{{4}} *')
                THEN try_strptime(trim(order_ts), '%d/%m/%Y') END) AS order_ts,
            coalesce(typed_amount, CASE WHEN regexp_full_match(amount, ' *-?\d+,\d\d? *')
                THEN replace(amount, ',', '.')::DOUBLE END) AS amount
        FROM typed)
    SELECT customer_id, order_ts, amount, received_at, NOT valid AND coalesce(
        customer_id IS NOT NULL AND order_ts IS NOT NULL AND amount > 0, false) AS recovered
    FROM lenient"""

DAILY_FEED_QUALITY = f"""WITH {_QUALITY_FLAGS_CTE}
    SELECT received_at::DATE AS received_date, coalesce(sales_channel, 'unknown') AS sales_channel,
        count(*) AS input_rows, {_QUALITY_AGGREGATES},
        count(*) FILTER (valid AND received_at > typed_time + INTERVAL 168 HOUR) AS late_rows,
        count(*) FILTER (valid AND typed_time > received_at) AS future_rows,
        count(*) - count(DISTINCT (customer_id, order_ts, amount, sales_channel, note, received_at))
            AS repeated_rows
    FROM counted GROUP BY 1, 2"""

VALIDATE_TRANSACTION_FILES = f"""WITH {UPLOADS},
    facts AS (
        SELECT file_id, coalesce(array_to_string([
                name FOR name IN ['CustomerID', 'OrderDate', 'TransactionAmount']
                IF list_position(names, name) IS NULL], ','), '') AS missing_columns,
            (SELECT count(*) FROM split_lines AS l
                WHERE l.file_id = f.file_id AND NOT is_header) AS data_lines,
            (SELECT count(*) FROM uploaded_orders AS o WHERE o.file_id = f.file_id) AS valid_rows
        FROM transaction_files AS f LEFT JOIN headers USING (file_id))
    SELECT file_id, CASE
        WHEN missing_columns <> '' THEN 'missing_columns' WHEN data_lines = 0 THEN 'empty'
        WHEN valid_rows = 0 THEN 'no_valid_rows' ELSE 'ok' END AS status,
        missing_columns, data_lines, valid_rows
    FROM facts"""

INGEST_TRANSACTION_FILES = f"WITH {UPLOADS} SELECT * FROM uploaded_orders"

VALIDATE_RUN_SETTINGS = f"""WITH {TILL_ORDERS},
    facts AS (
        SELECT run_settings.*, count(customer_id) AS valid_rows,
            count(DISTINCT customer_id) AS customers
        FROM run_settings LEFT JOIN till_orders ON order_ts::DATE BETWEEN start_date AND end_date
        GROUP BY ALL)
    SELECT run_name, CASE
        WHEN start_date > end_date THEN 'bad_date_range'
        WHEN analysis_date <= end_date THEN 'bad_analysis_date'
        WHEN min_k < 2 OR max_k <= min_k THEN 'bad_k_range'
        WHEN valid_rows = 0 THEN 'no_valid_rows'
        WHEN candidate_ks < 2 THEN 'too_few_customers' ELSE 'ok' END AS status,
        valid_rows, customers, candidate_ks
    FROM (SELECT *, len(range(min_k, least(max_k + 1, customers))) AS candidate_ks FROM facts)"""

EXPORT_TRANSACTIONS = f"""WITH {TILL_ORDERS}
    SELECT * REPLACE (nullif(sales_channel, '') AS sales_channel, nullif(note, '') AS note)
    FROM till_orders"""

CSV_ROUNDTRIP = f"""WITH {WEB_ORDERS}
    SELECT * REPLACE (nullif(sales_channel, '') AS sales_channel) FROM web_orders"""
