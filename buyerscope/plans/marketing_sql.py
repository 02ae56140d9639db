"""DuckDB reference queries for the campaign jobs."""

from buyerscope.plans.retailer_sql import TILL_ORDERS, WEB_SEGMENTS, exact_sum, features

VALID_CONTACTS = """contacts AS (
    SELECT DISTINCT * FROM campaign_contacts
    WHERE customer_id IS NOT NULL AND sent_at IS NOT NULL)"""

CAMPAIGN_AUDIENCES = f"""WITH {WEB_SEGMENTS}
    SELECT campaign_id, customer_id, segment, monetary,
        row_number() OVER (PARTITION BY campaign_id ORDER BY monetary DESC, customer_id)
            AS priority, strategy
    FROM labelled JOIN shoppers USING (customer_id)
        JOIN campaigns ON segment = target_segment LEFT JOIN segment_strategies USING (segment)
    WHERE starts_on >= DATE '2026-01-01' AND opt_in
        AND (campaigns.market IS NULL OR campaigns.market = shoppers.market)
        AND NOT EXISTS (
            SELECT 1 FROM campaign_contacts AS sent
            WHERE sent.customer_id = labelled.customer_id AND NOT holdout
                AND sent_at >= starts_on - INTERVAL 30 DAY AND sent_at < starts_on)"""

CAMPAIGN_LIFT = f"""WITH {TILL_ORDERS}, {VALID_CONTACTS},
    outcomes AS (
        SELECT *, EXISTS (
            SELECT 1 FROM till_orders AS bought WHERE bought.customer_id = contacts.customer_id
                AND order_ts >= sent_at AND order_ts < sent_at + INTERVAL 14 DAY) AS converted
        FROM contacts)
    SELECT campaign_id, target_segment, count(*) FILTER (NOT holdout) AS treated,
        count(*) FILTER (NOT holdout AND converted) AS treated_converted,
        count(*) FILTER (holdout) AS control,
        count(*) FILTER (holdout AND converted) AS control_converted,
        treated_converted / nullif(treated, 0) - control_converted / nullif(control, 0) AS lift
    FROM campaigns LEFT JOIN outcomes USING (campaign_id) GROUP BY campaign_id, target_segment"""

CAMPAIGN_ATTRIBUTION = f"""WITH {TILL_ORDERS}, {VALID_CONTACTS},
    sent AS (SELECT * FROM contacts SEMI JOIN campaigns USING (campaign_id) WHERE NOT holdout),
    credited AS (
        SELECT campaign_id, customer_id, amount
        FROM (SELECT *, row_number() OVER () AS order_no FROM till_orders)
            JOIN sent USING (customer_id)
        WHERE order_ts >= sent_at AND order_ts < sent_at + INTERVAL 14 DAY
        QUALIFY row_number() OVER (
            PARTITION BY order_no ORDER BY sent_at DESC, contact_id DESC) = 1),
    costs AS (
        SELECT campaign_id, count(contact_id) AS messages, messages * cost_per_contact AS cost
        FROM campaigns LEFT JOIN sent USING (campaign_id) GROUP BY campaign_id, cost_per_contact)
    SELECT campaign_id, messages, count(amount) AS order_count,
        count(DISTINCT customer_id) AS buyers, {exact_sum("amount")} AS revenue, cost
    FROM costs LEFT JOIN credited USING (campaign_id) GROUP BY campaign_id, messages, cost"""

RFM_AT_CONTACT = f"""WITH {TILL_ORDERS}, {VALID_CONTACTS}
    SELECT contact_id, campaign_id, contacts.customer_id, {features("sent_at")}
    FROM contacts LEFT JOIN till_orders AS known ON known.customer_id = contacts.customer_id
        AND order_ts < sent_at AND received_at < sent_at
    GROUP BY contact_id, campaign_id, contacts.customer_id, sent_at"""
