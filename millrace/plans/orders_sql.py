"""DuckDB SQL that defines the expected results of the order queries."""

_COLUMNS = "order_id, customer_id, order_date, amount_cents::BIGINT AS amount_cents, status, notes"
_TOTALS = "count(order_id) AS cnt, coalesce(sum(amount_cents), 0)::BIGINT AS sum_amount"
_DATE_RANGE_FILTER = "order_date BETWEEN DATE '2024-03-01' AND DATE '2024-06-30'"

_FEED_CTE = """
WITH messages AS (
    SELECT DISTINCT *, coalesce(
        order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL
        AND amount_cents BETWEEN -2147483648 AND 2147483647
        AND length(status) <= 12 AND coalesce(length(notes), 0) <= 100, false) AS is_valid
    FROM order_feed
), winners AS (
    FROM messages WHERE is_valid
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY changed_at DESC NULLS LAST, feed_id DESC) = 1
)"""

_GENERATED_ORDERS_TEMPLATE = """
SELECT n + 1 AS order_id, n % 5000 + 1 AS customer_id,
       DATE '2024-01-01' + (n % 365)::INT AS order_date, n * 37 % 50000 + 100 AS amount_cents,
       ['new', 'paid', 'shipped', 'closed'][n % 4 + 1] AS status, 'row ' || n AS notes
FROM (SELECT unnest(range({per_ledger_row} * count(*))) AS n FROM order_ledger)
"""

ORDERS_POINT_LOOKUP = f"SELECT {_COLUMNS} FROM order_ledger WHERE order_id = 12345"

ORDERS_CUSTOMER_RANGE_SUMMARY = f"""
SELECT customer_id, {_TOTALS} FROM order_ledger WHERE customer_id = 42 AND {_DATE_RANGE_FILTER} GROUP BY 1
"""

ORDERS_PARAMETERIZED_VIEW = f"""
SELECT * EXCLUDE (notes) FROM (SELECT {_COLUMNS} FROM order_ledger)
WHERE lower(status) IN ('paid', 'shipped') AND {_DATE_RANGE_FILTER}
"""

ORDERS_CUSTOMER_MONTHLY_SUMMARY = f"""
SELECT *, (sum(sum_amount) OVER (PARTITION BY customer_id ORDER BY month_start))::BIGINT
          AS running_amount
FROM (
    SELECT customer_id, date_trunc('month', order_date)::DATE AS month_start, {_TOTALS}
    FROM order_ledger GROUP BY 1, 2
)
"""

ORDERS_DAILY_STATUS_GRID = f"""
WITH days AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE
           AS order_date
    FROM order_ledger
), grid AS (
    SELECT order_date, unnest(['new', 'paid', 'shipped', 'closed', 'other']) AS status FROM days
), classed AS (
    SELECT * REPLACE (
        if(status IN ('new', 'paid', 'shipped', 'closed'), status, 'other') AS status)
    FROM order_ledger
)
SELECT order_date, status, {_TOTALS}
FROM grid LEFT JOIN classed USING (order_date, status) GROUP BY 1, 2
"""

ORDER_FEED_DELAYS = f"""{_FEED_CTE}
SELECT received_at::DATE AS received_date, count(*) AS message_count, count(delay) AS timed_count,
       min(delay) AS min_seconds, max(delay) AS max_seconds, avg(delay) AS mean_seconds
FROM (SELECT *, (epoch_us(received_at) - epoch_us(changed_at)) / 1e6 AS delay FROM messages)
GROUP BY 1
"""

ORDERS_CHECK_CONSTRAINTS = f"""{_FEED_CTE}, checked AS (
    SELECT feed_id, order_id, [
        if(order_id IS NULL, 'null_order_id', NULL),
        if(customer_id IS NULL, 'null_customer_id', NULL),
        if(order_date IS NULL, 'null_order_date', NULL),
        if(amount_cents IS NULL, 'null_amount_cents', NULL),
        if(status IS NULL, 'null_status', NULL),
        if(amount_cents NOT BETWEEN -2147483648 AND 2147483647, 'amount_out_of_range', NULL),
        if(length(status) > 12, 'status_too_long', NULL),
        if(length(notes) > 100, 'notes_too_long', NULL),
        if(count(order_id) OVER (PARTITION BY order_id) > 1, 'duplicate_order_id', NULL)
    ] AS found
    FROM messages
)
FROM (SELECT feed_id, unnest(found) AS violation, order_id FROM checked) WHERE violation IS NOT NULL
"""

ORDERS_PREVIEW_FEED_CHANGES = f"""{_FEED_CTE}, cells AS (
    SELECT order_id,
           unnest(['customer_id', 'order_date', 'amount_cents', 'status', 'notes']) AS column_name,
           unnest([l.customer_id::TEXT, l.order_date::TEXT, l.amount_cents::TEXT,
                   l.status, l.notes]) AS old_text,
           unnest([w.customer_id::TEXT, w.order_date::TEXT, w.amount_cents::TEXT,
                   w.status, w.notes]) AS new_text
    FROM order_ledger l JOIN winners w USING (order_id)
)
FROM cells WHERE old_text IS DISTINCT FROM new_text
"""

ORDERS_PREVIEW_UPDATE = """
SELECT order_id, 'status' AS column_name, status AS old_text, 'closed' AS new_text
FROM order_ledger WHERE status = 'shipped'
"""

ORDERS_GENERATE_LOAD = _GENERATED_ORDERS_TEMPLATE.format(per_ledger_row=1)

ORDERS_TRUNCATE_RELOAD = f"""
SELECT customer_id, status, {_TOTALS}, max(order_id) AS last_order_id,
       max(order_date) AS last_order_date
FROM ({_GENERATED_ORDERS_TEMPLATE.format(per_ledger_row=2)}) GROUP BY 1, 2
"""

ORDERS_CLONE_AND_COUNT = f"""
SELECT unnest(['innodb', 'myisam', 'memory']) AS engine, {_TOTALS},
       count(*) - count(notes) AS null_notes
FROM order_ledger
"""

ORDERS_DATABASE_ROUND_TRIP = f"SELECT {_COLUMNS} FROM order_ledger"

ORDERS_UPDATE_ROLLBACK = """
SELECT unnest(['rolled_back', 'kept']) AS ending, order_id, status AS status_before,
       'closed' AS status_pending, unnest([status, 'closed']) AS status_after,
       unnest([0, (status <> 'closed')::BIGINT]) AS rows_differing
FROM order_ledger WHERE order_id = 10
"""

ORDERS_RANGE_UPDATE = """
SELECT * REPLACE (amount_cents + (order_id BETWEEN 1 AND 50000)::BIGINT AS amount_cents),
       amount_cents::BIGINT AS amount_while_pending
FROM order_ledger
"""

ORDERS_FULL_UPDATE = (
    "SELECT * REPLACE (amount_cents::BIGINT + 1 AS amount_cents) FROM order_ledger"
)

ORDERS_INSERT_UNIQUE = f"""{_FEED_CTE}
SELECT feed_id, order_id, CASE
    WHEN NOT is_valid THEN 'invalid'
    WHEN order_id IN (SELECT order_id FROM order_ledger) THEN 'key_exists'
    WHEN rank() OVER (PARTITION BY order_id, is_valid ORDER BY feed_id) > 1 THEN 'key_repeated'
    ELSE 'inserted' END AS outcome
FROM messages
"""

MERGED_ORDERS = f"""{_FEED_CTE}
SELECT {_COLUMNS}, feed_id FROM winners
UNION ALL
SELECT {_COLUMNS}, NULL FROM order_ledger ANTI JOIN winners USING (order_id)
"""

ORDERS_UPSERT_FEED = f"""
SELECT {_COLUMNS}, CASE
    WHEN feed_id IS NULL THEN 'kept'
    WHEN order_id IN (SELECT order_id FROM order_ledger) THEN 'updated'
    ELSE 'inserted' END AS origin
FROM ({MERGED_ORDERS})
"""

DAILY_CHANGE_TOTALS = f"""{_FEED_CTE}
SELECT changed_at::DATE AS change_date, status, count(*) AS message_count,
       sum(amount_cents)::BIGINT AS sum_amount
FROM messages WHERE changed_at IS NOT NULL AND status IS NOT NULL GROUP BY 1, 2
"""

ORDERS_INDEXED_READS = f"""
SELECT 'by_order' AS request, {_COLUMNS} FROM order_ledger WHERE order_id = 12345
UNION ALL
SELECT 'by_customer_dates', {_COLUMNS} FROM order_ledger WHERE customer_id = 42 AND {_DATE_RANGE_FILTER}
UNION ALL
SELECT 'by_status', {_COLUMNS} FROM order_ledger WHERE lower(status) = 'new'
"""
