"""DuckDB reference SQL for the word count and numeric aggregation queries."""

WORD_TOKENS = """
SELECT doc_id, generate_subscripts(words, 1) AS word_no, unnest(words) AS word
FROM (SELECT doc_id, string_split(text, ' ') AS words FROM documents)
"""

WORD_AND_LINE_COUNTS = f"""
SELECT word, count(*) AS occurrences, count(DISTINCT doc_id) AS line_count
FROM ({WORD_TOKENS}) GROUP BY word
"""

WORD_COUNT_SORTED = f"""
SELECT word, occurrences, rank() OVER (ORDER BY occurrences DESC) AS place
FROM ({WORD_AND_LINE_COUNTS}) ORDER BY place
"""

TOP_WORDS = f"""
SELECT row_number() OVER (ORDER BY occurrences DESC, word) AS place, word, occurrences
FROM ({WORD_AND_LINE_COUNTS}) QUALIFY place <= 100
"""

MAP_REDUCE_CUSTOM = f"""
SELECT word, sum(n)::BIGINT AS occurrences, sum(n) / count(*) AS mean_per_document,
       array_to_string(list(doc_id ORDER BY n DESC, doc_id)[:3], ',') AS top_documents
FROM (SELECT word, doc_id, count(*) AS n FROM ({WORD_TOKENS}) GROUP BY word, doc_id) GROUP BY word
"""

NUMBER_COUNT_AND_SUMS = """
SELECT count(*) AS number_count, sum(n)::BIGINT AS total, sum(2 * n)::BIGINT AS doubled_total,
       count(*) FILTER (n % 2 = 0) AS even_count, (sum(n) FILTER (n % 2 = 0))::BIGINT AS even_total
FROM (SELECT amount_cents::BIGINT AS n FROM order_ledger)
"""

SQUARES_ABOVE_THRESHOLD = """
SELECT order_id, n AS amount_cents, n * n AS squared
FROM (SELECT order_id, amount_cents::BIGINT AS n FROM order_ledger) WHERE n * n > 20
"""

MEAN_BY_KEY = """
SELECT customer_id, sum(amount_cents)::BIGINT AS total, count(*) AS pair_count,
       avg(amount_cents) AS mean
FROM order_ledger GROUP BY customer_id
"""

CATEGORY_SALES_TOTALS = """
SELECT p_type AS category, count(*) AS sale_count,
       sum(l_extendedprice) FILTER (isfinite(l_extendedprice)) AS total_amount
FROM lineitem LEFT JOIN part ON p_partkey = l_partkey GROUP BY p_type
"""

PRODUCT_QUANTITY_RANKING = """
SELECT *, rank() OVER (ORDER BY total_quantity DESC) AS place
FROM (
    SELECT l_partkey AS product_id, sum(round(l_quantity)::BIGINT)::BIGINT AS total_quantity
    FROM lineitem WHERE l_partkey IS NOT NULL AND isfinite(l_quantity) GROUP BY 1
) ORDER BY place
"""
