"""DuckDB reference queries that compute each report's expected output from the input tables."""

from tillstar.functions.expected_sql import loaded_table_sql, union
from tillstar.model import STORE, SUPPLIER

_REVENUE = "coalesce(sum(total_price), 0)"
_UNITS = "coalesce(sum(quantity), 0)::BIGINT"
_NAME_KEYED_DIMENSIONS = {"store": STORE, "supplier": SUPPLIER}
_BASKET_ITEMS = """
    items AS (
        SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, seller_id, sale_date) AS basket, product_id
        FROM stored_facts
        WHERE customer_id IS NOT NULL AND seller_id IS NOT NULL AND sale_date IS NOT NULL AND product_id IS NOT NULL)"""

TOP_PRODUCTS = f"""
    SELECT product_category,
        (row_number() OVER (PARTITION BY product_category ORDER BY {_REVENUE} DESC, product_id))::INT AS place,
        product_id, product_name, {_UNITS} AS units, {_REVENUE} AS revenue
    FROM stored_facts LEFT JOIN stored_products USING (product_id) WHERE product_id IS NOT NULL
    GROUP BY product_category, product_id, product_name QUALIFY place <= 10"""
REVENUE_CLASSES = f"""
    WITH sold AS (
        SELECT product_id, {_REVENUE} AS revenue FROM stored_facts WHERE product_id IS NOT NULL
        GROUP BY product_id HAVING revenue > 0),
    ranked AS (
        SELECT *, row_number() OVER best AS place, sum(revenue) OVER best AS running_revenue
        FROM sold WINDOW best AS (ORDER BY revenue DESC, product_id))
    SELECT *, CASE WHEN running_revenue - revenue < 0.80 * sum(revenue) OVER () THEN 'A'
                   WHEN running_revenue - revenue < 0.95 * sum(revenue) OVER () THEN 'B' ELSE 'C' END AS revenue_class
    FROM ranked"""
CUSTOMER_VALUES = f"""
    SELECT customer_id, customer_country, customer_pet_type, count(f.customer_id) AS facts,
        count(DISTINCT product_id) AS products, {_REVENUE} AS revenue, avg(total_price) AS mean_price,
        min(sale_date) AS first_date, max(sale_date) AS last_date
    FROM stored_customers FULL JOIN stored_facts f USING (customer_id) WHERE customer_id IS NOT NULL GROUP BY ALL"""
SELLER_RANKS = f"""
    WITH sold AS (
        SELECT seller_id, seller_country, count(f.seller_id) AS facts, {_REVENUE} AS revenue
        FROM stored_sellers LEFT JOIN stored_facts f USING (seller_id) GROUP BY ALL)
    SELECT *, rank() OVER (PARTITION BY seller_country ORDER BY revenue DESC) AS country_rank,
        revenue / nullif(sum(revenue) OVER (PARTITION BY seller_country), 0) AS country_share
    FROM sold"""
SALES_BY_NAME = union(
    _NAME_KEYED_DIMENSIONS,
    lambda dim: f"""
        SELECT 'dim_{dim}' AS table_name, {dim}_name AS entity_name, d.{dim}_city AS city, d.{dim}_country AS country,
            count(*) AS events, count(DISTINCT sale_customer_id) AS customers,
            count(DISTINCT sale_product_id) AS products, coalesce(sum(sale_total_price), 0) AS revenue
        FROM ({loaded_table_sql(_NAME_KEYED_DIMENSIONS[dim])}) d JOIN sale_events USING ({dim}_name) GROUP BY ALL""",
)
MONTHLY_TREND = f"""
    WITH months AS (
        SELECT product_category, date_trunc('month', sale_date)::DATE AS month_start, count(*) AS facts,
            {_REVENUE} AS revenue
        FROM stored_facts LEFT JOIN stored_products USING (product_id) WHERE sale_date IS NOT NULL GROUP BY ALL)
    SELECT m.*, max(o.revenue) FILTER (o.month_start + INTERVAL 1 MONTH = m.month_start) AS prior_month_revenue,
        max(o.revenue) FILTER (o.month_start + INTERVAL 1 YEAR = m.month_start) AS prior_year_revenue,
        sum(o.revenue) FILTER (year(o.month_start) = year(m.month_start)) AS year_to_date_revenue
    FROM months m JOIN months o
        ON o.product_category IS NOT DISTINCT FROM m.product_category AND o.month_start <= m.month_start
    GROUP BY ALL"""
CUBE_TOTALS = f"""
    SELECT grouping(sale_year, product_category, customer_country)::INT AS rolled_up, sale_year, product_category,
        customer_country, count(*) AS facts, count(DISTINCT customer_id) AS customers, {_REVENUE} AS revenue
    FROM (SELECT *, year(sale_date)::INT AS sale_year FROM stored_facts)
    LEFT JOIN stored_products USING (product_id) LEFT JOIN stored_customers USING (customer_id)
    GROUP BY CUBE (sale_year, product_category, customer_country) HAVING facts > 0"""
ROLLING_SALES = f"""
    WITH days AS (
        SELECT product_id, sale_date, {_UNITS} AS units, {_REVENUE} AS revenue
        FROM stored_facts WHERE product_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY ALL)
    SELECT d.*, sum(o.units)::BIGINT AS units_28d, sum(o.revenue) AS revenue_28d
    FROM days d JOIN days o ON o.product_id = d.product_id AND d.sale_date - o.sale_date BETWEEN 0 AND 27
    GROUP BY ALL"""
COHORT_RETENTION = """
    WITH dated AS (
        SELECT *, date_trunc('month', min(sale_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
        FROM stored_facts WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL),
    sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY ALL)
    SELECT cohort_month, date_diff('month', cohort_month, sale_date)::INT AS months_later,
        count(DISTINCT customer_id) AS active_customers, cohort_size, active_customers / cohort_size AS retention
    FROM dated JOIN sizes USING (cohort_month) GROUP BY cohort_month, months_later, cohort_size"""

SHARED_BASKETS = f"""
    WITH {_BASKET_ITEMS}
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets
    FROM items a JOIN items b ON a.basket = b.basket AND a.product_id < b.product_id GROUP BY ALL"""
PAIR_AFFINITY = f"""
    WITH {_BASKET_ITEMS}, own AS (SELECT product_id, count(*) AS baskets FROM items GROUP BY ALL)
    SELECT p.*, p.baskets * (SELECT max(basket) FROM items) / (a.baskets * b.baskets) AS lift
    FROM ({SHARED_BASKETS}) p JOIN own a ON a.product_id = product_a JOIN own b ON b.product_id = product_b
    WHERE p.baskets >= 2"""
FREQUENT_SETS = f"""
    WITH RECURSIVE {_BASKET_ITEMS},
    grown(ids, basket) AS (
        SELECT [product_id], basket FROM items
        UNION ALL
        SELECT list_append(ids, product_id), basket FROM grown JOIN items USING (basket) WHERE product_id > ids[-1]
        QUALIFY count(*) OVER (PARTITION BY ids, product_id) >= 5)
    SELECT array_to_string(ids, ',') AS product_ids, len(ids)::INT AS set_size, count(*) AS baskets
    FROM grown WHERE len(ids) > 1 GROUP BY ids"""
