"""Sale lines joined to session, user and product totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartflow.operators import joins
from cartflow.plans.inputs import cart_lines
from cartflow.plans.reference_sql import with_lines


def join_on_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale line paired with every session total of its user."""
    return joins.join_on_user(cart_lines(spark, data_dir, keep=joins.POSITION, core=True))


def join_on_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale line with its own session's totals."""
    return joins.join_on_session(cart_lines(spark, data_dir, keep=joins.POSITION, core=True))


def join_on_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale line with its product's totals within the session."""
    return joins.join_on_product(cart_lines(spark, data_dir, keep=joins.POSITION, core=True))


def cross_join_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale line with the grand totals of all lines."""
    return joins.cross_join_totals(cart_lines(spark, data_dir, core=True))


def join_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale lines whose doubled price exceeds their session's summed price."""
    return joins.join_filtered(cart_lines(spark, data_dir, keep=joins.POSITION, core=True))


_TOTALS = """
t AS (SELECT user_id, session_id, sum(cart_amount) AS total_cart_amount,
             sum(price) AS total_product_price
      FROM lines WHERE user_id IS NOT NULL AND session_id IS NOT NULL GROUP BY 1, 2)"""

JOIN_ON_USER_SQL = with_lines(""",
t AS (SELECT user_id, session_id, sum(cart_amount) AS total_cart_amount,
             sum(price) AS total_product_price
      FROM lines WHERE user_id IS NOT NULL GROUP BY 1, 2)
SELECT l.user_id, l.session_id, l.product_category, l.product_id, l.cart_amount, l.price,
       t.session_id AS total_session_id, t.total_cart_amount, t.total_product_price
FROM lines l JOIN t ON l.user_id = t.user_id""")

JOIN_ON_SESSION_SQL = with_lines(", " + _TOTALS + """
SELECT l.user_id, l.session_id, l.product_category, l.product_id, l.cart_amount, l.price,
       t.total_cart_amount, t.total_product_price
FROM lines l JOIN t ON l.user_id = t.user_id AND l.session_id = t.session_id""")

JOIN_ON_PRODUCT_SQL = with_lines(""",
t AS (SELECT user_id, session_id, product_id, sum(cart_amount) AS total_cart_amount,
             sum(price) AS total_product_price
      FROM lines WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND product_id IS NOT NULL
      GROUP BY 1, 2, 3)
SELECT l.user_id, l.session_id, l.product_category, l.product_id, l.cart_amount, l.price,
       t.total_cart_amount, t.total_product_price
FROM lines l JOIN t ON l.user_id = t.user_id AND l.session_id = t.session_id
                   AND l.product_id = t.product_id""")

JOIN_FILTERED_SQL = with_lines(", " + _TOTALS + """
SELECT l.user_id, l.session_id, l.product_category, l.product_id, l.cart_amount, l.price,
       t.total_cart_amount, t.total_product_price
FROM lines l JOIN t ON l.user_id = t.user_id AND l.session_id = t.session_id
WHERE NOT isnan(l.price) AND NOT isnan(t.total_product_price)
  AND l.price * 2 > t.total_product_price""")

CROSS_JOIN_TOTALS_SQL = with_lines("""
SELECT l.user_id, l.session_id, l.product_category, l.product_id, l.cart_amount, l.price,
       g.total_cart_amount, g.total_product_price
FROM lines l, (SELECT sum(cart_amount) AS total_cart_amount, sum(price) AS total_product_price
               FROM lines) g""")
