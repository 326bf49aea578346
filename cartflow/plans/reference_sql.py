"""DuckDB SQL stating what several jobs return, used to test them.

Tables are visible as views named after the tables.  ``CART_LINES_CTE``
parses cart messages the way the jobs do: a value is UTF-8 JSON holding an
object or an array of objects; scalars are read as text and amounts and
prices are decimal numbers after trimming spaces, or ``NaN``.
"""

NUMBER = r"""CASE WHEN regexp_full_match(trim({t}), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
          THEN TRY_CAST(trim({t}) AS DOUBLE)
          WHEN trim({t}) = 'NaN' THEN CAST('NaN' AS DOUBLE) END"""

CART_EVENTS_CTE = """
recs AS (
  SELECT row_number() OVER () AS rec_id, topic, "partition", "offset", "timestamp", key, value,
         CAST(to_timestamp(floor(epoch_us("timestamp") / 2000000) * 2) AS TIMESTAMPTZ) AS batch_start,
         CASE WHEN json_valid(decode(value)) THEN CAST(decode(value) AS JSON) END AS j
  FROM cart_messages
),
msgs AS (
  SELECT *, CASE WHEN json_type(j) = 'OBJECT' THEN [j]
                 WHEN json_type(j) = 'ARRAY'
                      THEN list_filter(json_extract(j, '$[*]'), lambda x: json_type(x) = 'OBJECT')
                 ELSE [] END AS evs
  FROM recs
),
events AS (
  SELECT m.rec_id, m.topic, m."partition", m."offset", m."timestamp", m.batch_start,
         g.i - 1 AS event_index, m.evs[g.i] AS ev
  FROM msgs m, generate_series(1, CAST(len(m.evs) AS BIGINT)) AS g(i)
),
ev AS (
  SELECT rec_id, event_index, topic, "partition", "offset", "timestamp", batch_start, ev AS doc,
         json_extract_string(ev, '$.user_id') AS user_id,
         json_extract_string(ev, '$.session_id') AS session_id,
         json_extract_string(ev, '$.cart_amount') AS cart_amount_text,
         CASE WHEN json_type(ev, '$.products') = 'ARRAY'
              THEN json_extract(ev, '$.products[*]') END AS products
  FROM events
)"""

CART_LINES_CTE = CART_EVENTS_CTE + """,
all_prods AS (
  SELECT ev.*, t.i - 1 AS position, ev.products[t.i] AS prod
  FROM ev, generate_series(1, CAST(len(ev.products) AS BIGINT)) AS t(i)
  WHERE ev.products IS NOT NULL
),
prods AS (
  SELECT *, """ + NUMBER.format(t="cart_amount_text") + """ AS amount
  FROM all_prods WHERE cart_amount_text IS NOT NULL
),
lines AS (
  SELECT rec_id, event_index, position, topic, "partition", "offset", "timestamp", batch_start,
         user_id, session_id, amount AS cart_amount, cart_amount_text,
         json_extract_string(prod, '$.price') AS price_text,
         c.cat AS product_category,
         json_extract_string(prod, '$.id') AS product_id,
         json_extract_string(prod, '$.imgUrl') AS imgurl,
         json_extract_string(prod, '$.name') AS product_name,
         """ + NUMBER.format(t="json_extract_string(prod, '$.price')") + """ AS price,
         json_extract_string(prod, '$.url') AS product_url
  FROM prods,
       unnest(CASE WHEN json_type(prod, '$.category') = 'ARRAY'
                   THEN json_extract_string(prod, '$.category[*]') ELSE [] END) AS c(cat)
)"""


def amounts_as_written(sql: str) -> str:
    """The query reading amounts and prices as text, so JSON numbers keep their
    digits and their form."""
    quoted = r"""regexp_replace(decode(value), '"(cart_amount|price)"(\s*:\s*)(-?[0-9][0-9.eE+-]*)', '"\1"\2"\3"', 'g')"""
    return sql.replace("CAST(decode(value) AS JSON)", f"CAST({quoted} AS JSON)")


def with_lines(select: str) -> str:
    """A full query: the cart CTEs followed by ``select``."""
    return "WITH " + CART_LINES_CTE + "\n" + select


def with_events(select: str) -> str:
    return "WITH " + CART_EVENTS_CTE + "\n" + select


def stamp(col: str) -> str:
    """Select-list text of the zero-based stamp parts of a UTC timestamp."""
    return (f"CAST(year({col} AT TIME ZONE 'UTC') AS INTEGER) AS year, "
            f"CAST(month({col} AT TIME ZONE 'UTC') - 1 AS INTEGER) AS month, "
            f"CAST(day({col} AT TIME ZONE 'UTC') AS INTEGER) AS day, "
            f"CAST(hour({col} AT TIME ZONE 'UTC') AS INTEGER) AS hour, "
            f"CAST(minute({col} AT TIME ZONE 'UTC') AS INTEGER) AS min")
