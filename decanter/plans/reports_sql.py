"""Reference SQL (DuckDB dialect) for :mod:`decanter.plans.reports`; see :mod:`decanter.plans.batch_sql`."""

from __future__ import annotations

from decanter.plans.batch_sql import _DATED_CTE, _PLAIN, _SALES_CTE, TOP_WORDS, _calendar_date, _field, _known, _label, _lat, _lon

MONTH_TOTALS_AS_KNOWN = f"""WITH {_DATED_CTE},
versions AS (SELECT *, CAST(date_trunc('month', arrived_at) AS DATE) AS known FROM dated),
months AS (
  SELECT year_month, CAST(unnest(generate_series(min(known), (SELECT max(known) FROM versions), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM versions GROUP BY year_month
),
ends AS (SELECT DISTINCT month FROM months),
in_force AS (
  SELECT month, invoice, max_by(year_month, (arrived_at, line_id)) AS year_month, max_by(amount, (arrived_at, line_id)) AS amount
  FROM ends JOIN versions ON known <= month GROUP BY month, invoice
)
SELECT m.year_month AS sale_month, strftime(m.month, '%Y-%m') AS known_month, count(invoice) AS n_invoices,
       coalesce(CAST(sum(amount) AS DOUBLE), 0) AS total_sales
FROM months m LEFT JOIN in_force f ON m.year_month = f.year_month AND m.month = f.month GROUP BY m.year_month, m.month
"""

_DAY = _calendar_date("sale_date")

CATEGORY_AFFINITY = f"""WITH {_SALES_CTE},
held AS (
  SELECT DISTINCT store, date_trunc('month', {_DAY}) AS month, category_name AS c
  FROM (SELECT s.*, {_field(2)} AS store FROM sales s JOIN sale_split USING (line_id))
  WHERE n_fields >= 12 AND store <> '' AND category_name <> '' AND {_DAY} IS NOT NULL
),
n AS (SELECT c, count(*) AS n FROM held GROUP BY c),
both_held AS (
  SELECT a.c AS a, b.c AS b, count(*) AS n FROM held a JOIN held b ON a.store = b.store AND a.month = b.month AND a.c < b.c GROUP BY a.c, b.c
)
SELECT a AS category_a, b AS category_b, both_held.n AS n_both, x.n AS n_a, y.n AS n_b,
       CAST(both_held.n AS DOUBLE) * (SELECT count(*) FROM (SELECT DISTINCT store, month FROM held)) / (x.n * y.n) AS lift
FROM both_held JOIN n x ON x.c = a JOIN n y ON y.c = b
"""


def _settled(value: str, name: str) -> str:
    return f"""{name}_settled AS (
  SELECT store_id, {value} AS v FROM stores WHERE {value} IS NOT NULL GROUP BY store_id, v
  QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY count(*) DESC, v) = 1
)"""


_STORE_TEXTS = {"store_title": 3, "street": 4, "city": 5, "postal_code": 6}

STORE_DIRECTORY = f"""WITH {_SALES_CTE},
stores AS (
  SELECT {_field(2)} AS store_id, {', '.join(f"nullif({_field(at)}, '') AS {name}" for name, at in _STORE_TEXTS.items())},
         CASE WHEN {_known(_field(7))} THEN [{_lon(_field(7))}, {_lat(_field(7))}] END AS point
  FROM sale_split WHERE len(raw) >= 8 AND {_field(2)} <> ''
),
{', '.join(_settled(name, name) for name in (*_STORE_TEXTS, 'point'))}
SELECT s.store_id, {', '.join(f'any_value({name}_settled.v) AS {name}' for name in _STORE_TEXTS)},
       any_value(point_settled.v[1]) AS longitude, any_value(point_settled.v[2]) AS latitude, count(*) AS n_lines
FROM stores s {' '.join(f'LEFT JOIN {name}_settled ON {name}_settled.store_id = s.store_id' for name in (*_STORE_TEXTS, 'point'))}
GROUP BY s.store_id
"""

AMOUNT_MISMATCHES = f"""WITH {_SALES_CTE},
priced AS (
  SELECT line_id, {_field(0)} AS invoice, {_field(5)} AS city, {_field(19)} AS price, {_field(20)} AS bottles, {_field(22)} AS amount
  FROM sale_split WHERE len(raw) >= 23
),
exact AS (
  SELECT line_id, invoice, city, CAST(amount AS DECIMAL(28, 6)) AS amount, CAST(price AS DECIMAL(18, 3)) * CAST(bottles AS DECIMAL(18, 3)) AS expected
  FROM priced WHERE regexp_full_match(price, {_PLAIN}) AND regexp_full_match(bottles, {_PLAIN}) AND regexp_full_match(amount, {_PLAIN})
)
SELECT line_id, invoice, city, CAST(amount AS DOUBLE) AS sale_amount, CAST(expected AS DOUBLE) AS expected, CAST(amount - expected AS DOUBLE) AS excess
FROM exact WHERE abs(amount - expected) > 0.01
"""

CLEAN_SALES = f"""WITH {_SALES_CTE},
directory AS ({STORE_DIRECTORY}),
latest AS (
  SELECT s.*, {_field(2)} AS store_id, {_DAY} AS day FROM sales s JOIN (SELECT line_id, raw FROM sale_split) USING (line_id)
  WHERE n_fields >= 23 AND regexp_full_match(sale_amount, {_PLAIN}) AND {_DAY} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY invoice ORDER BY arrived_at DESC, line_id DESC) = 1
)
SELECT invoice, line_id, day AS sale_date, l.store_id, d.city, longitude, latitude, category_name,
       {_label('category_name')} AS label, CAST(sale_amount AS DOUBLE) AS sale_amount
FROM latest l LEFT JOIN directory d ON d.store_id = l.store_id
"""

LOCAL_MARKET_SHARE = f"""WITH {_SALES_CTE},
directory AS ({STORE_DIRECTORY}),
sold AS (
  SELECT {_field(2)} AS store_id, sum(CAST({_field(22)} AS DECIMAL(28, 9))) AS total
  FROM sale_split WHERE len(raw) >= 23 AND regexp_full_match({_field(22)}, {_PLAIN}) GROUP BY 1
),
stores AS (
  SELECT d.store_id, longitude AS lon, latitude AS lat, coalesce(total, 0) AS total
  FROM directory d LEFT JOIN sold ON sold.store_id = d.store_id WHERE abs(longitude) <= 180 AND abs(latitude) <= 90
),
near AS (
  SELECT a.store_id, count(*) - 1 AS n_rivals, CAST(any_value(a.total) AS DOUBLE) AS own_sales, CAST(sum(b.total) AS DOUBLE) AS local_sales
  FROM stores a JOIN stores b ON 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(a.lat - b.lat) / 2), 2)
    + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(a.lon - b.lon) / 2), 2)))) <= 10
  GROUP BY a.store_id
)
SELECT *, CASE WHEN local_sales <> 0 THEN own_sales / local_sales END AS share FROM near
"""

SALES_CORRECTIONS = f"""WITH {_SALES_CTE},
fields AS (
  SELECT line_id, arrived_at, unnest(range(0, 60)) AS field_no, raw FROM sale_split WHERE len(raw) >= 23
),
texts AS (
  SELECT line_id, arrived_at, field_no, {_field(0)} AS invoice, {_field(0).replace('raw[1]', 'raw[field_no + 1]')} AS text FROM fields
),
versions AS (
  SELECT *, lag(line_id) OVER w AS previous_line_id, lag(text) OVER w AS old_value
  FROM texts WINDOW w AS (PARTITION BY invoice, field_no ORDER BY arrived_at, line_id)
)
SELECT line_id, CAST(field_no AS INTEGER) AS field_no, previous_line_id, invoice, old_value, text AS new_value
FROM versions WHERE old_value <> text
"""

LABELS_FROM_TOP_WORDS = f"""WITH {_SALES_CTE},
keywords AS ({TOP_WORDS}),
firsts AS (
  SELECT category_name, min_by(word, rank) AS word
  FROM (SELECT DISTINCT category_name FROM sales WHERE n_fields >= 12) JOIN keywords ON contains(category_name, word) GROUP BY category_name
)
SELECT line_id, invoice, coalesce(upper(word[1]) || lower(word[2:]), 'Other') AS label
FROM sales LEFT JOIN firsts USING (category_name) WHERE n_fields >= 12
"""

ARCHIVE_SALES = """WITH matched AS (
  SELECT line_id, regexp_extract(value, '^[^\t]*((?:\t[^\t]*\t[^\t]*\t[^\t]*\tPOINT[^\t]*)+)', 1) AS sales, value FROM enriched_tsv
),
parts AS (
  SELECT line_id, split_part(value, chr(9), 1) AS invoice, string_split(sales[2:], chr(9)) AS p,
         substring(value, length(split_part(value, chr(9), 1)) + length(sales) + 1) AS rest
  FROM matched WHERE sales <> ''
),
numbered AS (SELECT *, unnest(range(1, CAST(len(p) / 4 AS INTEGER) + 1)) AS n FROM parts)
SELECT line_id, CAST(n AS INTEGER) AS sale_no, invoice, p[4 * n - 3] AS month, p[4 * n - 2] AS city, p[4 * n - 1] AS sale_amount,
       p[4 * n] AS location,
       CASE WHEN rest IN ('', chr(9)) THEN [] ELSE string_split(regexp_replace(rest[2:], '\t$', ''), chr(9)) END AS labels
FROM numbered
"""
