"""Reference SQL (DuckDB dialect) for the batch jobs in :mod:`decanter.plans.batch`.

Each constant states, independently of the Spark code, what one job returns.
The statements read the raw feeds as views named ``liquor_csv``,
``label_tsv`` and ``enriched_tsv``; the tests run them in DuckDB and compare
the rows with the Spark job's rows.

DuckDB's regular expressions have no look-ahead, so quoted spans are unwrapped
differently from the Spark code: each closed span is marked with control
characters, leftover quotes (an unclosed span) are removed, and a span that
closes right where the next one opens leaves one quote.
"""

from __future__ import annotations


def _unquote(x: str) -> str:
    return (
        f"(CASE WHEN contains({x}, '\"') THEN "
        f"replace(replace(replace(replace(regexp_replace({x}, '\"([^\"]*)\"', chr(1) || '\\1' || chr(2), 'g'), "
        f"'\"', ''), chr(2) || chr(1), '\"'), chr(1), ''), chr(2), '') ELSE {x} END)"
    )


def _field(i: int) -> str:
    return f"coalesce({_unquote(f'raw[{i + 1}]')}, '')"


_PLAIN = r"'-?[0-9]+(\.[0-9]+)?'"

# Non-header sale lines with their quote-aware fields.
_SALES_CTE = f"""
sale_split AS (
  SELECT line_id, file_name, line_no, arrived_at, value,
         regexp_extract_all(',' || value, ',((?:[^,"]|"[^"]*(?:"|$))*)', 1) AS raw
  FROM liquor_csv
  WHERE NOT starts_with(value, 'Invoice')
),
sales AS (
  SELECT line_id, file_name, line_no, arrived_at, value,
         CAST(len(raw) AS INTEGER) AS n_fields,
         {_field(0)} AS invoice,
         {_field(1)} AS sale_date,
         {_field(5)} AS city,
         {_field(7)} AS location,
         {_field(11)} AS category_name,
         {_field(22)} AS sale_amount
  FROM sale_split
)"""


def _family(c: str) -> str:
    return (
        f"CASE WHEN contains({c}, 'VODKA') THEN 'VODKA' "
        f"WHEN contains({c}, 'RUM') THEN 'RUM' "
        f"WHEN contains({c}, 'WHISKIES') OR contains({c}, 'WHISKEY') THEN 'WHISKEY' "
        f"WHEN contains({c}, 'LIQUEURS') OR contains({c}, 'LIQUEUR') THEN 'LIQUEURS' "
        f"WHEN contains({c}, 'TEQUILA') THEN 'TEQUILA' "
        f"WHEN contains({c}, 'COCKTAILS') THEN 'COCKTAILS' "
        f"WHEN contains({c}, 'SCHNAPPS') THEN 'SCHNAPPS' ELSE 'MISC' END"
    )


_KEYWORDS = (
    "WHISKIES VODKA IMPORTED PROOF RUM AMERICAN CANADIAN FLAVORED LIQUEURS STRAIGHT "
    "SCHNAPPS BOURBON BRANDIES SPICED BLENDED TEQUILA GRAPE ISLANDS PUERTO RICO"
).split()


def _label(c: str) -> str:
    whens = " ".join(
        f"WHEN contains({c}, '{k}') THEN '{k[0] + k[1:].lower()}'" for k in _KEYWORDS
    )
    return f"CASE {whens} ELSE 'Other' END"


def _tokens(loc: str) -> str:
    return f"string_split(replace(replace({loc}, '(', ''), ')', ''), ' ')"


def _known(loc: str) -> str:
    t = _tokens(loc)
    return (
        f"coalesce(regexp_full_match({t}[2], {_PLAIN}) AND regexp_full_match({t}[3], {_PLAIN}), false)"
    )


def _lon(loc: str) -> str:
    return f"CASE WHEN {_known(loc)} THEN CAST({_tokens(loc)}[2] AS DOUBLE) END"


def _lat(loc: str) -> str:
    return f"CASE WHEN {_known(loc)} THEN CAST({_tokens(loc)}[3] AS DOUBLE) END"


_VALID_CTE = f"""{_SALES_CTE},
valid AS (
  SELECT *, substring(sale_date, 1, 2) AS month,
         CAST(sale_amount AS DECIMAL(28, 9)) AS amount,
         {_label('category_name')} AS label,
         {_family('category_name')} AS family,
         {_lon('location')} AS longitude,
         {_lat('location')} AS latitude
  FROM sales
  WHERE n_fields >= 23 AND length(sale_date) >= 2 AND regexp_full_match(sale_amount, {_PLAIN})
)"""

_LABEL_LINES_CTE = """
label_lines AS (
  SELECT line_id, arrived_at, split_part(value, chr(9), 1) AS invoice,
         string_split(value, chr(9))[2] AS label
  FROM label_tsv
  WHERE contains(value, chr(9))
)"""


def _summary(source: str, keys: str = "month, city", label_nulls_vote: bool = False) -> str:
    """Summary of CTE ``source`` with key columns, amount, invoice, lon/lat and label."""
    return f"""
groups AS (
  SELECT {keys}, CAST(sum(amount) AS DOUBLE) AS total_sales FROM {source} GROUP BY {keys}
),
votes AS (
  SELECT {keys}, label, count(*) AS n FROM {source} WHERE label IS NOT NULL GROUP BY {keys}, label
),
top AS (
  SELECT {keys}, label AS top_label FROM (
    SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY n DESC, label) AS rn FROM votes
  ) WHERE rn = 1
),
points AS (
  SELECT {keys}, longitude, latitude FROM (
    SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY invoice, longitude, latitude) AS rn
    FROM {source} WHERE longitude IS NOT NULL
  ) WHERE rn = 1
)
SELECT g.{keys.replace(', ', ', g.')}, p.longitude, p.latitude, t.top_label, g.total_sales
FROM groups g
LEFT JOIN points p USING ({keys})
LEFT JOIN top t USING ({keys})
"""


READ_SALES = f"""WITH {_SALES_CTE}
SELECT line_id, invoice, sale_date, city, location, category_name, sale_amount, n_fields FROM sales
"""

READ_SALES_UNQUOTED = """WITH kept AS (
  SELECT line_id, string_split(value, ',') AS p FROM liquor_csv
  WHERE split_part(value, ',', 1) <> 'Invoice/Item Number'
)
SELECT line_id, coalesce(p[1], '') AS invoice, coalesce(p[2], '') AS sale_date,
       coalesce(p[6], '') AS city, coalesce(p[8], '') AS location,
       coalesce(p[12], '') AS category_name, coalesce(p[23], '') AS sale_amount,
       CAST(len(p) AS INTEGER) AS n_fields
FROM kept
"""

READ_LABELS = """SELECT line_id, arrived_at, split_part(value, chr(9), 1) AS invoice,
       string_split(value, chr(9))[2] AS label
FROM label_tsv
"""

READ_ENRICHED = """WITH parts AS (
  SELECT line_id, string_split(value, chr(9)) AS p0 FROM enriched_tsv
), trimmed AS (
  SELECT line_id, CASE WHEN p0[len(p0)] = '' THEN p0[1:len(p0) - 1] ELSE p0 END AS p FROM parts
)
SELECT line_id, p[1] AS invoice, p[2] AS month, p[3] AS city, p[4] AS sale_amount,
       p[5] AS location, p[6] AS label, CAST(len(p) AS INTEGER) AS n_fields
FROM trimmed
"""

DROP_HEADERS_BY_PREFIX = """SELECT line_id, value FROM liquor_csv WHERE NOT starts_with(value, 'Invoice')
"""

DROP_HEADERS_BY_NAME = """SELECT line_id, value FROM liquor_csv
WHERE split_part(value, ',', 1) <> 'Invoice/Item Number'
"""

_REASON = f"""CASE WHEN n_fields < 23 THEN 'too_few_fields'
       WHEN length(sale_date) < 2 THEN 'short_date'
       WHEN NOT regexp_full_match(sale_amount, {_PLAIN}) THEN 'bad_amount'
       WHEN location <> '' AND NOT {_known('location')} THEN 'bad_location' END"""

VALIDATE_SALES = f"""WITH {_SALES_CTE}
SELECT line_id, file_name, line_no, value, reason FROM (
  SELECT *, {_REASON} AS reason FROM sales
) WHERE reason IS NOT NULL
"""

VALIDATION_SUMMARY = f"""WITH {_SALES_CTE},
outcomes AS (
  SELECT coalesce({_REASON}, 'ok') AS outcome FROM sales
  UNION ALL
  SELECT 'header' AS outcome FROM liquor_csv WHERE starts_with(value, 'Invoice')
)
SELECT outcome, count(*) AS n FROM outcomes GROUP BY outcome
"""

SALE_FACTS = f"""WITH {_SALES_CTE}
SELECT line_id, invoice, substring(sale_date, 1, 2) AS month, city, sale_amount,
       CASE WHEN location = '' THEN 'POINT (null,null)' ELSE location END AS location
FROM sales WHERE n_fields >= 23 AND length(sale_date) >= 2
"""

CLASSIFY_FAMILY = f"""WITH {_SALES_CTE}
SELECT line_id, category_name, {_family('category_name')} AS family FROM sales WHERE n_fields >= 12
"""

CATEGORY_TOKENS = f"""WITH {_SALES_CTE},
w AS (
  SELECT line_id, regexp_extract_all(category_name, '[^ \\t\\n\\r\\f]+') AS ws FROM sales WHERE n_fields >= 12
)
SELECT line_id, CAST(i - 1 AS INTEGER) AS pos, ws[i] AS word
FROM w, range(1, len(ws) + 1) AS r(i)
"""

SALE_COORDINATES = f"""WITH {_SALES_CTE}
SELECT line_id, location, {_lon('location')} AS longitude, {_lat('location')} AS latitude
FROM sales WHERE n_fields >= 8
"""

SALE_AMOUNTS = f"""WITH {_SALES_CTE},
a AS (
  SELECT line_id, sale_amount,
         CASE WHEN regexp_full_match(sale_amount, '-?[0-9]{{1,16}}(\\.[0-9]{{1,2}})?')
              THEN CAST(sale_amount AS DECIMAL(18, 2)) END AS amount
  FROM sales WHERE n_fields >= 23
)
SELECT line_id, sale_amount, amount, amount IS NOT NULL AS valid FROM a
"""

FAMILY_COUNTS = f"""WITH split AS (
  SELECT regexp_extract_all(',' || value, ',((?:[^,"]|"[^"]*(?:"|$))*)', 1) AS raw
  FROM liquor_csv WHERE split_part(value, ',', 1) <> 'Invoice/Item Number'
), cats AS (
  SELECT {_field(11)} AS category_name FROM split WHERE len(raw) >= 12
)
SELECT {_family('category_name')} AS family, count(*) AS n FROM cats GROUP BY 1
"""

FAMILY_COUNTS_QUOTE_BLIND = f"""WITH kept AS (
  SELECT string_split(value, ',') AS p FROM liquor_csv
  WHERE split_part(value, ',', 1) <> 'Invoice/Item Number'
)
SELECT {_family('p[12]')} AS family, count(*) AS n FROM kept WHERE len(p) >= 12 GROUP BY 1
"""

_WORDS_CTE = f"""{_SALES_CTE},
words AS (
  SELECT line_id, category_name, unnest(regexp_extract_all(category_name, '[^ \\t\\n\\r\\f]+')) AS word
  FROM sales WHERE n_fields >= 12
)"""

WORD_COUNTS = f"""WITH {_WORDS_CTE}
SELECT word, count(*) AS n FROM words GROUP BY word
"""

TOP_WORDS = f"""WITH {_WORDS_CTE},
counts AS (SELECT word, count(*) AS n FROM words GROUP BY word)
SELECT CAST(rank AS INTEGER) AS rank, word, n FROM (
  SELECT word, n, row_number() OVER (ORDER BY n DESC, word) AS rank FROM counts
) WHERE rank <= 20
"""

INVOICE_LABELS = f"""WITH {_SALES_CTE}
SELECT invoice, {_label('category_name')} AS label FROM sales WHERE n_fields >= 12
"""

ENRICHED_SALES = f"""WITH {_SALES_CTE}, {_LABEL_LINES_CTE},
one_label AS (SELECT invoice, min(label) AS label FROM label_lines GROUP BY invoice),
facts AS (
  SELECT invoice, substring(sale_date, 1, 2) AS month, city, sale_amount,
         CASE WHEN location = '' THEN 'POINT (null,null)' ELSE location END AS location
  FROM sales WHERE n_fields >= 23 AND length(sale_date) >= 2
)
SELECT f.invoice, f.month, f.city, f.sale_amount, f.location, l.label
FROM facts f LEFT JOIN one_label l USING (invoice)
UNION ALL
SELECT l.invoice, NULL, NULL, NULL, NULL, l.label
FROM one_label l WHERE l.invoice NOT IN (SELECT invoice FROM facts)
"""

ENRICHED_SALES_IN_PLACE = f"""WITH {_SALES_CTE}
SELECT invoice, substring(sale_date, 1, 2) AS month, city, sale_amount,
       CASE WHEN location = '' THEN 'POINT (null,null)' ELSE location END AS location,
       {_label('category_name')} AS label
FROM sales WHERE n_fields >= 23 AND length(sale_date) >= 2
"""

CITY_MONTH_SUMMARY = f"""WITH {_VALID_CTE},
{_summary('valid')}
"""

CITY_MONTH_SUMMARY_EXTERNAL_LABELS = f"""WITH {_VALID_CTE}, {_LABEL_LINES_CTE},
one_label AS (SELECT invoice, min(label) AS label FROM label_lines GROUP BY invoice),
relabelled AS (
  SELECT v.month, v.city, v.amount, v.invoice, v.longitude, v.latitude, l.label
  FROM valid v LEFT JOIN one_label l USING (invoice)
),
{_summary('relabelled')}
"""

LEGACY_ENRICHED_SUMMARY = f"""WITH parts AS (
  SELECT string_split(value, chr(9)) AS p0 FROM enriched_tsv
), trimmed AS (
  SELECT CASE WHEN p0[len(p0)] = '' THEN p0[1:len(p0) - 1] ELSE p0 END AS p FROM parts
), archive AS (
  SELECT p[1] AS invoice, p[2] AS month, p[3] AS city, CAST(p[4] AS DECIMAL(28, 9)) AS amount,
         {_lon('p[5]')} AS longitude, {_lat('p[5]')} AS latitude, p[6] AS label
  FROM trimmed WHERE len(p) >= 5 AND regexp_full_match(p[4], {_PLAIN})
),
{_summary('archive')}
"""

COGROUP_INVOICES = f"""WITH {_SALES_CTE}, {_LABEL_LINES_CTE},
facts AS (
  SELECT invoice, substring(sale_date, 1, 2) AS month, city, sale_amount, location
  FROM sales WHERE n_fields >= 23 AND length(sale_date) >= 2
),
s AS (
  SELECT invoice, list_sort(list({{'month': month, 'city': city, 'sale_amount': sale_amount, 'location': location}})) AS sales
  FROM facts GROUP BY invoice
),
l AS (SELECT invoice, list_sort(list(label)) AS labels FROM label_lines GROUP BY invoice)
SELECT coalesce(s.invoice, l.invoice) AS invoice, s.sales, l.labels
FROM s FULL OUTER JOIN l ON s.invoice = l.invoice
"""

JOIN_LABELS = f"""WITH {_SALES_CTE}, {_LABEL_LINES_CTE},
s AS (SELECT invoice, line_id FROM sales WHERE n_fields >= 23 AND length(sale_date) >= 2)
SELECT coalesce(s.invoice, l.invoice) AS invoice, s.line_id AS sale_line_id,
       l.line_id AS label_line_id, l.label
FROM s FULL OUTER JOIN label_lines l ON s.invoice = l.invoice
"""

TOTAL_SALES = f"""WITH {_VALID_CTE}
SELECT month, city, CAST(sum(amount) AS DOUBLE) AS total_sales, count(*) AS n_lines
FROM valid GROUP BY month, city
"""

FIRST_LOCATION = f"""WITH {_VALID_CTE},
groups AS (SELECT DISTINCT month, city FROM valid),
best AS (
  SELECT month, city, invoice, longitude, latitude FROM (
    SELECT *, row_number() OVER (PARTITION BY month, city ORDER BY invoice, longitude, latitude) AS rn
    FROM valid WHERE longitude IS NOT NULL
  ) WHERE rn = 1
)
SELECT g.month, g.city, b.invoice, b.longitude, b.latitude
FROM groups g LEFT JOIN best b USING (month, city)
"""

MOST_FREQUENT_LABEL = f"""WITH {_VALID_CTE},
votes AS (SELECT month, city, label, count(*) AS n FROM valid GROUP BY month, city, label)
SELECT month, city, label AS top_label, n FROM (
  SELECT *, row_number() OVER (PARTITION BY month, city ORDER BY n DESC, label) AS rn FROM votes
) WHERE rn = 1
"""


def _first_field(v: str) -> str:
    return _unquote(f"""regexp_extract({v}, '^((?:[^,"]|"[^"]*(?:"|$))*)', 1)""")


_DATA_LINES_CTE = f"""
data_lines AS (
  SELECT line_id, arrived_at, value, {_first_field('value')} AS invoice
  FROM liquor_csv WHERE value <> '' AND NOT starts_with(value, 'Invoice')
)"""

_USABLE = "n_fields >= 23 AND length(sale_date) >= 2"

DUPLICATE_INVOICES = f"""WITH {_DATA_LINES_CTE}
SELECT invoice, count(*) AS n_lines, count(DISTINCT value) AS n_versions,
       min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM data_lines GROUP BY invoice HAVING count(*) >= 2
"""

CONFLICTING_LABELS = f"""WITH {_LABEL_LINES_CTE}
SELECT invoice, list_sort(list(DISTINCT label)) AS labels, count(*) AS n_lines
FROM label_lines GROUP BY invoice HAVING count(DISTINCT label) >= 2
"""

UNLABELLED_INVOICES = f"""WITH {_SALES_CTE}, {_LABEL_LINES_CTE}
SELECT invoice, count(*) AS n_lines FROM sales
WHERE {_USABLE} AND invoice NOT IN (SELECT invoice FROM label_lines)
GROUP BY invoice
"""

ORPHAN_LABELS = f"""WITH {_DATA_LINES_CTE}, {_LABEL_LINES_CTE}
SELECT line_id, invoice, label FROM label_lines
WHERE invoice NOT IN (SELECT invoice FROM data_lines)
"""

LABEL_AGREEMENT = f"""WITH {_SALES_CTE}, {_LABEL_LINES_CTE},
cur AS (
  SELECT invoice, category_name FROM (
    SELECT *, row_number() OVER (PARTITION BY invoice ORDER BY arrived_at DESC, line_id DESC) AS rn
    FROM sales WHERE {_USABLE}
  ) WHERE rn = 1
),
feed AS (SELECT invoice, min(label) AS feed_label FROM label_lines GROUP BY invoice)
SELECT {_label('c.category_name')} AS rule_label, f.feed_label, count(*) AS n
FROM cur c JOIN feed f USING (invoice) GROUP BY 1, 2
"""

_WS = r"[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

CITY_NAME_VARIANTS = f"""WITH {_SALES_CTE},
keyed AS (
  SELECT city, lower(regexp_replace(city, '^{_WS}+|{_WS}+$', '', 'g')) AS city_key
  FROM sales WHERE n_fields >= 6
)
SELECT city_key, list_sort(list(DISTINCT city)) AS variants, count(*) AS n_lines
FROM keyed WHERE city_key <> '' GROUP BY city_key HAVING count(DISTINCT city) >= 2
"""

LOCATION_QUALITY = f"""WITH {_SALES_CTE}
SELECT CASE WHEN location = '' THEN 'empty' WHEN {_known('location')} THEN 'known' ELSE 'malformed' END AS status,
       count(*) AS n
FROM sales WHERE n_fields >= 8 GROUP BY 1
"""

FIELD_COUNT_HISTOGRAM = f"""WITH {_SALES_CTE}
SELECT n_fields, count(*) AS n FROM sales GROUP BY n_fields
"""

QUOTE_BLIND_MISMATCHES = f"""WITH kept AS (
  SELECT line_id, value,
         regexp_extract_all(',' || value, ',((?:[^,"]|"[^"]*(?:"|$))*)', 1) AS raw,
         string_split(value, ',') AS p
  FROM liquor_csv WHERE split_part(value, ',', 1) <> 'Invoice/Item Number'
), cmp AS (
  SELECT line_id,
         CASE WHEN len(raw) >= 12 THEN {_unquote('raw[12]')} END AS quoted_category,
         CASE WHEN len(p) >= 12 THEN p[12] END AS blind_category
  FROM kept
)
SELECT line_id, quoted_category, blind_category,
       CASE WHEN quoted_category IS NOT NULL THEN {_family('quoted_category')} END AS quoted_family,
       CASE WHEN blind_category IS NOT NULL THEN {_family('blind_category')} END AS blind_family
FROM cmp WHERE quoted_category IS DISTINCT FROM blind_category
"""

LABEL_COVERAGE_BY_MONTH = f"""WITH {_SALES_CTE}, {_LABEL_LINES_CTE},
s AS (SELECT invoice, substring(sale_date, 1, 2) AS month FROM sales WHERE {_USABLE}),
flagged AS (
  SELECT month, invoice IN (SELECT invoice FROM label_lines) AS has_label FROM s
)
SELECT month, count(*) AS n_lines, count(*) FILTER (WHERE has_label) AS n_labelled,
       CAST(count(*) FILTER (WHERE has_label) AS DOUBLE) / count(*) AS share
FROM flagged GROUP BY month
"""

_ALL_OUTCOMES_CTE = f"""
all_split AS (
  SELECT line_id, file_name, line_no, arrived_at, value,
         regexp_extract_all(',' || value, ',((?:[^,"]|"[^"]*(?:"|$))*)', 1) AS raw
  FROM liquor_csv
),
all_fields AS (
  SELECT line_id, file_name, line_no, arrived_at, value, CAST(len(raw) AS INTEGER) AS n_fields,
         {_field(1)} AS sale_date, {_field(7)} AS location, {_field(22)} AS sale_amount
  FROM all_split
),
outcomes AS (
  SELECT file_name, line_no, arrived_at,
         CASE WHEN starts_with(value, 'Invoice') THEN 'header' ELSE coalesce({_REASON}, 'ok') END AS outcome
  FROM all_fields
)"""

FILE_AUDIT = f"""WITH {_ALL_OUTCOMES_CTE}
SELECT file_name, min(arrived_at) AS arrived_at, count(*) AS n_lines,
       count(*) FILTER (WHERE outcome = 'header') AS n_header,
       count(*) FILTER (WHERE outcome = 'ok') AS n_ok,
       count(*) FILTER (WHERE outcome NOT IN ('header', 'ok')) AS n_bad,
       coalesce(bool_or(outcome = 'header') FILTER (WHERE line_no = 1), false) AS header_first
FROM outcomes GROUP BY file_name
"""


def _calendar_date(t: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN "
        f"try_cast(printf('%s-%02d-%02d', split_part({t}, '/', 3), CAST(split_part({t}, '/', 1) AS INTEGER), "
        f"CAST(split_part({t}, '/', 2) AS INTEGER)) AS DATE) "
        f"WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast({t} AS DATE) END)"
    )


ARRIVAL_LATENESS = f"""WITH {_SALES_CTE},
d AS (SELECT {_calendar_date('sale_date')} AS sale_day, CAST(arrived_at AS DATE) AS arrival_day FROM sales WHERE n_fields >= 2)
SELECT CAST(date_diff('day', sale_day, arrival_day) AS INTEGER) AS lateness_days, count(*) AS n
FROM d WHERE sale_day IS NOT NULL GROUP BY 1
"""

UPSERT_SALES_BY_INVOICE = f"""WITH {_SALES_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY invoice ORDER BY arrived_at DESC, line_id DESC) AS rn,
         count(*) OVER (PARTITION BY invoice) AS versions
  FROM sales WHERE n_fields >= 23
)
SELECT invoice, line_id, arrived_at, sale_date, city, location, category_name, sale_amount, versions
FROM ranked WHERE rn = 1
"""

MERGE_LABELS = f"""WITH {_LABEL_LINES_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY invoice ORDER BY arrived_at DESC, line_id DESC) AS rn,
         count(*) OVER (PARTITION BY invoice) AS n_lines
  FROM label_lines
)
SELECT invoice, label, arrived_at, line_id, n_lines FROM ranked WHERE rn = 1
"""

_FAMILY_LINES_CTE = f"""{_SALES_CTE},
fam AS (SELECT *, {_family('category_name')} AS family FROM sales WHERE n_fields >= 12)"""

FAMILY_COUNTS_BY_CITY = f"""WITH {_FAMILY_LINES_CTE}
SELECT city, family, count(*) AS n FROM fam GROUP BY city, family
"""

FAMILY_SALES_BY_MONTH = f"""WITH {_VALID_CTE}
SELECT month, family, CAST(sum(amount) AS DOUBLE) AS total_sales, count(*) AS n_lines
FROM valid GROUP BY month, family
"""

_FAMILY_WORDS_CTE = f"""{_FAMILY_LINES_CTE},
fw AS (
  SELECT family, unnest(regexp_extract_all(category_name, '[^ \\t\\n\\r\\f]+')) AS word FROM fam
),
fwc AS (SELECT family, word, count(*) AS n FROM fw GROUP BY family, word)"""

WORD_COUNTS_BY_FAMILY = f"""WITH {_FAMILY_WORDS_CTE}
SELECT family, word, n FROM fwc
"""

TOP_WORDS_BY_FAMILY = f"""WITH {_FAMILY_WORDS_CTE}
SELECT family, CAST(rank AS INTEGER) AS rank, word, n FROM (
  SELECT *, row_number() OVER (PARTITION BY family ORDER BY n DESC, word) AS rank FROM fwc
) WHERE rank <= 5
"""

_DATED_CTE = f"""{_SALES_CTE},
dated AS (
  SELECT *, strftime({_calendar_date('sale_date')}, '%Y-%m') AS year_month,
         CAST(sale_amount AS DECIMAL(28, 9)) AS amount,
         {_label('category_name')} AS label,
         {_lon('location')} AS longitude,
         {_lat('location')} AS latitude
  FROM sales
  WHERE n_fields >= 23 AND regexp_full_match(sale_amount, {_PLAIN})
    AND {_calendar_date('sale_date')} IS NOT NULL
)"""

CITY_YEAR_MONTH_SUMMARY = f"""WITH {_DATED_CTE},
{_summary('dated', keys='year_month, city')}
"""

TOP_CITIES_BY_SALES = f"""WITH {_VALID_CTE},
t AS (SELECT city, sum(amount) AS total FROM valid GROUP BY city)
SELECT CAST(rank AS INTEGER) AS rank, city, CAST(total AS DOUBLE) AS total_sales FROM (
  SELECT *, row_number() OVER (ORDER BY total DESC, city) AS rank FROM t
) WHERE rank <= 10
"""

CITY_MONTH_ROLLUP = f"""WITH {_VALID_CTE}
SELECT CASE grouping(month, city) WHEN 0 THEN 'month_city' WHEN 1 THEN 'month' ELSE 'all' END AS level,
       month, city, CAST(sum(amount) AS DOUBLE) AS total_sales, count(*) AS n_lines
FROM valid GROUP BY ROLLUP (month, city)
"""

FAMILY_CITY_CUBE = f"""WITH {_VALID_CTE}
SELECT family, city, count(*) AS n_lines, CAST(sum(amount) AS DOUBLE) AS total_sales
FROM valid GROUP BY CUBE (family, city)
"""

FAMILY_SHARE_BY_CITY = f"""WITH {_FAMILY_LINES_CTE},
c AS (SELECT city, family, count(*) AS n FROM fam GROUP BY city, family)
SELECT city, family, n, CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY city) AS share FROM c
"""

RUNNING_SALES_BY_CITY = f"""WITH {_DATED_CTE},
m AS (SELECT city, year_month, sum(amount) AS total FROM dated GROUP BY city, year_month)
SELECT city, year_month, CAST(total AS DOUBLE) AS month_total,
       CAST(sum(total) OVER (PARTITION BY city ORDER BY year_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS running_total
FROM m
"""

MONTH_OVER_MONTH_SALES = f"""WITH {_DATED_CTE},
m AS (SELECT city, year_month, sum(amount) AS total FROM dated GROUP BY city, year_month)
SELECT a.city, a.year_month, CAST(a.total AS DOUBLE) AS total, CAST(b.total AS DOUBLE) AS prev_total,
       CAST(a.total - b.total AS DOUBLE) AS change
FROM m a LEFT JOIN m b
  ON a.city = b.city
 AND b.year_month = strftime(CAST(a.year_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
"""

CITY_CENTROIDS = f"""WITH {_SALES_CTE},
p AS (SELECT city, {_lon('location')} AS longitude, {_lat('location')} AS latitude FROM sales WHERE n_fields >= 8)
SELECT city, avg(longitude) AS longitude, avg(latitude) AS latitude, count(*) AS n_points
FROM p WHERE longitude IS NOT NULL GROUP BY city
"""

LABEL_SALES_BY_MONTH = f"""WITH {_VALID_CTE}
SELECT month, label, count(*) AS n_lines, CAST(sum(amount) AS DOUBLE) AS total_sales
FROM valid GROUP BY month, label
"""

WORD_PAIR_COUNTS = f"""WITH {_SALES_CTE},
w AS (SELECT regexp_extract_all(category_name, '[^ \\t\\n\\r\\f]+') AS ws FROM sales WHERE n_fields >= 12),
pairs AS (SELECT ws[i] AS first, ws[i + 1] AS second FROM w, range(1, len(ws)) AS r(i))
SELECT first, second, count(*) AS n FROM pairs GROUP BY first, second
"""

WORD_COOCCURRENCE_COMPONENTS = f"""WITH RECURSIVE {_SALES_CTE},
w AS (SELECT regexp_extract_all(category_name, '[^ \\t\\n\\r\\f]+') AS ws FROM sales WHERE n_fields >= 12),
nodes AS (SELECT DISTINCT unnest(ws) AS word FROM w),
pairs AS (SELECT ws[i] AS a, ws[i + 1] AS b FROM w, range(1, len(ws)) AS r(i)),
edges AS (SELECT a AS src, b AS dst FROM pairs UNION SELECT b, a FROM pairs),
reach(word, other) AS (
  SELECT word, word FROM nodes
  UNION
  SELECT r.word, e.dst FROM reach r JOIN edges e ON r.other = e.src
)
SELECT word, min(other) AS component FROM reach GROUP BY word
"""

CITY_MONTH_SUMMARY_CURRENT = f"""WITH {_SALES_CTE},
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY invoice ORDER BY arrived_at DESC, line_id DESC) AS rn
    FROM sales WHERE n_fields >= 23
  ) WHERE rn = 1
),
valid AS (
  SELECT *, substring(sale_date, 1, 2) AS month, CAST(sale_amount AS DECIMAL(28, 9)) AS amount,
         {_label('category_name')} AS label, {_lon('location')} AS longitude, {_lat('location')} AS latitude
  FROM cur WHERE length(sale_date) >= 2 AND regexp_full_match(sale_amount, {_PLAIN})
),
{_summary('valid')}
"""

CATEGORY_NAME_VARIANTS = f"""WITH {_SALES_CTE},
keyed AS (
  SELECT category_name, lower(regexp_replace(category_name, '^{_WS}+|{_WS}+$', '', 'g')) AS category_key
  FROM sales WHERE n_fields >= 12
)
SELECT category_key, list_sort(list(DISTINCT category_name)) AS variants, count(*) AS n_lines
FROM keyed WHERE category_key <> '' GROUP BY category_key HAVING count(DISTINCT category_name) >= 2
"""

UNCLASSIFIED_CATEGORIES = f"""WITH {_SALES_CTE},
c AS (
  SELECT category_name, {_family('category_name')} AS family, {_label('category_name')} AS label
  FROM sales WHERE n_fields >= 12
)
SELECT category_name, family, label, count(*) AS n_lines FROM c
WHERE family = 'MISC' OR label = 'Other' GROUP BY ALL
"""
