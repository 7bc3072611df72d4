-- The five UTM values of each order's newest version from its landing URL's query string (after the
-- first '?', up to '#'): per key, matched exactly, the first value that is not blank after plus- and
-- percent-decoding; a value with a broken percent escape decodes to NULL.
WITH n AS (
  SELECT id, landing_site FROM shop_orders
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), q AS (
  SELECT CAST(id AS VARCHAR) AS order_id,
    CASE WHEN strpos(landing_site, '?') > 0
         THEN split_part(substr(landing_site, strpos(landing_site, '?') + 1), '#', 1) END AS query
  FROM n
), p AS (
  SELECT order_id,
    list_transform(list_filter(string_split(query, '&'), lambda s: strpos(s, '=') > 0),
                   lambda s: {'k': split_part(s, '=', 1), 'v': substr(s, strpos(s, '=') + 1)}) AS kv
  FROM q
), d AS (
  SELECT order_id,
    list_transform(kv, lambda p: {'k': p.k,
      'v': CASE WHEN regexp_matches(p.v, '%($|.$|[^0-9A-Fa-f]|.[^0-9A-Fa-f])') THEN NULL
                ELSE url_decode(replace(p.v, '+', ' ')) END}) AS kv
  FROM p
)
SELECT order_id,
  list_filter(list_transform(list_filter(kv, lambda p: p.k = 'utm_source'), lambda p: p.v),
              lambda d: d IS NULL OR trim(d) <> '')[1] AS utm_source,
  list_filter(list_transform(list_filter(kv, lambda p: p.k = 'utm_medium'), lambda p: p.v),
              lambda d: d IS NULL OR trim(d) <> '')[1] AS utm_medium,
  list_filter(list_transform(list_filter(kv, lambda p: p.k = 'utm_campaign'), lambda p: p.v),
              lambda d: d IS NULL OR trim(d) <> '')[1] AS utm_campaign,
  list_filter(list_transform(list_filter(kv, lambda p: p.k = 'utm_content'), lambda p: p.v),
              lambda d: d IS NULL OR trim(d) <> '')[1] AS utm_content,
  list_filter(list_transform(list_filter(kv, lambda p: p.k = 'utm_term'), lambda p: p.v),
              lambda d: d IS NULL OR trim(d) <> '')[1] AS utm_term
FROM d
