-- Destination class of each ad from its newest landed row: dynamic catalogue, product, collection,
-- homepage or other, from the lower-cased URL path.
WITH a AS (
  SELECT CAST(ad_id AS VARCHAR) AS ad_id, link_url, product_set_id FROM ad_insights
  QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY fetched_at DESC) = 1
), p AS (
  SELECT *, lower(regexp_extract(link_url, '^[a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]*([^?#]*)', 1)) AS path,
    regexp_full_match(link_url, '[a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]*[^?#]*(\?[^#]*)?(#.*)?') AS parsable
  FROM a
)
SELECT ad_id, link_url AS destination_url,
  CASE WHEN product_set_id IS NOT NULL THEN 'dynamic'
       WHEN link_url IS NULL OR link_url = '' THEN NULL
       WHEN NOT parsable THEN 'other'
       WHEN strpos(path, '/products/') > 0 THEN 'product'
       WHEN strpos(path, '/collections/') > 0 THEN 'collection'
       WHEN path IN ('', '/') THEN 'homepage'
       ELSE 'other' END AS destination_type
FROM p
