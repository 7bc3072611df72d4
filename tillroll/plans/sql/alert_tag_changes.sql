-- What the last best-seller run changed.
-- uses: best_seller_tag_diff
SELECT (SELECT CAST(max(created_at) AT TIME ZONE 'UTC' AS TIMESTAMP) FROM shop_orders) AS run_at, action, product_id FROM best_seller_tag_diff WHERE action <> 'keep'
