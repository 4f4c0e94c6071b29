-- The largest non-NULL floor space per store key.
SELECT s_store_sk, MAX(s_floor_space) AS s_floor_space FROM stores
WHERE s_store_sk IS NOT NULL AND s_floor_space IS NOT NULL GROUP BY s_store_sk
