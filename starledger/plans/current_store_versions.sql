-- The open version of each business store and its number of versions.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY s_store_id
            ORDER BY (s_rec_end_date IS NULL) DESC, s_rec_start_date DESC NULLS LAST, s_store_sk DESC) AS rn,
         COUNT(DISTINCT s_store_sk) OVER (PARTITION BY s_store_id) AS versions
  FROM stores WHERE s_store_id IS NOT NULL AND s_store_sk IS NOT NULL)
SELECT s_store_id, s_store_sk, s_rec_start_date, versions, s_store_name, s_floor_space FROM r WHERE rn = 1
