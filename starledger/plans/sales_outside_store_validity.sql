-- Sales dated outside their store version's validity or after the store closed.
WITH p AS (
  SELECT ss_ticket_number, ss_item_sk, ss_sold_date_sk, ss_store_sk, s_store_id,
         DATE '1970-01-01' + (ss_sold_date_sk - 2440588) AS d, s_rec_start_date, s_rec_end_date, s_closed_date_sk
  FROM store_sales JOIN stores ON ss_store_sk = s_store_sk
  WHERE ss_sold_date_sk IS NOT NULL)
SELECT ss_ticket_number, ss_item_sk, ss_sold_date_sk, ss_store_sk, s_store_id,
  CASE WHEN d < s_rec_start_date THEN 'before_start' WHEN d > s_rec_end_date THEN 'after_end'
       WHEN ss_sold_date_sk > s_closed_date_sk THEN 'after_close' END AS reason
FROM p
WHERE d < s_rec_start_date OR d > s_rec_end_date OR ss_sold_date_sk > s_closed_date_sk
