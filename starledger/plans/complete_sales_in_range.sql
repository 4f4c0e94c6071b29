-- Sale lines in range with date, store and net paid present.
SELECT * FROM store_sales
WHERE ss_sold_date_sk BETWEEN 2451146 AND 2452268 AND ss_store_sk IS NOT NULL AND ss_net_paid IS NOT NULL
