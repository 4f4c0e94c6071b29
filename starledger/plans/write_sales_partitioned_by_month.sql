-- Every sales row with the first day of its sale month (NULL for a NULL date).
SELECT ss_sold_date_sk, ss_item_sk, ss_store_sk, ss_ticket_number, ss_quantity, ss_net_paid, ss_net_paid_inc_tax,
       CAST(date_trunc('month', DATE '1970-01-01' + (ss_sold_date_sk - 2440588)) AS DATE) AS sold_month
FROM store_sales
