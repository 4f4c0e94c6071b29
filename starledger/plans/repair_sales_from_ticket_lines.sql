-- Sales lines with gaps filled from their ticket, if its lines agree, and from their own amounts.
WITH agreed AS (
  SELECT ss_ticket_number AS t,
         CASE WHEN COUNT(DISTINCT ss_sold_date_sk) = 1 THEN MAX(ss_sold_date_sk) END AS a1,
         CASE WHEN COUNT(DISTINCT ss_sold_time_sk) = 1 THEN MAX(ss_sold_time_sk) END AS a2,
         CASE WHEN COUNT(DISTINCT ss_customer_sk) = 1 THEN MAX(ss_customer_sk) END AS a3,
         CASE WHEN COUNT(DISTINCT ss_cdemo_sk) = 1 THEN MAX(ss_cdemo_sk) END AS a4,
         CASE WHEN COUNT(DISTINCT ss_hdemo_sk) = 1 THEN MAX(ss_hdemo_sk) END AS a5,
         CASE WHEN COUNT(DISTINCT ss_addr_sk) = 1 THEN MAX(ss_addr_sk) END AS a6,
         CASE WHEN COUNT(DISTINCT ss_store_sk) = 1 THEN MAX(ss_store_sk) END AS a7
  FROM store_sales WHERE ss_ticket_number IS NOT NULL GROUP BY ss_ticket_number),
net AS (
  SELECT s.*, a.*, COALESCE(ss_net_paid, TRY_CAST(CASE
           WHEN ss_ext_sales_price IS NOT NULL AND ss_coupon_amt IS NOT NULL THEN ss_ext_sales_price - ss_coupon_amt
           ELSE ss_net_paid_inc_tax - ss_ext_tax END AS DECIMAL(7,2))) AS new_net
  FROM store_sales s LEFT JOIN agreed a ON s.ss_ticket_number = a.t),
taxed AS (
  SELECT *, COALESCE(ss_net_paid_inc_tax, TRY_CAST(new_net + ss_ext_tax AS DECIMAL(7,2))) AS new_taxed FROM net)
SELECT ss_ticket_number, ss_item_sk, COALESCE(ss_sold_date_sk, a1) AS ss_sold_date_sk, COALESCE(ss_store_sk, a7) AS ss_store_sk,
       COALESCE(ss_customer_sk, a3) AS ss_customer_sk, ss_quantity, new_net AS ss_net_paid, new_taxed AS ss_net_paid_inc_tax,
       CAST(ss_sold_date_sk IS NULL AND a1 IS NOT NULL AS INTEGER) + CAST(ss_sold_time_sk IS NULL AND a2 IS NOT NULL AS INTEGER)
       + CAST(ss_customer_sk IS NULL AND a3 IS NOT NULL AS INTEGER) + CAST(ss_cdemo_sk IS NULL AND a4 IS NOT NULL AS INTEGER)
       + CAST(ss_hdemo_sk IS NULL AND a5 IS NOT NULL AS INTEGER) + CAST(ss_addr_sk IS NULL AND a6 IS NOT NULL AS INTEGER)
       + CAST(ss_store_sk IS NULL AND a7 IS NOT NULL AS INTEGER) + CAST(ss_net_paid IS NULL AND new_net IS NOT NULL AS INTEGER)
       + CAST(ss_net_paid_inc_tax IS NULL AND new_taxed IS NOT NULL AS INTEGER) AS filled
FROM taxed
