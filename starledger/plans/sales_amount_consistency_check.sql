-- Sale lines whose money columns break the arithmetic between them.
WITH f AS (
  SELECT ss_ticket_number, ss_item_sk,
    COALESCE(ss_ext_sales_price <> ss_quantity * ss_sales_price, false) AS b1,
    COALESCE(ss_ext_wholesale_cost <> ss_quantity * ss_wholesale_cost, false) AS b2,
    COALESCE(ss_ext_list_price <> ss_quantity * ss_list_price, false) AS b3,
    COALESCE(ss_net_paid <> ss_ext_sales_price - ss_coupon_amt, false) AS b4,
    COALESCE(ss_net_paid_inc_tax <> ss_net_paid + ss_ext_tax, false) AS b5,
    COALESCE(ss_net_profit <> ss_net_paid - ss_ext_wholesale_cost, false) AS b6
  FROM store_sales)
SELECT ss_ticket_number, ss_item_sk,
  CASE WHEN b1 THEN 'ext_sales' WHEN b2 THEN 'ext_wholesale' WHEN b3 THEN 'ext_list'
       WHEN b4 THEN 'net_paid' WHEN b5 THEN 'net_paid_inc_tax' WHEN b6 THEN 'net_profit' END AS rule,
  CAST(b1 AS INTEGER) + CAST(b2 AS INTEGER) + CAST(b3 AS INTEGER) + CAST(b4 AS INTEGER) + CAST(b5 AS INTEGER) + CAST(b6 AS INTEGER) AS broken
FROM f WHERE b1 OR b2 OR b3 OR b4 OR b5 OR b6
