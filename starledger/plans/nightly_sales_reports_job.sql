-- All four store reports over the sales history and the delivered rows, numbered in their order.
WITH delivered AS ({dedupe_resent_sales_lines}
),
store_sales AS (
  SELECT ss_sold_date_sk, ss_store_sk, ss_item_sk, ss_quantity, ss_net_paid, ss_net_paid_inc_tax FROM main.store_sales
  UNION ALL
  SELECT ss_sold_date_sk, ss_store_sk, ss_item_sk, ss_quantity, ss_net_paid, ss_net_paid_inc_tax FROM delivered)
SELECT 'bottom_stores_by_revenue' AS report, CAST(row_number() OVER () AS INTEGER) AS position, store AS label,
       CAST(NULL AS VARCHAR) AS item, CAST(NULL AS INTEGER) AS s_floor_space, CAST(net AS DECIMAL(20,2)) AS value
FROM ({bottom_stores_by_revenue}
)
UNION ALL
SELECT 'least_sold_items_in_top_stores', row_number() OVER (), store, item, NULL, quantity
FROM ({least_sold_items_in_top_stores}
)
UNION ALL
SELECT 'top_days_by_revenue', row_number() OVER (), day, NULL, NULL, tax_sum
FROM ({top_days_by_revenue}
)
UNION ALL
SELECT 'top_stores_with_floor_space', row_number() OVER (), CAST(ss_store_sk AS VARCHAR), NULL, s_floor_space, net
FROM ({top_stores_with_floor_space}
)
