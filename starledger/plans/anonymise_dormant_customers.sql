-- Sales lines without the personal keys of customers who bought nothing in the 1095 days before the latest sale.
WITH dormant AS (
  SELECT ss_customer_sk AS customer FROM store_sales WHERE ss_customer_sk IS NOT NULL GROUP BY ss_customer_sk
  HAVING (SELECT MAX(ss_sold_date_sk) FROM store_sales) IS NOT NULL
     AND COUNT(*) FILTER (ss_sold_date_sk >= (SELECT MAX(ss_sold_date_sk) FROM store_sales) - 1095) = 0),
tickets AS (
  SELECT ss_ticket_number AS ticket FROM store_sales WHERE ss_customer_sk IS NOT NULL AND ss_ticket_number IS NOT NULL GROUP BY ss_ticket_number
  HAVING BOOL_AND(ss_customer_sk IN (SELECT customer FROM dormant))),
marked AS (
  SELECT *, COALESCE(CASE WHEN ss_customer_sk IS NULL THEN ss_ticket_number IN (SELECT ticket FROM tickets)
                          ELSE ss_customer_sk IN (SELECT customer FROM dormant) END, FALSE) AS cleared FROM store_sales)
SELECT ss_ticket_number, ss_item_sk, ss_sold_date_sk, ss_store_sk,
       CASE WHEN NOT cleared THEN ss_customer_sk END AS ss_customer_sk, CASE WHEN NOT cleared THEN ss_cdemo_sk END AS ss_cdemo_sk,
       CASE WHEN NOT cleared THEN ss_hdemo_sk END AS ss_hdemo_sk, CASE WHEN NOT cleared THEN ss_addr_sk END AS ss_addr_sk,
       ss_net_paid, cleared
FROM marked
