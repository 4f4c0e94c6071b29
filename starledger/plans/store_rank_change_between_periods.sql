-- Store revenue ranks in 2451146..2452268 (A) and 2452269..2452640 (B) and their change.
WITH a AS (
  SELECT ss_store_sk, SUM(ss_net_paid) AS net FROM store_sales
  WHERE ss_sold_date_sk BETWEEN 2451146 AND 2452268 AND ss_store_sk IS NOT NULL GROUP BY 1),
b AS (
  SELECT ss_store_sk, SUM(ss_net_paid) AS net FROM store_sales
  WHERE ss_sold_date_sk BETWEEN 2452269 AND 2452640 AND ss_store_sk IS NOT NULL GROUP BY 1),
ra AS (SELECT ss_store_sk, CAST(row_number() OVER (ORDER BY net DESC, ss_store_sk) AS INTEGER) AS rank_a, net AS net_a FROM a WHERE net IS NOT NULL),
rb AS (SELECT ss_store_sk, CAST(row_number() OVER (ORDER BY net DESC, ss_store_sk) AS INTEGER) AS rank_b, net AS net_b FROM b WHERE net IS NOT NULL)
SELECT COALESCE(ra.ss_store_sk, rb.ss_store_sk) AS ss_store_sk, rank_a, rank_b, net_a, net_b,
       CAST(rank_a - rank_b AS INTEGER) AS change
FROM ra FULL OUTER JOIN rb ON ra.ss_store_sk = rb.ss_store_sk
