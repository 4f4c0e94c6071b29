-- Items on at least 0.1% of the sale lines that carry an item, with exact line counts.
WITH c AS (SELECT ss_item_sk, COUNT(*) AS est_lines FROM store_sales WHERE ss_item_sk IS NOT NULL GROUP BY 1)
SELECT * FROM c WHERE est_lines >= 0.001 * (SELECT COUNT(*) FROM store_sales WHERE ss_item_sk IS NOT NULL)
