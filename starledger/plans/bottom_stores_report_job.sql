-- The bottom stores by revenue report computed from the raw text tables.
WITH src AS (
  SELECT file_name, line_no, arrived_at, line,
         CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS l0
  FROM store_sales_text),
prep AS (
  SELECT file_name, line_no, arrived_at, line,
         string_split(CASE WHEN ends_with(l0, '|') THEN left(l0, length(l0) - 1) ELSE l0 END, '|') AS f
  FROM src WHERE trim(l0, ' ') <> ''),
typed AS (
  SELECT file_name, line_no, arrived_at, line, f,
    CASE WHEN regexp_full_match(trim(f[1], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[1], ' ') AS INTEGER) END AS ss_sold_date_sk,
    CASE WHEN regexp_full_match(trim(f[2], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[2], ' ') AS INTEGER) END AS ss_sold_time_sk,
    CASE WHEN regexp_full_match(trim(f[3], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[3], ' ') AS BIGINT) END AS ss_item_sk,
    CASE WHEN regexp_full_match(trim(f[4], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[4], ' ') AS BIGINT) END AS ss_customer_sk,
    CASE WHEN regexp_full_match(trim(f[5], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[5], ' ') AS BIGINT) END AS ss_cdemo_sk,
    CASE WHEN regexp_full_match(trim(f[6], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[6], ' ') AS BIGINT) END AS ss_hdemo_sk,
    CASE WHEN regexp_full_match(trim(f[7], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[7], ' ') AS BIGINT) END AS ss_addr_sk,
    CASE WHEN regexp_full_match(trim(f[8], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[8], ' ') AS BIGINT) END AS ss_store_sk,
    CASE WHEN regexp_full_match(trim(f[9], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[9], ' ') AS BIGINT) END AS ss_promo_sk,
    CASE WHEN regexp_full_match(trim(f[10], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[10], ' ') AS BIGINT) END AS ss_ticket_number,
    CASE WHEN regexp_full_match(trim(f[11], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[11], ' ') AS INTEGER) END AS ss_quantity,
    CASE WHEN regexp_full_match(trim(f[12], ' '), '-?[0-9]{1,5}(\.[0-9]{1,2})?') THEN TRY_CAST(trim(f[12], ' ') AS DECIMAL(7,2)) END AS ss_wholesale_cost,
    CASE WHEN regexp_full_match(trim(f[13], ' '), '-?[0-9]{1,5}(\.[0-9]{1,2})?') THEN TRY_CAST(trim(f[13], ' ') AS DECIMAL(7,2)) END AS ss_list_price,
    CASE WHEN regexp_full_match(trim(f[14], ' '), '-?[0-9]{1,5}(\.[0-9]{1,2})?') THEN TRY_CAST(trim(f[14], ' ') AS DECIMAL(7,2)) END AS ss_sales_price,
    CASE WHEN regexp_full_match(trim(f[15], ' '), '-?[0-9]{1,5}(\.[0-9]{1,2})?') THEN TRY_CAST(trim(f[15], ' ') AS DECIMAL(7,2)) END AS ss_ext_discount_amt,
    CASE WHEN regexp_full_match(trim(f[16], ' '), '-?[0-9]{1,5}(\.[0-9]{1,2})?') THEN TRY_CAST(trim(f[16], ' ') AS DECIMAL(7,2)) END AS ss_ext_sales_price,
    CASE WHEN regexp_full_match(trim(f[17], ' '), '-?[0-9]{1,5}(\.[0-9]{1,2})?') THEN TRY_CAST(trim(f[17], ' ') AS DECIMAL(7,2)) END AS ss_ext_wholesale_cost,
    CASE WHEN regexp_full_match(trim(f[18], ' '), '-?[0-9]{1,5}(\.[0-9]{1,2})?') THEN TRY_CAST(trim(f[18], ' ') AS DECIMAL(7,2)) END AS ss_ext_list_price,
    CASE WHEN regexp_full_match(trim(f[19], ' '), '-?[0-9]{1,5}(\.[0-9]{1,2})?') THEN TRY_CAST(trim(f[19], ' ') AS DECIMAL(7,2)) END AS ss_ext_tax,
    CASE WHEN regexp_full_match(trim(f[20], ' '), '-?[0-9]{1,5}(\.[0-9]{1,2})?') THEN TRY_CAST(trim(f[20], ' ') AS DECIMAL(7,2)) END AS ss_coupon_amt,
    CASE WHEN regexp_full_match(trim(f[21], ' '), '-?[0-9]{1,5}(\.[0-9]{1,2})?') THEN TRY_CAST(trim(f[21], ' ') AS DECIMAL(7,2)) END AS ss_net_paid,
    CASE WHEN regexp_full_match(trim(f[22], ' '), '-?[0-9]{1,5}(\.[0-9]{1,2})?') THEN TRY_CAST(trim(f[22], ' ') AS DECIMAL(7,2)) END AS ss_net_paid_inc_tax,
    CASE WHEN regexp_full_match(trim(f[23], ' '), '-?[0-9]{1,5}(\.[0-9]{1,2})?') THEN TRY_CAST(trim(f[23], ' ') AS DECIMAL(7,2)) END AS ss_net_profit,
    CASE WHEN len(f) <> 23 THEN 'field_count'
      WHEN (f[1] IS NOT NULL AND f[1] <> '' AND f[1] <> '\N') AND (CASE WHEN regexp_full_match(trim(f[1], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[1], ' ') AS INTEGER) END) IS NULL THEN 'bad_value:ss_sold_date_sk'
      WHEN (f[2] IS NOT NULL AND f[2] <> '' AND f[2] <> '\N') AND (CASE WHEN regexp_full_match(trim(f[2], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[2], ' ') AS INTEGER) END) IS NULL THEN 'bad_value:ss_sold_time_sk'
      WHEN (f[3] IS NOT NULL AND f[3] <> '' AND f[3] <> '\N') AND (CASE WHEN regexp_full_match(trim(f[3], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[3], ' ') AS BIGINT) END) IS NULL THEN 'bad_value:ss_item_sk'
      WHEN (f[4] IS NOT NULL AND f[4] <> '' AND f[4] <> '\N') AND (CASE WHEN regexp_full_match(trim(f[4], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[4], ' ') AS BIGINT) END) IS NULL THEN 'bad_value:ss_customer_sk'
      WHEN (f[5] IS NOT NULL AND f[5] <> '' AND f[5] <> '\N') AND (CASE WHEN regexp_full_match(trim(f[5], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[5], ' ') AS BIGINT) END) IS NULL THEN 'bad_value:ss_cdemo_sk'
      WHEN (f[6] IS NOT NULL AND f[6] <> '' AND f[6] <> '\N') AND (CASE WHEN regexp_full_match(trim(f[6], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[6], ' ') AS BIGINT) END) IS NULL THEN 'bad_value:ss_hdemo_sk'
      WHEN (f[7] IS NOT NULL AND f[7] <> '' AND f[7] <> '\N') AND (CASE WHEN regexp_full_match(trim(f[7], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[7], ' ') AS BIGINT) END) IS NULL THEN 'bad_value:ss_addr_sk'
      WHEN (f[8] IS NOT NULL AND f[8] <> '' AND f[8] <> '\N') AND (CASE WHEN regexp_full_match(trim(f[8], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[8], ' ') AS BIGINT) END) IS NULL THEN 'bad_value:ss_store_sk'
      WHEN (f[9] IS NOT NULL AND f[9] <> '' AND f[9] <> '\N') AND (CASE WHEN regexp_full_match(trim(f[9], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[9], ' ') AS BIGINT) END) IS NULL THEN 'bad_value:ss_promo_sk'
      WHEN (f[10] IS NOT NULL AND f[10] <> '' AND f[10] <> '\N') AND (CASE WHEN regexp_full_match(trim(f[10], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[10], ' ') AS BIGINT) END) IS NULL THEN 'bad_value:ss_ticket_number'
      WHEN (f[11] IS NOT NULL AND f[11] <> '' AND f[11] <> '\N') AND (CASE WHEN regexp_full_match(trim(f[11], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[11], ' ') AS INTEGER) END) IS NULL THEN 'bad_value:ss_quantity'
      WHEN (f[12] IS NOT NULL AND f[12] <> '' AND f[12] <> '\N') AND (CASE WHEN regexp_full_match(trim(f[12], ' '), '-?[0-9]{1,5}(\.[0-9]{1,2})?') THEN TRY_CAST(trim(f[12], ' ') AS DECIMAL(7,2)) END) IS NULL THEN 'bad_value:ss_wholesale_cost'
      WHEN (f[13] IS NOT NULL AND f[13] <> '' AND f[13] <> '\N') AND (CASE WHEN regexp_full_match(trim(f[13], ' '), '-?[0-9]{1,5}(\.[0-9]{1,2})?') THEN TRY_CAST(trim(f[13], ' ') AS DECIMAL(7,2)) END) IS NULL THEN 'bad_value:ss_list_price'
      WHEN (f[14] IS NOT NULL AND f[14] <> '' AND f[14] <> '\N') AND (CASE WHEN regexp_full_match(trim(f[14], ' '), '-?[0-9]{1,5}(\.[0-9]{1,2})?') THEN TRY_CAST(trim(f[14], ' ') AS DECIMAL(7,2)) END) IS NULL THEN 'bad_value:ss_sales_price'
      WHEN (f[15] IS NOT NULL AND f[15] <> '' AND f[15] <> '\N') AND (CASE WHEN regexp_full_match(trim(f[15], ' '), '-?[0-9]{1,5}(\.[0-9]{1,2})?') THEN TRY_CAST(trim(f[15], ' ') AS DECIMAL(7,2)) END) IS NULL THEN 'bad_value:ss_ext_discount_amt'
      WHEN (f[16] IS NOT NULL AND f[16] <> '' AND f[16] <> '\N') AND (CASE WHEN regexp_full_match(trim(f[16], ' '), '-?[0-9]{1,5}(\.[0-9]{1,2})?') THEN TRY_CAST(trim(f[16], ' ') AS DECIMAL(7,2)) END) IS NULL THEN 'bad_value:ss_ext_sales_price'
      WHEN (f[17] IS NOT NULL AND f[17] <> '' AND f[17] <> '\N') AND (CASE WHEN regexp_full_match(trim(f[17], ' '), '-?[0-9]{1,5}(\.[0-9]{1,2})?') THEN TRY_CAST(trim(f[17], ' ') AS DECIMAL(7,2)) END) IS NULL THEN 'bad_value:ss_ext_wholesale_cost'
      WHEN (f[18] IS NOT NULL AND f[18] <> '' AND f[18] <> '\N') AND (CASE WHEN regexp_full_match(trim(f[18], ' '), '-?[0-9]{1,5}(\.[0-9]{1,2})?') THEN TRY_CAST(trim(f[18], ' ') AS DECIMAL(7,2)) END) IS NULL THEN 'bad_value:ss_ext_list_price'
      WHEN (f[19] IS NOT NULL AND f[19] <> '' AND f[19] <> '\N') AND (CASE WHEN regexp_full_match(trim(f[19], ' '), '-?[0-9]{1,5}(\.[0-9]{1,2})?') THEN TRY_CAST(trim(f[19], ' ') AS DECIMAL(7,2)) END) IS NULL THEN 'bad_value:ss_ext_tax'
      WHEN (f[20] IS NOT NULL AND f[20] <> '' AND f[20] <> '\N') AND (CASE WHEN regexp_full_match(trim(f[20], ' '), '-?[0-9]{1,5}(\.[0-9]{1,2})?') THEN TRY_CAST(trim(f[20], ' ') AS DECIMAL(7,2)) END) IS NULL THEN 'bad_value:ss_coupon_amt'
      WHEN (f[21] IS NOT NULL AND f[21] <> '' AND f[21] <> '\N') AND (CASE WHEN regexp_full_match(trim(f[21], ' '), '-?[0-9]{1,5}(\.[0-9]{1,2})?') THEN TRY_CAST(trim(f[21], ' ') AS DECIMAL(7,2)) END) IS NULL THEN 'bad_value:ss_net_paid'
      WHEN (f[22] IS NOT NULL AND f[22] <> '' AND f[22] <> '\N') AND (CASE WHEN regexp_full_match(trim(f[22], ' '), '-?[0-9]{1,5}(\.[0-9]{1,2})?') THEN TRY_CAST(trim(f[22], ' ') AS DECIMAL(7,2)) END) IS NULL THEN 'bad_value:ss_net_paid_inc_tax'
      WHEN (f[23] IS NOT NULL AND f[23] <> '' AND f[23] <> '\N') AND (CASE WHEN regexp_full_match(trim(f[23], ' '), '-?[0-9]{1,5}(\.[0-9]{1,2})?') THEN TRY_CAST(trim(f[23], ' ') AS DECIMAL(7,2)) END) IS NULL THEN 'bad_value:ss_net_profit'
    END AS reason
  FROM prep
  WHERE coalesce(trim(f[1], ' '), '') <> 'ss_sold_date_sk')
, text_sales AS (SELECT * FROM typed)
SELECT 'ss_store_sk_' || CAST(ss_store_sk AS VARCHAR) AS store, SUM(ss_net_paid) AS net
FROM text_sales
WHERE ss_sold_date_sk BETWEEN 2451146 AND 2452268 AND ss_store_sk IS NOT NULL
GROUP BY ss_store_sk
ORDER BY net ASC NULLS FIRST, ss_store_sk ASC
LIMIT 10
