-- Store table upserted by key from the good store lines; largest (file, line) wins.
WITH src AS (
  SELECT file_name, line_no, line,
         CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS l0
  FROM store_text),
prep AS (
  SELECT file_name, line_no, line,
         string_split(CASE WHEN ends_with(l0, '|') THEN left(l0, length(l0) - 1) ELSE l0 END, '|') AS f
  FROM src WHERE trim(l0, ' ') <> ''),
typed AS (
  SELECT file_name, line_no, line, f,
    CASE WHEN regexp_full_match(trim(f[1], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[1], ' ') AS BIGINT) END AS s_store_sk,
    CASE WHEN f[2] = '' OR f[2] = '\N' THEN NULL ELSE f[2] END AS s_store_id,
    CASE WHEN regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(f[3] AS DATE) END AS s_rec_start_date,
    CASE WHEN regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(f[4] AS DATE) END AS s_rec_end_date,
    CASE WHEN regexp_full_match(trim(f[5], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[5], ' ') AS INTEGER) END AS s_closed_date_sk,
    CASE WHEN f[6] = '' OR f[6] = '\N' THEN NULL ELSE f[6] END AS s_store_name,
    CASE WHEN regexp_full_match(trim(f[7], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[7], ' ') AS INTEGER) END AS s_number_employees,
    CASE WHEN regexp_full_match(trim(f[8], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[8], ' ') AS INTEGER) END AS s_floor_space,
    CASE WHEN f[9] = '' OR f[9] = '\N' THEN NULL ELSE f[9] END AS s_hours,
    CASE WHEN f[10] = '' OR f[10] = '\N' THEN NULL ELSE f[10] END AS s_manager,
    CASE WHEN regexp_full_match(trim(f[11], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[11], ' ') AS INTEGER) END AS s_market_id,
    CASE WHEN f[12] = '' OR f[12] = '\N' THEN NULL ELSE f[12] END AS s_geography_class,
    CASE WHEN f[13] = '' OR f[13] = '\N' THEN NULL ELSE f[13] END AS s_market_desc,
    CASE WHEN f[14] = '' OR f[14] = '\N' THEN NULL ELSE f[14] END AS s_market_manager,
    CASE WHEN regexp_full_match(trim(f[15], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[15], ' ') AS INTEGER) END AS s_division_id,
    CASE WHEN f[16] = '' OR f[16] = '\N' THEN NULL ELSE f[16] END AS s_division_name,
    CASE WHEN regexp_full_match(trim(f[17], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[17], ' ') AS INTEGER) END AS s_company_id,
    CASE WHEN f[18] = '' OR f[18] = '\N' THEN NULL ELSE f[18] END AS s_company_name,
    CASE WHEN f[19] = '' OR f[19] = '\N' THEN NULL ELSE f[19] END AS s_street_number,
    CASE WHEN f[20] = '' OR f[20] = '\N' THEN NULL ELSE f[20] END AS s_street_name,
    CASE WHEN f[21] = '' OR f[21] = '\N' THEN NULL ELSE f[21] END AS s_street_type,
    CASE WHEN f[22] = '' OR f[22] = '\N' THEN NULL ELSE f[22] END AS s_suite_number,
    CASE WHEN f[23] = '' OR f[23] = '\N' THEN NULL ELSE f[23] END AS s_city,
    CASE WHEN f[24] = '' OR f[24] = '\N' THEN NULL ELSE f[24] END AS s_county,
    CASE WHEN f[25] = '' OR f[25] = '\N' THEN NULL ELSE f[25] END AS s_state,
    CASE WHEN f[26] = '' OR f[26] = '\N' THEN NULL ELSE f[26] END AS s_zip,
    CASE WHEN f[27] = '' OR f[27] = '\N' THEN NULL ELSE f[27] END AS s_country,
    CASE WHEN regexp_full_match(trim(f[28], ' '), '-?[0-9]{1,3}(\.[0-9]{1,2})?') THEN TRY_CAST(trim(f[28], ' ') AS DECIMAL(5,2)) END AS s_gmt_offset,
    CASE WHEN regexp_full_match(trim(f[29], ' '), '-?[0-9]{1,3}(\.[0-9]{1,2})?') THEN TRY_CAST(trim(f[29], ' ') AS DECIMAL(5,2)) END AS s_tax_percentage,
    CASE WHEN len(f) <> 29 THEN 'field_count'
      WHEN (f[1] IS NOT NULL AND f[1] <> '' AND f[1] <> '\N') AND (CASE WHEN regexp_full_match(trim(f[1], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[1], ' ') AS BIGINT) END) IS NULL THEN 'bad_value:s_store_sk'
      WHEN (f[3] IS NOT NULL AND f[3] <> '' AND f[3] <> '\N') AND (CASE WHEN regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(f[3] AS DATE) END) IS NULL THEN 'bad_value:s_rec_start_date'
      WHEN (f[4] IS NOT NULL AND f[4] <> '' AND f[4] <> '\N') AND (CASE WHEN regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(f[4] AS DATE) END) IS NULL THEN 'bad_value:s_rec_end_date'
      WHEN (f[5] IS NOT NULL AND f[5] <> '' AND f[5] <> '\N') AND (CASE WHEN regexp_full_match(trim(f[5], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[5], ' ') AS INTEGER) END) IS NULL THEN 'bad_value:s_closed_date_sk'
      WHEN (f[7] IS NOT NULL AND f[7] <> '' AND f[7] <> '\N') AND (CASE WHEN regexp_full_match(trim(f[7], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[7], ' ') AS INTEGER) END) IS NULL THEN 'bad_value:s_number_employees'
      WHEN (f[8] IS NOT NULL AND f[8] <> '' AND f[8] <> '\N') AND (CASE WHEN regexp_full_match(trim(f[8], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[8], ' ') AS INTEGER) END) IS NULL THEN 'bad_value:s_floor_space'
      WHEN (f[11] IS NOT NULL AND f[11] <> '' AND f[11] <> '\N') AND (CASE WHEN regexp_full_match(trim(f[11], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[11], ' ') AS INTEGER) END) IS NULL THEN 'bad_value:s_market_id'
      WHEN (f[15] IS NOT NULL AND f[15] <> '' AND f[15] <> '\N') AND (CASE WHEN regexp_full_match(trim(f[15], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[15], ' ') AS INTEGER) END) IS NULL THEN 'bad_value:s_division_id'
      WHEN (f[17] IS NOT NULL AND f[17] <> '' AND f[17] <> '\N') AND (CASE WHEN regexp_full_match(trim(f[17], ' '), '-?[0-9]+') THEN TRY_CAST(trim(f[17], ' ') AS INTEGER) END) IS NULL THEN 'bad_value:s_company_id'
      WHEN (f[28] IS NOT NULL AND f[28] <> '' AND f[28] <> '\N') AND (CASE WHEN regexp_full_match(trim(f[28], ' '), '-?[0-9]{1,3}(\.[0-9]{1,2})?') THEN TRY_CAST(trim(f[28], ' ') AS DECIMAL(5,2)) END) IS NULL THEN 'bad_value:s_gmt_offset'
      WHEN (f[29] IS NOT NULL AND f[29] <> '' AND f[29] <> '\N') AND (CASE WHEN regexp_full_match(trim(f[29], ' '), '-?[0-9]{1,3}(\.[0-9]{1,2})?') THEN TRY_CAST(trim(f[29], ' ') AS DECIMAL(5,2)) END) IS NULL THEN 'bad_value:s_tax_percentage'
    END AS reason
  FROM prep)
, incoming AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY s_store_sk ORDER BY file_name DESC, line_no DESC) AS rn
    FROM typed WHERE reason IS NULL AND s_store_sk IS NOT NULL) WHERE rn = 1)
SELECT s_store_sk, s_store_id, s_rec_start_date, s_rec_end_date, s_closed_date_sk, s_store_name, s_number_employees, s_floor_space, s_hours, s_manager, s_market_id, s_geography_class, s_market_desc, s_market_manager, s_division_id, s_division_name, s_company_id, s_company_name, s_street_number, s_street_name, s_street_type, s_suite_number, s_city, s_county, s_state, s_zip, s_country, s_gmt_offset, s_tax_percentage FROM stores WHERE s_store_sk IS NULL OR s_store_sk NOT IN (SELECT s_store_sk FROM incoming)
UNION ALL
SELECT s_store_sk, s_store_id, s_rec_start_date, s_rec_end_date, s_closed_date_sk, s_store_name, s_number_employees, s_floor_space, s_hours, s_manager, s_market_id, s_geography_class, s_market_desc, s_market_manager, s_division_id, s_division_name, s_company_id, s_company_name, s_street_number, s_street_name, s_street_type, s_suite_number, s_city, s_county, s_state, s_zip, s_country, s_gmt_offset, s_tax_percentage FROM incoming
