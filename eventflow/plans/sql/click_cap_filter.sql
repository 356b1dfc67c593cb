-- Every parsed click numbered within its user, ad and UTC day, tagged by a
-- cap of 100: pass up to 100, alert at 101, drop after.
WITH numbered AS (
  SELECT *, CAST(ts AS DATE) AS day,
         row_number() OVER (PARTITION BY user_id, ad_id, CAST(ts AS DATE)
                            ORDER BY ts, file_name, line_no) AS click_no
  FROM {{ingest_ad_clicks}} AS c)
SELECT file_name, line_no, user_id, ad_id, day, click_no,
       CASE WHEN click_no <= 100 THEN 'pass' WHEN click_no = 101 THEN 'alert' ELSE 'drop' END AS status
FROM numbered
