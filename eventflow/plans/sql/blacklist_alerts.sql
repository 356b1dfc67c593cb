-- One alert per user, ad and UTC day with more than 100 clicks: click 101.
SELECT f.user_id, f.ad_id, f.day, c.ts, f.file_name, f.line_no,
       'blacklisted: clicked the same ad more than 100 times in one day' AS message
FROM {{click_cap_filter}} AS f
JOIN {{ingest_ad_clicks}} AS c USING (file_name, line_no)
WHERE f.status = 'alert'
