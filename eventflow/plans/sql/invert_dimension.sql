-- Country-to-area map of every lookup snapshot; the greatest area wins.
WITH codes AS (
  SELECT snapshot_at, area,
         unnest(CASE WHEN countries = '' THEN ['']
                     WHEN regexp_replace(countries, ',+$', '') = '' THEN []::VARCHAR[]
                     ELSE string_split(regexp_replace(countries, ',+$', ''), ',') END) AS country
  FROM area_lookup)
SELECT timezone('UTC', snapshot_at) AS snapshot_at, country, max(area) AS area
FROM codes GROUP BY 1, 2
