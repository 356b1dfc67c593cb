-- Rows of the latest snapshot of the area lookup.
SELECT timezone('UTC', snapshot_at) AS snapshot_at, area, countries
FROM area_lookup WHERE snapshot_at = (SELECT max(snapshot_at) FROM area_lookup)
