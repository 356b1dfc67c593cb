-- Scores per written day, area and type of the enriched elements.
WITH v AS (
  SELECT CASE WHEN regexp_full_match(value->>'dt', '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN CAST(try_strptime(value->>'dt', '%Y-%m-%d %H:%M:%S') AS DATE) END AS day,
         value->>'area' AS area, CASE WHEN json_type(value, '$.type') = 'VARCHAR' THEN value->>'type' END AS type,
         CASE WHEN json_type(value, '$.score') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(value->>'score' AS DOUBLE) END AS score
  FROM {{etl_enrich_json}} AS e)
SELECT day, area, type, count(*) AS elements, count(score) AS scored, avg(score) AS mean_score, max(score) AS max_score
FROM v GROUP BY 1, 2, 3
