-- Visitors by the day they were first seen on and the days until they came back.
WITH days AS (SELECT DISTINCT user_id, CAST(ts AS DATE) AS day FROM {{filter_behavior}} AS v),
firsts AS (SELECT user_id, min(day) AS cohort_day FROM days GROUP BY 1),
sizes AS (SELECT cohort_day, count(*) AS cohort_size FROM firsts GROUP BY 1)
SELECT cohort_day, (day - cohort_day)::INTEGER AS days_later, any_value(cohort_size) AS cohort_size, count(*) AS visitors,
       count(*) / any_value(cohort_size) AS retention
FROM days JOIN firsts USING (user_id) JOIN sizes USING (cohort_day) GROUP BY 1, 2
