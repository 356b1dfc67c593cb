-- Occurrences of every exact token.
SELECT token AS word, count(*) AS count FROM {{word_tokens}} AS t GROUP BY token
