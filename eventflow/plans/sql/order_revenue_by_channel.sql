-- Sales, refunds and net revenue per local day and channel (field 4 of the line).
SELECT day, regexp_replace(string_split(line, chr(9))[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS channel,
       coalesce(sum(amount) FILTER (amount >= 0), 0)::DECIMAL(18, 2) AS sales,
       coalesce(sum(amount) FILTER (amount < 0), 0)::DECIMAL(18, 2) AS refunds, sum(amount)::DECIMAL(18, 2) AS net
FROM {{ingest_order_amounts}} AS o JOIN order_amount_log USING (file_name, line_no) GROUP BY 1, 2
