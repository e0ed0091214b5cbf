-- runs of each producer's messages without a gap of more than an hour
WITH sent AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp",
         decode(list_filter(headers, lambda h: h.key = 'producer')[-1].value) AS producer
  FROM keyed_messages
), marked AS (
  SELECT producer, "timestamp",
         CASE WHEN "timestamp" > lag("timestamp") OVER w + INTERVAL 1 HOUR THEN 1 ELSE 0 END AS begins
  FROM sent WHERE producer IS NOT NULL
  WINDOW w AS (PARTITION BY producer ORDER BY "timestamp")
), numbered AS (
  SELECT producer, "timestamp",
         sum(begins) OVER (PARTITION BY producer ORDER BY "timestamp" RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM marked
)
SELECT producer, min("timestamp") AS first_at, max("timestamp") AS last_at, count(*) AS messages
FROM numbered
GROUP BY producer, run
