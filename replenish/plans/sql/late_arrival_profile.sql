-- Lines arriving more than a day after ordering, per category.
WITH @@include daily_demand_ctes@@,
d AS (SELECT category, (epoch_us(ingest_ts) - epoch_us(order_ts)) / 1e6 AS delay FROM kept)
SELECT category, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(CASE WHEN delay > 86400 THEN 1 END) AS BIGINT) AS late_lines,
       count(CASE WHEN delay > 86400 THEN 1 END) / count(*) AS late_share,
       max(delay) / 86400.0 AS max_delay_days
FROM d GROUP BY 1
