SELECT round(sum(limit_budget) * 100 / count(limit_budget)) / 100 AS avg_limit,
       round(min(limit_budget), 2) AS min_limit, round(max(limit_budget), 2) AS max_limit,
       round(stddev_pop(limit_budget), 2) AS stddev_limit
FROM dim_accounts WHERE limit_budget IS NOT NULL
