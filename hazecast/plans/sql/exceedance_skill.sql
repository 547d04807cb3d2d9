SELECT model_name, level_bound, count(*) AS n_scored,
    count(*) FILTER (actual >= level_bound AND estimate >= level_bound) AS n_hits,
    count(*) FILTER (actual >= level_bound AND estimate < level_bound) AS n_misses,
    count(*) FILTER (actual < level_bound AND estimate >= level_bound) AS n_false_alarms,
    n_hits / nullif(n_hits + n_misses, 0) AS hit_rate,
    n_false_alarms / nullif(n_hits + n_false_alarms, 0) AS false_alarm_ratio
FROM (SELECT *, unnest([25, 50, 100]) AS level_bound FROM (${matched_estimates}))
GROUP BY model_name, level_bound
