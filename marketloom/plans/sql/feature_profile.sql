SELECT
    feature,
    count(value) AS value_count,
    count(*) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count,
    min(value) AS min_value,
    max(value) AS max_value,
    avg(value) AS mean_value,
    stddev_samp(value) AS stddev_value,
    median(value) AS median_value
FROM $numeric_values
GROUP BY feature
