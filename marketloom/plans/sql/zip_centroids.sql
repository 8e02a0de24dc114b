SELECT
    geolocation_zip_code_prefix AS zip_code_prefix,
    avg(geolocation_lat) FILTER (NOT isnan(geolocation_lat)) AS lat,
    avg(geolocation_lng) FILTER (NOT isnan(geolocation_lng)) AS lng
FROM geolocation
WHERE geolocation_zip_code_prefix IS NOT NULL
GROUP BY geolocation_zip_code_prefix
