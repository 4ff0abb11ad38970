-- uses: labelled_readings
WITH sited AS (
    SELECT * FROM labelled_readings JOIN sensors USING (sensor_id) WHERE site_id IS NOT NULL
), ranks AS (
    SELECT year, season, site_id,
           row_number() OVER (PARTITION BY year, season ORDER BY median(relative_humidity) DESC, site_id) AS place
    FROM sited GROUP BY year, season, site_id
)
SELECT year, season, least(place, 4)::INT AS series_rank, if(place <= 3, sited.site_id, NULL) AS site_id,
       count(DISTINCT sited.site_id) AS site_count, median(relative_humidity) AS median_humidity,
       count(DISTINCT whole_second) AS distinct_seconds
FROM sited JOIN ranks USING (year, season, site_id) GROUP BY ALL
