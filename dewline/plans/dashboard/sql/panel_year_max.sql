-- uses: labelled_readings
SELECT year, season, max(temp_bin) AS max_bin,
       row_number() OVER (PARTITION BY year ORDER BY max(temp_bin) DESC, season)::INT AS series_rank
FROM labelled_readings GROUP BY year, season
