-- uses: labelled_readings
SELECT year, season, min(temp_bin) AS min_bin,
       row_number() OVER (PARTITION BY year ORDER BY min(temp_bin) DESC, season)::INT AS series_rank
FROM labelled_readings GROUP BY year, season
