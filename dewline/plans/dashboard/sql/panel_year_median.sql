-- uses: labelled_readings
SELECT year, season, median(temp_bin) AS median_bin,
       row_number() OVER (PARTITION BY year ORDER BY median(temp_bin) DESC, season)::INT AS series_rank
FROM labelled_readings GROUP BY year, season
