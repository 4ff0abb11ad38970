-- uses: labelled_readings
SELECT * REPLACE (if(series_rank <= 3, season, '__other__') AS season)
FROM (SELECT temp_bin, season, count(*) AS reading_count,
             row_number() OVER (PARTITION BY temp_bin ORDER BY count(*) DESC, season)::INT AS series_rank
      FROM labelled_readings GROUP BY temp_bin, season)
