-- uses: labelled_readings
SELECT reading_date, day_night, median(temp_bin) AS median_bin,
       row_number() OVER (PARTITION BY reading_date ORDER BY median(temp_bin) DESC, day_night)::INT AS series_rank
FROM labelled_readings GROUP BY reading_date, day_night
