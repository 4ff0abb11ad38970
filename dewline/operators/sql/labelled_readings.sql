-- Usable readings with year, season and day or night.
-- uses: usable_readings, date_labels
SELECT usable_readings.*, year, season,
       if(whole_second BETWEEN first_light AND last_light, 'giorno', 'notte') AS day_night
FROM usable_readings JOIN date_labels USING (reading_date)
