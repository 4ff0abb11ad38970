-- uses: labelled_readings
SELECT years_back, season_set, temp_bin, count(*) AS reading_count,
       count(*) / sum(count(*)) OVER (PARTITION BY years_back, season_set) AS share
FROM labelled_readings
JOIN (VALUES (1), (3)) AS periods(years_back)
    ON measured_at > (SELECT max(measured_at) FROM labelled_readings) - to_years(years_back)
JOIN (VALUES ('Primavera'), ('Estate'), ('Autunno'), ('Inverno'), ('Primavera+Autunno'), ('Inverno+Estate'))
    AS choices(season_set) ON contains(season_set, season)
GROUP BY years_back, season_set, temp_bin
