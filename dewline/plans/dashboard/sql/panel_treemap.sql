-- uses: labelled_readings
SELECT *, instants / sum(instants) OVER () AS share
FROM (SELECT temp_bin, day_night, count(DISTINCT (sensor_id, whole_second)) AS instants
      FROM labelled_readings GROUP BY ALL)
