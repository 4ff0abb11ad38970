-- uses: winning_readings
WITH placed AS (
    SELECT * FROM winning_readings JOIN sensors USING (sensor_id)
), outdoor AS (
    SELECT *, unnest([reading_date, reading_date + 1]) AS serves_date FROM placed WHERE room_kind = 'outdoor'
)
SELECT room.sensor_id, room.measured_at, outdoor.sensor_id AS outdoor_sensor_id,
       outdoor.measured_at AS outdoor_measured_at,
       room.temperature_celsius - outdoor.temperature_celsius AS temperature_difference,
       room.relative_humidity - outdoor.relative_humidity AS humidity_difference
FROM placed AS room LEFT JOIN outdoor ON outdoor.site_id = room.site_id AND serves_date = room.reading_date
    AND outdoor.measured_at BETWEEN room.measured_at - INTERVAL 2 HOUR AND room.measured_at
WHERE room.room_kind <> 'outdoor'
QUALIFY row_number() OVER (PARTITION BY room.sensor_id, room.measured_at
                           ORDER BY outdoor.measured_at DESC, outdoor.sensor_id) = 1
