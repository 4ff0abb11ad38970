-- Season, sun position and the sun times at 37.5079 N, 15.0830 E for every date from 1970 to 2069.
-- uses: season_days
SELECT DATE '2000-01-01' + n::INT AS reading_date, season,
       n / 36525e0 AS t,
       radians(280.46646e0 + 36000.76983e0 * t + 0.0003032e0 * t * t) AS l,
       radians(357.52911e0 + 35999.05029e0 * t - 0.0001537e0 * t * t) AS m,
       0.016708634e0 - 0.000042037e0 * t - 0.0000001267e0 * t * t AS e,
       (1.914602e0 - 0.004817e0 * t - 0.000014e0 * t * t) * sin(m)
           + (0.019993e0 - 0.000101e0 * t) * sin(2 * m) + 0.000289e0 * sin(3 * m) AS c,
       radians(125.04e0 - 1934.136e0 * t) AS w,
       l + radians(c - 0.00569e0 - 0.00478e0 * sin(w)) AS a,
       radians((84381.448e0 - 46.815e0 * t - 0.00059e0 * t * t + 0.001813e0 * t * t * t) / 3600
           + 0.00256e0 * cos(w)) AS b,
       asin(sin(b) * sin(a)) AS declination,
       pow(tan(b / 2), 2) AS y,
       720 / pi() * (y * sin(2 * l) - 2 * e * sin(m) + 4 * e * y * sin(m) * cos(2 * l)
           - 0.5e0 * y * y * sin(4 * l) - 1.25e0 * e * e * sin(2 * m)) AS equation_of_time,
       degrees(acos((cos(radians(90.833e0)) - sin(radians(37.5079e0)) * sin(declination))
           / (cos(radians(37.5079e0)) * cos(declination)))) AS hour_angle,
       720 - 4 * (15.0830e0 + hour_angle) - equation_of_time AS sunrise_minute,
       720 - 4 * (15.0830e0 - hour_angle) - equation_of_time AS sunset_minute
FROM range(-10957, 25568) AS days(n)
JOIN season_days ON month_day = strftime(DATE '2000-01-01' + n::INT, '%m%d')::INT
