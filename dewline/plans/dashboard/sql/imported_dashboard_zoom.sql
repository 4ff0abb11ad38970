-- uses: zoomed_readings
WITH observed AS (
    SELECT range_name, time_width, step, day_night, bucket_start,
           median(temperature_celsius) AS warm, median(relative_humidity) AS damp
    FROM zoomed_readings GROUP BY ALL
), followed AS (
    SELECT *, lead({'start': bucket_start, 'warm': warm, 'damp': damp}, 1, {'start': bucket_start + step, 'warm': warm, 'damp': damp})
                  OVER (PARTITION BY range_name, day_night ORDER BY bucket_start) AS later
    FROM observed
), bridged AS (
    SELECT *, epoch(moment - bucket_start) / epoch(later.start - bucket_start) AS progress
    FROM (SELECT *, unnest(range(bucket_start, later.start, step)) AS moment FROM followed)
), dampness AS (
    SELECT range_name, day_night,
           row_number() OVER (PARTITION BY range_name ORDER BY median(relative_humidity) DESC, day_night) AS place
    FROM zoomed_readings GROUP BY range_name, day_night
), seasons AS (
    SELECT range_name, bin_width, bin_bar, count(*) AS readings, readings / sum(readings) OVER in_bar AS share,
           row_number() OVER (in_bar ORDER BY readings DESC, season) AS place, if(place > 3, '__other__', season) AS term
    FROM zoomed_readings GROUP BY range_name, bin_width, bin_bar, season
    WINDOW in_bar AS (PARTITION BY range_name, bin_bar)
), years AS (
    SELECT range_name, year, season, unnest(['max', 'median', 'min']) AS kind,
           unnest([max(temp_bin), median(temp_bin), min(temp_bin)]) AS bin
    FROM zoomed_readings GROUP BY range_name, year, season
), cells(range_name, panel, bucket, series, metrics, figures, time_width, bar_width, series_width) AS (
    SELECT range_name, 'panel_trend', moment::VARCHAR, day_night, ['median_temperature', 'median_humidity', 'series_rank'],
           [warm + (later.warm - warm) * progress, damp + (later.damp - damp) * progress, place], time_width, NULL, NULL
    FROM bridged JOIN dampness USING (range_name, day_night)
    UNION ALL
    SELECT range_name, 'panel_latest', unnest(['temperature', 'humidity']), '', ['latest_value'],
           unnest(arg_max([[temperature_celsius], [relative_humidity]], (measured_at, temperature_celsius, relative_humidity))),
           NULL, NULL, NULL
    FROM zoomed_readings GROUP BY range_name
    UNION ALL
    SELECT range_name, 'panel_day_night', bucket_start::VARCHAR, day_night, ['median_bin', 'series_rank'],
           [median(temp_bin), row_number() OVER (PARTITION BY range_name, bucket_start ORDER BY median(temp_bin) DESC, day_night)],
           time_width, NULL, NULL
    FROM zoomed_readings GROUP BY range_name, time_width, bucket_start, day_night
    UNION ALL
    SELECT range_name, 'panel_treemap', bin_bar::VARCHAR, day_night, ['instants', 'share', 'series_rank'],
           [instants, instants / sum(instants) OVER (PARTITION BY range_name),
            row_number() OVER (PARTITION BY range_name, bin_bar ORDER BY instants DESC, day_night)], NULL, bin_width, NULL
    FROM (SELECT range_name, bin_width, bin_bar, day_night, count(DISTINCT (sensor_id, whole_second)) AS instants
          FROM zoomed_readings GROUP BY ALL)
    UNION ALL
    SELECT range_name, 'panel_heatmap', temperature_bar::VARCHAR, humidity_bar::VARCHAR, ['instants'],
           [count(DISTINCT (sensor_id, whole_second))], NULL, temperature_width, humidity_width
    FROM zoomed_readings GROUP BY range_name, temperature_bar, humidity_bar, temperature_width, humidity_width
    UNION ALL
    SELECT range_name, 'panel_season_counts', bin_bar::VARCHAR, term, ['reading_count', 'series_rank'], [readings, place],
           NULL, bin_width, NULL
    FROM seasons
    UNION ALL
    SELECT range_name, 'panel_season_shares', bin_bar::VARCHAR, term, ['share', 'series_rank'], [share, place],
           NULL, bin_width, NULL
    FROM seasons
    UNION ALL
    SELECT range_name, 'panel_year_' || kind, year::VARCHAR, season, [kind || '_bin', 'series_rank'],
           [bin, row_number() OVER (PARTITION BY range_name, year, kind ORDER BY bin DESC, season)], NULL, 1, NULL
    FROM years
)
SELECT range_name, panel, bucket, series, unnest(metrics) AS metric, unnest(figures) AS metric_value,
       time_width, bar_width, series_width
FROM cells
