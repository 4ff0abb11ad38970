-- uses: panel_season_counts
SELECT temp_bin, season, reading_count / sum(reading_count) OVER (PARTITION BY temp_bin) AS share
FROM panel_season_counts
