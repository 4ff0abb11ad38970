-- uses: heatmap_cells
SELECT temperature_from, humidity_from, instants FROM heatmap_cells
