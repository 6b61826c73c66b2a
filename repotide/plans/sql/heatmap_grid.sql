WITH viewers AS (SELECT ['UTC'] AS zones)
SELECT dow, hour, count, label FROM $zone_grids
