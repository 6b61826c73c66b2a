WITH viewers AS (SELECT ['Asia/Tokyo', 'Asia/Kolkata', 'America/New_York'] AS zones)
SELECT * FROM $zone_grids
