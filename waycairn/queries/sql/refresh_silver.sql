-- uses: refresh_bronze, payload_names
SELECT DISTINCT place, lat, lon, poi
FROM refresh_bronze r JOIN payload_names n ON digest = md5(payload) AND n.source = r.source
WHERE status = 200
