-- uses: weather_by_moment
SELECT * EXCLUDE (moment, ahead) FROM weather_by_moment WHERE moment = 'submitted'
