-- uses: refresh_bronze
SELECT * FROM refresh_bronze WHERE source = 'wikipedia_geosearch' AND place IN (SELECT place FROM listed_places)
