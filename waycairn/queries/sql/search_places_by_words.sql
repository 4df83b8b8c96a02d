-- uses: search_places_by_text
SELECT * FROM search_places_by_text
