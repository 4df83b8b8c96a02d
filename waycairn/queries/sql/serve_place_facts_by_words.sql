-- uses: serve_place_facts
SELECT * FROM serve_place_facts
