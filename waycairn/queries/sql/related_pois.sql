-- uses: poi_links
SELECT place, row_number() OVER (PARTITION BY place ORDER BY poi)::INT AS ord, poi, degree
FROM poi_links
QUALIFY ord <= 10
