-- uses: poi_links
SELECT a.place, b.place AS other_place, count(*) AS shared, count(*) / (a.degree + b.degree - count(*)) AS jaccard
FROM poi_links a JOIN poi_links b ON a.poi = b.poi AND a.place <> b.place
GROUP BY a.place, b.place, a.degree, b.degree
