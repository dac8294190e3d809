-- Every outlet with its number of articles and its coordinates.
SELECT city AS place_name, count(*) AS n_articles, lat AS latitude, lng AS longitude
FROM {{validated_articles}} a
LEFT JOIN {{best_candidates}} g ON g.place_name = a.city
GROUP BY city, lat, lng
