-- The gazetteer's first candidate for each name.
SELECT DISTINCT ON (place_name) place_name, lat, lng
FROM gazetteer
ORDER BY place_name, candidate_rank, lat, lng
