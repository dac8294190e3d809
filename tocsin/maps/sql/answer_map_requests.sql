-- The markers of every saved map form.
WITH requests AS (FROM map_requests)
SELECT * FROM {{requested_markers}}
