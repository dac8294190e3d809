-- The facts that the news adds to the stored warehouse.
WITH arrivals AS {{news_arrivals}}
SELECT * EXCLUDE (arrival)
FROM {{keyed_arrivals}}
WHERE arrival IN (SELECT arrival FROM arrivals WHERE is_unseen)
