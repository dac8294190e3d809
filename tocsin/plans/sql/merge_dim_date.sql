-- The date dimension after both incremental feeds.
WITH arrivals AS {{incremental_arrivals}}
SELECT * FROM {{merged_dates}}
