-- Every article's status, and the values of the accepted ones.
SELECT fetch_id, article_pos, status,
       if(status = 'accepted', event_id, NULL) AS event_id,
       if(status = 'accepted', year(day), NULL)::INT AS iyear,
       if(status = 'accepted', month(day), NULL)::INT AS imonth,
       if(status = 'accepted', day(day), NULL)::INT AS iday,
       if(status = 'accepted', city, NULL) AS city
FROM {{validated_articles}}
