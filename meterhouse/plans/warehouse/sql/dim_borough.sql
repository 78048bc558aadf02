SELECT borough_id, borough, boroughs.lat, boroughs.lon, entity, points.lat AS map_lat, points.lon AS map_lon
FROM boroughs
LEFT JOIN {{geo_borough_points}} AS points
    ON points.lat IS NOT NULL AND upper(trim(label, ' ')) = upper(trim(borough, ' '))
QUALIFY row_number() OVER (PARTITION BY borough_id ORDER BY entity, point_text) = 1
