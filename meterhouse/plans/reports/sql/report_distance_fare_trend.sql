SELECT service, year(dateid)::INTEGER AS pickup_year, count(*) AS trips,
    if(count(DISTINCT trip_distance) > 1, regr_slope(fare_amount, trip_distance), NULL) AS slope,
    if(count(DISTINCT trip_distance) > 1, regr_intercept(fare_amount, trip_distance), NULL) AS intercept,
    if(count(DISTINCT trip_distance) > 1 AND count(DISTINCT fare_amount) > 1, corr(fare_amount, trip_distance), NULL)
        AS correlation
FROM {{trips}}
WHERE trip_distance > 0
GROUP BY service, pickup_year
