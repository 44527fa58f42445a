WITH RECURSIVE busy AS (
    SELECT floor(500 * pickup_latitude)::BIGINT AS y, floor(500 * pickup_longitude)::BIGINT AS x,
           count(*) AS rides, sum(pickup_latitude) AS latitudes, sum(pickup_longitude) AS longitudes
    FROM rides
    WHERE pickup_latitude BETWEEN -90 AND 90 AND pickup_longitude BETWEEN -180 AND 180
    GROUP BY y, x
    QUALIFY count(*) > avg(count(*)) OVER ()
), reached (y, x, to_y, to_x) AS (
    SELECT y, x, y, x FROM busy
    UNION
    SELECT r.y, r.x, b.y, b.x
    FROM reached r JOIN busy b
        ON b.y BETWEEN to_y - 1 AND to_y + 1 AND b.x BETWEEN to_x - 1 AND to_x + 1
), regions AS (
    SELECT y, x, min([to_y, to_x]) AS corner FROM reached GROUP BY y, x
)
SELECT corner[1] AS cell_y, corner[2] AS cell_x, count(*) AS cells, sum(rides)::BIGINT AS pickups,
       sum(latitudes) / sum(rides) AS centre_latitude,
       sum(longitudes) / sum(rides) AS centre_longitude
FROM busy JOIN regions USING (y, x)
GROUP BY corner
