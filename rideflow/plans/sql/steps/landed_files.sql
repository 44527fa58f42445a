-- Each file name in the landing store with the folders it lies in.
SELECT split_part(object_key, '/', -1) AS source_file,
       list(DISTINCT split_part(object_key, '/', 1)) AS folders
FROM landing_objects
WHERE contains(object_key, '/')
GROUP BY ALL
