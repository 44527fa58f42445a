WITH RECURSIVE contacts AS (
    SELECT rider_id, unnest([
        'email ' || nullif(translate(
            trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ''),
        'phone ' || nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '')
    ]) AS contact
    FROM riders
), reached (rider_id, other) AS (
    SELECT rider_id, rider_id FROM riders
    UNION
    SELECT reached.rider_id, b.rider_id
    FROM reached JOIN contacts a ON a.rider_id = other JOIN contacts b USING (contact)
)
SELECT rider_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY rider_id
