SELECT row_no, id, name, email, age, try(decode(l.note)) AS note,
    strftime(joined_on, '%Y-%m-%d %H:%M:%S') AS joined_on,
    strftime(seen_at, '%Y-%m-%d %H:%M:%S') AS seen_at,
    l.note IS NOT NULL AND try(decode(l.note)) IS NULL AS undecodable
FROM legacy_users l
