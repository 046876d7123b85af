SELECT line_no, status, batch.* EXCLUDE (line_no)
FROM checked_lines
LEFT JOIN (
    SELECT line_no, batch_id, rt, doc ->> '$.gid."$oid"' AS gid, doc ->> '$.mv' AS mv,
           coalesce(json_array_length(doc, '$.entries'), 0)::INT AS entry_count,
           coalesce(array_to_string(doc ->> '$.entries[*].raw.application.name', ';'), '') AS applications
    FROM checked_lines WHERE status = 'ok'
) batch USING (line_no)
