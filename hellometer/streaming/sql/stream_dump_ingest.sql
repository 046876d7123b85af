SELECT batch_id, entry_no, rt AS ts, doc ->> '$.gid."$oid"' AS gid, doc ->> '$.mv' AS sv,
       entry ->> '$.raw.driver.name' AS d, entry ->> '$.raw.driver.version' AS dv,
       entry ->> '$.raw.os.name' AS os, entry ->> '$.raw.os.architecture' AS osa,
       entry ->> '$.raw.os.version' AS osv, entry ->> '$.raw.application.name' AS a,
       entry ->> '$.raw.platform' AS p
FROM (SELECT *, unnest(json_extract(doc, '$.entries[*]')) AS entry,
             unnest(range(json_array_length(doc, '$.entries')::BIGINT))::INT AS entry_no
      FROM checked_lines WHERE status = 'ok')
