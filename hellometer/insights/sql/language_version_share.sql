WITH releases AS (
    SELECT month, gid, monthly_style AS language,
           regexp_extract(CASE language WHEN 'scala' THEN lver_scala WHEN 'csharp' THEN fr_version ELSE lver END,
                          '[0-9]+\.[0-9]+') AS release
    FROM activity JOIN parsed_monthly USING (d, p) JOIN driver_catalog ON d = driver_name
    WHERE release <> ''
)
SELECT month, language, release, count(DISTINCT gid) AS projects, count(DISTINCT gid) / min(total) AS share
FROM releases
JOIN (SELECT month, language, count(DISTINCT gid) AS total FROM releases GROUP BY ALL) USING (month, language)
GROUP BY month, language, release
