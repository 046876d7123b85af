WITH RECURSIVE held AS (SELECT DISTINCT gid, d FROM activity),
subsets AS (
    SELECT gid, [d] AS items FROM held
    UNION ALL
    SELECT gid, list_append(items, d) FROM subsets JOIN held USING (gid) WHERE d > items[-1]
    QUALIFY count(*) OVER (PARTITION BY items, d) >= 3
),
frequent AS (
    SELECT items, count(*) AS baskets, (SELECT count(DISTINCT gid) FROM held) AS total
    FROM subsets GROUP BY items HAVING baskets >= 3 AND 200 * baskets >= (SELECT count(DISTINCT gid) FROM held)
)
SELECT array_to_string(part.items, ';') AS antecedent, consequent, whole.baskets AS projects,
       whole.baskets / part.baskets AS confidence, confidence * whole.total / single.baskets AS lift
FROM (SELECT *, unnest(items) AS consequent FROM frequent) whole
JOIN frequent single ON single.items = [consequent]
JOIN frequent part ON part.items = [item FOR item IN whole.items IF item <> consequent]
WHERE confidence >= 0.25
