WITH held AS (SELECT DISTINCT member_id, unnest(diagnoses) AS code FROM {{coded_claims}}),
singles AS (
    SELECT
        *,
        (SELECT count(DISTINCT member_id) FROM held) AS members,
        count(*) OVER (PARTITION BY code) AS holders
    FROM held
),
common AS (SELECT *, holders / members AS p FROM singles WHERE 50 * holders >= members),
combinations (code_set, set_size, members, independent) AS (
    SELECT code, 1, members, p FROM common
    UNION ALL
    SELECT concat_ws('|', a.code, b.code), 2, a.members, a.p * b.p
    FROM common AS a
    JOIN common AS b ON a.member_id = b.member_id AND a.code < b.code
    UNION ALL
    SELECT concat_ws('|', a.code, b.code, c.code), 3, a.members, a.p * b.p * c.p
    FROM common AS a
    JOIN common AS b ON a.member_id = b.member_id AND a.code < b.code
    JOIN common AS c ON b.member_id = c.member_id AND b.code < c.code
)
SELECT
    code_set,
    set_size,
    count(*) AS member_count,
    member_count / members AS support,
    support / independent AS lift
FROM combinations
GROUP BY code_set, set_size, members, independent
HAVING member_count >= 5 AND 50 * member_count >= members
