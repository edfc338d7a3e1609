"""DuckDB reference queries that define the expected results of the placement jobs."""

_RECORDS_CTE = """
records AS (
    SELECT msg_key AS org, msg_value AS pkc, ts, partition_id, log_offset,
           row_number() OVER (ORDER BY ts, partition_id, log_offset) AS place
    FROM orgs WHERE msg_key IS NOT NULL
),
placed AS (SELECT * FROM records WHERE pkc IS NOT NULL),
pairs AS (
    SELECT pkc, org, min(place) AS place, min(ts) AS first_ts, max(ts) AS last_ts,
           count(*) AS records
    FROM placed GROUP BY 1, 2
)"""

_ORG_LIST_EXPR = "'[' || string_agg(p.org, ', ' ORDER BY p.place) || ']' AS org_list"

RESUME_AND_RESCALE = f"""
WITH {_RECORDS_CTE}
SELECT pkc, {_ORG_LIST_EXPR}, sum(p.records)::BIGINT AS records FROM pairs p GROUP BY 1
"""

INVERTED_INDEX = f"SELECT pkc, org_list FROM ({RESUME_AND_RESCALE})"

INVERTED_INDEX_CHANGES = f"""
WITH {_RECORDS_CTE}
SELECT c.pkc, count(*) AS list_size, {_ORG_LIST_EXPR}, c.first_ts AS ts
FROM pairs c JOIN pairs p ON p.pkc = c.pkc AND p.place <= c.place
GROUP BY c.pkc, c.place, c.first_ts
"""

INVERTED_INDEX_MERGE = f"""
WITH {_RECORDS_CTE}
SELECT pkc, org, first_ts, last_ts, records,
       row_number() OVER (PARTITION BY pkc ORDER BY place) AS list_position
FROM pairs
"""

FIRST_SEEN_FILTER = f"""
WITH {_RECORDS_CTE}
SELECT org, pkc, ts, partition_id, log_offset FROM placed WHERE place IN (SELECT place FROM pairs)
"""

DISTINCT_LIST_CHANGELOG = f"""
WITH {_RECORDS_CTE}
SELECT r.partition_id, r.log_offset, r.ts, r.pkc, {_ORG_LIST_EXPR}, bool_or(p.place = r.place) AS changed
FROM placed r JOIN pairs p ON p.pkc = r.pkc AND p.place <= r.place
GROUP BY 1, 2, 3, 4
"""

DISTINCT_LIST_SNAPSHOTS = f"""
WITH {_RECORDS_CTE},
ticks AS (
    SELECT min(place) AS place, min(ts) AS tick_ts
    FROM placed GROUP BY (ts AT TIME ZONE 'UTC')::DATE
)
SELECT tick_ts, pkc, {_ORG_LIST_EXPR} FROM ticks t JOIN pairs p ON p.place <= t.place GROUP BY 1, 2
"""

COUNT_SNAPSHOTS = f"""
WITH {_RECORDS_CTE},
timed AS (
    SELECT *, max(ts) OVER (PARTITION BY partition_id ORDER BY log_offset
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_ts
    FROM placed
)
SELECT t.partition_id, t.ts AS tick_ts, r.pkc, count(*) AS records
FROM timed t JOIN placed r ON r.partition_id = t.partition_id AND r.log_offset <= t.log_offset
WHERE stream_ts IS NULL OR (t.ts AT TIME ZONE 'UTC')::DATE > (stream_ts AT TIME ZONE 'UTC')::DATE
GROUP BY 1, 2, 3
"""

_CURRENT_PLACEMENTS_CTE = """
present AS (
    SELECT org, pkc FROM records
    QUALIFY row_number() OVER (PARTITION BY org ORDER BY place DESC) = 1
)"""

CURRENT_INDEX = f"""
WITH {_RECORDS_CTE}, {_CURRENT_PLACEMENTS_CTE}
SELECT pkc, list(org ORDER BY org) AS org_ids, count(*) AS org_count
FROM present WHERE pkc IS NOT NULL GROUP BY 1
"""

STALE_INDEX_ENTRIES = f"""
WITH {_RECORDS_CTE}, {_CURRENT_PLACEMENTS_CTE}
SELECT p.pkc, org, last_ts, c.pkc AS current_pkc
FROM pairs p JOIN present c USING (org) WHERE p.pkc IS DISTINCT FROM c.pkc
"""

PLACEMENT_HISTORY = f"""
WITH {_RECORDS_CTE},
compared AS (
    SELECT *, lead(ts) OVER w AS next_ts,
           pkc IS NOT NULL AND pkc IS DISTINCT FROM lag(pkc) OVER w AS arrives
    FROM records WINDOW w AS (PARTITION BY org ORDER BY place)
),
numbered AS (
    SELECT *, count(*) FILTER (arrives) OVER (PARTITION BY org ORDER BY place) AS stay_no
    FROM compared
)
SELECT org, stay_no, pkc, min(ts) AS valid_from, last(next_ts ORDER BY place) AS valid_to,
       count(*) AS records
FROM numbered WHERE pkc IS NOT NULL GROUP BY 1, 2, 3
"""

ORG_MOVES = f"""
WITH {_RECORDS_CTE}
SELECT org, row_number() OVER (PARTITION BY org ORDER BY place) AS move_no,
       old_pkc, pkc AS new_pkc, ts
FROM (SELECT *, lag(pkc) OVER (PARTITION BY org ORDER BY place) AS old_pkc FROM placed)
WHERE old_pkc <> pkc
"""

SIMILAR_PKCS = f"""
WITH {_RECORDS_CTE},
sized AS (SELECT pkc, org, count(*) OVER (PARTITION BY pkc) AS size FROM pairs)
SELECT a.pkc AS pkc_a, b.pkc AS pkc_b, count(*) AS shared_orgs,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized a JOIN sized b ON a.org = b.org AND a.pkc < b.pkc
GROUP BY a.pkc, b.pkc, a.size, b.size HAVING similarity >= 0.5
"""

PLACEMENT_COMPONENTS = f"""
WITH RECURSIVE {_RECORDS_CTE},
ties AS (SELECT DISTINCT a.pkc AS a, b.pkc AS b FROM pairs a JOIN pairs b USING (org)),
reach(a, b) AS (
    SELECT a, a FROM ties GROUP BY a HAVING min(b) = a
    UNION SELECT r.a, t.b FROM reach r JOIN ties t ON t.a = r.b WHERE t.b > r.a
),
named AS (SELECT b AS pkc, min(a) AS component FROM reach GROUP BY 1)
SELECT *, count(*) OVER (PARTITION BY component) AS component_size
FROM (
    SELECT 'pkc' AS node_kind, pkc AS node_id, component FROM named
    UNION SELECT 'org', org, component FROM pairs JOIN named USING (pkc)
)
"""
