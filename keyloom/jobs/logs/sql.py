"""DuckDB SQL reference queries that define the expected results of the log jobs."""

_EVENTS_CTE = r"""
lines AS (
    SELECT DISTINCT run_id, line_no, line_text, regexp_matches(line_text,
        '^(TRACE|DEBUG|INFO|WARN|ERROR|FATAL)\t\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2},\d{3}'
        || '\t\d{1,18}\t[^\t]*\t\[[^\t]*\]\t') AS is_header
    FROM client_log_lines WHERE line_text IS NOT NULL
),
gathered AS (
    SELECT run_id, event_no, min(line_no) AS line_no, list(line_text ORDER BY line_no)[2:] AS rest,
           string_split(first(line_text ORDER BY line_no), chr(9)) AS f
    FROM (SELECT *, count(*) FILTER (is_header) OVER (PARTITION BY run_id ORDER BY line_no)
                    AS event_no FROM lines)
    WHERE event_no > 0 GROUP BY 1, 2
),
events AS (
    SELECT run_id, line_no, event_no, rest, f[1] AS level, f[2] AS local_time,
           f[3]::BIGINT AS elapsed_ms, f[4] AS logger, f[5][2:-2] AS thread,
           array_to_string(f[6:], chr(9)) AS head,
           regexp_extract(head, '^\[(Consumer clientId=[^,\]]*, groupId=|Producer clientId=)'
                                || '[^,\]]*\] ') AS prefix,
           substr(head, length(prefix) + 1) AS body
    FROM gathered
)"""

_GROUP_EVENTS_CTE = rf"""{_EVENTS_CTE},
matched AS (
    SELECT *,
        regexp_extract(body, '^Member ([\w.-]+) with epoch \d{{1,18}} transitioned from [A-Z_]+'
            || ' to ([A-Z_]+)\.', ['member', 'state']) AS change,
        regexp_extract(body, '^Setting offset for partition ([\w.-]+-\d{{1,18}}) to the committed'
            || ' offset FetchPosition\{{offset=(\d{{1,18}}),', ['item', 'committed']) AS pos,
        [x FOR x IN rest IF regexp_full_match(x, '\tMember: +[\w.-]+')][1] AS member_line,
        [x FOR x IN rest IF regexp_full_match(x,
            '(?s)\tAdded partitions \(assigned - owned\): +\[.*\]')][1] AS added_line,
        starts_with(body, 'Reconciling assignment with local epoch ')
            AND member_line IS NOT NULL AND added_line IS NOT NULL AS reconciles
    FROM events
),
kinds AS (
    SELECT run_id, line_no, elapsed_ms, change.state,
        try_cast(pos.committed AS BIGINT) AS committed,
        CASE WHEN starts_with(body, 'Subscribed to topic(s): ') THEN 'subscribe'
             WHEN starts_with(body, 'Adding newly assigned partitions: ') OR reconciles
                 THEN 'assign'
             WHEN regexp_matches(body, '^Revok(e|ing) previously assigned partitions ')
                 THEN 'revoke'
             WHEN change.state <> '' THEN 'change' WHEN pos.item <> '' THEN 'position' END AS kind,
        CASE WHEN contains(logger, 'Classic') THEN 'classic' ELSE 'consumer' END AS protocol,
        CASE WHEN reconciles THEN regexp_extract(member_line, '[^ ]+$')
             WHEN kind = 'assign' THEN thread WHEN kind = 'change' THEN change.member END AS member,
        CASE WHEN reconciles THEN regexp_extract(added_line, '(?s)\[(.*)\]', 1)
             WHEN kind = 'position' THEN pos.item
             WHEN kind IN ('assign', 'revoke')
                 THEN regexp_extract(body, '(?s)partitions:? (.*)', 1) END AS listing
    FROM matched
),
group_events AS (
    SELECT *, count(*) FILTER (kind = 'subscribe') OVER (PARTITION BY run_id ORDER BY line_no)
              AS rebalance_no
    FROM kinds WHERE kind IS NOT NULL
),
named AS (
    SELECT DISTINCT * EXCLUDE (item), regexp_extract(item, '(.*)-', 1) AS topic,
           regexp_extract(item, '\d+$')::BIGINT AS partition_no
    FROM (SELECT *, unnest(string_split(listing, ', ')) AS item FROM group_events)
    WHERE regexp_full_match(item, '[\w.-]+-\d{{1,18}}')
),
subscribes AS (SELECT * FROM group_events WHERE kind = 'subscribe'),
handovers AS (SELECT * FROM named WHERE kind IN ('assign', 'revoke')),
positions AS (SELECT * FROM named WHERE kind = 'position'),
pauses AS (
    SELECT run_id, topic, partition_no, line_no, rebalance_no,
           CASE WHEN lead(kind) OVER w = 'position' THEN lead(elapsed_ms) OVER w - elapsed_ms END
               AS pause_ms
    FROM named WHERE kind IN ('revoke', 'position')
    WINDOW w AS (PARTITION BY run_id, topic, partition_no ORDER BY line_no)
    QUALIFY kind = 'revoke'
)"""

_PARTITION_WINDOW = (
    "WINDOW w AS (PARTITION BY run_id, topic, partition_no ORDER BY line_no)"
)

CLIENT_LOG_EVENTS = rf"""
WITH {_EVENTS_CTE}
SELECT run_id, line_no, event_no, level,
       CASE WHEN local_time >= '0001' THEN try_strptime(local_time, '%Y-%m-%dT%H:%M:%S,%g') END
           AS local_ts,
       elapsed_ms, logger, thread, array_to_string([head] || rest, chr(10)) AS message,
       CASE WHEN prefix <> '' THEN regexp_extract(prefix, '=([^,\]]*)', 1) END AS client_id,
       CASE WHEN prefix LIKE '[C%' THEN regexp_extract(prefix, ', groupId=([^\]]*)', 1) END
           AS group_id
FROM events
"""

LOG_ALERT_COUNTS = f"""
SELECT coalesce(group_id, '') AS group_id, level, logger, count(*) AS event_count,
       count(DISTINCT run_id) AS run_count
FROM ({CLIENT_LOG_EVENTS}) WHERE level IN ('WARN', 'ERROR', 'FATAL') GROUP BY 1, 2, 3
"""

PARTITION_OWNERSHIP = f"""
WITH {_GROUP_EVENTS_CTE}
SELECT run_id, topic, partition_no, line_no AS from_line, member, elapsed_ms AS from_ms,
       lead(elapsed_ms) OVER w AS to_ms
FROM handovers {_PARTITION_WINDOW} QUALIFY kind = 'assign'
"""

OWNERSHIP_CONFLICTS = f"""
WITH {_GROUP_EVENTS_CTE}
SELECT run_id, topic, partition_no, line_no, elapsed_ms, lag(member) OVER w AS old_member,
       member AS new_member
FROM handovers {_PARTITION_WINDOW} QUALIFY old_member <> new_member
"""

ASSIGNMENT_BALANCE = f"""
WITH {_GROUP_EVENTS_CTE},
holders AS (
    SELECT s.run_id, s.rebalance_no, last(h.member ORDER BY h.line_no) AS member
    FROM subscribes s JOIN handovers h ON h.run_id = s.run_id AND h.rebalance_no <= s.rebalance_no
    GROUP BY s.run_id, s.rebalance_no, topic, partition_no
),
loads AS (SELECT *, count(*) AS n FROM holders GROUP BY ALL)
SELECT run_id, rebalance_no,
       coalesce(sum(n) FILTER (l.member IS NOT NULL), 0)::BIGINT AS owned,
       coalesce(sum(n) FILTER (l.member IS NULL), 0)::BIGINT AS unowned, count(l.member) AS owners,
       min(n) FILTER (l.member IS NOT NULL) AS min_owned,
       max(n) FILTER (l.member IS NOT NULL) AS max_owned
FROM subscribes LEFT JOIN loads l USING (run_id, rebalance_no) GROUP BY 1, 2
"""

PARTITION_PAUSES = f"""
WITH {_GROUP_EVENTS_CTE}
SELECT run_id, topic, partition_no, line_no AS revoke_line, old_member, new_member, pause_ms
FROM pauses JOIN (
    SELECT run_id, topic, partition_no, line_no, lag(member IGNORE NULLS) OVER w AS old_member,
           lead(member) OVER w AS new_member
    FROM handovers {_PARTITION_WINDOW}
) USING (run_id, topic, partition_no, line_no)
"""

REBALANCE_IMPACT = f"""
WITH {_GROUP_EVENTS_CTE},
moves AS (
    SELECT * FROM handovers WHERE kind = 'assign' {_PARTITION_WINDOW}
    QUALIFY member <> lag(member) OVER w
)
SELECT run_id, rebalance_no, protocol, coalesce(revoked, 0) AS revoked, coalesce(moved, 0) AS moved,
       coalesce(longest, 0) AS max_pause_ms, coalesce(total, 0)::BIGINT AS total_pause_ms,
       settled_ms - elapsed_ms AS settle_ms
FROM subscribes
LEFT JOIN (
    SELECT run_id, rebalance_no, count(DISTINCT (topic, partition_no)) AS revoked,
           max(pause_ms) AS longest, sum(pause_ms) AS total
    FROM pauses GROUP BY 1, 2
) USING (run_id, rebalance_no)
LEFT JOIN (
    SELECT run_id, rebalance_no, count(DISTINCT (topic, partition_no)) AS moved
    FROM moves GROUP BY 1, 2
) USING (run_id, rebalance_no)
LEFT JOIN (
    SELECT run_id, rebalance_no, arg_max(elapsed_ms, line_no) AS settled_ms
    FROM positions GROUP BY 1, 2
) USING (run_id, rebalance_no)
"""

REBALANCE_STORMS = f"""
WITH {_GROUP_EVENTS_CTE},
gaps AS (
    SELECT *, elapsed_ms - lag(elapsed_ms) OVER (PARTITION BY run_id ORDER BY line_no) AS gap
    FROM subscribes
)
SELECT run_id, min(line_no) AS first_line, arg_min(elapsed_ms, line_no) AS from_ms,
       arg_max(elapsed_ms, line_no) AS to_ms, count(*) AS rebalances
FROM (SELECT *, count(*) FILTER (gap > 60000) OVER (PARTITION BY run_id ORDER BY line_no) AS chain
      FROM gaps)
GROUP BY run_id, chain HAVING count(*) >= 3
"""

PROTOCOL_COMPARISON = f"""
WITH {_GROUP_EVENTS_CTE},
by_run AS (
    SELECT run_id, arg_min(protocol, line_no) AS protocol, count(*) AS n FROM subscribes GROUP BY 1
),
lengths AS (
    SELECT protocol, count(pause_ms) AS done, count(*) AS started, avg(pause_ms) AS mean,
           list(pause_ms ORDER BY pause_ms) FILTER (pause_ms IS NOT NULL) AS sorted
    FROM pauses JOIN by_run USING (run_id) GROUP BY 1
)
SELECT protocol, runs, subscribes, coalesce(done, 0) AS pauses,
       coalesce(started - done, 0) AS unfinished, mean AS mean_pause_ms,
       sorted[(done + 1) // 2] AS median_pause_ms, sorted[(95 * done + 99) // 100] AS p95_pause_ms,
       sorted[done] AS max_pause_ms
FROM (SELECT protocol, count(*) AS runs, sum(n)::BIGINT AS subscribes FROM by_run GROUP BY 1)
LEFT JOIN lengths USING (protocol)
"""

MEMBER_STATE_DURATIONS = f"""
WITH {_GROUP_EVENTS_CTE}
SELECT run_id, member, state, count(*) AS visits, coalesce(sum(stay), 0)::BIGINT AS total_ms
FROM (
    SELECT *, lead(elapsed_ms) OVER (PARTITION BY run_id, member ORDER BY line_no) - elapsed_ms
              AS stay
    FROM group_events WHERE kind = 'change'
) GROUP BY 1, 2, 3
"""

OFFSET_PROGRESS = f"""
WITH {_GROUP_EVENTS_CTE}
SELECT run_id, topic, partition_no, count(*) AS positions,
       arg_min(committed, line_no) AS first_offset, arg_max(committed, line_no) AS last_offset,
       last_offset - first_offset AS advanced
FROM positions GROUP BY 1, 2, 3
"""

OFFSET_REWINDS = f"""
WITH {_GROUP_EVENTS_CTE}
SELECT run_id, line_no, topic, partition_no, lag(committed) OVER w AS old_offset,
       committed AS new_offset, old_offset - new_offset AS rewound
FROM positions {_PARTITION_WINDOW} QUALIFY rewound > 0
"""
