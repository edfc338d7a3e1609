"""DuckDB reference queries for the topic jobs."""

from keyloom.jobs.links.sql import TWO_HOP_JOIN
from keyloom.jobs.placement.sql import INVERTED_INDEX
from keyloom.jobs.words.sql import WORD_COUNT

RECORD_SINK = "SELECT partition_id, log_offset, ts, msg_key, msg_value FROM org_to_env"

PRODUCE_AND_CONSUME = """
SELECT partition_id, log_offset,
       'Consumed message from topic orgs: key = ' || coalesce(msg_key, 'null')
       || ' value = ' || coalesce(msg_value, 'null') AS display_line
FROM orgs
"""

SWAP_KEY_VALUE = """
SELECT partition_id, log_offset, ts, orgs.msg_value AS msg_key, orgs.msg_key AS msg_value FROM orgs
"""

BOTH_DIRECTIONS = """
SELECT partition_id, log_offset, 0 AS emit_no, ts, msg_key AS new_key, msg_value AS new_value
FROM orgs WHERE msg_key IS NOT NULL
UNION ALL
SELECT partition_id, log_offset, 1, ts, msg_value, msg_key
FROM orgs WHERE msg_key IS NOT NULL AND msg_value IS NOT NULL
"""

COUNT_BY_KEY = """
SELECT msg_key, count(*) AS records FROM word_stream_in
WHERE msg_key IS NOT NULL AND msg_value IS NOT NULL GROUP BY 1
"""

DROP_RESENDS = "SELECT DISTINCT ts, msg_key, msg_value FROM word_stream_in"

CHANGELOG_TO_TABLE = """
SELECT topic, hex(key_bytes) AS key_hex, hex(value_bytes) AS value_hex, ts
FROM wire_records WHERE key_bytes IS NOT NULL
QUALIFY value_bytes IS NOT NULL AND row_number() OVER (
    PARTITION BY topic, key_bytes ORDER BY ts DESC, partition_id DESC, log_offset DESC) = 1
"""

COMPACTION_SAVINGS = """
SELECT topic, count(*) AS records, sum(size)::BIGINT AS bytes,
       count(*) FILTER (kept) AS kept_records, sum(size * kept::INTEGER)::BIGINT AS kept_bytes
FROM (
    SELECT topic,
           coalesce(octet_length(key_bytes), 0) + coalesce(octet_length(value_bytes), 0) AS size,
           key_bytes IS NULL OR value_bytes IS NOT NULL AND log_offset
               = max(log_offset) OVER (PARTITION BY topic, partition_id, key_bytes) AS kept
    FROM (SELECT DISTINCT * FROM wire_records)
) GROUP BY 1
"""

_READS_CTE = """
readers AS (SELECT DISTINCT group_id, topic FROM offset_commits),
records AS (SELECT DISTINCT topic, partition_id, log_offset, ts FROM wire_records)"""

INCREMENTAL_CONSUME = f"""
WITH {_READS_CTE},
positions AS (
    SELECT group_id, topic, partition_id,
           first(next_offset ORDER BY commit_ts DESC, next_offset DESC) AS next_offset
    FROM offset_commits GROUP BY 1, 2, 3
)
SELECT group_id, topic, partition_id, log_offset, ts
FROM readers JOIN records USING (topic) LEFT JOIN positions USING (group_id, topic, partition_id)
WHERE next_offset IS NULL OR log_offset >= next_offset
"""

CONSUMER_LAG = f"""
WITH {_READS_CTE},
commits AS (SELECT *, (commit_ts AT TIME ZONE 'UTC')::DATE AS commit_day FROM offset_commits),
grid AS (
    SELECT group_id, topic, partition_id,
           unnest((SELECT list(DISTINCT commit_day) FROM commits)) AS lag_day
    FROM readers JOIN (SELECT DISTINCT topic, partition_id FROM records) USING (topic)
),
positions AS (
    SELECT g.*, first(next_offset ORDER BY commit_ts DESC, next_offset DESC) AS next_offset
    FROM grid g LEFT JOIN commits c ON c.group_id = g.group_id AND c.topic = g.topic
        AND c.partition_id = g.partition_id AND commit_day <= lag_day
    GROUP BY g.group_id, g.topic, g.partition_id, g.lag_day
)
SELECT group_id, topic, partition_id, lag_day, next_offset,
       count(*) FILTER ((ts AT TIME ZONE 'UTC')::DATE <= lag_day
                        AND (next_offset IS NULL OR log_offset >= next_offset)) AS backlog
FROM positions JOIN records USING (topic, partition_id)
GROUP BY 1, 2, 3, 4, 5
"""

REREAD_RECORDS = f"""
WITH {_READS_CTE},
rewinds AS (
    SELECT *, lag(next_offset) OVER (PARTITION BY group_id, topic, partition_id ORDER BY commit_ts)
              AS old_offset
    FROM (SELECT group_id, topic, partition_id, commit_ts, max(next_offset) AS next_offset
          FROM offset_commits GROUP BY ALL)
    QUALIFY next_offset < old_offset
)
SELECT group_id, w.topic, w.partition_id, count(DISTINCT commit_ts) AS rewinds,
       count(log_offset) AS reread_records
FROM rewinds w LEFT JOIN records r ON r.topic = w.topic AND r.partition_id = w.partition_id
    AND log_offset >= next_offset AND log_offset < old_offset
GROUP BY 1, 2, 3
"""

COMMIT_LATENCY = f"""
WITH {_READS_CTE},
delays AS (
    SELECT g.group_id, g.topic, r.log_offset, epoch_us(min(commit_ts)) - epoch_us(r.ts) AS delay
    FROM readers g LEFT JOIN records r ON r.topic = g.topic
    LEFT JOIN offset_commits c ON c.group_id = g.group_id AND c.topic = r.topic
        AND c.partition_id = r.partition_id AND c.next_offset > r.log_offset
    GROUP BY g.group_id, g.topic, r.partition_id, r.log_offset, r.ts
)
SELECT group_id, topic, count(delay) AS done_records,
       count(log_offset) - count(delay) AS pending_records,
       avg(CASE WHEN delay < 0 THEN 0 ELSE delay END) / 1000 AS mean_wait_ms,
       max(CASE WHEN delay < 0 THEN 0 ELSE delay END) / 1000 AS max_wait_ms
FROM delays GROUP BY 1, 2
"""

CONSUMED_JOB_OUTPUTS = f"""
WITH outputs (topic, msg_key, msg_value) AS (
    SELECT 'word_count_out', word, word_count::VARCHAR FROM ({WORD_COUNT})
    UNION ALL SELECT 'pkcs_to_orgs', pkc, org_list FROM ({INVERTED_INDEX})
    UNION ALL SELECT 'org_to_lkc', env, link FROM ({TWO_HOP_JOIN})
)
SELECT *,
    'Consumed message from topic ' || topic || ': key = ' || msg_key || ' value = ' || msg_value
    AS display_line
FROM outputs
"""

RAW_TOPIC_MIRROR = f"""
SELECT topic, partition_id, log_offset AS source_offset,
    row_number() OVER (PARTITION BY topic, partition_id ORDER BY log_offset) - 1 AS target_offset,
    ts, hex(key_bytes) AS key_hex, hex(value_bytes) AS value_hex,
    coalesce(readers, []) AS delivered_to
FROM (SELECT DISTINCT * FROM wire_records)
LEFT JOIN (
    SELECT topic, partition_id, log_offset, list(group_id ORDER BY group_id) AS readers
    FROM ({INCREMENTAL_CONSUME})
    GROUP BY ALL
) USING (topic, partition_id, log_offset)
"""
