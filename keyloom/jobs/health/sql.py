"""DuckDB reference queries for the health checks."""

_RECORDS_CTE = """
records AS (
    SELECT 'word_stream_in' AS topic, * FROM word_stream_in
    UNION ALL SELECT 'orgs', * FROM orgs
    UNION ALL SELECT 'org_to_env', * FROM org_to_env
    UNION ALL SELECT 'env_to_lkc', * FROM env_to_lkc
),
sizes AS (SELECT topic, count(*) AS size FROM records GROUP BY 1)"""

TOPIC_AUDIT = f"""
WITH {_RECORDS_CTE}
SELECT topic, partition_id, count(*) AS records, count(*) / size AS record_share,
       count(*) - count(msg_key) AS null_keys, count(*) - count(msg_value) AS null_values,
       min(log_offset) AS first_offset, max(log_offset) AS last_offset,
       max(log_offset) - min(log_offset) + 1 - count(*) AS missing_offsets,
       count(*) FILTER (ts < stream_ts) AS out_of_order
FROM (
    SELECT *, max(ts) OVER (PARTITION BY topic, partition_id ORDER BY log_offset) AS stream_ts
    FROM records
) JOIN sizes USING (topic)
GROUP BY topic, partition_id, size
"""

HOT_KEYS = f"""
WITH {_RECORDS_CTE},
counts AS (
    SELECT topic, 'key' AS side, msg_key AS hot_key, count(*) AS n FROM records GROUP BY 1, 3
    UNION ALL
    SELECT topic, 'value', msg_value, count(*) FROM records
    WHERE topic <> 'word_stream_in' GROUP BY 1, 3
)
SELECT topic, side,
       (row_number() OVER (PARTITION BY topic, side ORDER BY n DESC, hot_key))::INTEGER AS key_rank,
       hot_key, n AS records, n / size AS record_share
FROM counts JOIN sizes USING (topic) WHERE hot_key IS NOT NULL QUALIFY key_rank <= 20
"""

SPLIT_KEYS = f"""
WITH {_RECORDS_CTE}
SELECT topic, msg_key, count(*) AS partition_count,
       first(partition_id ORDER BY n DESC, partition_id) AS main_partition,
       sum(n)::BIGINT AS records, (sum(n) - max(n))::BIGINT AS stray_records
FROM (SELECT topic, msg_key, partition_id, count(*) AS n FROM records GROUP BY ALL)
WHERE msg_key IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
"""

TRAFFIC_FORECAST = f"""
WITH {_RECORDS_CTE},
timed AS (SELECT topic, ts AT TIME ZONE 'UTC' AS utc FROM records WHERE topic <> 'word_stream_in'),
hours AS (
    SELECT topic, min(utc)::DATE AS first_day, max(utc)::DATE AS test_day, unnest(range(24)) AS h
    FROM timed GROUP BY 1 HAVING first_day < test_day
)
SELECT hours.topic, (test_day + to_hours(h)) AT TIME ZONE 'UTC' AS hour_start,
       count(*) FILTER (utc >= test_day) AS records,
       count(*) FILTER (utc < test_day) / (test_day - first_day) AS forecast
FROM hours LEFT JOIN timed ON timed.topic = hours.topic AND hour(utc) = h
GROUP BY hours.topic, first_day, test_day, h
"""
