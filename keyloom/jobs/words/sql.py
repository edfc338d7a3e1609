"""DuckDB reference queries for the word jobs."""

_TOKENIZE_TEMPLATE = r"""
    CASE WHEN {0} = '' OR regexp_matches(lower({0}), '^[^a-z0-9_]+[a-z0-9_]') THEN [''] ELSE [] END
    || regexp_extract_all(lower({0}), '[a-z0-9_]+')
"""

_OCCURRENCES_CTE = f"""
occurrences AS (
    SELECT partition_id, log_offset, ts, msg_key,
           unnest(words) AS word, (generate_subscripts(words, 1) - 1)::INTEGER AS word_no
    FROM (SELECT *, {_TOKENIZE_TEMPLATE.format("msg_value")} AS words FROM word_stream_in)
)"""

_ARCHIVE_CTE = f"""
archive AS (SELECT doc_id, unnest({_TOKENIZE_TEMPLATE.format("text")}) AS word FROM documents)"""

_STREAM_TIME_CTE = """
timed AS (
    SELECT *, max(ts) OVER (PARTITION BY partition_id ORDER BY log_offset
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_ts
    FROM word_stream_in
)"""

WORD_COUNT = f"WITH {_OCCURRENCES_CTE} SELECT word, count(*) AS word_count FROM occurrences GROUP BY 1"

COUNT_TOPIC_ROUNDTRIP = f"""
WITH {_ARCHIVE_CTE}
SELECT word, count(*) AS word_count, printf('%016X', count(*)) AS count_hex FROM archive GROUP BY 1
"""

WORD_COUNT_BOOTSTRAP = f"""
WITH {_OCCURRENCES_CTE}, {_ARCHIVE_CTE}
SELECT word, count(doc_id) AS history_count, count(*) AS word_count
FROM (SELECT word, doc_id FROM archive UNION ALL SELECT word, NULL FROM occurrences)
GROUP BY 1
"""

WORD_COUNT_MERGE = f"""
WITH {_ARCHIVE_CTE}
SELECT word, count(*) AS word_count, count(DISTINCT doc_id) AS doc_count FROM archive GROUP BY 1
"""

STATE_SCAN = f"""
WITH {_OCCURRENCES_CTE}
SELECT partition_id, word, count(*) AS word_count FROM occurrences GROUP BY 1, 2
"""

PARTITION_WORD_COUNT = f"""
SELECT *, (sum(word_count) OVER (PARTITION BY word))::BIGINT AS total_count FROM ({STATE_SCAN})
"""

WORD_COUNT_PERIODIC = f"""
WITH {_OCCURRENCES_CTE}, {_STREAM_TIME_CTE}
SELECT t.partition_id, t.ts AS tick_ts, word, count(*) AS word_count
FROM timed t
JOIN occurrences o ON o.partition_id = t.partition_id AND o.log_offset <= t.log_offset
WHERE stream_ts IS NULL OR date_trunc('second', t.ts) > date_trunc('second', stream_ts)
GROUP BY 1, 2, 3
"""

FLAT_MAP_WORDS = f"""
WITH {_OCCURRENCES_CTE}
SELECT partition_id, log_offset, word_no, ts, msg_key, word FROM occurrences
"""

KEY_BY_VALUE = f"""
WITH {_OCCURRENCES_CTE}
SELECT partition_id, log_offset, word_no, ts, word AS msg_key, word AS msg_value FROM occurrences
"""

COUNT_CHANGELOG = f"""
WITH {_OCCURRENCES_CTE}
SELECT word,
       row_number() OVER (PARTITION BY word ORDER BY ts, partition_id, log_offset) AS word_count,
       ts, partition_id, log_offset
FROM occurrences
"""

WORD_POSTINGS = f"""
WITH {_OCCURRENCES_CTE}
SELECT word, msg_key, count(*) AS occurrences, min(ts) AS first_ts,
       row_number() OVER (PARTITION BY word ORDER BY min((ts, partition_id, log_offset)))
           AS list_position
FROM occurrences WHERE msg_key IS NOT NULL GROUP BY 1, 2
"""

WINDOWED_WORD_COUNT = f"""
WITH {_OCCURRENCES_CTE}, {_STREAM_TIME_CTE}
SELECT time_bucket(INTERVAL 10 SECONDS, ts) AS window_start, word, count(*) AS word_count
FROM occurrences JOIN timed USING (partition_id, log_offset, ts)
WHERE stream_ts IS NULL OR ts >= stream_ts - INTERVAL 30 SECONDS
GROUP BY 1, 2
"""

TOP_WORDS_BY_WINDOW = f"""
WITH {_OCCURRENCES_CTE},
counts AS (
    SELECT time_bucket(INTERVAL 5 SECONDS, ts) - to_seconds(back) AS window_start,
           word, count(*) AS word_count
    FROM (SELECT *, unnest([0, 5, 10, 15]) AS back FROM occurrences) GROUP BY 1, 2
)
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY word_count DESC, word))::INTEGER
           AS word_rank,
       word, word_count
FROM counts QUALIFY word_rank <= 10
"""
