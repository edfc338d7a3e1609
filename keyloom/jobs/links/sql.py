"""DuckDB reference queries for the results of the link jobs."""

_JOIN_SIDE_TEMPLATE = """
    SELECT * FROM (
        SELECT partition_id, log_offset, ts, msg_key AS {key}, msg_value AS {value},
               ts < max(ts) OVER (PARTITION BY partition_id ORDER BY log_offset)
                    - INTERVAL 24 HOURS AS late,
               row_number() OVER (ORDER BY ts, partition_id, log_offset) AS place
        FROM {table}
    ) WHERE {key} IS NOT NULL AND {value} IS NOT NULL
"""

_LINKS_CTE = f"""
placements AS ({_JOIN_SIDE_TEMPLATE.format(table="orgs", key="org", value="pkc")}),
owners AS ({_JOIN_SIDE_TEMPLATE.format(table="org_to_env", key="org", value="env")}),
lkcs AS ({_JOIN_SIDE_TEMPLATE.format(table="env_to_lkc", key="env", value="lkc")}),
same_env AS (
    SELECT o.partition_id AS org_partition, o.log_offset AS org_offset,
           l.partition_id AS lkc_partition, l.log_offset AS lkc_offset,
           o.place AS org_place, l.place AS lkc_place,
           env, org, lkc, greatest(o.ts, l.ts) AS ts, o.late OR l.late AS late,
           abs(epoch_us(o.ts) - epoch_us(l.ts)) AS gap
    FROM owners o JOIN lkcs l USING (env)
),
pairs AS (SELECT * FROM same_env WHERE gap <= 300000000)"""

_PAIR_ID = "org_partition, org_offset, lkc_partition, lkc_offset"

TWO_HOP_JOIN = f"WITH {_LINKS_CTE} SELECT env, lkc || ': ' || org AS link, ts FROM pairs WHERE NOT late"

WINDOWED_JOIN = f"WITH {_LINKS_CTE} SELECT {_PAIR_ID}, env, org, lkc, ts FROM pairs"

JOIN_LATE_BACKFILL = f"""
WITH {_LINKS_CTE} SELECT {_PAIR_ID}, env, lkc || ': ' || org AS link, ts FROM pairs WHERE late
"""

JOIN_UNMATCHED = f"""
WITH {_LINKS_CTE}
SELECT 'org_to_env' AS topic, partition_id, log_offset, ts, env, org AS other_id
FROM owners WHERE place NOT IN (SELECT org_place FROM pairs)
UNION ALL
SELECT 'env_to_lkc', partition_id, log_offset, ts, env, lkc
FROM lkcs WHERE place NOT IN (SELECT lkc_place FROM pairs)
"""

JOIN_WINDOW_COVERAGE = f"""
WITH {_LINKS_CTE}
SELECT window_s, count(gap) AS pairs, count(DISTINCT org_place) AS matched_org_records,
       count(DISTINCT lkc_place) AS matched_lkc_records
FROM (SELECT unnest([1, 10, 60, 300, 3600]) AS window_s)
LEFT JOIN same_env ON gap <= window_s::BIGINT * 1000000
GROUP BY 1
"""

ORG_TO_LKC_INDEX = f"""
WITH {_LINKS_CTE}
SELECT org, list(lkc ORDER BY first_ts, lkc) AS lkcs, sum(n)::BIGINT AS pairs
FROM (SELECT org, lkc, min(ts) AS first_ts, count(*) AS n FROM pairs GROUP BY 1, 2) GROUP BY 1
"""

LKC_OWNER_AS_OF = f"""
WITH {_LINKS_CTE}
SELECT l.partition_id, l.log_offset, l.ts, l.env, lkc, org, o.ts AS owner_ts
FROM lkcs l LEFT JOIN owners o ON o.env = l.env AND o.ts <= l.ts
QUALIFY row_number() OVER (PARTITION BY l.place ORDER BY o.place DESC) = 1
"""

CURRENT_LKC_OWNERS = f"""
WITH {_LINKS_CTE}
SELECT lkc, env, org
FROM (SELECT lkc, arg_max(env, place) AS env FROM lkcs GROUP BY 1)
LEFT JOIN (SELECT env, arg_max(org, place) AS org FROM owners GROUP BY 1) USING (env)
"""

DISTINCT_LIST_BY_KEY = f"""
WITH {_LINKS_CTE}
SELECT env, list(lkc ORDER BY place) AS lkcs,
       '[' || string_agg(lkc, ', ' ORDER BY place) || ']' AS lkc_list
FROM (SELECT env, lkc, min(place) AS place FROM lkcs GROUP BY 1, 2) GROUP BY 1
"""

ENV_LISTS = f"""
WITH {_LINKS_CTE}
SELECT org, '[' || string_agg(env, ', ' ORDER BY place) || ']' AS env_list
FROM (SELECT org, env, min(place) AS place FROM owners GROUP BY 1, 2) GROUP BY 1
"""

ORG_SESSIONS = f"""
WITH {_LINKS_CTE},
gaps AS (
    SELECT *, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY org ORDER BY place)) AS gap
    FROM owners
)
SELECT org, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS records,
       count(DISTINCT env) AS env_count
FROM (SELECT *, count(*) FILTER (gap > 300000000) OVER (PARTITION BY org ORDER BY place) AS burst
      FROM gaps)
GROUP BY org, burst
"""

PKC_BLAST_RADIUS = f"""
WITH {_LINKS_CTE}
SELECT pkc, count(DISTINCT org) AS org_count, count(DISTINCT env) AS env_count,
       count(DISTINCT lkc) AS lkc_count
FROM (SELECT DISTINCT pkc, org FROM placements)
LEFT JOIN (SELECT DISTINCT org, env FROM owners) USING (org)
LEFT JOIN (SELECT DISTINCT env, lkc FROM lkcs) USING (env)
GROUP BY 1
"""

IMPACT_HOPS = f"""
WITH RECURSIVE {_LINKS_CTE},
links AS (
    SELECT 'org' || org AS a, 'pkc' || pkc AS b FROM placements
    UNION SELECT 'org' || org, 'env' || env FROM owners
    UNION SELECT 'env' || env, 'lkc' || lkc FROM lkcs
),
arcs AS MATERIALIZED (SELECT a, b FROM links UNION ALL SELECT b, a FROM links),
reached(node, hops) USING KEY (node) AS (
    (SELECT 'pkc' || pkc, 0 FROM placements GROUP BY pkc ORDER BY count(*) DESC, pkc LIMIT 1)
    UNION ALL
    SELECT DISTINCT b, hops + 1 FROM reached JOIN arcs ON a = node
    WHERE b NOT IN (SELECT node FROM recurring.reached)
)
SELECT substr(node, 1, 3) AS node_kind, substr(node, 4) AS node_id, hops FROM reached
"""
