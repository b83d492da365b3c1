-- Consecutive acquisitions of a log compared record by record over the period that both cover.
WITH spans AS (
    SELECT host, channel, acquisition, min(ts) AS first_ts, max(ts) AS last_ts FROM auth_events GROUP BY ALL
), pairs AS (
    SELECT host, channel, lag(acquisition) OVER w AS old_acquisition, acquisition AS new_acquisition,
           greatest(first_ts, lag(first_ts) OVER w) AS lo, least(last_ts, lag(last_ts) OVER w) AS hi
    FROM spans WINDOW w AS (PARTITION BY host, channel ORDER BY acquisition)
    QUALIFY old_acquisition IS NOT NULL
), rows_once AS (
    SELECT DISTINCT host, channel, acquisition, record_id, ts,
           [event_code::VARCHAR, target_user, subject_user, logon_id, logon_type::VARCHAR, src_ip, target_domain]
           || list_transform(list_sort(map_entries(event_data)), lambda x: x::VARCHAR) AS content
    FROM auth_events
), contents AS (
    SELECT host, channel, acquisition, record_id, ts, list_sort(list(content)) AS content FROM rows_once GROUP BY ALL
), compared AS (
    SELECT p.host, p.channel, p.new_acquisition, o.content AS old_content, n.content AS new_content
    FROM pairs p JOIN contents o ON o.host = p.host AND o.channel = p.channel AND o.acquisition = p.old_acquisition AND o.ts BETWEEN lo AND hi
    LEFT JOIN contents n ON n.host = p.host AND n.channel = p.channel AND n.acquisition = p.new_acquisition AND n.record_id = o.record_id AND n.ts = o.ts
    UNION ALL
    SELECT p.host, p.channel, p.new_acquisition, NULL, n.content
    FROM pairs p JOIN contents n ON n.host = p.host AND n.channel = p.channel AND n.acquisition = p.new_acquisition AND n.ts BETWEEN lo AND hi
    WHERE NOT EXISTS (SELECT 1 FROM contents o WHERE o.host = p.host AND o.channel = p.channel AND o.acquisition = p.old_acquisition
                      AND o.record_id = n.record_id AND o.ts = n.ts)
)
SELECT p.host, p.channel, old_acquisition, p.new_acquisition, CASE WHEN lo <= hi THEN lo END AS from_ts, CASE WHEN lo <= hi THEN hi END AS to_ts,
       count(*) FILTER (old_content = new_content) AS same, count(*) FILTER (old_content <> new_content) AS changed,
       count(*) FILTER (old_content IS NOT NULL AND new_content IS NULL) AS removed,
       count(*) FILTER (old_content IS NULL AND new_content IS NOT NULL) AS inserted
FROM pairs p LEFT JOIN compared c ON c.host = p.host AND c.channel = p.channel AND c.new_acquisition = p.new_acquisition
GROUP BY ALL
