-- Logons with at most 2% of their account's logons within 60 minutes of their time of day.
WITH unique_events AS (
    SELECT * FROM auth_events WHERE event_code = 4624
    QUALIFY row_number() OVER (PARTITION BY host, channel, record_id, ts ORDER BY acquisition) = 1
), logons AS (
    SELECT ts, host, record_id, lower(trim(target_user, chr(32) || chr(9) || chr(13) || chr(10))) AS account,
           CASE WHEN src_ip LIKE '::ffff:%' THEN substr(src_ip, 8) ELSE src_ip END AS ip, epoch_us(ts) % 86400000000 AS t
    FROM unique_events
), named AS (
    SELECT *, count(*) OVER (PARTITION BY account) AS total FROM logons WHERE account NOT IN ('', '-')
), times AS (
    SELECT account, t, count(*) AS n FROM named WHERE total >= 50 GROUP BY ALL
), near AS (
    SELECT a.account, a.t, sum(b.n)::BIGINT AS "similar"
    FROM times a JOIN times b ON a.account = b.account
     AND least(abs(a.t - b.t), 86400000000 - abs(a.t - b.t)) <= 3600000000
    GROUP BY ALL
)
SELECT 'unusual_hours' AS rule, 'Medium' AS severity, ts, host, account,
       CASE WHEN ip NOT IN ('', '-') THEN ip END AS src_ip, record_id, "similar", total
FROM named JOIN near USING (account, t) WHERE "similar" * 100 <= total * 2
