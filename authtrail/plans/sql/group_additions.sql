-- Additions to groups, with the member's name, creation and next logon found by correlated searches.
WITH e AS (
    SELECT *, lower(trim(target_user, ' ' || chr(9) || chr(13) || chr(10))) AS target, lower(trim(subject_user, ' ' || chr(9) || chr(13) || chr(10))) AS subject
    FROM auth_events
    WHERE event_code IN (4624, 4720, 4722, 4723, 4724, 4725, 4726, 4728, 4732, 4740, 4767)
    QUALIFY row_number() OVER (PARTITION BY host, channel, record_id, ts ORDER BY acquisition) = 1
), n AS (
    SELECT * REPLACE (nullif(nullif(target, '-'), '') AS target, nullif(nullif(subject, '-'), '') AS subject) FROM e
), named AS (
    SELECT event_data['TargetSid'] AS sid, target FROM n
    WHERE event_code NOT IN (4624, 4728, 4732) AND target IS NOT NULL AND event_data['TargetSid'] IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_data['TargetSid'] ORDER BY ts DESC, target) = 1
), added AS (
    SELECT n.host, n.channel, n.record_id, n.ts, event_data['TargetUserName'] AS group_name, subject AS actor,
           event_data['MemberSid'] AS member_sid, named.target AS member
    FROM n LEFT JOIN named ON named.sid = event_data['MemberSid'] WHERE event_code IN (4728, 4732)
)
SELECT a.*, (SELECT max(c.ts) FROM n c WHERE c.event_code = 4720 AND c.target = a.member AND c.ts <= a.ts) AS created_ts,
       (SELECT min(c.ts) FROM n c WHERE c.event_code = 4624 AND c.target = a.member AND c.ts >= a.ts) AS next_logon_ts
FROM added a
