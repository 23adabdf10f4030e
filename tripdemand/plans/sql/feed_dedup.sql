-- One row per trip_uid: offset of its earliest valid message by (received_at, feed_offset), and its copies.
WITH m AS (
    SELECT feed_offset, received_at, payload,
           CASE WHEN coalesce(json_valid(payload), false) AND json_type(payload) = 'OBJECT' THEN payload END AS j
    FROM trip_feed
),
f AS (
    SELECT *,
           json_type(j, '$.trip_uid') AS uid_t, json_extract_string(j, '$.trip_uid') AS uid,
           json_type(j, '$.pickup_datetime') AS put_t, json_extract_string(j, '$.pickup_datetime') AS put_s,
           json_type(j, '$.dropoff_datetime') AS dot_t, json_extract_string(j, '$.dropoff_datetime') AS dot_s,
           json_type(j, '$.pu_location_id') AS pu_t, json_extract_string(j, '$.pu_location_id') AS pu_s,
           json_type(j, '$.do_location_id') AS do_t, json_extract_string(j, '$.do_location_id') AS do_s
    FROM m
),
typed AS (
    SELECT *,
           CASE WHEN put_t = 'VARCHAR' AND regexp_full_match(put_s, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}')
                THEN TRY_CAST(replace(put_s, 'T', ' ') AS TIMESTAMP) END AS pickup_ts,
           CASE WHEN dot_t = 'VARCHAR' AND regexp_full_match(dot_s, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}')
                THEN TRY_CAST(replace(dot_s, 'T', ' ') AS TIMESTAMP) END AS dropoff_ts,
           CASE WHEN pu_t IN ('BIGINT', 'UBIGINT') OR (pu_t = 'VARCHAR' AND regexp_full_match(pu_s, '[0-9]+'))
                THEN CAST(TRY_CAST(pu_s AS HUGEINT) AS VARCHAR) END AS pu_zone,
           CASE WHEN do_t IN ('BIGINT', 'UBIGINT') OR (do_t = 'VARCHAR' AND regexp_full_match(do_s, '[0-9]+'))
                THEN CAST(TRY_CAST(do_s AS HUGEINT) AS VARCHAR) END AS do_zone
    FROM f
),
parsed AS (
    SELECT *,
           CASE WHEN j IS NULL THEN 'not_json'
                WHEN NOT (coalesce(uid_t = 'VARCHAR' AND length(uid) > 0, false)
                          AND coalesce(put_t <> 'NULL', false) AND coalesce(dot_t <> 'NULL', false)
                          AND coalesce(pu_t <> 'NULL', false) AND coalesce(do_t <> 'NULL', false)) THEN 'missing_field'
                WHEN pickup_ts IS NULL OR dropoff_ts IS NULL THEN 'bad_time'
                WHEN pu_zone IS NULL OR do_zone IS NULL THEN 'bad_zone'
           END AS reason
    FROM typed
),
valid AS (
    SELECT feed_offset, received_at, uid AS trip_uid, pickup_ts, dropoff_ts, pu_zone, do_zone,
           TRY_CAST(json_extract_string(j, '$.passenger_count') AS BIGINT) AS passenger_count,
           TRY_CAST(json_extract_string(j, '$.trip_distance') AS DOUBLE) AS trip_distance,
           TRY_CAST(json_extract_string(j, '$.fare_amount') AS DOUBLE) AS fare_amount,
           TRY_CAST(json_extract_string(j, '$.total_amount') AS DOUBLE) AS total_amount,
           TRY_CAST(json_extract_string(j, '$.payment_type') AS BIGINT) AS payment_type
    FROM parsed WHERE reason IS NULL
),
firsts AS (
    SELECT trip_uid, arg_min(valid, (received_at, feed_offset)) AS v, count(*) AS copies
    FROM valid GROUP BY trip_uid
),
trips AS (SELECT v.*, copies FROM firsts)
SELECT trip_uid, feed_offset AS first_offset, copies FROM trips
