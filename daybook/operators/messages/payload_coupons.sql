WITH members AS ({{payload_members}}),
codes AS (
    SELECT payload_id AS id, report_day, whole AS active,
           regexp_replace(key, '_coupon_active_subscriptions$', '') AS coupon_code
    FROM ({{payload_objects}})
    JOIN members USING (payload_id)
    WHERE ends_with(key, '_coupon_active_subscriptions')
)
SELECT id AS payload_id, report_day, coupon_code, active, trials.whole AS total_trials,
       conversions.whole AS total_conversions, rate.number AS conversion_rate
FROM codes
LEFT JOIN members AS trials
  ON trials.payload_id = id AND trials.key = coupon_code || '_total_trials'
LEFT JOIN members AS conversions
  ON conversions.payload_id = id AND conversions.key = coupon_code || '_total_conversions'
LEFT JOIN members AS rate ON rate.payload_id = id AND rate.key = coupon_code || '_conversion_rate'
