SELECT segment, label AS feature_group, segment_pos, label_pos AS group_pos, total AS clicks
FROM ({{segment_usage}})
WHERE kind = 'feature'
