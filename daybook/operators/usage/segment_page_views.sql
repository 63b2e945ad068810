SELECT segment, label AS page, segment_pos, label_pos AS page_pos, total AS views
FROM ({{segment_usage}})
WHERE kind = 'page'
