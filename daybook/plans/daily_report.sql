SELECT DATE '2024-03-30' AS report_day, *
FROM (
    SELECT 'metrics' AS section, '' AS segment, key, long_value, double_value, text_value
    FROM ({{daily_metrics}})
    UNION ALL SELECT 'views', segment, page, views, NULL, NULL FROM ({{segment_page_views}})
    UNION ALL
    SELECT 'clicks', segment, feature_group, clicks, NULL, NULL FROM ({{feature_group_clicks}})
    UNION ALL SELECT 'report', '', 'text', NULL, NULL, text FROM ({{report_text}})
)
