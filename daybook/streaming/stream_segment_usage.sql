SELECT segment, kind, label, total FROM ({{segment_usage}})
