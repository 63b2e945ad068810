SELECT DISTINCT segment, visitor_id
FROM dim_segment JOIN segment_members USING (segment_id)
WHERE visitor_id IS NOT NULL
