SELECT *, unnest((SELECT list(dim_segment) FROM dim_segment), recursive := true) FROM dim_target
