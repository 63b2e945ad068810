SELECT kind, label, unnest(target_ids) AS target_id FROM dim_target
