WITH viewed AS {page_views}
SELECT from_page || '-' || to_page AS page_jump, jumps, destination.views,
    floor(jumps * 1000 / destination.views + 0.5) / 10 AS ratio,
    floor(jumps * 1000 / origin.views + 0.5) / 10 AS source_ratio
FROM {jump_counts}
JOIN viewed destination ON destination.page_id = to_page
LEFT JOIN viewed origin ON origin.page_id = from_page
