SELECT make_timestamp(e * 1000000) AS window_end, rank, item_id, view_count
FROM item_rankings
