SELECT video_id, series_name, source_network, primary_genre, premiere_date, batch_date
FROM (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY batch_date DESC) AS rn FROM title_catalog)
WHERE rn = 1
