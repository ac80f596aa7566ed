SELECT page_id, count(*) AS views FROM selected_actions GROUP BY page_id
