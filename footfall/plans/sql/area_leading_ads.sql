SELECT *,
    row_number() OVER (
        PARTITION BY click_date, area ORDER BY click_count DESC, ads_id
    )::INT AS place
FROM {area_ad_clicks}
QUALIFY place <= 3
