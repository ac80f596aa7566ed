SELECT click_date, ads_id,
    count(*) FILTER (NOT late) AS click_count,
    count(*) FILTER (late) AS late_count
FROM (SELECT *, make_timestamp(arrived_us) >= click_date + INTERVAL 25 HOUR AS late FROM ad_clicks)
GROUP BY ALL
