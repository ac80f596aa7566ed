WITH clicks AS (
    SELECT *, coalesce(click_category_id, -1) <> -1 AS on_category,
        coalesce(click_product_id, -1) <> -1 AS on_product
    FROM actions
), rules AS (
    SELECT ts IS NULL AS bad_time,
        (strftime(try_strptime(date, '%Y-%m-%d'), '%Y-%m-%d') = date
            AND length(date) = 10 AND date >= '0001') IS NOT TRUE AS bad_date,
        coalesce(session_id, '') = '' AS no_session,
        (search_keyword IS NOT NULL)::INT + (on_category OR on_product)::INT
            + (coalesce(order_category_ids, order_product_ids) IS NOT NULL)::INT
            + (coalesce(pay_category_ids, pay_product_ids) IS NOT NULL)::INT > 1 AS mixed_kind,
        on_category <> on_product AS half_click,
        (regexp_full_match(order_category_ids, '[0-9]+(,[0-9]+)*')
            AND regexp_full_match(order_product_ids, '[0-9]+(,[0-9]+)*')
            AND regexp_full_match(pay_category_ids, '[0-9]+(,[0-9]+)*')
            AND regexp_full_match(pay_product_ids, '[0-9]+(,[0-9]+)*')) IS FALSE AS bad_list,
        user_id NOT IN (SELECT user_id FROM user_info) AS unknown_user,
        city_id NOT IN (SELECT city_id FROM city_info) AS unknown_city
    FROM clicks
), judged AS (
    SELECT *,
        bad_time OR bad_date OR no_session OR mixed_kind OR half_click OR bad_list
            OR unknown_user OR unknown_city AS quarantined,
        NOT quarantined AS accepted
    FROM rules
)
SELECT * FROM (SELECT count(nullif(COLUMNS(*), false)) FROM judged)
UNPIVOT (action_count FOR check_name IN (COLUMNS(*)))
