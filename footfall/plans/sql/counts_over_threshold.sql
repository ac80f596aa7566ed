SELECT * FROM {user_ad_counts} WHERE click_count > 100
