SELECT user_id, home_city, home_country, home_lat, home_lon, avg_amount, std_amount FROM user_profiles
