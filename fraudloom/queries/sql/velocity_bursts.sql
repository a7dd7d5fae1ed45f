-- uses: all_velocity_bursts
SELECT row_number() OVER (ORDER BY txn_count DESC, user_id, burst_start, city NULLS LAST)::INT AS list_position, *
FROM all_velocity_bursts
QUALIFY list_position <= 200
