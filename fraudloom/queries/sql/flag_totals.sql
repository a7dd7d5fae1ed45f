-- uses: top_users
SELECT unnest(['Impossible Travel', 'Velocity Spike', 'Behavioral Drift']) AS archetype,
       coalesce(
           unnest([sum(impossible_travel_count), sum(velocity_spike_count), sum(behavioral_drift_count)]), 0
       )::BIGINT AS count
FROM top_users
