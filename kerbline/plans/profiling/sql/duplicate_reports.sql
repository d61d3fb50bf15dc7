SELECT seq, min(seq) OVER copies AS first_seq, count(*) OVER copies AS group_size
FROM accidents
WINDOW copies AS (
    PARTITION BY crash_date, crash_hour, crash_day_of_week, weather_condition, traffic_control_device,
                 first_crash_type, prim_contributory_cause, num_units, most_severe_injury, lighting_condition,
                 alignment, road_name, injuries_unknown, remarks,
                 [if(isnan(number), NULL, number + 0) FOR number IN [latitude, longitude, injuries_total, damage_cost]])
QUALIFY seq > first_seq
