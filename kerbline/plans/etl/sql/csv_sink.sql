SELECT seq, nullif(crash_date, '') AS crash_date, crash_hour, crash_day_of_week,
       nullif(weather_condition, '') AS weather_condition,
       nullif(traffic_control_device, '') AS traffic_control_device,
       nullif(first_crash_type, '') AS first_crash_type,
       nullif(prim_contributory_cause, '') AS prim_contributory_cause, num_units,
       nullif(most_severe_injury, '') AS most_severe_injury,
       nullif(lighting_condition, '') AS lighting_condition, nullif(alignment, '') AS alignment,
       nullif(road_name, '') AS road_name, if(isnan(latitude), NULL, latitude) AS latitude,
       if(isnan(longitude), NULL, longitude) AS longitude,
       if(isnan(injuries_total), NULL, injuries_total) AS injuries_total,
       injuries_unknown, if(isnan(damage_cost), NULL, damage_cost) AS damage_cost, nullif(remarks, '') AS remarks
FROM accidents
