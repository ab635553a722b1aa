SELECT 'sky_replay_v1' AS topic, kafka_timestamp AS timestamp, location AS key_text,
       location, time, info, temperature, precipitation, humidity AS humidiy, wind
FROM weather_history
