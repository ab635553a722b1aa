SELECT DISTINCT topic, partition, "offset" FROM weather_messages
