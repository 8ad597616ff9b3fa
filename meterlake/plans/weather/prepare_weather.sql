SELECT * FROM {{flat_weather}}
