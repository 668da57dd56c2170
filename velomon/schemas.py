"""Fixed schemas of the raw inputs, as Spark DDL strings.

CSV inputs bind columns by position, so these orders are part of the file
format: a station file's header may say ``Trip ID`` while the schema says ``id``.
"""

RAW_STATION = ("id bigint, name string, lat double, lon double, dockcount int, "
               "landmark string, installation string")

RAW_TRIP = ("id bigint, duration int, startDate string, startStation string, "
            "startTerminal int, endDate string, endStation string, endTerminal int, "
            "bikeNum int, subscriberType string, zipcode string")

RAW_READING = ("id bigint, sensor int, sType string, evTs string, "
               "evValueType string, evValue string")

ACTION = "time timestamp, action string"

PERSON = "id bigint, name string, age int, height double"

TOKEN_SCORE = "name string, productId int, score double"

STATE = "sName string, sValue string, sValueType string, sTimestamp timestamp"

STATION_COLUMNS = ["id", "name", "lat", "lon", "dockcount", "landmark", "installation"]
TRIP_COLUMNS = ["id", "duration", "startDate", "startStation", "startTerminal", "endDate",
                "endStation", "endTerminal", "bikeNum", "subscriberType", "zipcode"]
READING_COLUMNS = ["id", "sensor", "sType", "evTs", "evValueType", "evValue"]
