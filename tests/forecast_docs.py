"""Forecast response rows built for tests; every body is invented."""

import datetime
import json

RUN = datetime.date(2026, 6, 1)
AT = datetime.datetime(2026, 6, 1, 7, 0)
SCHEMA = ("response_id bigint, city string, cnt int, run_date date, fetched_at timestamp, "
          "landed_at timestamp, status int, body string, error string")


def entry(dt, **over):
    e = {"dt": dt,
         "main": {"temp": 10.5, "feels_like": 9.5, "temp_min": 9.0, "temp_max": 11.0,
                  "pressure": 1000, "sea_level": 1001, "grnd_level": 990, "humidity": 50},
         "weather": [{"id": 801, "main": "Clouds", "description": "few clouds", "icon": "02d"}],
         "clouds": {"all": 20}, "wind": {"speed": 3.5, "deg": 180, "gust": 5.0},
         "visibility": 10000, "pop": 0.2, "sys": {"pod": "d"}}
    for path, value in over.items():
        node = e
        keys = path.split(".")
        for k in keys[:-1]:
            node = node[k]
        if value is DROP:
            del node[keys[-1]]
        else:
            node[keys[-1]] = value
    return e


DROP = object()


def doc(entries, country="NV", **city_over):
    city = {"id": 1, "name": "Port Amsel", "coord": {"lat": 1.5, "lon": -2.25},
            "country": country, "sunrise": 1710000000, "sunset": 1710040000}
    city.update(city_over)
    return json.dumps({"cod": "200", "message": 0, "cnt": len(entries),
                       "list": entries, "city": city})


def day(n, start=1710037800, **over):
    return [entry(start + 10800 * i, **over) for i in range(n)]


def bodies():
    """(response_id, city, status, body) covering each document rule."""
    six = day(6)
    gustless = day(3)
    del gustless[1]["wind"]["gust"]
    tail_bad = day(5) + [{"dt": 1}]
    two_weather = day(2)
    two_weather[0]["weather"].append({"id": 500, "main": "Rain", "description": "rain", "icon": "10d"})
    return [
        (1, "Port Amsel", 200, doc(six)),
        (1, "Port Amsel", 200, doc(six)),
        (2, "Port Amsel", 200, doc(six)[:-40]),
        (3, "Empty", 200, doc([])),
        (4, "Gustless", 200, doc(gustless)),
        (5, "NullGust", 200, doc(day(2, **{"wind.gust": None}))),
        (6, "NullTime", 200, doc([entry(None)] + day(2))),
        (7, "NoWeather", 200, doc(day(2, weather=[]))),
        (8, "TextTemp", 200, doc(day(2, **{"main.temp": "12.5", "wind.deg": 21.5}))),
        (9, "NoList", 200, json.dumps({"cod": "200", "city": {"country": "NV"}})),
        (10, "TailBad", 200, doc(tail_bad, country="NA")),
        (11, "Gone", 404, "not found"),
        (12, "Lost", None, None),
        (13, "NullMain", 200, doc(day(2, main=None), country="na")),
        (14, "TwoWeather", 200, doc(two_weather, country=None)),
        (15, "NoSunrise", 200, doc(day(1), sunrise=None)),
    ]


def responses(spark):
    rows = [(rid, city, 40, RUN, AT, AT, status, body, None if status else "timeout")
            for rid, city, status, body in bodies()]
    return spark.createDataFrame(rows, SCHEMA)
