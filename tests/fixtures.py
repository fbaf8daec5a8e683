"""Hand-sized inputs with odd rows. All names, addresses and values are made up for the tests."""

import datetime

SALES = [
    ("1", "1", "10", "2", "10.99", "2021-06-01"),
    ("2", "1", "10", "3", "0.99", "2022-06-30"),
    ("2", "2", "20", "5", "20.50", "2022-01-15"),
    ("3", "3", "30", "1", "5.25", "2022-03-31"),
    ("4", "4", "30", "1", "7.75", "2022-04-01"),
    ("5", "99", "40", "4", "100.00", "2022-12-31"),
    ("6", "2", "50", "x", "", "nope"),
]

LOADED = datetime.datetime(2023, 1, 2, 3, 4, 5)


def sales_rows():
    return [(*r, "incoming/sales_20230102_a_00.csv", LOADED) for r in SALES]


def _user(uid, lat, lng, fetched, email=None):
    address = ("1 Test Road", None, "Testville", "00001", (lat, lng))
    company = ("Test, Co", "Made up, phrase", "bs")
    return (uid, f"User {uid}", f"user{uid}", email or f"u{uid}@example.invalid", "555-0000", "example.invalid",
            address, company, fetched)


T0 = datetime.datetime(2024, 5, 1, 0, 0, 0)
T1 = datetime.datetime(2024, 5, 2, 0, 0, 0)

USERS = [
    _user(1, "10.5000", "20.25", T1),
    _user(1, "0.0", "0.0", T0, email="old@example.invalid"),  # an earlier fetch of user 1
    _user(2, "-3.125", "7.75", T1),
    _user(2, "-3.125", "7.75", T1),  # an exact repeat
    _user(3, "-3.125", "7.75", T1),
    _user(4, "1.5", "2.5", T1),
    _user(5, "40.5", "50.5", T1),
]

USER_SCHEMA = (
    "id bigint, name string, username string, email string, phone string, website string, "
    "address struct<street:string,suite:string,city:string,zipcode:string,geo:struct<lat:string,lng:string>>, "
    "company struct<name:string,catchPhrase:string,bs:string>, fetched_at timestamp_ntz"
)


def _cond(main):
    return (800, main, main.lower(), "01d")


WEATHER = [
    ("10.5000", "20.2500", T1, (10.5, 20.25), [_cond("Rain"), _cond("Mist")], '{"temp":280.1}', "A", T0),
    ("-3.1250", "7.7500", T1, (-3.125, 7.75), [_cond("Clear")], '{"temp":290.0}', "B", T0),
    ("-3.1250", "7.7500", T0, (-3.125, 7.75), [_cond("Snow")], None, "B", T0),  # older reply, not used
    ("1.5000", "2.5000", T1, (1.5, 2.5), [], None, "", T0),
    ("40.5000", "50.5000", T1, (40.5, 50.5), [_cond("Snow")], None, "C", T0),
]

WEATHER_SCHEMA = (
    "req_lat string, req_lon string, fetched_at timestamp_ntz, coord struct<lat:double,lon:double>, "
    "weather array<struct<id:bigint,main:string,description:string,icon:string>>, main string, name string, "
    "dt timestamp_ntz"
)

SALES_SCHEMA = (
    "order_id string, customer_id string, product_id string, quantity string, price string, "
    "order_date string, file_name string, loaded_at timestamp_ntz"
)


def frames(spark):
    return (
        spark.createDataFrame(USERS, USER_SCHEMA),
        spark.createDataFrame(sales_rows(), SALES_SCHEMA),
        spark.createDataFrame(WEATHER, WEATHER_SCHEMA),
    )
