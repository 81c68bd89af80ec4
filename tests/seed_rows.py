"""The small delivery and loyalty data sets used by the hand-checked tests.

Delivery rows are the classic ten-order sample of the delivery business;
loyalty rows are made up for the tests so that they cover ties before
joining, days 0, 6 and 7 of membership, duplicates and a cutoff.
"""

import datetime as dt
from decimal import Decimal

from ordermill.sources.schemas import FEEDS

T = dt.datetime.fromisoformat
D = dt.date.fromisoformat

RUNNERS = [(1, D("2021-01-01")), (2, D("2021-01-03")), (3, D("2021-01-08")), (4, D("2021-01-15"))]

CUSTOMER_ORDERS = [
    (1, 101, 1, "", "", T("2020-01-01 18:05:02")),
    (2, 101, 1, "", "", T("2020-01-01 19:00:52")),
    (3, 102, 1, "", "", T("2020-01-02 23:51:23")),
    (3, 102, 2, "", None, T("2020-01-02 23:51:23")),
    (4, 103, 1, "4", "", T("2020-01-04 13:23:46")),
    (4, 103, 1, "4", "", T("2020-01-04 13:23:46")),
    (4, 103, 2, "4", "", T("2020-01-04 13:23:46")),
    (5, 104, 1, "null", "1", T("2020-01-08 21:00:29")),
    (6, 101, 2, "null", "null", T("2020-01-08 21:03:13")),
    (7, 105, 2, "null", "1", T("2020-01-08 21:20:29")),
    (8, 102, 1, "null", "null", T("2020-01-09 23:54:33")),
    (9, 103, 1, "4", "1, 5", T("2020-01-10 11:22:59")),
    (10, 104, 1, "null", "null", T("2020-01-11 18:34:49")),
    (10, 104, 1, "2, 6", "1, 4", T("2020-01-11 18:34:49")),
]

RUNNER_ORDERS = [
    (1, 1, "2020-01-01 18:15:34", "20km", "32 minutes", ""),
    (2, 1, "2020-01-01 19:10:54", "20km", "27 minutes", ""),
    (3, 1, "2020-01-03 00:12:37", "13.4km", "20 mins", None),
    (4, 2, "2020-01-04 13:53:03", "23.4", "40", None),
    (5, 3, "2020-01-08 21:10:57", "10", "15", None),
    (6, 3, "null", "null", "null", "Restaurant Cancellation"),
    (7, 2, "2020-01-08 21:30:45", "25km", "25mins", "null"),
    (8, 2, "2020-01-10 00:15:02", "23.4 km", "15 minute", "null"),
    (9, 2, "null", "null", "null", "Customer Cancellation"),
    (10, 1, "2020-01-11 18:50:20", "10km", "10minutes", "null"),
]

PIZZA_NAMES = [(1, "Meatlovers"), (2, "Vegetarian")]
PIZZA_RECIPES = [(1, "1, 2, 3, 4, 5, 6, 8, 10"), (2, "4, 6, 7, 9, 11, 12")]
PIZZA_TOPPINGS = [(1, "Bacon"), (2, "BBQ Sauce"), (3, "Beef"), (4, "Cheese"), (5, "Chicken"), (6, "Mushrooms"),
                  (7, "Onions"), (8, "Pepperoni"), (9, "Peppers"), (10, "Salami"), (11, "Tomatoes"),
                  (12, "Tomato Sauce")]
RATINGS = [(1, 3), (2, 5), (3, 3), (4, 1), (5, 5), (7, 3), (8, 4), (9, 2), (10, 4)]

MENU = [(1, "sushi", Decimal("8.00")), (2, "soup", Decimal("5.00")), (3, "noodles", Decimal("11.00"))]
MEMBERS = [("A", D("2021-01-10")), ("B", D("2021-01-27")), ("D", D("2021-01-05"))]
PURCHASES = ([("A", D(d), p) for d, p in [("2021-01-02", 2), ("2021-01-09", 1), ("2021-01-09", 3),
                                          ("2021-01-10", 2), ("2021-01-16", 3), ("2021-01-17", 3)]]
             + [("B", D(d), p) for d, p in [("2021-01-03", 1), ("2021-01-28", 2), ("2021-01-28", 2),
                                            ("2021-02-01", 1)]]
             + [("C", D("2021-01-02"), 3), ("C", D("2021-01-02"), 1)])

ROWS = {
    "runners": RUNNERS, "customer_orders": CUSTOMER_ORDERS, "runner_orders": RUNNER_ORDERS,
    "pizza_names": PIZZA_NAMES, "pizza_recipes": PIZZA_RECIPES, "pizza_toppings": PIZZA_TOPPINGS,
    "ratings": RATINGS, "menu": MENU, "members": MEMBERS, "purchases": PURCHASES,
}


def write_feed_folder(spark, folder) -> str:
    """Write every seed table as ``<folder>/<name>.parquet`` and return the folder."""
    for name, rows in ROWS.items():
        spark.createDataFrame(rows, FEEDS[name]).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)
