"""Schemas of the raw exports and of the warehouse tables."""

from pyspark.sql import types as T

# Raw exports, as they arrive (dates of the digest are yyyyMMdd text, its
# timestamp yyyyMMddHHmmss text).
PLAN_DIGEST = T.StructType([
    T.StructField("pid", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("end_date", T.StringType()),
    T.StructField("plan_descr", T.StringType()),
])

PLAN_CLUSTERS = T.StructType([
    T.StructField("pid", T.StringType()),
    T.StructField("store_id", T.IntegerType()),
    T.StructField("cluster_id", T.IntegerType()),
    T.StructField("cluster_descr", T.StringType()),
])

PLAN_SALES = T.StructType([
    T.StructField("pid", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("item_id", T.IntegerType()),
    T.StructField("store_id", T.IntegerType()),
    T.StructField("planned_sales", T.DecimalType(28, 10)),
])

FORECAST = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("item_id", T.IntegerType()),
    T.StructField("store_id", T.IntegerType()),
    T.StructField("forecast", T.IntegerType()),
])

STORE_SALES = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("item_id", T.IntegerType()),
    T.StructField("store_id", T.IntegerType()),
    T.StructField("sales", T.IntegerType()),
])

# Warehouse tables.
CALENDAR = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("quarter", T.IntegerType()),
    T.StructField("quarterid", T.StringType()),
    T.StructField("month_number", T.IntegerType()),
    T.StructField("monthid", T.StringType()),
    T.StructField("month_name", T.StringType()),
    T.StructField("month_day", T.IntegerType()),
    T.StructField("week_day", T.IntegerType()),
    T.StructField("day_name", T.StringType()),
    T.StructField("year_week", T.IntegerType()),
    T.StructField("weekid", T.StringType()),
])

PLANDIGEST = T.StructType([
    T.StructField("pid", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("plan_descr", T.StringType()),
])

PLANDATE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("pid", T.StringType()),
    T.StructField("date", T.DateType()),
])

PLANCLUSTER = PLAN_CLUSTERS

PLANSALES = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("item_id", T.IntegerType()),
    T.StructField("store_id", T.IntegerType()),
    T.StructField("pid", T.StringType()),
    T.StructField("planned_sales", T.DecimalType(28, 10)),
])

WAREHOUSE = {
    "calendar": CALENDAR,
    "plandigest": PLANDIGEST,
    "plandate": PLANDATE,
    "plancluster": PLANCLUSTER,
    "plansales": PLANSALES,
    "forecast": FORECAST,
    "sales": STORE_SALES,
}

# How the large tables are partitioned; ``load`` numbers the appends to a date.
PARTITIONS = {"plansales": ("pid",), "forecast": ("date", "load"), "sales": ("date", "load")}

# Primary keys of the warehouse tables.
PRIMARY_KEYS = {
    "calendar": ("date",),
    "plandigest": ("pid",),
    "plandate": ("pid", "date"),
    "plancluster": ("pid", "store_id"),
    "plansales": ("date", "item_id", "store_id"),
    "forecast": ("date", "item_id", "store_id"),
    "sales": ("date", "item_id", "store_id"),
}

FACT_KEY = ("date", "item_id", "store_id")
